"""Tests for seasonality calibration and the JSON documents that store its factors."""

import json
from datetime import date, datetime, timedelta

import pytest

from stitchcast.operators.factor_documents import parse_documents
from stitchcast.operators.factors import DEFAULT_FACTORS, build_default_priors
from stitchcast.queries import seasonality
from tests.tables import make_sales_rows, write_tables

UNIFORM_DONOR_PURCHASES = [
    {"purchase_day": date(2023, 1, 1) + timedelta(day)} for day in range(365)
]


def _make_seasonality_json(weekday, rest='"month": {}, "correction": {}'):
    return f'{{"weekday": {weekday}, {rest}}}'


def test_only_fully_valid_documents_override_defaults(spark):
    # Synthetic documents, most deliberately malformed. Valid ones map to their Monday factor.
    valid_docs = {
        _make_seasonality_json('{"0": 2}'): 2,
        _make_seasonality_json(
            '{"0": 25e-1, "7": 9, "-1": 9, "99999999999999999999": 9}'
        ): 2.5,
        _make_seasonality_json("{}"): 1,
        _make_seasonality_json('{"0": 2, "0": 3}'): 3,
        _make_seasonality_json('{"0": "x", "0": 3}'): 3,
        _make_seasonality_json(
            '{"0": 2}', '"weekday": {"0": 4}, "month": {}, "correction": {}'
        ): 4,
        _make_seasonality_json(
            "7", '"weekday": {"0": 5}, "month": {}, "correction": {}'
        ): 5,
        _make_seasonality_json(
            '{"\\u0030": 6}', '"month": {}, "correction": {}, "x": {"a": 1, "a": [2]}'
        ): 6,
        "\n " + _make_seasonality_json('{"00": 0}') + "\r\n": 0,
    }
    invalid_maps = [
        '{"0": "2"}',
        '{"0": null}',
        '{"0": true}',
        '{"0": [2]}',
        '{"0": NaN}',
        "null",
    ]
    invalid_maps += [
        '{"0": 2, "0": null}',
        '{"0.0": 2}',
        '{"": 2}',
        "[2]",
        '"{}"',
        "{'0': 2}",
    ]
    invalid_maps += ['{"0": 2,}']
    base_doc = _make_seasonality_json('{"0": 2}')
    invalid_docs = [
        *map(_make_seasonality_json, invalid_maps),
        base_doc + " x",
        base_doc + "}",
        base_doc[:-1],
        f"[{base_doc}]",
        "null",
    ]
    invalid_docs += [
        f"{base_doc},{base_doc}",
        base_doc.replace("month", "Month"),
        _make_seasonality_json("{}", '"month": {}'),
    ]
    invalid_docs += ["", None]

    rows = [(text, text) for text in [*valid_docs, *invalid_docs]]
    documents = spark.createDataFrame(rows, "text STRING, index_json STRING")
    parsed = parse_documents(documents, build_default_priors(spark)).collect()
    expected = {text: ("saved", factor) for text, factor in valid_docs.items()}
    expected |= dict.fromkeys(invalid_docs, ("default", DEFAULT_FACTORS["weekday"][0]))
    assert {
        row.text: (row.origin, row.factors.weekday[0]) for row in parsed
    } == expected


def test_calibration_is_upserted_per_shop(spark, store, tmp_path):
    shops = [{"shop_id": 1}, {"shop_id": 2}]
    sales = make_sales_rows({1: [2, 2, 2] + [0] * 30 + [6]})
    input_dir = write_tables(
        tmp_path / "a",
        shops=shops,
        shop_sales=sales,
        donor_purchases=UNIFORM_DONOR_PURCHASES,
    )
    seasonality.calibrate_indices(spark, input_dir, store.root, datetime(2025, 5, 1))

    def read_documents():
        return {
            shop_id: json.loads(text)
            for shop_id, text in store.read("factor_documents").collect()
        }

    assert read_documents()[1] == {
        "weekday": {str(weekday): 1 for weekday in range(7)},
        "month": {str(month): 1 for month in range(1, 13)},
        "correction": {"1": 0.6667, "2": 1.5}
        | {str(month): 1.0833 for month in range(3, 13)},
        "origin": "calibrated",
        "computed_at": "2025-05-01T00:00:00",
        "scale_factor": 3,
        "active_days": 4,
        "donor_days": 365,
        "donor_mean": 1,
        "months_with_data": 2,
    }
    seasonality.calibrate_indices(
        spark, write_tables(tmp_path / "b", shops=shops[:1]), store.root
    )
    assert {
        shop_id: document["origin"] for shop_id, document in read_documents().items()
    } == {
        1: "default",
        2: "donor_only",
    }
