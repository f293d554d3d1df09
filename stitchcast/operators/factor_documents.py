"""Serialize and parse seasonal factors as one JSON document per shop, stored in ``index_json``.

The ``weekday``, ``month`` and ``correction`` fields map slots, as string keys, to numeric factors.
The remaining fields hold provenance metadata.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from stitchcast.functions.arithmetic import round_half_up
from stitchcast.functions.expressions import literal, literals
from stitchcast.operators.factors import SLOTS, factor_struct, with_shared_factors
from stitchcast.settings import SHOP, Keys

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def to_documents(
    calibration: DataFrame, computed_at: datetime, keys: Keys = SHOP
) -> DataFrame:
    """Serialize each series' calibrated factors and audit metadata to ``index_json``."""
    maps = ", ".join(
        f"map_from_arrays(array({literals(map(str, slots))}), factors.{kind}) AS {kind}"
        for kind, slots in SLOTS.items()
    )
    document = f"""struct(
        {maps}, origin, {literal(computed_at.isoformat())} AS computed_at, scale_factor,
        active_days, donor_days, {round_half_up("donor_mean", 2)} AS donor_mean,
        months_with_data)"""
    return calibration.selectExpr(
        *keys, f"to_json({document}, map('ignoreNullFields', 'false')) AS index_json"
    )


def _factor_schema(value_type: str) -> str:
    return f"STRUCT<{', '.join(f'{kind}: {value_type}' for kind in SLOTS)}>"


def _parse_map_entries(kind: str) -> list[str]:
    """Build SQL for a map's keys, slots and values, reversed. Invalid slots and values are null."""
    keys = f"reverse(map_keys(maps.{kind}))"
    values = f"reverse(map_values(maps.{kind}))"
    slot = r"IF(key RLIKE r'\A[+-]?\d+\z', coalesce(try_cast(key AS INT), -1), NULL)"
    return [
        f"{keys} AS {kind}_keys",
        f"transform({keys}, key -> {slot}) AS {kind}_slots",
        f"transform({values}, value -> try_cast(to_json(value) AS DOUBLE)) AS {kind}_numbers",
    ]


def _is_usable(kind: str) -> str:
    is_overridden = f"array_position({kind}_keys, {kind}_keys[i]) <= i"
    invalid_values = (
        f"filter({kind}_numbers, (number, i) -> number IS NULL AND NOT {is_overridden})"
    )
    return f"""startswith(get(texts, 0).{kind}, '{{')
        AND forall({kind}_slots, slot -> slot IS NOT NULL) AND size({invalid_values}) = 0"""


def _saved_factors(kind: str) -> str:
    factor = f"get({kind}_numbers, int(array_position({kind}_slots, slot)) - 1)"
    return f"transform(array({literals(SLOTS[kind])}), slot -> coalesce({factor}, 1D))"


def _validate_documents(documents: DataFrame) -> DataFrame:
    """Add each document's parsed map entries and an ``is_usable`` validation flag."""
    parsed_maps = f"from_json(index_json, '{_factor_schema('MAP<STRING, VARIANT>')}', {_STRICT_JSON_OPTIONS})"
    # The parser stops after the first JSON value. Wrapping the document in an array forces a full
    # parse, which detects trailing text after the closing brace.
    raw_fields = f"from_json('[' || index_json || ',null]', 'ARRAY<{_factor_schema('STRING')}>', {_STRICT_JSON_OPTIONS})"
    is_usable = " AND ".join(["size(texts) = 2", *map(_is_usable, SLOTS)])
    return (
        documents.selectExpr("*", f"{parsed_maps} AS maps", f"{raw_fields} AS texts")
        .selectExpr(
            "*", *(column for kind in SLOTS for column in _parse_map_entries(kind))
        )
        .selectExpr("*", f"coalesce({is_usable}, false) AS is_usable")
    )


def parse_documents(documents: DataFrame, priors: DataFrame) -> DataFrame:
    """Replace ``index_json`` with the parsed ``factors`` and their ``origin``.

    The origin is ``saved`` for a well-formed document whose three maps contain only integer keys
    and numeric values. Any other document falls back entirely to the ``default`` factors in
    ``priors``. Slots missing from the chosen source default to 1. Duplicate keys use the last value.
    """
    return _validate_documents(
        with_shared_factors(documents, priors, "defaults")
    ).selectExpr(
        *(name for name in documents.columns if name != "index_json"),
        f"IF(is_usable, {factor_struct(_saved_factors)}, defaults) AS factors",
        "IF(is_usable, 'saved', 'default') AS origin",
    )


def read_audit_trail(documents: DataFrame) -> DataFrame:
    """Extract the audit metadata for the factors each shop uses; unknown values are null.

    A shop with an invalid document gets the ``default`` origin, regardless of its stored metadata.
    """
    field_types = {
        "computed_at": "TIMESTAMP_NTZ",
        "scale_factor": "DOUBLE",
        "active_days": "BIGINT",
        "donor_days": "BIGINT",
    }
    field_names = ["origin", *field_types]
    fields_expr = (
        f"json_tuple(IF(is_usable, index_json, NULL), {literals(field_names)})"
    )
    return (
        _validate_documents(documents)
        .selectExpr(
            "shop_id", "is_usable", f"{fields_expr} AS ({', '.join(field_names)})"
        )
        .selectExpr(
            "shop_id",
            "IF(is_usable, coalesce(origin, 'saved'), 'default') AS origin",
            *(
                f"try_cast({name} AS {dtype}) AS {name}"
                for name, dtype in field_types.items()
            ),
        )
    )


def with_saved_factors(
    series: DataFrame, documents: DataFrame, priors: DataFrame
) -> DataFrame:
    """Join each series to its shop's saved ``factors``, falling back to the defaults."""
    joined = series.join(
        documents.selectExpr("shop_id", "index_json"), "shop_id", "left"
    )
    return parse_documents(joined, priors)
