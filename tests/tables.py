"""Small input tables for tests. All data is synthetic, and much of it is intentionally invalid."""

import json
import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stitchcast.operators.ledger import deduplicate_sales
from stitchcast.operators.series import aggregate_daily_units
from stitchcast.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded\t",
    'say "hi"',
    '"',
    '""',
    "a,b;c",
    "back\\slash",
    "ends in \\",
    '\\"',
    "two\nlines",
    "dos\r\nlines",
    "lone\rreturn",
    "\ufeffmarked",
    "#hash",
    'nul "\x00',
    "null",
    "general",
    "café",
    "cafe\u0301",
    "\U0001f455",
]


def create_arrow_table(table_name, rows):
    """Build an Arrow table with an input table's schema from dicts, which may omit columns."""
    column_specs = re.findall(r"(\w+) (\w+)(?:\((\d+),(\d+)\))?", SCHEMAS[table_name])
    fields = [
        (
            column,
            (
                pa.decimal128(int(precision), int(scale))
                if precision
                else _ARROW_TYPES[dtype]
            ),
        )
        for column, dtype, precision, scale in column_specs
    ]
    decimal_cols = {column for column, dtype in fields if pa.types.is_decimal(dtype)}
    typed_rows = [
        {
            k: Decimal(str(v)) if k in decimal_cols and v is not None else v
            for k, v in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, pa.schema(fields))


def create_input_df(spark, table_name, rows=()):
    """Create a DataFrame from rows using an input table's schema."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder, **tables):
    """Write all input tables as Parquet. Omitted tables are empty; None creates an empty folder."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        rows = tables.get(name, [])
        path = Path(folder, f"{name}.parquet")
        if rows is None:
            path.mkdir()
        else:
            pq.write_table(create_arrow_table(name, rows), path)
    return str(folder)


def make_sales_rows(daily_units_by_shop, first_day=date(2025, 1, 6)):
    """Build one sales row per shop and day with non-zero units, from daily unit lists by shop ID."""
    start = datetime.combine(first_day, datetime.min.time())
    return [
        {
            "sale_id": shop_id * 100_000 + day,
            "shop_id": shop_id,
            "sold_at": start + timedelta(days=day, hours=12),
            "received_at": start + timedelta(days=day, hours=13),
            "quantity": int(units),
            "unit_price": 10,
        }
        for shop_id, daily_units in daily_units_by_shop.items()
        for day, units in enumerate(daily_units)
        if units
    ]


def create_daily_units_df(spark, daily_units_by_shop):
    """Aggregate the rows from :func:`make_sales_rows` into a DataFrame of daily units."""
    return aggregate_daily_units(
        deduplicate_sales(
            create_input_df(spark, "shop_sales", make_sales_rows(daily_units_by_shop))
        )
    )


def _make_edge_case_sales(choice):
    # These sort differently by code point than by UTF-16 unit, locale or case.
    categories = [None, "General", "", "Zoo", "apple", "Época", "\uff5e", "\U0001f455"]
    n_days_by_shop = {
        1: 600,
        2: 2,
        3: 6,
        4: 7,
        5: 13,
        6: 14,
        7: 29,
        8: 30,
        9: 59,
        10: 60,
        99: 45,
    }
    rows = []
    for shop_id, n_days in n_days_by_shop.items():
        end = datetime(2025, 12, 20) - timedelta(days=choice([0, 26, 27, 350]))
        day_offsets = [
            0,
            n_days - 1,
            *(choice(range(n_days)) for _ in range(2 * n_days)),
        ]
        for index, offset in enumerate(day_offsets):
            sold_at = end + timedelta(
                days=-offset, microseconds=choice(range(86_400_000_000))
            )
            rows.append(
                {
                    "sale_id": len(rows),
                    "shop_id": shop_id,
                    "sold_at": (
                        sold_at if index < 2 else choice([sold_at] * 20 + [None])
                    ),
                    "received_at": sold_at
                    + timedelta(days=choice([0, 0, 0, 3, 45, 700])),
                    "product": choice([None, *EDGE_CASE_TEXTS]),
                    "category": choice(categories),
                    "garment": choice([None, "Tee", "tee", "unknown"]),
                    "quantity": (
                        1 if index < 2 else choice([None, -1, 0, 1, 1, 2, 3, 40])
                    ),
                    "unit_price": choice([None, 0, -5, 19.99, 250]),
                    "selling_fee": choice([None, 1.5, -0.25]),
                    "shipping_cost": choice([None, 4]),
                    "ship_state": choice([None, "North", "South", ""]),
                    "ship_country": choice([None, "MX", "mx", "US"]),
                }
            )
    fixed_rows = make_sales_rows(
        {11: [5], 12: [10] * 70, 13: [10] * 20, 14: [1] + [0] * 90 + [2]}
    )
    # 02:30 on this day does not exist in zones that start daylight saving then.
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    boundary_rows = [
        {
            "sale_id": -1,
            "shop_id": 15,
            "quantity": 2**31 - 1,
            "unit_price": "9999999999.99",
        },
        {"sale_id": -2, "shop_id": 15, "quantity": 2**31 - 1, "unit_price": 1},
        {"sale_id": -3, "shop_id": 16, "quantity": 0},
        {"sale_id": -4, "shop_id": 17, "unit_price": 0},
    ]
    rows += fixed_rows + [
        {**row, "sold_at": dst_gap_time, "received_at": dst_gap_time}
        for row in boundary_rows
    ]
    return rows + [rows[0]] * 500 + [choice(rows) for _ in range(100)]


def _make_edge_case_shops(choice):
    base_index = {
        "weekday": {"0": 1.5, "3": -0.5, "6": 0, "9": 4},
        "month": {"1": 0, "11": -1, "12": 1.25},
        "correction": {"1": 2, "11": -0.5},
    }
    documents = [
        json.dumps(base_index),
        json.dumps(base_index | {"correction": {}, "notes": [1, {}]}, indent=2),
        json.dumps(base_index | {"weekday": {"mon": 1}}),
        json.dumps(base_index | {"month": {"1": "1.5"}}),
        json.dumps(base_index)[:-1],
        "",
        None,
    ]
    terms = [None, "", " tee\u00a0, tee,,Tee,hood,late", "hood", " , ,"]
    return [
        {
            "shop_id": shop_id,
            "shop_name": "Shop",
            "home_country": choice([None, "MX"]),
            "search_terms": terms[shop_id % len(terms)],
            "search_geo": choice([None, "", "US"]),
            "search_months": choice([None, 1, 2, 3, 12]),
            "index_json": documents[(shop_id - 1) % len(documents)],
        }
        for shop_id in range(1, 20)
    ]


def _make_edge_case_runs(choice):
    models = ["sarima", "trend", "forest", "transfer", "Sarima"]
    now = datetime(2025, 12, 24)
    ages = [
        timedelta(days, 0, micros) for days in (-1, 0, 15, 31, 80) for micros in (-1, 0)
    ]
    runs, metrics, forecasts = [], [], []
    for run_id in range(70):
        if run_id < 66:
            runs.append(
                {
                    "run_id": run_id,
                    "shop_id": choice(
                        [1] * 8 + [*range(2, 12), 14, 15, 16, 18, 98, 99]
                    ),
                    "run_at": now - choice(ages),
                    "winner": choice([None, *models, *models]),
                    "baseline_mae": choice([None, 0, -1, 2, 2.5]),
                    "baseline_mape": choice([None, 50]),
                }
            )
        start = choice([date(2024, 12, 20), date(2025, 11, 10), date(2025, 12, 18)])
        for model in models:
            key = {"run_id": run_id, "model_name": model}
            if choice([0, 1, 1]):
                mae = choice([None, -1, 0, 1.6, 1.999, 2, 2.001])
                metrics.append(
                    key | {"mae": mae, "mape": choice([None, 30, 30, 45.5]), "r2": 0.1}
                )
            unit_values = choice(
                [[], [0], [2], [None], [None, 0, 1.25, 2, 2.05], [0.5, 1, 3]]
            )
            forecasts += [
                key
                | {
                    "forecast_day": start + timedelta(day),
                    "days_ahead": choice([day + 1] * 9 + [None]),
                    "units": choice(unit_values),
                    "low_units": choice([None, 0, 2]),
                    "high_units": choice([None, 1, 3]),
                }
                for day in range(20 if unit_values else 0)
            ]
    # These two shops sell 10 units a day, so their forecasts fall exactly on the signal thresholds.
    for shop_id, units in ((12, 9), (13, 12)):
        key = {"run_id": 100 + shop_id, "model_name": "trend", "units": units}
        runs.append(
            {
                "run_id": 100 + shop_id,
                "shop_id": shop_id,
                "run_at": now,
                "winner": "trend",
            }
        )
        forecasts += [
            key | {"forecast_day": date(2025, 1, 10 + day)} for day in range(14)
        ]
    return {
        "training_runs": runs,
        "model_metrics": metrics,
        "stored_forecasts": forecasts,
    }


def _make_edge_case_sheets(choice):
    date_texts = [
        "2025-03-09 02:30",
        "\u00a07/10/2025T09:05:01 ",
        "1-2-2025",
        "31/02/2025",
        None,
    ]
    date_texts += [
        "2025-1-5",
        "1/2-2025",
        "2025-01-01 24:00",
        "2262-01-01",
        "1677-12-31",
        "45930",
    ]
    date_cases = [
        date_texts,
        ["45930", "45930.5", " 45931.999999 ", "45930.", "-99999", "1e5", "2025-01-01"],
        ["39999", "40002"],
        ["39998", "40002"],
        ["1970-01-01", "2025-05-05"],
        ["45930", "45931", "45932", "12"],
        [None, "pending"],
    ]
    payment_date_cases = [
        [None],
        ["3/4/2025"],
        ["3/4/2025", "4/4/2025", None],
        ["3/4/2025", "1/1/2019"],
    ]
    quantities = [None, "", "2", "2.7", "0.5", "-1", "+3", "1e1", "1e9", "1,5"]
    prices = [None, "1.005", "-2.675", ".75", "$1,200", "NaN", "999999999.999"]
    rows = []
    for sheet_id in range(56):
        payment_dates = choice(payment_date_cases)
        uploaded_at = datetime(2025, choice([10, 10, 11]), 1)
        for row_no in range(choice([1, 2, 4, 30])):
            row = {
                "sheet_id": sheet_id,
                "row_no": 2 * row_no,
                "shop_id": sheet_id % 9 + choice([0] * 9 + [1]),
                "uploaded_at": uploaded_at + timedelta(days=choice([0] * 9 + [40])),
                "order_ref": choice([None, "A", "a"]),
                "date_text": choice(date_cases[sheet_id % len(date_cases)]),
                "other_date_text": choice(payment_dates),
                "quantity_text": choice(quantities),
                "price_text": choice(prices),
                "product_text": choice([None, *EDGE_CASE_TEXTS]),
                "category_text": choice(
                    [None, " ", "t-sHIRT 3d", "\tAÑO  nuevo\u00a0", "o'neil"]
                ),
            }
            rows += [row, row | {"row_no": row["row_no"] + choice([1, 500_001])}][
                : choice([1, 1, 2])
            ]
    return rows


def make_edge_case_tables():
    """Build tables covering ties, boundary values, nulls, duplicates and special characters."""
    choice = random.Random(7).choice
    days = [
        date(2025, 12, 24) - timedelta(offset)
        for offset in (-1, 0, 30, 31, 91, 92, 365, 366)
    ]
    search_interest = [
        {"keyword": keyword, "geo": geo, "interest_day": day}
        | {
            "fetched_at": datetime(2026, 1, fetch_day),
            "score": choice([None, 0, 37, 100]),
        }
        for keyword in ("tee", "Tee", "hood", "late", "")
        for geo in ("MX", "", "US")
        for day in days
        for fetch_day in range(1, choice([2, 3]))
    ]
    related_searches = [
        {
            "keyword": choice(["tee", "Tee"]),
            "geo": choice(["", "MX"]),
            "score": choice([None, 5, 5, 9]),
        }
        | {"related_query": choice([None, *EDGE_CASE_TEXTS])}
        for _ in range(120)
    ]
    donor_days = [
        None,
        *(date(2023, 1, 2) + timedelta(day) for day in range(100) if day % 7 != 6),
    ]
    purchase_days = [choice(donor_days) for _ in range(900)] + [donor_days[9]] * 400
    priors = [
        ("weekday", 0, 1.5),
        ("weekday", 5, -0.2),
        ("weekday", 7, 9),
        ("month", 1, 0),
    ]
    priors += [("month", 12, 0.8), ("month", 11, -1), ("correction", 12, 1.75)]
    events = [
        (12, 24, "Eve"),
        (12, 24, "Eve"),
        (12, 24, "Bells"),
        (12, 12, "Fair"),
        (1, 1, "New"),
    ]
    return {
        "shops": _make_edge_case_shops(choice),
        "shop_sales": _make_edge_case_sales(choice),
        "sheet_rows": _make_edge_case_sheets(choice),
        "donor_purchases": [
            {"purchase_day": day, "article_id": 1} for day in purchase_days
        ],
        "search_interest": search_interest + search_interest[::5],
        "related_searches": related_searches,
        "seasonal_priors": [
            dict(zip(("kind", "slot", "factor"), prior)) for prior in priors
        ],
        "event_calendar": [
            {"event_day": date(2025, m, d), "event_name": n} for m, d, n in events
        ],
        **_make_edge_case_runs(choice),
    }
