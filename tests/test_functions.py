"""Unit tests for the SQL expression builders. Malformed inputs are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from stitchcast.functions import arithmetic, dates, parsing, scores
from stitchcast.functions.expressions import exprs, literal
from stitchcast.operators.cleaning import with_clean_values
from tests.tables import EDGE_CASE_TEXTS, create_input_df


def check(spark, expression, cases, dtype="STRING"):
    """Assert that an expression over column ``x`` maps each key of ``cases`` to its value."""
    df = spark.createDataFrame([(value,) for value in cases], f"x {dtype}")
    assert dict(df.selectExpr("x", expression).collect()) == cases


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        *EDGE_CASE_TEXTS,
        "it's",
        "${env:HOME}",
        0.1,
        3.46e-05,
        -7,
        date(2025, 1, 2),
    ]
    values.append(datetime(2025, 3, 9, 2, 30, 0, 1))
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_parses_text_dates(spark):
    valid_cases = {
        "2025-10-07": datetime(2025, 10, 7),
        "3/4/2025": datetime(2025, 4, 3),
        "03-04-2025T07:08": datetime(2025, 4, 3, 7, 8),
        "29/2/2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30),
        "1678-01-01": datetime(1678, 1, 1),
        "31/12/2261": datetime(2261, 12, 31),
    }
    invalid_inputs = [
        "31/02/2025",
        "2025-1-5",
        "2025/01/05",
        "1/2-2025",
        "1/2/25",
        "1677-12-31",
    ]
    invalid_inputs += [
        "2262-01-01",
        "1/1/2025 24:00",
        "1/1/2025 23:59:60",
        "1/1/2025 9:00",
        "today",
    ]
    invalid_inputs += [
        "2025-01-01T00:00:00Z",
        "2025-01-01 00:00:00.5",
        "٢٠٢٥-01-01",
        "45930",
        "",
        None,
    ]
    check(spark, parsing.text_date("x"), valid_cases | dict.fromkeys(invalid_inputs))


def test_parses_excel_serial_dates(spark):
    cases = {
        45930.0: datetime(2025, 9, 30),
        45930.999999: datetime(2025, 10, 1),
        45930.00015625: datetime(2025, 9, 30, 0, 0, 14),
        -1.5: datetime(1899, 12, 28, 12),
        1e6: None,
        1e300: None,
    }
    check(spark, parsing.serial_date("x"), cases, "DOUBLE")


def test_parses_decimals(spark):
    valid_cases = {
        ".75": "0.75",
        "+3.": "3",
        "-1E2": "-100",
        "999999999.99": "999999999.99",
    }
    valid_cases |= {
        "0.99999999999999999999": "0.99999999999999999999",
        "1e-999999999": "0",
    }
    invalid_inputs = [
        "$1,200",
        "1,5",
        "NaN",
        "Infinity",
        "1e9",
        "1e2147483647",
        "1d",
        "0x1",
    ]
    invalid_inputs += ["٣", ".", ""]
    cases = {
        text: Decimal(value) for text, value in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    check(spark, parsing.parse_decimal("x"), cases)


def test_strips_unicode_whitespace(spark):
    cases = {
        "\u00a0\t a  b\u3000\r\n": "a  b",
        " ": "",
        "\u200bx": "\u200bx",
        None: None,
    }
    check(spark, parsing.strip("x"), cases)


def test_title_case_matches_python(spark):
    texts = ["t-sHIRT 3d o'neil", "AÑO  nuevo", "ßeta ǆem", "ΟΔΟΣ", "rock & ink_2x"]
    texts += ["\U0001f455tee", ""]
    check(spark, parsing.title_case("x"), {text: text.title() for text in texts})


def test_normalises_column_names(spark):
    cases = {
        " Categoría ": "categoria",
        "DISEÑO": "diseno",
        "Precio \u00a0(MXN)": "precio_mxn",
        "Antigüedad": "antigüedad",
        "a - b": "a__b",
        None: "",
    }
    check(spark, parsing.column_name("x"), cases)


def test_supports_unit_price_and_line_total(spark):
    df = create_input_df(
        spark, "sheet_rows", [{"quantity_text": "3", "price_text": "10"}]
    )
    for is_total, expected in ((False, ("10", "30")), (True, ("3.33", "10"))):
        sale = with_clean_values(df, price_is_total=is_total).first()
        assert (sale.unit_price, sale.revenue) == tuple(map(Decimal, expected))


def test_week_labels_use_iso_year(spark):
    days = [date(2020, 12, 25) + timedelta(offset) for offset in range(0, 2200, 3)]
    check(
        spark,
        dates.year_week("x"),
        {day: day.strftime("%G-W%V") for day in days},
        "DATE",
    )


def test_counts_month_days_and_weekdays_in_date_range(spark):
    first_day = date(2023, 2, 10)
    date_ranges = {
        n: [first_day + timedelta(day) for day in range(n)]
        for n in (1, 6, 7, 19, 20, 385, 900)
    }
    start = literal(first_day)
    february_day_counts = {
        n: sum(day.month == 2 for day in days) for n, days in date_ranges.items()
    }
    check(
        spark,
        dates.count_month_days("2", start, f"date_add({start}, x - 1)"),
        february_day_counts,
        "INT",
    )
    thursday_counts = {
        n: sum(day.weekday() == 3 for day in days) for n, days in date_ranges.items()
    }
    check(spark, dates.count_weekdays("3", start, "x"), thursday_counts, "INT")


def test_whole_days_since_counts_full_24_hour_periods(spark):
    now = datetime(2025, 3, 10)
    microsecond = timedelta(microseconds=1)
    cases = {
        now: 0,
        now + microsecond: -1,
        now - timedelta(1): 1,
        now - timedelta(1) + microsecond: 0,
    }
    check(spark, dates.whole_days_since("x", now), cases, "TIMESTAMP_NTZ")


def test_rounds_half_away_from_zero_despite_float_error(spark):
    cases = {2.675: 2.68, 0.7 * 0.35: 0.25, -0.7 * 0.35: -0.25, 1.0049999999: 1.0}
    check(spark, arithmetic.round_half_up("x", 2), cases, "DOUBLE")


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(0, 1), (2, 1), (4, 5)], (1, 37.5, 0.625)),
        ([(0, 0), (0, 0)], (0, 100, 0)),
        ([(3, 1), (3, 2)], (1.5, 50, 0)),
    ],
)
def test_computes_forecast_error_metrics(spark, pairs, expected):
    df = spark.createDataFrame(pairs, "actual INT, predicted INT")
    assert tuple(df.agg(*exprs(*scores.error_aggregates())).first()) == pytest.approx(
        expected
    )
