"""Tests for physical query plans and data skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from stitchcast.models.weekly_trees import rank_weekly_models
from stitchcast.operators import weekly
from stitchcast.operators.ledger import deduplicate_sales
from stitchcast.operators.retail_calendar import with_retail_calendar
from stitchcast.partitioning import (
    salted_lookup,
    with_row_number,
    salted_join,
    with_group_aggregates,
)
from stitchcast.plans.sheet_load import get_latest_sheet_sales
from stitchcast.plans.upload_load import get_current_sales
from stitchcast.queries.index import QUERIES
from stitchcast.settings import SHOP_DAY
from stitchcast.sources.store import Store
from stitchcast.sources.tables import read_table
from stitchcast.sources.uploads import delimited_records
from tests.tables import make_sales_rows, write_tables

PURE_SQL_QUERIES = [
    "category_production_plan",
    "daily_feature_matrix",
    "donor_outlier_correction",
    "enrich_sales",
    "holt_winters_forecast",
    "interest_over_time",
    "nearby_event_sales",
    "production_recommendations",
    "series_autocorrelation",
    "sheet_sales_with_ids",
    "transfer_forecast",
    "weekly_category_panel",
]


@pytest.fixture
def large_inputs(spark):
    """Return a session with auto-broadcast joins and AQE disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture
def plan(large_inputs, data_dir, capsys):
    def explain_query(name):
        QUERIES[name](large_inputs, data_dir).explain()
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize("name", PURE_SQL_QUERIES)
def test_plans_run_in_jvm_and_broadcast_only_calendar(plan, name):
    plan_text = plan(name)
    assert not re.search("Python|InArrow|CartesianProduct|NestedLoop", plan_text)
    assert plan_text.count("BroadcastExchange") == plan_text.count("struct<event_day")


def test_daily_features_shuffle_daily_totals_once(plan):
    plan_text = plan("daily_feature_matrix")
    assert (
        "struct<sale_id:bigint,shop_id:bigint,sold_at:timestamp_ntz,quantity:int>"
        in plan_text
    )
    assert "PushedFilters: [IsNotNull(sold_at)" in plan_text
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\)", re.sub(r"#\w+", "", plan_text)
    )
    assert shuffle_keys == [
        "shop_id",
        "shop_id, sale_day",
        "sale_id, shop_id, sale_day, quantity",
    ]


def test_text_files_are_parsed_in_jvm(large_inputs, data_dir, capsys):
    delimited_records(read_table(large_inputs, data_dir, "upload_files")).explain()
    assert not re.search("Python|InArrow|Cartesian|Broadcast", capsys.readouterr().out)


@pytest.mark.parametrize(
    "name",
    [
        "category_daily_series",
        "category_production_plan",
        "category_profile",
        "history_with_forecast",
        "weekly_category_panel",
    ],
)
def test_sales_table_is_scanned_once(large_inputs, data_dir, capsys, name):
    QUERIES[name](large_inputs, data_dir).explain("formatted")
    assert len(re.findall(r"Location: .*shop_sales", capsys.readouterr().out)) == 1


def test_unused_history_arrays_are_pruned(plan):
    assert "collect_list" not in plan("category_production_plan")


@pytest.mark.parametrize(
    "name", ["run_history", "model_leaderboard", "top_related_searches"]
)
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


@pytest.mark.parametrize(
    "name", ["ensemble_forecast", "forecast_listing", "forecast_accuracy"]
)
def test_daily_forecasts_are_not_broadcast(spark, data_dir, capsys, name):
    QUERIES[name](spark, data_dir).explain("formatted")
    broadcast_inputs = re.findall(
        r"\) BroadcastExchange\nInput .*", capsys.readouterr().out
    )
    assert broadcast_inputs and not any(
        "forecast_day" in columns for columns in broadcast_inputs
    )


def _largest_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(large_inputs):
    """Return a DataFrame in which 80% of the rows share one key."""
    return large_inputs.range(-50_000, 50_000).selectExpr(
        "IF(id % 5 = 0, id % 50, 1) AS key", "id"
    )


def test_salted_join_distributes_hot_key_and_preserves_rows(skewed):
    key_bounds = skewed.groupBy("key").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    joined = salted_join(
        skewed, key_bounds, ["key"], position="id", span=("first", "last"), width=1000
    )
    assert (
        joined.count() == 100_000
        and joined.exceptAll(skewed.join(key_bounds, "key")).isEmpty()
    )
    assert _largest_share(joined) < 0.25


def test_row_numbering_distributes_hot_key(skewed):
    numbered = with_row_number(skewed, ["key"], desc("id"))
    expected = skewed.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY id DESC)"
    )
    assert numbered.count() == 100_000 and numbered.exceptAll(expected).isEmpty()
    assert _largest_share(numbered) < 0.45


def test_group_aggregates_and_salted_lookup_distribute_hot_key(skewed):
    counts = skewed.groupBy("key").count()
    with_counts = with_group_aggregates(
        skewed, ["key"], {"count": "count(*)"}, spread_by="id"
    )
    for joined in (with_counts, salted_lookup(skewed, counts, ["key"], spread_by="id")):
        assert (
            joined.count() == 100_000
            and joined.exceptAll(skewed.join(counts, "key")).isEmpty()
        )
        assert _largest_share(joined) < 0.25


def test_large_file_or_sheet_is_loaded_across_partitions(large_inputs):
    id_exprs = [
        f"IF(id % 5 = 0, id % 50, 1) AS {name}"
        for name in ("shop_id", "upload_id", "sheet_id")
    ]
    sales = large_inputs.range(1_000_000).selectExpr(*id_exprs, "int(id) AS row_no")
    metadata_exprs = [
        "'ok' status",
        "0 uploaded_at",
        "0 first_row",
        "999999 last_row",
        "1000000 raw_rows",
    ]
    load_log = (
        sales.drop("row_no")
        .distinct()
        .filter("shop_id != 5")
        .selectExpr("*", *metadata_exprs)
    )
    for current_sales in (
        get_current_sales(sales, load_log),
        get_latest_sheet_sales(sales, load_log),
    ):
        assert (
            current_sales.count()
            == current_sales.filter("shop_id != 5").count()
            == 980_000
        )
        assert _largest_share(current_sales) < 0.25


def test_store_read_distributes_hot_key(skewed, tmp_path, monkeypatch):
    monkeypatch.setattr("stitchcast.sources.store._MAX_BROADCAST_KEYS", 0)
    store = Store(skewed.sparkSession, str(tmp_path))
    for df in (skewed, skewed.filter("key IN (1, 5)")):
        with store.batch() as batch:
            batch.upsert("t", df, ["key"])
    stored = store.read("t")
    assert stored.count() == 100_000 and stored.exceptAll(skewed).isEmpty()
    assert _largest_share(stored) < 0.25


def test_one_hot_encoding_distributes_skewed_category(skewed):
    panel = skewed.selectExpr(
        "id AS shop_id",
        "string(key) AS category",
        "1L AS units",
        "explode(array(DATE '2025-01-06', DATE '2025-01-13')) AS week_start",
    )
    matrix = weekly.build_model_matrix(
        weekly.with_week_calendar(panel), weekly.category_order(panel)
    )
    flagged = matrix.filter("array_position(category_flags, 1) = 11")
    assert flagged.count() == flagged.filter("category = '1'").count() == 80_000
    assert _largest_share(flagged) < 0.25


def test_panel_distinct_counts_avoid_expand(plan):
    assert "Expand" not in plan("weekly_category_panel")


def test_one_hot_encoding_does_not_shuffle_by_category(large_inputs, capsys):
    column_exprs = (
        "id AS shop_id",
        "string(id) AS category",
        "id AS units",
        "current_date() week_start",
    )
    panel = weekly.with_week_calendar(large_inputs.range(9).selectExpr(*column_exprs))
    category_order = large_inputs.range(9).selectExpr(
        "string(id) AS category", "id + 1 AS position"
    )
    weekly.build_model_matrix(panel, category_order).explain()
    assert "hashpartitioning(category" not in capsys.readouterr().out


def test_enrichment_shuffles_sales_rows_once(large_inputs, tmp_path, capsys):
    input_dir = write_tables(tmp_path, shop_sales=make_sales_rows({1: [1] * 15}))
    raw_sales, shops = (
        read_table(large_inputs, input_dir, name) for name in ("shop_sales", "shops")
    )
    enriched = with_retail_calendar(
        deduplicate_sales(raw_sales, "ship_country", by=SHOP_DAY), shops
    )
    enriched.explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*sale_id", capsys.readouterr().out)) == 1
    )
    assert sorted(row.weeks_since_start for row in enriched.collect()) == [0] * 7 + [
        1
    ] * 7 + [2]


def test_weekly_model_ranking_computes_predictions_once(large_inputs, capsys):
    column_exprs = (
        "id AS shop_id",
        "id AS actual",
        "id + 1 AS naive",
        "id / 2 AS predicted",
    )
    model_expr = "IF(id % 2 = 0, 'forest', 'boosted') AS model_name"
    rank_weekly_models(
        large_inputs.range(9).selectExpr(*column_exprs, model_expr)
    ).explain()
    assert capsys.readouterr().out.count("Range (") == 1


def test_panel_aggregates_sales_once(large_inputs, tmp_path, capsys):
    input_dir = write_tables(tmp_path, shop_sales=make_sales_rows({1: [1] * 15}))
    sales = deduplicate_sales(
        read_table(large_inputs, input_dir, "shop_sales"), "category"
    )
    weekly.build_panel(sales, weekly.ACTIVE_DAYS).explain("formatted")
    plan_text = re.sub(r"#\w+", "", capsys.readouterr().out)
    assert plan_text.count("hashpartitioning(shop_id, category, week_start") == 1
