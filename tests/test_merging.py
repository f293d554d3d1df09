"""Tests that merging late-arriving data into a stored series needs only one shuffle."""

from stitchcast.plans.sales_merge import find_changed_days


def _create_daily_sales_df(spark, rows):
    return spark.createDataFrame(
        rows, "day INT, units BIGINT, cum_revenue BIGINT"
    ).selectExpr(
        "bigint(sign(day)) AS shop_id",
        "make_date(2025, 1, day) AS sale_day",
        *(f"units AS {name}" for name in ("units", "revenue", "n_sales", "n_products")),
        "cum_revenue",
    )


def test_find_changed_days_uses_one_shuffle(spark, capsys):
    existing_df = _create_daily_sales_df(
        spark, [(1, 2, 2), (2, 0, 2), (3, 1, 3), (4, 1, 4)]
    )
    changed_df = find_changed_days(
        _create_daily_sales_df(spark, [(3, 5, 0), (6, 1, 0)]).drop("cum_revenue"),
        existing_df,
    )
    changed_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    actual = sorted(
        (row.sale_day.day, row.units, row.cum_revenue) for row in changed_df.collect()
    )
    assert actual == [(3, 5, 7), (4, 1, 8), (5, 0, 8), (6, 1, 9)]


def test_unique_key_upserts_above_broadcast_limit_resolve_in_one_shuffle(
    spark, store, monkeypatch, capsys
):
    monkeypatch.setattr("stitchcast.sources.store._MAX_BROADCAST_KEYS", 0)
    for rows in ([(1, "a"), (2, "a"), (None, "a")], [(2, "b"), (None, "b")]):
        with store.batch() as batch:
            batch.upsert(
                "t", spark.createDataFrame(rows, "key INT, value STRING"), ["key"]
            )
    with store.batch() as batch:
        batch.append("t", spark.createDataFrame([(2, "c")], "key INT, value STRING"))
    stored_df = store.read("t", unique=True)
    stored_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted(stored_df.collect(), key=str) == [
        (1, "a"),
        (2, "b"),
        (2, "c"),
        (None, "b"),
    ]
