"""End-to-end CLI tests, from loading sales files to generating reports."""

from datetime import date, timedelta

import pytest

from stitchcast.cli import main
from stitchcast.queries.index import QUERIES


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    """Load and train on 25 days of sales for two shops, and return the ``--store`` arguments."""
    folder = tmp_path_factory.mktemp("service")
    days = [date(2025, 1, 6) + timedelta(day) for day in range(25)]
    lines = [f"{day},{1 + day.weekday()}" for day in days]
    for shop_id in (7, 8):
        (folder / f"inbox/{shop_id}").mkdir(parents=True)
        (folder / f"inbox/{shop_id}/sales.csv").write_text(
            "\n".join(["date,qty", *lines])
        )
    (folder / "donor.csv").write_bytes(
        "\r\n".join(["purchase_day,units", *lines]).encode()
    )
    store_args = ["--store", str(folder / "store")]
    main(["load", str(folder / "inbox"), *store_args, "--run-id", "1"])
    donor_args = ["--donor", str(folder / "donor.csv")]
    main(["train", *store_args, *donor_args, "--run-id", "1", "--as-of", "2025-02-01"])
    return store_args


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*arguments):
        main([*arguments, "--out", str(tmp_path / "out")])
        return spark.read.parquet(str(tmp_path / "out")).collect()

    return run_command


@pytest.mark.parametrize(
    ("arguments", "n_rows", "expected"),
    [
        (["kpis"], 1, {"units": 94, "total_days": 25}),
        (["categories"], 1, {"category": "General", "is_top": True}),
        (["history", "--set", "limit=3"], 3, {"total_days": 25}),
        (["trends"], 1, {"best_weekday": 6}),
        (["seasonality"], 19, {"origin": "saved", "active_days": 25, "donor_days": 25}),
        (["leaderboard"], 2, {"run_id": 1, "meets_goal": True}),
        (["run_history"], 1, {"n_days": 25}),
        (
            ["forecasts", "--set", "models=trend", "--set", "days=4"],
            4,
            {"model_name": "trend"},
        ),
        (["forecast_totals"], 2, {"horizon": 30}),
        (["timeline"], 55, {}),
        (["freshness", "--set", "as_of=2025-02-20"], 1, {"model_state": "expiring"}),
    ],
)
def test_report_returns_expected_rows_for_shop(
    trained, run, arguments, n_rows, expected
):
    rows = run("report", *arguments, *trained, "--shop-id", "7")
    expected = {"shop_id": 7, **expected}
    assert [{name: row[name] for name in expected} for row in rows] == [
        expected
    ] * n_rows


def test_generates_and_exports_advice(trained, tmp_path, capsys):
    main(["advise", *trained, "--run-id", "1"])
    assert "Release new designs on a Sunday" in capsys.readouterr().out
    main(["compact", "weekly_plan", *trained])
    statement = "SELECT sum(n_days) AS days FROM {weekly_plan}"
    main(
        ["sql", statement, *trained, "--out", str(tmp_path / "out"), "--format", "csv"]
    )
    assert next(tmp_path.glob("out/*.csv")).read_text().split() == ['"days"', '"60"']


def test_lists_queries_and_validates_parameters(data_dir, run, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    rows = run("query", "top_related_searches", "--data", data_dir, "--set", "top=2")
    assert {row.position for row in rows} == {1, 2}
    with pytest.raises(SystemExit, match="not weeks"):
        run("query", "top_related_searches", "--data", data_dir, "--set", "weeks=2")
