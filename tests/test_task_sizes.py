"""Check that partition counts scale with input size so that task sizes stay bounded."""

import pytest

from stitchcast import partitioning
from stitchcast.operators.ledger import deduplicate_sales
from stitchcast.operators.weekly import build_panel
from stitchcast.sources.tables import read_table
from tests.tables import make_sales_rows, write_tables


@pytest.fixture
def ledger(spark, tmp_path, monkeypatch):
    input_dir = write_tables(
        tmp_path / "a b", shop_sales=make_sales_rows({1: [2] * 70, 2: [1] * 14})
    )
    monkeypatch.setattr(partitioning, "_FILE_BYTES_PER_TASK", 50, raising=False)
    return read_table(spark, input_dir, "shop_sales")


def test_deduplication_partition_count_scales_with_input_size(ledger):
    sales = deduplicate_sales(ledger.union(ledger))
    assert sales.rdd.getNumPartitions() > 50 and sales.count() == 84


def test_panel_partition_count_scales_with_input_size(ledger):
    panel = build_panel(deduplicate_sales(ledger, "category"))
    assert panel.rdd.getNumPartitions() > 50
