"""Tests for the store, catalog tables and scratch directories."""

import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest

from stitchcast.scratch import new_scratch_path, stage_as_parquet, workspace
from stitchcast.sources.catalog import TableExistsError, write_named_table
from stitchcast.sources.store import MissingTableError, Store


@pytest.fixture
def rows(spark):
    def create_df(*pairs):
        values = ", ".join(f"(int({key or 'NULL'}), '{text}')" for key, text in pairs)
        return spark.sql(f"SELECT * FROM VALUES {values} AS pairs(key, text)").coalesce(
            1
        )

    return create_df


def _concat_sorted_texts(df):
    return "".join(sorted(row.text for row in df.collect()))


def test_upsert_replaces_only_rows_with_matching_keys(store, rows):
    with store.batch("first") as batch:
        batch.append("t", rows((1, "a"), (1, "b"), (2, "c"), (None, "d")))
    initial_snapshot = store.read("t")
    with store.batch("second") as batch:
        batch.upsert("t", rows((1, "e"), (3, "f"), (None, "g")), ["key"])
    with store.batch("third") as batch:
        batch.append("t", rows((1, "h")))
    assert _concat_sorted_texts(store.read("t")) == "cefgh"
    assert _concat_sorted_texts(initial_snapshot) == "abcd"
    assert store.rows_written("second") == {"t": 3}
    assert (
        _concat_sorted_texts(store.sql("SELECT text FROM {t} WHERE key = :key", key=1))
        == "eh"
    )

    store.compact("t")
    assert len(store.parts("t")) == 1
    assert _concat_sorted_texts(Store(store.spark, store.root).read("t")) == "cefgh"


@pytest.mark.parametrize(
    ("limit", "join"), [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_upserted_keys_are_broadcast_only_within_limit(
    store, rows, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr("stitchcast.sources.store._MAX_BROADCAST_KEYS", limit)
    for pairs in ([(1, "a"), (2, "b")], [(2, "c"), (2, "d"), (3, "e")]):
        with store.batch("load") as batch:
            batch.upsert("t", rows(*pairs), ["key"])
    store.read("t").explain()
    assert (
        join in capsys.readouterr().out
        and _concat_sorted_texts(store.read("t")) == "acde"
    )


def test_interrupted_batch_is_not_committed(store, rows):
    with store.batch("first") as batch:
        batch.replace("t", rows((1, "a")))
    with pytest.raises(KeyboardInterrupt), store.batch("second") as batch:
        batch.replace("t", rows((1, "b")))
        batch.append("u", rows((1, "b")))
        raise KeyboardInterrupt
    assert _concat_sorted_texts(store.read("t")) == "a" and not store.has_batch(
        "second"
    )
    with pytest.raises(MissingTableError):
        store.read("u")

    with store.batch("second") as batch:
        batch.append("u", rows((1, "c")))
    assert _concat_sorted_texts(store.read("u")) == "c"


def test_conflicting_concurrent_commit_is_rejected(store, rows):
    with pytest.raises(RuntimeError, match="Another job"), store.batch(
        "slow"
    ) as slow_batch:
        slow_batch.append("t", rows((1, "a")))
        with Store(store.spark, store.root).batch("fast") as fast_batch:
            fast_batch.append("t", rows((1, "b")))
    assert _concat_sorted_texts(store.read("t")) == "b"


def test_key_or_schema_mismatch_is_rejected(store, rows):
    with store.batch("first") as batch:
        batch.upsert("t", rows((1, "a")), ["key"])
    with pytest.raises(ValueError, match="other keys"), store.batch("second") as batch:
        batch.upsert("t", rows((1, "b")), ["text"])
    with pytest.raises(ValueError, match="columns"), store.batch("second") as batch:
        batch.append("t", rows((1, "b")).drop("text"))


def test_catalog_table_is_unchanged_by_rejected_or_failed_writes(spark, rows, tmp_path):
    name = f"t_{uuid.uuid4().hex}"
    location = str(tmp_path)
    assert write_named_table(rows((1, "a")), name, location, "fail") == 1
    with pytest.raises(TableExistsError):
        write_named_table(rows((2, "b")), name, location, "fail")
    with pytest.raises(ValueError):
        write_named_table(rows((2, "b")), name, location, "merge")
    failing_df = spark.range(1).selectExpr(
        "1 AS key", "string(raise_error('made up')) AS text"
    )
    with pytest.raises(Exception, match="made up"):
        write_named_table(failing_df, name, location, "replace")
    assert write_named_table(rows((2, "c"), (3, "d")), name, location) == 2
    assert _concat_sorted_texts(spark.table(name)) == "acd"

    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('team' = 'planning')")
    write_named_table(rows((4, "e")), name, location, "replace")
    assert _concat_sorted_texts(spark.table(name)) == "e"
    assert ("team", "planning") in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()


def test_managed_table_is_not_replaced(spark, rows, tmp_path):
    name = f"t_{uuid.uuid4().hex}"
    rows((1, "a")).write.saveAsTable(name)
    with pytest.raises(ValueError, match="external"):
        write_named_table(rows((2, "b")), name, str(tmp_path), "replace")
    assert _concat_sorted_texts(spark.table(name)) == "a"


def test_workspace_is_cleaned_up_after_failure(spark, rows):
    with pytest.raises(KeyboardInterrupt), workspace(spark) as workspace_dir:
        assert (
            _concat_sorted_texts(
                stage_as_parquet(rows((1, "a")), f"{workspace_dir}/rows")
            )
            == "a"
        )
        raise KeyboardInterrupt
    local_path = Path(workspace_dir.removeprefix("file:"))
    assert local_path.parent.exists() and not local_path.exists()


def test_cluster_requires_shared_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=str, setCheckpointDir=checkpoint_dirs.append
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "job")
    cluster_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert new_scratch_path(cluster_session, "job").startswith("hdfs:///shared/job-")
    assert checkpoint_dirs == ["hdfs:///shared"]
