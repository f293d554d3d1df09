"""Tests that histogram sort produces ordered, byte-balanced shards with contiguous slots."""

import zlib
from collections import Counter, defaultdict

from pyspark.sql.functions import spark_partition_id

from stitchcast.llm import queries
from stitchcast.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    collect_multiset,
    documents,
    edge_case_rows,
    generate_text_lines,
    table,
)


def _shard_sizes(rows):
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_shards_stay_balanced_with_skewed_keys(spark):
    rows = [
        (n, generate_text_lines(20 + n % 9, n) if n % 3 else generate_text_lines(24))
        for n in range(3000)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "40")
    sharded_df = assign_shards(documents(session, rows), 7)
    sharded_rows = sharded_df.collect()
    sizes = _shard_sizes(sharded_rows)
    max_row_size = max(row.size for row in sharded_rows)
    assert all(
        abs(sizes[shard] - sizes.total() / 7) <= max_row_size for shard in range(7)
    )
    assert max(collect_multiset(sharded_df, spark_partition_id()).values()) < 150
    assert collect_multiset(assign_shards(documents(spark, rows[::-1]), 7)) == Counter(
        map(tuple, sharded_rows)
    )


def test_shards_are_range_partitioned_by_key_with_one_shuffle(spark, tmp_path, capsys):
    rows = [(n, "http://example.com/" + "a" * (n % 5) + str(n**3)) for n in range(500)]
    sharded_df = assign_shards(
        documents(spark, rows), 4, key="text", size="1", tolerance=0
    )
    sharded_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    write_shards(sharded_df, str(tmp_path / "shards"))
    sharded_rows = (
        spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot").collect()
    )
    assert [row.text for row in sharded_rows] == sorted(text for _, text in rows)
    assert _shard_sizes(sharded_rows) == dict.fromkeys(range(4), 125)


def test_small_duplicate_groups_are_not_split_across_shards(spark):
    rows = [(n, generate_text_lines(10, n % 100)) for n in range(300)] + [
        (300, generate_text_lines(50))
    ]
    assert (
        len(collect_multiset(assign_shards(documents(spark, rows), 9), "text", "shard"))
        == 101
    )


def test_assigns_shard_to_every_edge_case_row(spark):
    df = documents(spark, edge_case_rows())
    sharded_df = assign_shards(df, 24)
    assert set(_shard_sizes(sharded_df.collect())) <= set(range(24))
    assert collect_multiset(
        sharded_df.drop("size", "shard", "slot")
    ) == collect_multiset(df.drop("size"))
    assert (
        _shard_sizes(assign_shards(df, 3, key="lang", size="-1").collect()).total() == 0
    )


def test_single_shard_and_empty_input(spark):
    df = documents(spark, [(1, "é"), (2, None)])
    assert _shard_sizes(assign_shards(df, 1).collect()) == {0: 18}
    assert assign_shards(documents(spark, []), 24).collect() == []


def test_query_assigns_shard_to_every_sample_document(spark, data_dir):
    sharded_rows = queries.balanced_shards(spark, data_dir).collect()
    texts = {row["doc_id"]: row["text"].encode() for row in table(data_dir)}
    assert Counter((*row[:4], row.grown_shard) for row in sharded_rows) == Counter(
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    )
    sizes = _shard_sizes(sharded_rows)
    max_row_size = max(row.size for row in sharded_rows)
    assert all(
        abs(sizes[shard] - sizes.total() / 24) <= max_row_size for shard in range(24)
    )
