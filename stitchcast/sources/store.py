"""A store of Parquet tables with atomic multi-table commits.

A job writes its changes to new ``<table>/batch=<id>`` directories, then commits by adding a marker
to ``_batches`` that lists them. Readers only see committed batches, so a failed job exposes no
partial output and is safe to retry. Files are never rewritten or deleted, and write cost depends
only on the changed rows. A store supports one writer at a time.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import reduce
from string import Formatter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import StructType

from stitchcast.functions.expressions import literals, over
from stitchcast.partitioning import salted_lookup
from stitchcast.session import get_file_system
from stitchcast.settings import Keys
from stitchcast.sources.writing import write_with_row_count, write_with_metrics

_MAX_BROADCAST_KEYS = 500_000
_KEY_LISTS_DIR = "_renewed"
_BATCH_NUMBER = "bigint(substring_index(batch, '-', 1))"


class MissingTableError(LookupError):
    """Raised when reading a table that has no committed writes."""


@dataclass(frozen=True)
class Part:
    """Metadata for one batch's write to one table.

    ``n_keys`` estimates how many keys the write supersedes. The keys come from its rows or, if
    ``lists_keys`` is set, from a separate key list. ``day_column`` is the date partition column.
    """

    batch_id: str
    mode: str
    keys: list[str]
    schema: dict
    n_rows: int
    n_keys: int
    lists_keys: bool = False
    day_column: str | None = None


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


class Batch:
    """A set of table writes that are committed atomically.

    Each method writes eagerly and may be called from multiple threads. Most return the written
    rows for reuse in downstream steps.
    """

    def __init__(self, store: "Store", batch_number: int):
        self.store = store
        self.parts: dict[str, Part] = {}
        self.id = f"{batch_number:010d}-{uuid.uuid4().hex[:12]}"

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table."""
        return self._reread(rows, self._write(table, rows, "append"))

    def append_by_day(self, table: str, rows: DataFrame, day_column: str) -> None:
        """Append rows to a table partitioned by day, for use with :meth:`Store.read_days`."""
        self._write(table, rows, "append", (), day_column)

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table's contents with the given rows."""
        return self._reread(rows, self._write(table, rows, "replace"))

    def upsert(
        self, table: str, rows: DataFrame, keys: Keys, renewed: DataFrame | None = None
    ) -> DataFrame:
        """Upsert rows, replacing all existing rows with matching keys.

        Existing rows whose keys appear in ``renewed`` are also deleted, even with no replacement.
        """
        written_df = self._reread(rows, self._write(table, rows, "upsert", keys))
        if renewed is not None and self.store.parts(table):
            keys_df = (
                renewed.select(*keys).unionByName(written_df.select(*keys)).distinct()
            )
            path = f"{self.store.root}/{table}/{_KEY_LISTS_DIR}/batch={self.id}"
            n_keys = write_with_row_count(keys_df, lambda writer: writer.parquet(path))
            self.parts[table] = replace(
                self.parts[table], n_keys=n_keys, lists_keys=True
            )
        return written_df

    def _reread(self, rows: DataFrame, path: str) -> DataFrame:
        return self.store.spark.read.schema(rows.schema).parquet(path)

    def _write(
        self,
        table: str,
        rows: DataFrame,
        mode: str,
        keys: Keys = (),
        day_column: str | None = None,
    ) -> str:
        existing_parts = self.store.parts(table)
        retained_parts = [] if mode == "replace" else existing_parts
        if retained_parts and _get_column_types(
            StructType.fromJson(retained_parts[-1].schema)
        ) != _get_column_types(rows.schema):
            raise ValueError(
                f"The rows do not have the columns of {table}: {rows.dtypes}"
            )
        if keys and any(part.keys not in ([], list(keys)) for part in retained_parts):
            raise ValueError(
                f"Earlier upserts into {table} used other keys than {list(keys)}."
            )
        day_column = existing_parts[-1].day_column if existing_parts else day_column
        path = f"{self.store.root}/{table}/batch={self.id}"
        metrics = write_with_metrics(
            rows.hint("rebalance", day_column) if day_column else rows,
            lambda writer: writer.parquet(path, partitionBy=day_column),
            n_rows="count(*)",
            n_keys=(
                f"approx_count_distinct(xxhash64({', '.join(keys)}))"
                if keys and retained_parts
                else "0"
            ),
        )
        schema = rows.schema.jsonValue()
        self.parts[table] = Part(
            self.id, mode, list(keys), schema, **metrics, day_column=day_column
        )
        return path


class Store:
    """A collection of tables under ``root``, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._markers = _MarkerLog(spark, f"{self.root}/_batches")

    @contextmanager
    def batch(self, label: str | None = None) -> Iterator[Batch]:
        """Open a batch and commit it if the block exits without an exception."""
        batch_number = len(self._markers.read())
        batch = Batch(self, batch_number)
        yield batch
        tables = {table: asdict(part) for table, part in batch.parts.items()}
        self._markers.add(batch_number, {"label": label, "tables": tables})

    def has_batch(self, label: str | None) -> bool:
        """Return whether a batch with this label was committed. Unlabeled work is never skipped."""
        return label is not None and any(
            marker["label"] == label for marker in self._markers.read()
        )

    def rows_written(self, label: str) -> dict[str, int]:
        """Return the number of rows written to each table by the batch with this label."""
        return {
            table: part["n_rows"]
            for marker in self._markers.read()
            if marker["label"] == label
            for table, part in marker["tables"].items()
        }

    def parts(self, table: str) -> list[Part]:
        """Return a table's active parts, oldest first. Readers ignore its other directories."""
        parts: list[Part] = []
        for marker in self._markers.read():
            if table in marker["tables"]:
                part = Part(**marker["tables"][table])
                if part.mode == "replace":
                    parts.clear()
                parts.append(part)
        return parts

    def read(
        self, table: str, like: DataFrame | None = None, *, unique: bool = False
    ) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later batches.

        With ``like``, the result has that DataFrame's columns and is empty if the table is missing.
        Set ``unique`` if each batch has at most one row per key, so that salting can be skipped.
        """
        parts = self.parts(table)
        if not parts:
            if like is None:
                raise MissingTableError(
                    f"The store at {self.root} has no table {table}."
                )
            return like.limit(0)
        rows = self._scan(table, parts)
        if upserts := [part for part in parts[1:] if part.n_keys]:
            rows = self._without_superseded(rows, table, upserts, unique)
        stored_columns = StructType.fromJson(parts[-1].schema).names
        return rows.select(stored_columns if like is None else like.columns)

    def read_days(self, table: str, day_column: str, days: Sequence[date]) -> DataFrame:
        """Read the given days. For a table partitioned by day, only those partitions are listed."""
        parts = self.parts(table)
        if not parts or any(
            part.day_column != day_column or part.n_keys for part in parts
        ):
            return self.read(table).filter(col(day_column).isin(*days))
        batch_ids = ",".join(part.batch_id for part in parts)
        day_values = ",".join(map(str, days))
        folder = f"{self.root}/{table}"
        schema = StructType.fromJson(parts[-1].schema)
        pattern = f"{folder}/batch={{{batch_ids}}}/{day_column}={{{day_values}}}"
        fs, make_path = get_file_system(self.spark, folder)
        if not days or not fs.globStatus(make_path(pattern)):
            return self.spark.createDataFrame([], schema).limit(0)
        rows = (
            self.spark.read.schema(schema).option("basePath", folder).parquet(pattern)
        )
        return rows.select(schema.names)

    def sql(self, statement: str, **parameters) -> DataFrame:
        """Run a query that references tables as ``{table}`` and parameters as ``:name``."""
        tables = {
            name: self.read(name)
            for _, name, _, _ in Formatter().parse(statement)
            if name
        }
        return self.spark.sql(statement, args=parameters, **tables)

    def compact(self, table: str) -> None:
        """Rewrite a table as a single part to make reads cheaper."""
        with self.batch(f"compact {table}") as batch:
            batch.replace(table, self.read(table))

    def compact_crowded(self, max_parts: int) -> None:
        """Compact each table in the latest batch that has more than ``max_parts`` parts."""
        for marker in self._markers.read()[-1:]:
            for table in marker["tables"]:
                if len(self.parts(table)) > max_parts:
                    self.compact(table)

    def _without_superseded(
        self, rows: DataFrame, table: str, upserts: list[Part], unique: bool
    ) -> DataFrame:
        """Filter out rows superseded by a later upsert.

        Small key sets use a broadcast join. Large ones use a window (one shuffle) if keys are
        unique per batch and there are no separate key lists, and a salted join otherwise.
        """
        key_expr = f"struct({', '.join(upserts[0].keys)}) AS stored_key"
        parts_by_folder = defaultdict(list)
        for part in upserts:
            parts_by_folder[
                f"{table}/{_KEY_LISTS_DIR}" if part.lists_keys else table
            ].append(part)
        key_dfs = (
            self._scan(*source).selectExpr(key_expr, "batch")
            for source in parts_by_folder.items()
        )
        latest_df = (
            reduce(DataFrame.unionByName, key_dfs)
            .groupBy("stored_key")
            .agg(expr(f"max({_BATCH_NUMBER}) AS renewed_by"))
        )
        if sum(part.n_keys for part in upserts) <= _MAX_BROADCAST_KEYS:
            versioned_df = rows.selectExpr("*", key_expr).join(
                broadcast(latest_df), "stored_key", "left"
            )
        elif unique and not any(part.lists_keys for part in upserts):
            is_upsert = f"batch IN ({literals(part.batch_id for part in upserts)})"
            latest_expr = (
                f"max(IF({is_upsert}, {_BATCH_NUMBER}, NULL)) {over(upserts[0].keys)}"
            )
            versioned_df = rows.selectExpr("*", f"{latest_expr} AS renewed_by")
        else:
            salt_expr = (
                "xxhash64(_metadata.file_name, _metadata.row_index) AS stored_place"
            )
            keyed_df = rows.selectExpr("*", key_expr, salt_expr)
            versioned_df = salted_lookup(
                keyed_df, latest_df, ["stored_key"], spread_by="stored_place"
            )
        return versioned_df.filter(
            f"renewed_by IS NULL OR {_BATCH_NUMBER} >= renewed_by"
        )

    def _scan(self, table: str, parts: list[Part]) -> DataFrame:
        folder = f"{self.root}/{table}"
        schema = StructType.fromJson(parts[-1].schema).add("batch", "string")
        paths = [f"{folder}/batch={part.batch_id}" for part in parts]
        return self.spark.read.schema(schema).option("basePath", folder).parquet(*paths)


class _MarkerLog:
    """Commit log of JSON markers numbered from 0. Markers are immutable, so reads are cached."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._files, self._new_path = get_file_system(spark, folder)
        self._seen: list[dict] = []

    def read(self) -> list[dict]:
        markers = list(self._seen)
        while self._files.exists(path := self._path(len(markers))):
            stream = self._files.open(path)
            try:
                markers.append(json.loads(stream.readAllBytes()))
            finally:
                stream.close()
        self._seen = markers
        return markers

    def add(self, batch_number: int, marker: dict) -> None:
        temp_path = self._new_path(f"{self._folder}/draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(marker).encode())
        finally:
            stream.close()
        path = self._path(batch_number)
        if self._files.exists(path) or not self._files.rename(temp_path, path):
            raise RuntimeError(
                f"Another job has published batch {batch_number} in {self._folder}."
            )

    def _path(self, batch_number: int):
        return self._new_path(f"{self._folder}/{batch_number:010d}.json")
