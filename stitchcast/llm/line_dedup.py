"""Dropping lines that many documents share, batch by batch, with built-in functions only.

An index keeps the hash of every line seen so far in sorted runs, as a log-structured merge tree
does (O'Neil et al., 1996). A new batch merge-anti-joins the runs. The hashes that come through are
new: the batch's largest ``doc_id`` with that line keeps it, and they become the batch's own run.
Every other sighting is a *repeat* and is logged. A line's repeats are dropped once it has been seen
in enough documents.
"""

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from stitchcast.functions.expressions import exprs, literal
from stitchcast.llm.bucketed import default_buckets, read_bucketed, write_bucketed
from stitchcast.llm.columns import ROW_KEY, pack_columns, let, unpack_columns
from stitchcast.partitioning import prevent_broadcast, with_group_aggregates
from stitchcast.scratch import materialize, workspace
from stitchcast.session import get_file_system

_LINES = r"split(coalesce(text, ''), '\n')"
_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_RUN_SCHEMA = "line_hash BINARY, keeper BIGINT"
_OCCURRENCES_SCHEMA = (
    "line_hash BINARY, row_key STRUCT<doc_id: BIGINT, text_hash: BIGINT>, line_no INT"
)


def extract_line_occurrences(documents: DataFrame, min_chars: int = 20) -> DataFrame:
    """Return the 128-bit ``line_hash``, ``row_key`` and ``line_no`` of each normalized line.

    Lines are normalized by trimming ASCII whitespace and lowercasing A to Z. Lines shorter than
    ``min_chars`` after normalization are skipped.
    """
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    ascii_lower = f"translate(line, '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}')"
    line_key = f"IF(length(line) = octet_length(line), lower(line), {ascii_lower})"
    trimmed_lines = (
        f"transform({_LINES}, line -> btrim(line, {literal(_ASCII_WHITESPACE)}))"
    )
    return (
        documents.selectExpr("bigint(doc_id) AS doc_id", "text")
        .selectExpr(f"{ROW_KEY} AS row_key", f"{trimmed_lines} AS lines")
        .selectExpr("row_key", "posexplode_outer(lines) AS (line_no, line)")
        .filter(f"length(line) >= {int(min_chars)}")
        .selectExpr(
            f"unhex(left(sha2({line_key}, 256), 32)) AS line_hash", "row_key", "line_no"
        )
    )


def get_active_runs(n_batches: int, fan_in: int) -> Iterator[tuple[int, str]]:
    """Yield (batch number, kind) for the runs that cover all hashes after ``n_batches`` batches.

    The runs correspond to the digits of ``n_batches`` in base ``fan_in``. The last digit is the
    number of ``fresh`` runs, and each higher level has one ``merged`` run unless its digit is 0.
    """
    while n_batches % fan_in:
        yield n_batches, "fresh"
        n_batches -= 1
    level_span = fan_in
    while n_batches:
        level_span *= fan_in
        if n_batches % level_span:
            yield n_batches, "merged"
            n_batches -= n_batches % level_span


class LineIndex:
    """An incremental line hash index in a shared folder. Supports one writer at a time.

    All runs use the same bucketing, so they can be joined without being shuffled. Every ``fan_in``
    batches, the newest runs are compacted into the next level. A batch is committed once its
    duplicate log is complete, so an interrupted batch can be retried. Files are never deleted. An
    existing index keeps the ``buckets`` and ``fan_in`` it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        buckets: int | None = None,
        fan_in: int = 3,
    ) -> None:
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2.")
        self._spark, self._folder = spark, folder
        self._buckets = buckets or default_buckets(spark)
        self._fan_in = fan_in
        self._batches: dict[int, str] = {}
        fs, make_path = get_file_system(spark, folder)
        for marker in (
            fs.globStatus(make_path(f"{folder}/batch-*/repeats/_SUCCESS")) or ()
        ):
            name = marker.getPath().getParent().getParent().getName()
            batch_no, self._buckets, self._fan_in = map(
                int, re.findall(r"-(\d+)(?=-)", name)
            )
            self._batches[batch_no] = f"{folder}/{name}"

    def runs(self) -> list[DataFrame]:
        """Return the disjoint active runs of (``line_hash``, ``keeper``), newest first."""
        return [
            self._read(self._path(*run))
            for run in get_active_runs(len(self._batches), self._fan_in)
        ]

    def add(self, occurrences: DataFrame) -> None:
        """Index a batch of new documents' :func:`extract_line_occurrences`, reading it twice."""
        batch_no = len(self._batches) + 1
        name = f"batch-{batch_no}-buckets-{self._buckets}-fan-{self._fan_in}-{uuid.uuid4().hex}"
        folder = f"{self._folder}/{name}"

        new_hashes = occurrences.groupBy("line_hash").agg(
            *exprs("max(row_key.doc_id) AS keeper")
        )
        for run in self.runs():
            new_hashes = new_hashes.join(run.hint("merge"), "line_hash", "left_anti")
        write_bucketed(new_hashes, f"{folder}/fresh", "line_hash", self._buckets)
        fresh_run = self._read(f"{folder}/fresh")

        if batch_no % self._fan_in == 0:
            self._compact(batch_no, folder)

        retained_df = prevent_broadcast(
            fresh_run.selectExpr("line_hash AS kept_hash", "keeper")
        )
        (is_retained,) = exprs("line_hash = kept_hash AND row_key.doc_id <=> keeper")
        occurrences.join(retained_df, is_retained, "left_anti").write.parquet(
            f"{folder}/repeats"
        )
        self._batches[batch_no] = folder

    def dropped_lines(self, min_docs: int = 3) -> DataFrame:
        """Return the ``dropped`` line numbers for each ``row_key``.

        These are the duplicates of lines that occur in at least ``min_docs`` documents.
        """
        log_paths = [f"{folder}/repeats" for folder in self._batches.values()]
        common_lines = with_group_aggregates(
            self._spark.read.schema(_OCCURRENCES_SCHEMA).parquet(*log_paths),
            ["line_hash"],
            {"n_others": "count(DISTINCT struct(row_key.doc_id))"},
            spread_by="row_key",
            having=f"n_others + 1 >= {int(min_docs)}",
        )
        return common_lines.groupBy("row_key").agg(
            *exprs("collect_set(line_no) AS dropped")
        )

    def _compact(self, batch_no: int, folder: str) -> None:
        """Merge a batch's run and the runs it supersedes into one sorted file per bucket."""
        superseded = set(get_active_runs(batch_no - 1, self._fan_in)) - set(
            get_active_runs(batch_no, self._fan_in)
        )
        paths = [f"{folder}/fresh", *(self._path(*run) for run in sorted(superseded))]
        entries = self._spark.read.schema(_RUN_SCHEMA).parquet(*paths)
        write_bucketed(entries, f"{folder}/merged", "line_hash", self._buckets)

    def _path(self, batch_no: int, kind: str) -> str:
        return f"{self._batches[batch_no]}/{kind}"

    def _read(self, folder: str) -> DataFrame:
        return read_bucketed(
            self._spark, folder, _RUN_SCHEMA, "line_hash", self._buckets
        )


def remove_lines(documents: DataFrame, dropped_lines: DataFrame) -> DataFrame:
    """Remove :meth:`LineIndex.dropped_lines` from ``text``; add ``n_lines`` and ``n_dropped``."""
    joined_df = pack_columns(documents, row_key=ROW_KEY).join(
        prevent_broadcast(dropped_lines), "row_key", "left"
    )
    retained_lines = "transform(array_except(sequence(0, size(lines) - 1), dropped), at -> lines[at])"
    deduplicated_text = let(rf"array_join({retained_lines}, '\n')", lines=_LINES)
    return unpack_columns(
        joined_df.selectExpr("*", "given.text AS text"),
        text=f"IF(dropped IS NULL, text, {deduplicated_text})",
        n_lines=f"bigint(size({_LINES}))",
        n_dropped="bigint(coalesce(array_size(dropped), 0))",
    )


def drop_common_lines(
    documents: DataFrame, *, min_chars: int = 20, min_docs: int = 3, n_batches: int = 4
) -> DataFrame:
    """Deduplicate the lines of ``text`` that occur in at least ``min_docs`` documents.

    Each such line is retained only in the document with the largest ``doc_id``. Lines are compared
    after normalization and must have at least ``min_chars`` code points (see
    :func:`extract_line_occurrences`). Documents are added to a new index in ``n_batches`` ranges of
    descending ``doc_id``; the batch count does not affect the result. ``n_lines`` is the original
    line count and ``n_dropped`` is the number of lines removed.

    Null or empty text counts as one empty line and is left unchanged. Long texts are not truncated.
    Rows that share a ``doc_id`` count as one document, but each produces an output row. Null IDs
    count as one document that sorts below all others. Empty input produces empty output. Other
    columns are passed through unless an output column replaces them.
    """
    spark = documents.sparkSession
    probabilities = [i / n_batches for i in range(1, n_batches)]
    bounds = set(
        documents.approxQuantile("doc_id", probabilities, 0.01) if probabilities else ()
    )
    batch_expr = " + ".join(
        ["0", *(f"IF(row_key.doc_id > {int(bound)}, 0, 1)" for bound in bounds)]
    )
    occurrences = extract_line_occurrences(documents, min_chars).selectExpr(
        "*", f"{batch_expr} AS batch_no"
    )
    with workspace(spark) as folder:
        occurrences.write.partitionBy("batch_no").parquet(f"{folder}/sightings")
        staged_df = spark.read.schema(occurrences.schema).parquet(f"{folder}/sightings")
        index = LineIndex(spark, f"{folder}/index")
        for batch_no in range(len(bounds) + 1):
            index.add(staged_df.filter(f"batch_no = {batch_no}").drop("batch_no"))
        dropped_lines = materialize(index.dropped_lines(min_docs))
    return remove_lines(documents, dropped_lines)
