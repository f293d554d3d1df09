"""Small synthetic corpora and pure Python reference implementations for tests."""

import os
import random
from collections import Counter
from functools import cache

import pyarrow.parquet as pq
from tokenizers import Tokenizer

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    "given",
    "row_key",
    "node",
    "salt",
    "key",
    "size",
    "spans",
    "n_lines",
    "ids",
    "a.b c",
]
CONFLICTING_COLUMN_NAMES += [
    "words",
    "lines",
    "line",
    "counts",
    "n_words",
    "kept",
    "start",
    "position",
]


def words(n_words, seed=0):
    """Generate random words with few duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]


def generate_text_lines(n_words, seed=0):
    """Generate random text with twelve words per line."""
    word_list = words(n_words, seed)
    return "\n".join(
        " ".join(word_list[start : start + 12]) for start in range(0, n_words, 12)
    )


def edge_case_rows():
    """Return (doc_id, text) rows with nulls, blanks, very long text, and duplicate rows and IDs."""
    duplicate_row = (9005, generate_text_lines(70, 9005))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\r\n"),
        (9003, generate_text_lines(60_000, 9003)),
        (9004, "😀 漢字    \x00 İß " + generate_text_lines(60, 9004)),
        duplicate_row,
        duplicate_row,
        (9005, generate_text_lines(80, 9006)),
        (None, generate_text_lines(90, 9007)),
        (None, None),
        (-3, "one"),
    ]


def documents(spark, rows):
    """Build a DataFrame of (doc_id, text[, lang[, source]]) rows, adding conflicting columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    extra_schema = ", ".join(f"`{name}` STRING" for name in CONFLICTING_COLUMN_NAMES)
    return spark.createDataFrame(
        [
            (*row, None if row[1] is None else len(row[1]), *CONFLICTING_COLUMN_NAMES)
            for row in padded_rows
        ],
        f"doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, {extra_schema}",
    )


def table(data_dir, name="documents"):
    """Read a sample table as a list of dicts."""
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def collect_multiset(df, *columns):
    """Collect rows into a Counter, ignoring order but counting duplicates."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


@cache
def library_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def library_ids(text):
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def classes(ids, has_edge):
    """Find connected components by brute force, testing every pair of row indices.

    Returns a Counter of (ID, minimum ID in the component, degree) tuples, one per row.
    """
    nodes = range(len(ids))
    neighbors = [
        [other for other in nodes if other != node and has_edge(node, other)]
        for node in nodes
    ]
    result = Counter()
    for node in nodes:
        visited, frontier = {node}, [node]
        while frontier:
            new_nodes = set(neighbors[frontier.pop()]) - visited
            visited |= new_nodes
            frontier += new_nodes
        min_id = min(
            (ids[other] for other in visited if ids[other] is not None), default=None
        )
        result[ids[node], min_id, len(neighbors[node])] += 1
    return result
