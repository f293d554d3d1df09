"""Shared SQL expressions and helpers for passing input columns through a query plan."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stitchcast.functions.expressions import exprs, named

TEXT = "make_valid_utf8(coalesce(text, ''))"
"""Sanitized operator input: null becomes an empty string, and invalid UTF-8 becomes U+FFFD."""

ROW_KEY = "named_struct('doc_id', doc_id, 'text_hash', xxhash64(text))"
"""Join key that identifies a document even if its ID is null or shared with a different text."""


def let(body: str, **bindings: str) -> str:
    """Build a SQL expression that evaluates each binding once per row, in order, then ``body``.

    An expression inlined in a lambda would be re-evaluated for every array element.
    """
    for name, expression in reversed(bindings.items()):
        body = f"transform(array({expression}), {name} -> {body})[0]"
    return body


def pack_columns(df: DataFrame, **working_exprs: str) -> DataFrame:
    """Add working columns, packing all input columns into the ``given`` struct to avoid clashes."""
    return df.selectExpr("struct(*) AS given", *named(working_exprs))


def unpack_columns(df: DataFrame, **result_exprs: str) -> DataFrame:
    """Unpack the ``given`` struct and add the result columns, replacing any with the same name."""
    result_columns = dict(zip(result_exprs, exprs(*named(result_exprs)), strict=True))
    input_names = df.schema["given"].dataType.names
    columns = [
        result_columns.pop(name.lower(), col("given")[name].alias(name))
        for name in input_names
    ]
    return df.select(*columns, *result_columns.values())
