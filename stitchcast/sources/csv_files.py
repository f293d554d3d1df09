"""Spreadsheet-compatible CSV exports that round-trip without data loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stitchcast.sources.writing import write_with_row_count

# RFC 4180 quoting. With default options, the reader would alter carriage returns inside fields
# and treat NUL as an escape character.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(rows: DataFrame, path: str, rows_per_file: int = 1_000_000) -> int:
    """Write UTF-8 CSV files with headers to a new directory and return the row count.

    Multiline CSV files are not splittable, so each file is capped at ``rows_per_file`` rows. The
    default also fits within spreadsheet row limits.
    """
    options = {**_CSV_OPTIONS, "quoteAll": True, "maxRecordsPerFile": rows_per_file}
    return write_with_row_count(
        rows, lambda writer: writer.options(**options).csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export with an explicit schema, failing on any malformed record.

    CSV does not distinguish null strings from empty strings; both are read as empty strings.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path).fillna("")
