"""Read and write directories of CSV files that share a header (UTF-8, comma-delimited, quotes escaped by doubling)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable on read, so limit their size.
MAX_CELLS_PER_FILE = 5_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, location: str, keep_empty_text: bool = True) -> DataFrame:
    """Create or overwrite a directory of CSV files, each with a header, and read it back.

    Nulls are written as empty fields. Empty strings are written as `""`, or as empty fields if
    `keep_empty_text` is false.
    """
    df.write.options(
        **_CSV_OPTIONS,
        **_TIME_FORMATS,
        maxRecordsPerFile=MAX_CELLS_PER_FILE // len(df.columns),
    ).csv(
        location,
        mode="overwrite",
        lineSep="\n",
        emptyValue='""' if keep_empty_text else "",
    )
    return read_csv(df.sparkSession, location, df.schema, line_end="\n")


def read_csv(
    spark: SparkSession,
    location: str,
    schema: StructType | None = None,
    infer: bool = False,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files that may contain multiline values, failing on malformed records.

    Uses `schema` if given. Otherwise columns are strings, unless `infer` enables schema inference in an
    extra pass. Only unquoted empty fields are null; `NA` remains a string. Multiline files are not
    splittable, so each is read by a single task. If `line_end` is omitted, the line separator is detected
    from the file's first line break, even one inside a quoted column name.
    """
    # The default null marker is the empty string, which would also turn quoted empty fields into nulls.
    null_sentinel = uuid.uuid4().hex
    return spark.read.options(**_CSV_OPTIONS).csv(
        location,
        schema,
        inferSchema=infer,
        multiLine=True,
        lineSep=line_end,
        nullValue=null_sentinel,
        enforceSchema=False,
        mode="FAILFAST",
    )
