"""CSV files that come back as they were written, bound by column name.

Null is an empty field and empty text is a pair of quotes, so both survive, as do outer
spaces, quotes, commas, backslashes and line breaks. Spark binds the columns of a CSV
file to a schema by position. Files that list their columns in different orders are
therefore read in groups, one for each header that occurs.
"""

from __future__ import annotations

import csv
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "quoteAll": "false",
}
#: Times that later steps join or order by, with the type that each must be readable as.
STRICT_TIMES = {"timestamp": "timestamp_ntz", "target_datetime": "timestamp_ntz", "logged_at": "timestamp"}


def read_options() -> dict[str, str]:
    """Options for reading what :data:`WRITE_OPTIONS` wrote.

    Spark puts ``nullValue`` in the place of an empty field and then takes every field that
    equals it for null. A text made up anew for each read cannot be in any field.
    """
    return {**WRITE_OPTIONS, "multiLine": "true", "nullValue": uuid.uuid4().hex}


def file_headers(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """The different headers below ``path``, each with its files.

    One scan of the text finds the first line of every file; what reaches the driver is a
    line for each header and the names of the files, which it lists for any read.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), "value",
    )
    first = lines.groupBy("file").agg(F.min_by("value", F.struct("block", "place")).alias("header"))
    groups = first.groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    return [(next(csv.reader([g["header"]]), []), sorted(g["files"])) for g in groups]


def _strict(columns: list[str]) -> Column:
    """True, or an error for a row with text in a strict time column that is no time."""
    check = F.lit(True)
    for name, kind in STRICT_TIMES.items():
        if name in columns:
            unreadable = F.col(f"`{name}`").isNotNull() & F.col(f"`{name}`").try_cast(kind).isNull()
            check = F.when(unreadable, F.raise_error(F.concat(F.lit(f"unreadable {name}: "), f"`{name}`"))).otherwise(check)
    return check.cast("boolean")


def read_csv_by_name(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The named columns of all CSV files below ``path``, as text, whatever order each file has them in.

    A file that lacks one of them is refused. So is, when the rows are read, a value of a
    column of :data:`STRICT_TIMES` that is not a time, in any file that has the column and
    whether or not it was asked for. Other columns are ignored. Files without a header
    line, and a folder without files, have no rows.
    """
    parts = []
    for header, files in file_headers(spark, path):
        missing = sorted(set(columns) - set(header))
        if missing:
            raise ValueError(f"{files[0]} has no column {', '.join(missing)}")
        schema = T.StructType([T.StructField(name, T.StringType()) for name in header])
        rows = spark.read.schema(schema).options(**read_options()).csv(files)
        parts.append(rows.where(_strict(header)).select(*[F.col(f"`{name}`") for name in columns]))
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField(name, T.StringType()) for name in columns]))
    while len(parts) > 1:
        parts = [parts[i].unionByName(*parts[i + 1 : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    return parts[0]
