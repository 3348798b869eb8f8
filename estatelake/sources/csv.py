"""Raw CSV files read under a declared schema, binding columns by header name.

Spark's CSV reader binds a declared schema by position.  Raw files may
list their columns in another order, also within one folder, so the files
are grouped by their header line, each group is read as strings, and the
declared columns are picked by name.  A field must be written out as its
type (a date as ``yyyy-MM-dd``, a number in digits); any other becomes NULL
and its row is kept.  Leading and trailing spaces in text are preserved; an
empty field reads as NULL.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What a field must look like before it is cast; casts alone read "2020" as a date and "12d" as a number.
WHOLE_NUMBER = r"^\s*[+-]?\d+\s*$"
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
DATE = r"^\s*\d{4}-\d{2}-\d{2}\s*$"
TIME = r"^\s*\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}"
FORMS = {T.IntegerType: WHOLE_NUMBER, T.LongType: WHOLE_NUMBER, T.DoubleType: NUMBER, T.DateType: DATE,
         T.TimestampType: TIME, T.TimestampNTZType: TIME}


def _parsed(field: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StringType):
        return field
    form = FORMS.get(type(kind))
    return (F.when(field.rlike(form), field) if form else field).try_cast(kind)


def files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files beneath ``path`` by their first line.

    A file's start is read by one task, in order, so the first line that the
    task sees is the header.
    """
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    headers = lines.where("file_block_start = 0").groupBy("file_path").agg(F.first("value").alias("header"))
    groups: dict[str, list[str]] = {}
    for row in headers.orderBy("file_path").collect():
        groups.setdefault(row.header, []).append(unquote(row.file_path))
    return groups


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header under ``schema``, matching each file's columns by name."""
    parts = []
    for files in files_by_header(spark, path).values():
        raw = (spark.read.option("header", True).option("inferSchema", False)
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .option("mode", "PERMISSIVE").csv(files))
        present = {c.strip(): c for c in raw.columns}
        parts.append(raw.select(*(
            (_parsed(F.col(f"`{present[f.name]}`"), f.dataType) if f.name in present else F.lit(None).cast(f.dataType))
            .alias(f.name) for f in schema.fields)))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files with a header: under ``schema`` (bound by header name) or, without one,
    with types inferred from the data (an extra pass over the files)."""
    if schema is not None:
        return read_csv_by_header(spark, path, schema)
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
