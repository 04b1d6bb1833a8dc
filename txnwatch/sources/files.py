"""File readers: CSV, JSON lines, raw text and folder listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnwatch.schema import TXN_FIELDS


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """CSV with a header; types are inferred unless a schema is given (inference costs a pass)."""
    reader = spark.read.option("header", "true").option("escape", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def json_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines from a file or folder; a folder written by a stream is read through its commit log."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)


def text_scan(spark: SparkSession, path: str, whole: bool = False) -> DataFrame:
    """Raw lines (or whole files) with the path of the file each came from."""
    df = spark.read.text(path, wholetext=whole)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def file_listing(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """The data files under a folder with their sizes; hidden and metadata entries are skipped."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path", "length")


def _csv_schema(width: int) -> str:
    return ", ".join(f"_c{i} string" for i in range(width))


def csv_lines(lines: DataFrame, names=TXN_FIELDS, file_col: str = "file_name", line_no_col: str = "line_no",
              line_col: str = "line") -> DataFrame:
    """CSV files given as one row per line: headers dropped, fields named by position.

    Each file's first line is its header, whatever it names.  A trailing
    carriage return is removed; empty lines and repeated header lines (first
    field ``Timestamp`` or ``time``, after any byte-order mark) are skipped.
    Double-quoted fields may hold commas and doubled quotes.  Extra fields are
    ignored and missing or empty fields are null; all fields stay text.
    """
    firsts = lines.groupBy(file_col).agg(F.min(line_no_col).alias("_first"))
    text = F.regexp_replace(F.col(line_col), "\r$", "")
    body = (
        lines.join(firsts, file_col)
        .where(F.col(line_no_col) != F.col("_first"))
        .select(file_col, line_no_col, text.alias("_line"))
        .where(F.col("_line") != "")
    )
    parsed = body.withColumn("_f", F.from_csv("_line", _csv_schema(len(names)), {"escape": '"', "mode": "PERMISSIVE"}))
    first_field = F.regexp_replace(F.col("_f._c0"), "^\ufeff", "")
    fields = [F.col(f"_f._c{i}").alias(n) for i, n in enumerate(names)]
    return parsed.where(~F.coalesce(first_field.isin("Timestamp", "time"), F.lit(False))).select(
        file_col, line_no_col, *fields
    )


def training_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A training CSV with its first seven columns named by position, whatever the header says."""
    from txnwatch.operators.transforms import rename_by_position

    return rename_by_position(csv_scan(spark, path, schema), TXN_FIELDS)
