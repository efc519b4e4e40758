"""Text files: the sink and scan of prediction tables, and the scans of raw exports.

Predictions are written as CSV with the header ``user_id, business_id, prediction``
(a space after each comma). Spark writes one part file per task, each starting with
that header; reading with ``header=True`` skips it in every part.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecast.session import move, path_exists, workspace
from ratecast.sources.tables import schema_of

PREDICTION_HEADER = ["user_id", " business_id", " prediction"]
PREDICTION_SCHEMA = "user_id string, business_id string, prediction double"

_CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    # A distinct null marker keeps an empty id (written as "") apart from a missing value.
    "nullValue": "\\N",
}


def write_predictions_csv(predictions: DataFrame, path: str) -> None:
    """Write ``user_id, business_id, prediction`` rows as CSV with the project's header to the folder ``path``.

    An earlier output at ``path`` is replaced once the new one is complete, and stays beside
    it as ``<path>.replaced-<time>``.
    """
    out = predictions.select(
        F.col("user_id").alias(PREDICTION_HEADER[0]),
        F.col("business_id").alias(PREDICTION_HEADER[1]),
        F.col("prediction").cast("double").alias(PREDICTION_HEADER[2]),
    )
    spark, path = predictions.sparkSession, path.rstrip("/")
    written = f"{path}.new-{uuid.uuid4().hex[:12]}"
    out.write.mode("errorifexists").options(**_CSV_OPTIONS).option("header", "true").csv(written)
    if path_exists(spark, path):
        move(spark, path, f"{path}.replaced-{time.time_ns()}")
    move(spark, written, path)


def read_predictions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read predictions written by ``write_predictions_csv``; header lines are skipped."""
    return (
        spark.read.schema(PREDICTION_SCHEMA)
        .options(**_CSV_OPTIONS)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when both tables hold the same multiset of rows."""
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0


def read_lines(spark: SparkSession, path: str, names: str = "*") -> DataFrame:
    """The lines of all text files under ``path`` whose names match ``names``.

    ``file`` is the file's name, and ``path``, ``block`` and ``row`` are the line's place: sorted
    by these, lines come in the order of their files and within them. Large files are read in
    several splits.
    """
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", names).text(path)
    return lines.select(
        F.col("_metadata.file_name").alias("file"),
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )


def arrival_numbers(rows: DataFrame, name: str = "ingest_seq") -> DataFrame:
    """Replace the place of each line (``path``, ``block``, ``row``) by its number in the order of arrival.

    The numbers grow from line to line and from file to file, with gaps where lines were left
    out. Only one row per split is sorted. ``rows`` must be a written table, as reading the
    files again could split them differently.
    """
    splits = rows.groupBy("path", "block").agg(F.min("row").alias("__first"), F.max("row").alias("__last"))
    before = Window.orderBy("path", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "path", "block", (F.coalesce(F.sum(F.expr("__last - __first + 1")).over(before), F.lit(0)) - F.col("__first") + 1).alias("__offset")
    )
    return rows.join(offsets, ["path", "block"]).withColumn(name, F.col("row") + F.col("__offset")).drop("path", "block", "row", "__offset")


def _typed(text: Column, kind: T.DataType) -> Column:
    """A field's JSON text as ``kind``; null where it has another form."""
    if isinstance(kind, T.MapType):
        entries = F.from_json(text, "map<string,string>")
        return F.transform_values(entries, lambda _, value: _typed(value, kind.valueType))
    if isinstance(kind, T.LongType):
        number = text.try_cast("decimal(38,9)")
        return F.when(number == F.floor(number), number.try_cast("bigint"))
    return text if isinstance(kind, T.StringType) else text.try_cast(kind)


def json_records(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Add the fields of ``schema`` from the JSON object in ``line``, and ``is_object``.

    ``is_object`` is false for a line that is cut off, has anything beside one object, or is
    no JSON. Fields are parsed as text first, so a number written as ``3.0`` or ``"3"`` is
    still a whole number, and a value of another kind is null without spoiling its line.
    """
    texts = T.ArrayType(T.StructType([T.StructField(f.name, T.StringType()) for f in schema]))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # Inside brackets, text after the object is an error instead of being passed over.
    parsed = lines.withColumn("__all", F.from_json(F.concat(F.lit("["), "line", F.lit("]")), texts, strict))
    whole = (F.size("__all") == 1) & F.col("line").rlike(r"^\s*\{[\s\S]*\}\s*$")
    parsed = parsed.withColumn("is_object", F.coalesce(whole, F.lit(False))).withColumn("__record", F.get("__all", F.lit(0)))
    fields = [F.when(F.col("is_object"), _typed(F.col("__record")[f.name], f.dataType)).alias(f.name) for f in schema]
    return parsed.select(*lines.columns, "is_object", *fields)


def read_ratings_csv(spark: SparkSession, path: str, names: str = "*") -> DataFrame:
    """The lines of ``user_id,business_id,stars`` files without quoting, with their fields.

    Lines exactly equal to the header are dropped wherever they stand. ``stars`` is null where
    it is no number.
    """
    part = F.split("line", ",", -1)
    rows = read_lines(spark, path, names).where(F.col("line") != "user_id,business_id,stars").withColumn("__part", part)
    field = lambda i: F.get("__part", F.lit(i))
    return rows.select(
        *[c for c in rows.columns if c != "__part"],
        field(0).alias("user_id"), field(1).alias("business_id"), field(2).try_cast("double").alias("stars"),
    )


def read_pairs_csv(spark: SparkSession, path: str, names: str = "*") -> DataFrame:
    """``user_id`` and ``business_id`` of each line of pairs files; further fields are ignored.

    Lines exactly ``user_id,business_id`` are headers and dropped wherever they stand.
    """
    part = F.split("line", ",", -1)
    lines = read_lines(spark, path, names).where(F.col("line") != "user_id,business_id")
    return lines.select(F.get(part, F.lit(0)).alias("user_id"), F.get(part, F.lit(1)).alias("business_id"))


def read_json_lines(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a JSON-lines export of a source table with its declared schema.

    A line that is no complete JSON object fails the job. Records without an ``ingest_seq``
    get one from their place in the files, so that "the later record wins" keeps meaning
    "listed later".
    """
    schema = schema_of(table)
    rows = json_records(read_lines(spark, path), schema)
    broken = F.raise_error(F.concat(F.lit("no complete JSON object in "), "file", F.lit(": "), F.substring("line", 1, 200)))
    rows = rows.withColumn("is_object", F.when(F.col("is_object"), True).otherwise(broken.cast("boolean"))).where("is_object")
    if "ingest_seq" in schema.fieldNames():
        workspace(spark)
        rows = arrival_numbers(rows.drop("file", "line").checkpoint(), "__arrival")
        rows = rows.withColumn("ingest_seq", F.coalesce("ingest_seq", "__arrival"))
    return rows.select(*schema.fieldNames())
