"""Jobs over raw export files: text files in one folder, several per export.

What stands before the first ``-`` of a file's name is its export: ``user``, ``business``,
``checkin``, ``tip``, ``review`` and ``photo`` have one JSON object per line, ``train`` is CSV.
Files arrive in the order of their names, and lines in their order within a file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecast.functions.columns import valid_stars
from ratecast.operators.records import latest_by_key
from ratecast.plans.build import write_and_read
from ratecast.plans.model import predict_ratings
from ratecast.session import run_folder
from ratecast.sources.files import arrival_numbers, json_records, read_lines, read_pairs_csv, read_ratings_csv, write_predictions_csv
from ratecast.sources.tables import schema_of, table_path

#: The table of each export and the field that identifies its records; without one, every line is a record.
EXPORTS = {
    "user": ("users", "user_id"),
    "business": ("businesses", "business_id"),
    "checkin": ("checkins", "business_id"),
    "tip": ("tips", None),
    "review": ("reviews", "review_id"),
    "photo": ("photos", "photo_id"),
    "train": ("ratings", None),
}
#: Fields of the overview of all records.
OVERVIEW = (
    "user_id string, business_id string, review_id string, photo_id string, stars double, review_count bigint, "
    "city string, categories string, friends string, text string, attributes map<string,string>, time map<string,bigint>"
)


def export_rows(spark: SparkSession, folder: str, export: str) -> DataFrame:
    """The lines of one export with their fields, and a ``reason`` where a line can't be used."""
    names = f"{export}-*"
    good = F.coalesce(valid_stars("stars"), F.lit(False))
    if export == "train":
        return read_ratings_csv(spark, folder, names).withColumn("reason", F.when(~good, "no stars in [1, 5]"))
    schema = T.StructType([f for f in schema_of(EXPORTS[export][0]) if f.name != "ingest_seq"])
    lines = read_lines(spark, folder, names).where(F.col("line") != "user_id,business_id,stars")
    rows = json_records(lines, schema)
    reason = F.when(~F.col("is_object"), "no complete JSON object")
    if export == "review":
        reason = reason.when(~good, "no stars in [1, 5]")
    return rows.withColumn("reason", reason).drop("is_object")


def _ingest(spark: SparkSession, folder: str, export: str, out: str) -> tuple[DataFrame, tuple]:
    """Write one export's table and quarantine; return its records and its line of the report."""
    table, key = EXPORTS[export]
    rows = export_rows(spark, folder, export).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    rows = write_and_read(rows, f"{out}/lines/{export}")
    rows.where("reason is not null").select("file", "line", "reason").write.parquet(f"{out}/quarantine/export={export}")
    usable = arrival_numbers(rows.where("reason is null").drop("file", "line", "reason"))
    latest = latest_by_key(usable, key) if key else usable
    records = write_and_read(latest.select(*schema_of(table).fieldNames()), table_path(f"{out}/tables", table))
    lines, quarantined = rows.agg(F.count(F.lit(1)), F.count("reason")).first()
    kept = records.count()
    return records, (export, lines, quarantined, kept, lines - quarantined - kept)


def ingest_exports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean tables from the export files in ``folder``; a later line of the same record replaces an earlier one.

    Writes under ``out_dir``:

    * ``tables``: one table per export with all its fields and the order of arrival, a data
      folder for the feature jobs;
    * ``quarantine``: lines that can't be used, with file and reason;
    * ``report``: lines, quarantined lines, records and superseded records per export.

    Returns an overview of all records with their ``source`` and the fields of OVERVIEW. An
    export without files gives an empty table.
    """
    out = out_dir or run_folder(spark, "exports")
    found = {export: _ingest(spark, folder, export, out) for export in EXPORTS}
    report = spark.createDataFrame(
        [line for _, line in found.values()], "export string, lines bigint, quarantined bigint, records bigint, superseded bigint"
    )
    report.coalesce(1).write.json(f"{out}/report")
    wanted = T._parse_datatype_string(OVERVIEW)
    return reduce(DataFrame.union, [
        records.select(
            F.lit(export).alias("source"),
            *[(F.col(f.name) if f.name in records.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in wanted],
        )
        for export, (records, _) in found.items()
    ])


def score_pairs_file(spark: SparkSession, data_dir: str, pairs_path: str, out_dir: str | None = None, names: str = "*") -> DataFrame:
    """Score the pairs of CSV files without stars with the saved rating model and write the predictions file.

    ``pairs_path`` is a file, or a folder whose files match ``names``. Every line gets a
    prediction, repeated ones the same. The file is ``<out_dir>/predictions.csv``.
    """
    out = out_dir or run_folder(spark, "pairs")
    pairs = read_pairs_csv(spark, pairs_path, names)
    scored = predict_ratings(spark, data_dir, pairs=pairs).select("user_id", "business_id", "is_cold", "prediction")
    scored = write_and_read(scored, run_folder(spark, "scored-pairs"))
    write_predictions_csv(scored, f"{out}/predictions.csv")
    return scored
