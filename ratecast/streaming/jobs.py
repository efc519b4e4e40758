"""Structured Streaming jobs over folders where source files arrive.

Every job reads its source folder with ``readStream`` (new Parquet files become new
micro-batches) and keeps its progress under ``checkpoint_dir``. Keyed jobs append each
micro-batch's changed rows to a Parquet table, of which the newest row per key counts
(``ratecast.streaming.tables``). A restart with the same checkpoint resumes after the last
finished batch, so rows are neither lost nor counted twice.

``available_now=True`` processes whatever has arrived and stops, which suits
scheduled incremental runs; ``False`` keeps the query running and returns it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ratecast.functions.columns import map_value_sum, not_header_row
from ratecast.operators import features as FE
from ratecast.operators import model as M
from ratecast.operators import sentiment as SE
from ratecast.operators.trees import BoostedTrees
from ratecast.sources.tables import SCHEMAS, schema_of
from ratecast.streaming.tables import BATCH_COLUMN, append_batch, newest_rows, read_appended, read_newest


def source_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` arriving under ``source`` (a folder or glob).

    A micro-batch takes all files that have arrived, or ``max_files_per_trigger``.
    """
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def run_into_table(
    stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    output_mode: str = "append",
    transform: Callable[[DataFrame, int], DataFrame] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append every micro-batch of ``stream`` (optionally transformed) to the keyed table ``table_dir``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        append_batch(transform(batch, batch_id) if transform else batch, table_dir, batch_id)

    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_dir).foreachBatch(each)
    return _run(writer, available_now)


def _newest_per_key(keys: list[str]) -> Callable[[DataFrame, int], DataFrame]:
    """Keep each key's newest row of a batch; readers merge batches by the same order, so no state is held."""
    return lambda batch, batch_id: newest_rows(batch, keys, "ingest_seq")


# Keyed upserts -------------------------------------------------------------------

def upsert_records(
    spark: SparkSession, source: str, table: str, key: str, table_dir: str, checkpoint_dir: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the highest-ingest_seq record of each key; replays and copies change nothing."""
    stream = source_stream(spark, source, table, max_files_per_trigger)
    return run_into_table(stream, table_dir, checkpoint_dir, transform=_newest_per_key([key]), available_now=available_now)


def read_upserted(spark: SparkSession, table: str, key: str, table_dir: str) -> DataFrame:
    return read_newest(spark, table_dir, SCHEMAS[table], [key], order="ingest_seq")


# Running counts ----------------------------------------------------------------

REVIEW_COUNTS_SCHEMA = "business_id string, n_reviews bigint, last_review_date timestamp"


def business_review_counts(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Distinct reviews and the latest review date per business, copies counted once."""
    reviews = source_stream(spark, source, "reviews", max_files_per_trigger).dropDuplicates(["review_id"])
    counts = reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.max("date").alias("last_review_date")
    )
    return run_into_table(counts, table_dir, checkpoint_dir, "update", available_now=available_now)


def read_business_review_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_newest(spark, table_dir, REVIEW_COUNTS_SCHEMA, ["business_id"])


DAILY_SCHEMA = "business_id string, day date, n_reviews bigint, sum_stars double, n_stars bigint"
SEEN_SCHEMA = "review_id string, day date"


def utc_day(ts: F.Column) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))


def _first_deliveries(batch: DataFrame, seen_dir: str, batch_id: int) -> tuple[DataFrame, list]:
    """The reviews of ``batch`` that no earlier batch had, with their ``day``, and the batch's days.

    The ids seen are kept in the table ``seen_dir``. Copies have the same date, so only the
    batch's own days are looked up.
    """
    rows = batch.withColumn("day", utc_day(F.col("date"))).dropDuplicates(["review_id"])
    # At most as many as the calendar has; as literals they let the scan skip other days.
    days = [r.day for r in rows.select("day").distinct().collect()]
    seen = read_appended(batch.sparkSession, seen_dir, SEEN_SCHEMA).where((F.col(BATCH_COLUMN) < batch_id) & F.col("day").isin(days))
    new = rows.join(seen, ["day", "review_id"], "left_anti")
    append_batch(new.select("review_id", "day").sortWithinPartitions("day"), seen_dir, batch_id)
    return new, days


def daily_review_counts(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Reviews and mean stars per business and UTC day; however late, a row updates its own day.

    The ids of counted reviews are kept in the table ``<table_dir>-seen``. A batch adds to the
    totals of its own businesses and days only. A replayed batch looks at earlier batches only
    and so gives the same totals again.
    """

    def add(batch: DataFrame, batch_id: int) -> DataFrame:
        session = batch.sparkSession
        earlier = F.col(BATCH_COLUMN) < batch_id
        new, days = _first_deliveries(batch, f"{table_dir.rstrip('/')}-seen", batch_id)
        added = new.groupBy("business_id", "day").agg(
            F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("stars"), F.lit(0.0)).alias("s"), F.count("stars").alias("k")
        )
        totals = read_appended(session, table_dir, DAILY_SCHEMA).where(earlier & F.col("day").isin(days))
        before = newest_rows(totals, ["business_id", "day"])
        return added.join(before, ["business_id", "day"], "left").select(
            "business_id", "day",
            *[(F.coalesce(total, F.lit(0)) + F.col(part)).alias(total)
              for total, part in (("n_reviews", "n"), ("sum_stars", "s"), ("n_stars", "k"))],
        )

    reviews = source_stream(spark, source, "reviews", max_files_per_trigger)
    return run_into_table(reviews, table_dir, checkpoint_dir, transform=add, available_now=available_now)


def read_daily_review_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    totals = read_newest(spark, table_dir, DAILY_SCHEMA, ["business_id", "day"])
    return totals.select("business_id", "day", "n_reviews", F.try_divide("sum_stars", "n_stars").alias("mean_stars"))


ALERT_SCHEMA = "business_id string, review_id string, date timestamp, recent_mean double, earlier_mean double"
PACE_SCHEMA = "business_id string, n bigint, total double, recent array<double>, falling boolean"


def rating_alerts(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str, available_now: bool = True,
    max_files_per_trigger: int | None = None, recent: int = 10, least: int = 20, drop: float = 1.0,
) -> StreamingQuery:
    """Append an alert whenever a business's latest ratings begin to lie well below its earlier ones.

    From its ``least``-th review on, a business is falling while the mean of its latest
    ``recent`` reviews is at least ``drop`` below that of all before them. Reviews count in the
    order of ``ingest_seq``, in which they must arrive. What is known of each business after a
    batch is kept in the table ``<table_dir>-pace``: number and sum of its stars and the latest few.
    """
    table_dir = table_dir.rstrip("/")
    pace_dir = f"{table_dir}-pace"
    order = Window.partitionBy("business_id").orderBy("ingest_seq", "review_id")
    latest = order.rowsBetween(1 - recent, Window.currentRow)

    def find(batch: DataFrame, batch_id: int) -> DataFrame:
        new, _ = _first_deliveries(batch.where("stars is not null"), f"{table_dir}-seen", batch_id)
        before = newest_rows(read_appended(batch.sparkSession, pace_dir, PACE_SCHEMA).where(F.col(BATCH_COLUMN) < batch_id), ["business_id"])
        before = before.join(new.select("business_id").distinct(), "business_id", "left_semi")
        # The latest reviews of earlier batches stand before those of this one.
        kept = before.select(
            "business_id", F.posexplode("recent").alias("at", "stars"), "falling",
            (F.col("n") - F.size("recent")).alias("n0"),
            (F.col("total") - F.aggregate("recent", F.lit(0.0), lambda a, b: a + b)).alias("total0"),
        ).withColumn("ingest_seq", F.col("at").cast("bigint") - (1 << 62)).drop("at")
        rows = new.select("business_id", "review_id", "date", "stars", "ingest_seq").unionByName(kept, allowMissingColumns=True)
        n = F.coalesce(F.first("n0").over(order), F.lit(0)) + F.row_number().over(order)
        total = F.coalesce(F.first("total0").over(order), F.lit(0.0)) + F.sum("stars").over(order.rowsBetween(Window.unboundedPreceding, 0))
        counted = rows.select("*", n.alias("n"), total.alias("total"), F.sum("stars").over(latest).alias("sum"), F.collect_list("stars").over(latest).alias("recent"))
        # Sums are compared instead of means, as whole stars add up exactly.
        earlier = F.col("n") - recent
        low = (F.col("n") >= least) & (F.col("sum") * earlier + drop * recent * earlier <= (F.col("total") - F.col("sum")) * recent)
        judged = counted.withColumn("falling", F.coalesce("falling", low)).withColumn("was_falling", F.coalesce(F.lag("falling").over(order), F.lit(False)))
        arrived = judged.where("review_id is not null")
        pace = arrived.groupBy("business_id").agg(F.max_by(F.struct("n", "total", "recent", "falling"), "n").alias("p")).select("business_id", "p.*")
        append_batch(pace, pace_dir, batch_id)
        return arrived.where("falling and not was_falling").select(
            "business_id", "review_id", "date", (F.col("sum") / recent).alias("recent_mean"), ((F.col("total") - F.col("sum")) / earlier).alias("earlier_mean")
        )

    return run_into_table(source_stream(spark, source, "reviews", max_files_per_trigger), table_dir, checkpoint_dir, transform=find, available_now=available_now)


def read_rating_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_newest(spark, table_dir, ALERT_SCHEMA, ["review_id"])


CHECKIN_SCHEMA = "business_id string, checkin_total bigint, ingest_seq bigint"


def checkin_totals(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Check-in total of each business's newest record; older records are replaced."""
    records = source_stream(spark, source, "checkins", max_files_per_trigger).select(
        "business_id", map_value_sum("time").alias("checkin_total"), "ingest_seq"
    )
    return run_into_table(records, table_dir, checkpoint_dir, transform=_newest_per_key(["business_id"]), available_now=available_now)


def read_checkin_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_newest(spark, table_dir, CHECKIN_SCHEMA, ["business_id"], order="ingest_seq")


# Tip sentiment -----------------------------------------------------------------

TIP_SENTIMENT_SCHEMA = "business_id string, user_id string, ingest_seq bigint, tip_sentiment double"


def tip_sentiment(
    spark: SparkSession, source: str, lexicon: DataFrame, table_dir: str, checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Sentiment of the newest tip of each (business, user) pair, rescored when it changes."""
    tips = source_stream(spark, source, "tips", max_files_per_trigger).select("business_id", "user_id", "text", "ingest_seq")
    latest = _newest_per_key(["business_id", "user_id"])

    def score(batch: DataFrame, batch_id: int) -> DataFrame:
        scored = SE.text_sentiment(latest(batch, batch_id), lexicon, ["business_id", "user_id", "ingest_seq"], "text", "tip_sentiment")
        return scored.select("business_id", "user_id", "ingest_seq", "tip_sentiment")

    return run_into_table(tips, table_dir, checkpoint_dir, transform=score, available_now=available_now)


def read_tip_sentiment(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_newest(spark, table_dir, TIP_SENTIMENT_SCHEMA, ["business_id", "user_id"], order="ingest_seq")


# Scoring -----------------------------------------------------------------------

SCORED_SCHEMA = "user_id string, business_id string, is_cold boolean, prediction double"


def holdout_scoring(
    spark: SparkSession,
    source: str,
    model: BoostedTrees,
    user_features: DataFrame,
    business_features: DataFrame,
    pair_sentiment: DataFrame,
    fallback: float,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Score arriving pairs with a loaded model and append one prediction per row.

    Spark's own file sink notes finished batches, so a replayed one is not written twice.
    """
    pairs = source_stream(spark, source, "holdout", max_files_per_trigger).where(not_header_row())
    matrix = FE.scoring_matrix(pairs, user_features, business_features, pair_sentiment)
    scored = M.score(model, matrix, fallback).select("user_id", "business_id", "is_cold", "prediction")
    writer = scored.writeStream.format("parquet").option("path", table_dir).option("checkpointLocation", checkpoint_dir)
    return _run(writer, available_now)


def read_scored(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(SCORED_SCHEMA).parquet(table_dir)
