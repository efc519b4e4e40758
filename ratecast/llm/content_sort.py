"""Exact duplicates by sorting whole texts.

Texts are equal when they are identical after every run of ASCII white space is
replaced by one space; a null text counts as empty. Splitters sampled from the
corpus cut the sorted order of texts into ranges, each range is sorted by the
text itself, and every row is compared in full with its neighbour. A splitter
holds the head of a text, its digest and a hash of the document id, so splitters
stay small whatever the texts' lengths, and a text with very many copies is cut
into several ranges instead of filling one task. The pieces of such a text are
then put together by digest; at most one text per splitter is cut.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.llm.tables import materialise

WHITE_SPACE = r"[\x20\x09-\x0D]+"
RANGES_PER_PARTITION = 4
SAMPLES_PER_RANGE = 16


def one_spaced(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _sort_key() -> Column:
    """Orders texts, and the copies of one text by a hash of their ids."""
    return F.concat(
        F.substring("norm", 1, 24), F.lit("\x00"), F.col("digest"), F.hex(F.xxhash64("doc_id"))
    )


def _splitters(texts: DataFrame, ranges: int) -> list[str]:
    """At most ``ranges - 1`` sort keys that cut a sample into equal parts."""
    total = texts.count()
    if total == 0:
        return []
    fraction = min(1.0, SAMPLES_PER_RANGE * ranges / total)
    keys = sorted(r.key for r in texts.sample(fraction, seed=7).select(_sort_key().alias("key")).collect())
    return sorted({keys[i * len(keys) // ranges] for i in range(1, ranges)}) if keys else []


def _range_of(key: Column, splitters: list[str]) -> Column:
    """How many splitters are not above ``key``, by halving steps."""
    if not splitters:
        return F.lit(0)
    cuts = F.lit(splitters)
    steps = [1 << i for i in reversed(range(len(splitters).bit_length()))]

    def halve(state: Column, step: Column) -> Column:
        to = state["at"] + step
        passed = (to <= len(splitters)) & (F.try_element_at(cuts, to) <= state["key"])
        return F.struct(F.when(passed, to).otherwise(state["at"]).alias("at"), state["key"].alias("key"))

    start = F.struct(F.lit(0).alias("at"), key.alias("key"))
    return F.aggregate(F.lit(steps), start, halve, lambda state: state["at"])


def text_classes(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its class of equal texts.

    ``keep_id`` is the smallest ``doc_id`` of the class, ``group_size`` its rows,
    ``kept`` is true for exactly one row of it, and ``text_sha256`` is the digest of
    the normalised text. Rows that repeat an id and a text count as copies. Null ids
    come first in the order of ids, but never stand for a class that has another id.
    An empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", one_spaced(F.col("text")).alias("norm")).withColumn(
        "digest", F.sha2("norm", 256)
    )
    ranges = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = texts.withColumn("range", _range_of(_sort_key(), _splitters(texts, ranges)))

    in_order = Window.partitionBy("range").orderBy("norm", F.col("doc_id").asc_nulls_last())
    before = F.lag("norm").over(in_order)
    runs = (
        ranged.withColumn("starts", before.isNull() | (before != F.col("norm")))
        .withColumn("place", F.row_number().over(in_order))
        .withColumn("run", F.max(F.when(F.col("starts"), F.col("place"))).over(in_order))
        .drop("norm", "place")
    )
    run = Window.partitionBy("range", "run")
    runs = materialise(
        runs.withColumn("least", F.min("doc_id").over(run)).withColumn("copies", F.count(F.lit(1)).over(run)),
        "text-runs",
    )
    # Only a text that a splitter cuts has runs in several ranges: fewer rows than splitters.
    cut = (
        runs.where("starts")
        .groupBy("digest")
        .agg(F.min("least").alias("first"), F.sum("copies").alias("all"), F.min(F.struct(F.col("least").isNull(), "least", "range")).alias("head"), F.count(F.lit(1)).alias("runs"))
        .where("runs > 1")
        .select("digest", "first", "all", F.col("head.range").alias("home"))
    )
    return runs.join(F.broadcast(cut), "digest", "left").select(
        "doc_id",
        F.coalesce("first", "least").alias("keep_id"),
        F.coalesce("all", "copies").alias("group_size"),
        (F.col("starts") & (F.coalesce("home", "range") == F.col("range"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def one_per_text(docs: DataFrame) -> DataFrame:
    """``docs`` with only one row for each text among the rows without an id."""
    key = "text of a row without id"
    without = docs.where("doc_id is null").withColumn(key, one_spaced(F.col("text"))).dropDuplicates([key]).drop(key)
    return docs.where("doc_id is not null").union(without)


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text no row with a smaller ``doc_id`` has, with all columns.

    Of rows without an id, one stays for each text that no row with an id has; repeated
    rows count once.
    """
    digest = lambda value: F.when(F.col("doc_id").isNull(), value)
    kept = text_classes(docs).where("kept").select(F.col("doc_id").alias("kept_id"), digest(F.col("text_sha256")).alias("kept_text")).distinct()
    rows = one_per_text(docs)
    same = rows["doc_id"].eqNullSafe(kept["kept_id"]) & F.when(
        rows["doc_id"].isNull(), F.sha2(one_spaced(rows["text"]), 256)
    ).eqNullSafe(kept["kept_text"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)
