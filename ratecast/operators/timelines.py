"""What held or came last at a moment, over timelines of which some are very long.

A window over all rows of a key would put the most popular one into a single task. Timelines
are therefore cut into ranges of days: windows look only inside a range, and what a range
takes over from the ones before comes from one summary row per key and range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_DAYS = 30


def _range_of(time: str, days: int) -> Column:
    return F.floor(F.unix_seconds(time) / (86_400 * days))


def carried_forward(rows: DataFrame, key: str, time: str, value: str, name: str, tie: str | None = None, days: int = RANGE_DAYS) -> DataFrame:
    """Add ``name``: the latest non-null ``value`` of the same ``key`` up to each row.

    Rows count in the order of ``time``, then ``tie``; a row's own value is the latest at that
    row. Rows that are equal in both see each other's values or not, in no fixed order.
    """
    order = [F.unix_micros(time)] + ([F.col(tie)] if tie else [])
    ranged = rows.withColumn("__range", _range_of(time, days))
    inside = Window.partitionBy(key, "__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = ranged.groupBy(key, "__range").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("__latest"))
    before = Window.partitionBy(key).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = latest.select(key, "__range", F.last("__latest", ignorenulls=True).over(before).alias("__earlier"))
    found = ranged.withColumn(name, F.last(value, ignorenulls=True).over(inside)).join(earlier, [key, "__range"])
    return found.withColumn(name, F.coalesce(name, "__earlier")).drop("__range", "__earlier")


def as_of_join(events: DataFrame, versions: DataFrame, key: str, time: str, valid_from: str, number: str) -> DataFrame:
    """Attach to each event the version of its ``key`` that was current at its ``time``.

    That is the version with the latest ``valid_from`` not after the event; of several with the
    same one, that with the highest ``number`` corrects the others. Events without one keep
    nulls. The columns of ``events`` and ``versions`` must differ but for ``key``.
    """
    fields = [c for c in versions.columns if c != key]
    current = versions.groupBy(key, F.col(valid_from).alias("__time")).agg(F.max_by(F.struct(*fields), number).alias("__version"))
    rows = events.select(key, F.col(time).alias("__time"), F.struct(*[c for c in events.columns if c != key]).alias("__event"))
    line = rows.unionByName(current, allowMissingColumns=True).withColumn("__is_event", F.col("__event").isNotNull())
    # At the same moment a version comes before an event, so it counts for it.
    found = carried_forward(line, key, "__time", "__version", "__current", tie="__is_event").where("__is_event")
    return found.select(key, "__event.*", *[F.col("__current")[c].alias(c) for c in fields])


def bursts(events: DataFrame, key: str, time: str, value: str, speed: int = 10, least: int = 4) -> DataFrame:
    """Spells in which a key's events follow each other at least ``speed`` times as fast as usual.

    The usual gap of a key is the mean one between its events. A spell has ``least`` events or
    more, each at most a ``speed``-th of that gap after the one before. Returns ``key``,
    ``burst_start``, ``burst_end``, ``n_events`` and ``mean_value``.
    """
    rows = events.select(key, F.col(time).alias("__time"), F.col(value).alias("__value"))
    first, last = F.unix_micros(F.min("__time")), F.unix_micros(F.max("__time"))
    usual = rows.groupBy(key).agg((last - first).cast("double").alias("__span"), (F.count(F.lit(1)) - 1).alias("__gaps")).where("__gaps > 0")
    # One row per key and moment, so that the moment before is always an earlier one.
    moments = rows.groupBy(key, "__time").agg(F.count(F.lit(1)).alias("__n"), F.sum("__value").alias("__sum"), F.count("__value").alias("__values"))
    ranged = moments.withColumn("__range", _range_of("__time", RANGE_DAYS))
    ends = ranged.groupBy(key, "__range").agg(F.max("__time").alias("__end"))
    earlier = ends.withColumn("__earlier", F.lag("__end").over(Window.partitionBy(key).orderBy("__range"))).drop("__end")
    inside = Window.partitionBy(key, "__range").orderBy("__time")
    steps = ranged.withColumn("__before", F.lag("__time").over(inside)).join(earlier, [key, "__range"]).join(usual, key)
    gap = F.unix_micros("__time") - F.unix_micros(F.coalesce("__before", "__earlier"))
    goes_on = F.coalesce(gap.cast("double") * (F.col("__gaps") * speed) <= F.col("__span"), F.lit(False))
    starts = steps.withColumn("__start", F.when(~goes_on, F.col("__time"))).drop("__range", "__earlier")
    spells = carried_forward(starts, key, "__time", "__start", "burst_start").groupBy(key, "burst_start")
    found = spells.agg(
        F.max("__time").alias("burst_end"),
        F.sum("__n").alias("n_events"),
        F.try_divide(F.sum("__sum"), F.sum("__values")).alias("mean_value"),
    )
    return found.where(F.col("n_events") >= least)
