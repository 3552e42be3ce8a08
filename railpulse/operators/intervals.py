"""Interval operators on calendar days and instants.

Alerts are in force over inclusive date ranges. Two questions are asked of
them per (group, day): how many distinct ids are in force, and which. A third is
asked per alert: what happened in its group between two instants.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _after_next_day(start: Column, reach: Column) -> Column:
    return start > F.date_add(reach, 1)


def merge_overlaps(
    intervals: DataFrame, keys: list[str], start: str, end: str, apart: Callable[[Column, Column], Column] = _after_next_day
) -> DataFrame:
    """Union of intervals per key; by default of inclusive days, where touching ranges merge too.

    ``apart(start, reach)`` tells whether an interval begins clear of all before it.
    Each key holds few intervals (one per branch), so the window stays small.
    """
    w = Window.partitionBy(*keys).orderBy(start, end)
    reach = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    island = F.sum((reach.isNull() | apart(F.col(start), reach)).cast("int")).over(w)
    marked = intervals.select(*keys, start, end).withColumn("_island", island)
    return marked.groupBy(*keys, "_island").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_island")


def distinct_in_force_per_day(
    days: DataFrame,
    intervals: DataFrame,
    group: str,
    day: str,
    item: str,
    start: str,
    end: str,
    out: str,
) -> DataFrame:
    """For each (group, day) row of ``days``: distinct ``item`` values whose interval covers the day.

    ``intervals`` has columns ``group, item, start, end`` (inclusive dates,
    non-NULL, start <= end). Instead of joining days to intervals, the
    intervals of an item are merged, turned into +1 at the start and -1 the day
    after the end, summed per (group, day) map-side, and accumulated by a
    running sum. The rows of ``days`` ride along in the same window, so they are
    computed once. It holds one row per distinct date and group besides them: with
    one row per date and group in ``days``, its size is bounded by the calendar.
    """
    merged = merge_overlaps(intervals, [group, item], start, end)
    # Both boundary events come from one pass over the merged intervals.
    boundaries = F.array(
        F.struct(F.col(start).alias("d"), F.lit(1).alias("v")),
        F.struct(F.date_add(end, 1).alias("d"), F.lit(-1).alias("v")),
    )
    events = merged.select(group, F.explode(boundaries).alias("_e")).groupBy(group, F.col("_e.d").alias(day)).agg(F.sum("_e.v").alias("_d"))
    carried = days.select(group, day, F.lit(0).cast("bigint").alias("_d"), F.struct(*days.columns).alias("_row"))
    both = carried.unionByName(events, allowMissingColumns=True)
    # The default frame ends with all rows of the same day, so a day's own events count.
    running = F.sum("_d").over(Window.partitionBy(group).orderBy(day))
    counted = both.withColumn(out, running).where(F.col("_row").isNotNull())
    return counted.select(*[F.col("_row")[c].alias(c) for c in days.columns], out)


def pairs_in_force(
    days: DataFrame,
    intervals: DataFrame,
    group: str,
    day: str,
    start: str,
    end: str,
) -> DataFrame:
    """Each ``days`` row paired with every interval of its group covering its day (left join).

    Intervals are expanded into their days, clipped to the span of ``days``,
    and equi-joined on (group, day). The expansion is proportional to the
    output, and the join key spreads evenly over days rather than piling all
    of a group into one task.
    """
    days = days.checkpoint()  # a few rows per calendar day, read for their span and for the join
    span = days.agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    clipped = (
        intervals.crossJoin(F.broadcast(span))
        .withColumn("_a", F.greatest(F.col(start), F.col("_lo")))
        .withColumn("_b", F.least(F.col(end), F.col("_hi")))
        .filter(F.col("_a") <= F.col("_b"))
    )
    payload = [c for c in intervals.columns if c not in (group, start, end)]
    expanded = clipped.select(group, *payload, F.explode(F.sequence("_a", "_b")).alias(day))
    joined = days.join(expanded, [group, day], "left")
    return joined.select(*days.columns, *[c for c in joined.columns if c not in days.columns])


def totals_within(points: DataFrame, spans: DataFrame, group: str, at: str, value: str, start: str, end: str) -> DataFrame:
    """``spans`` with ``total`` and ``number`` of their group's points strictly between ``start`` and ``end``.

    ``spans`` holds no row twice; those of a group without any points are left out.
    ``points`` has one row per group and instant, so a day of a group holds few. Their
    running totals are kept per day, and a span takes the difference of two lookups by
    (group, day): a span of years costs as much as one of minutes. Totals are decimals,
    as differences of running doubles would carry rounding errors.
    """
    points = points.select(group, at, F.col(value).cast("decimal(38,6)").alias("_v")).checkpoint()  # read three times
    by_day = points.groupBy(group, F.to_date(at).alias("_day")).agg(
        F.sum("_v").alias("_sum"), F.count("*").alias("_n"), F.collect_list(F.struct(F.col(at).alias("at"), "_v")).alias("_points")
    )
    reach = points.agg(F.to_date(F.min(at)).alias("_lo"), F.date_add(F.to_date(F.max(at)), 1).alias("_hi"))
    every_day = points.select(group).distinct().crossJoin(F.broadcast(reach)).select(group, F.explode(F.sequence("_lo", "_hi")).alias("_day"))
    before = Window.partitionBy(group).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    calendar = every_day.join(by_day, [group, "_day"], "left").select(
        group, "_day", "_points", F.sum("_sum").over(before).alias("_sum"), F.sum("_n").over(before).alias("_n")
    )
    ends = F.array(
        F.struct(F.col(start).alias("t"), F.lit(-1).alias("sign")),
        F.struct(F.col(end).alias("t"), F.lit(1).alias("sign")),
    )
    lookups = (
        spans.select("*", F.explode(ends).alias("_end"))
        .crossJoin(F.broadcast(reach))
        .withColumn("_day", F.least(F.greatest(F.to_date("_end.t"), "_lo"), "_hi"))
        .join(calendar, [group, "_day"])
    )
    # A point at the very start lies outside, so it is taken off with those before.
    passed = F.filter("_points", lambda p: (p["at"] < F.col("_end.t")) | ((p["at"] == F.col("_end.t")) & (F.col("_end.sign") < 0)))
    none = F.lit(0).cast("decimal(38,6)")
    today = F.aggregate(passed, none, lambda total, p: (total + p["_v"]).cast("decimal(38,6)"))
    return lookups.groupBy(*spans.columns).agg(
        F.sum(F.col("_end.sign") * (F.coalesce("_sum", none) + F.coalesce(today, none))).cast("double").alias("total"),
        F.sum(F.col("_end.sign") * (F.coalesce("_n", F.lit(0)) + F.coalesce(F.size(passed), F.lit(0)))).alias("number"),
    )
