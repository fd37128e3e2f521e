"""Calendar, date spine and bounded carry-forward of sparse snapshot series.

Series are (DC, product) pairs that report stock on some days only. A
reporting day takes the latest snapshot of its series that is at most
``lookback_days`` old. Instead of a range join between the spine and the
snapshot dates, each distinct report date is expanded over the days it stands
for (up to the next report or the look-back, whichever comes first) and
matched to the calendar with an equi-join. The window runs over distinct
(series, date) pairs, so its partitions are bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from provender.functions.columns import flag, is_month_end, week_start

SERIES = ["trading_partner_number", "product_number"]


def calendar_dates(snapshots: DataFrame) -> DataFrame:
    """Distinct dates of the raw snapshot feed (deleted and unmapped snapshots count)."""
    return snapshots.select("inventory_date").where(F.col("inventory_date").isNotNull()).distinct()


def latest_date(snapshots: DataFrame) -> DataFrame:
    """One row: the feed's latest date, as ``latest_inventory_date``."""
    return snapshots.agg(F.max("inventory_date").alias("latest_inventory_date"))


def with_calendar_flags(df: DataFrame, latest: DataFrame) -> DataFrame:
    """Adds ``latest_inventory_date``, ``latest_day``, ``month_end`` and ``week_start_date`` for ``inventory_date``."""
    return (
        df.crossJoin(F.broadcast(latest))
        .withColumn("latest_day", flag(F.col("inventory_date") == F.col("latest_inventory_date")))
        .withColumn("month_end", flag(is_month_end(F.col("inventory_date"))))
        .withColumn("week_start_date", week_start(F.col("inventory_date")))
    )


def reporting_calendar(snapshots: DataFrame) -> DataFrame:
    """Distinct snapshot dates of the raw feed with latest-day, month-end and week-start flags."""
    return with_calendar_flags(calendar_dates(snapshots), latest_date(snapshots))


def _calendar_days(calendar: DataFrame) -> DataFrame:
    # One row per day of the feed: bounded by the length of the date range, not by data volume.
    return F.broadcast(calendar.select("inventory_date").distinct())


def series_dates(live: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    return live.select(*keys, "inventory_date").distinct()


def date_spine(live: DataFrame, calendar: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """Every calendar day of each series from its first live snapshot through the latest day."""
    latest = calendar.agg(F.max("latest_inventory_date").alias("_latest"))
    starts = live.groupBy(*keys).agg(F.min("inventory_date").alias("_start"))
    return (
        starts.crossJoin(F.broadcast(latest))
        .select(*keys, F.explode(F.sequence(F.col("_start"), F.col("_latest"))).alias("inventory_date"))
        .join(_calendar_days(calendar), "inventory_date", "left_semi")
        .select("inventory_date", *keys)
    )


def carry_forward(live: DataFrame, calendar: DataFrame, lookback_days: int = 10,
                  keys: list[str] = SERIES) -> DataFrame:
    """For each series and calendar day, the latest live report date at most ``lookback_days`` old.

    Bounds are inclusive: a report ``lookback_days`` old still counts. Days with
    no such report are absent. Output: ``inventory_date``, the keys and
    ``last_reported``.
    """
    w = Window.partitionBy(*keys).orderBy("inventory_date")
    reports = series_dates(live, keys).withColumn("_next", F.lead("inventory_date").over(w))
    until = F.least(
        F.date_add(F.col("inventory_date"), lookback_days),
        F.coalesce(F.date_sub(F.col("_next"), 1), F.date_add(F.col("inventory_date"), lookback_days)),
    )
    return (
        reports.select(
            *keys,
            F.col("inventory_date").alias("last_reported"),
            F.explode(F.sequence(F.col("inventory_date"), until)).alias("inventory_date"),
        )
        .join(_calendar_days(calendar), "inventory_date", "left_semi")
        .select("inventory_date", *keys, "last_reported")
    )


def carried_snapshots(carried: DataFrame, live: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """Joins each carried day to every live snapshot of its series on ``last_reported``."""
    snap = live.withColumnRenamed("inventory_date", "last_reported")
    return carried.join(snap, [*keys, "last_reported"], "inner")
