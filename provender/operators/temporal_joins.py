"""Joins of dated rows: the latest earlier event, and periods that share days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def _block(day: Column, length: int) -> Column:
    return F.floor(F.unix_date(day) / F.lit(length))


def join_latest(rows: DataFrame, events: DataFrame, keys: list[str], day: str, event_day: str, max_age: int) -> DataFrame:
    """``rows`` with the columns of the latest event of the same keys, at most ``max_age`` days old; NULL without one.

    ``events`` has one row per keys and ``event_day``. An event on the row's own
    day counts. Rows with a NULL key or day find none.

    Only distinct keys and days are matched, so that a key with many rows costs no
    more than its days. Rows and events are merged in order of time within blocks
    of ``max_age`` + 1 days; each block hands its last event on to the next one,
    which is as far as an event can reach.
    """
    length, values = max_age + 1, [c for c in events.columns if c not in keys]
    found = F.struct(event_day, *[c for c in values if c != event_day])
    known = events.dropna(subset=[*keys, event_day]).select(*keys, F.col(event_day).alias("_day"), _block(F.col(event_day), length).alias("_block"), found.alias("_event"))
    handed_on = known.groupBy(*keys, "_block").agg(F.max_by("_event", "_day").alias("_event"))
    handed_on = handed_on.select(*keys, F.col(f"_event.{event_day}").alias("_day"), (F.col("_block") + 1).alias("_block"), "_event")
    asked = rows.select(*keys, F.col(day).alias("_day")).dropna().distinct().withColumn("_block", _block(F.col("_day"), length))
    merged = known.unionByName(handed_on).unionByName(asked, allowMissingColumns=True)
    earlier = Window.partitionBy(*keys, "_block").orderBy("_day", F.col("_event").isNull())
    matched = (merged.select(*keys, "_day", F.col("_event").isNull().alias("_asked"), F.last("_event", ignorenulls=True).over(earlier).alias("_found"))
               .where(F.col("_asked") & (F.datediff("_day", F.col(f"_found.{event_day}")) <= max_age))
               .select(*keys, F.col("_day").alias(day), "_found.*"))
    return rows.join(matched, [*keys, day], "left")


def join_overlapping(left: DataFrame, right: DataFrame, key: str, left_days: tuple[str, str], right_days: tuple[str, str],
                     bin_days: int = 32) -> DataFrame:
    """Pairs of periods of the same ``key`` that share at least one day, each pair once, with the number of ``shared_days``.

    Periods include their first and last day. They meet in bins of ``bin_days``
    days, and a pair counts in the bin in which its first shared day lies. Apart
    from ``key``, the two sides have no column name in common.
    """
    def binned(df: DataFrame, days: tuple[str, str]) -> DataFrame:
        return df.withColumn("_bin", F.explode(F.sequence(*[_block(F.col(d), bin_days) for d in days])))

    start, end = (f(F.col(a), F.col(b)) for f, a, b in zip((F.greatest, F.least), left_days, right_days, strict=True))
    return (binned(left, left_days).join(binned(right, right_days), [key, "_bin"])
            .where((start <= end) & (_block(start, bin_days) == F.col("_bin")))
            .withColumn("shared_days", F.datediff(end, start) + 1).drop("_bin"))
