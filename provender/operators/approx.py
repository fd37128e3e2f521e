"""Sketches, samples and robust statistics over invoice lines.

Distinct counts use HyperLogLog sketches and quantiles use Spark's quantile
summaries; both are partial aggregates, so hot groups are merged from
per-partition sketches instead of being gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


SKETCH_BITS = 14  # standard error 0.8% in at most 16 KB; a sketch of few values is a short list of them


def approx_stores_per_item(live: DataFrame) -> DataFrame:
    """Approximate distinct stores per DC item, from sketches that stay small for items with few stores."""
    stores = F.hll_sketch_estimate(F.hll_sketch_agg("restaurant_number", SKETCH_BITS))
    return live.groupBy("asdcitemid").agg(stores.alias("stores"))


def approx_price_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of unit price per level-4 category and month."""
    f = fact.where(F.col("invoice_date").isNotNull() & (F.col("unit_price") != 0))
    q = F.percentile_approx(F.col("unit_price").cast("double"), [0.5, 0.9], accuracy)
    return (
        f.groupBy("category_l4", F.trunc("invoice_date", "month").alias("month"))
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("rows"))
        .select("category_l4", "month", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), "rows")
    )


def heavy_items_per_dc(live: DataFrame, min_share: float = 0.01) -> DataFrame:
    """DC items holding at least ``min_share`` of their DC's positive invoiced quantity (exact shares)."""
    pos = live.where(F.col("delivered_quantity") > 0)
    per_item = pos.groupBy("dc_number", "asdcitemid").agg(F.sum("delivered_quantity").alias("_q"))
    per_dc = per_item.groupBy("dc_number").agg(F.sum("_q").alias("_t"))
    return (
        per_item.join(per_dc, "dc_number")
        .select("dc_number", "asdcitemid", (F.col("_q").cast("double") / F.col("_t").cast("double")).alias("share_est"))
        .where(F.col("share_est") >= min_share)
    )


COPIES_AT_ONCE = 10_000


def _numbered_copies(df: DataFrame) -> DataFrame:
    """The rows of ``df`` with ``_copy``, a number that tells equal rows apart."""
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    # In blocks, so that a row repeated very often never becomes one huge array.
    blocks = counted.select(*cols, "_copies", F.explode(
        F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(COPIES_AT_ONCE))).alias("_from"))
    until = F.least(F.col("_from") + COPIES_AT_ONCE, F.col("_copies")) - 1
    return blocks.select(*cols, F.explode(F.sequence(F.col("_from"), until)).alias("_copy"))


def sample_by_group(df: DataFrame, group: str, fraction: float, seed: int) -> DataFrame:
    """Uniform sample without replacement of ``round(fraction * n)`` rows, at least one, of each group.

    Each row draws a number from the seed, its own content and its copy number,
    so the sample depends on nothing else: not on files, partitions or order.
    The numbers fall into 65,536 equal slices. Rows are counted per group and
    slice, the lowest slices are taken up to the target size, and only the
    taken rows are ranked, each slice by itself. ``group`` must not be NULL.
    """
    cols = df.columns
    drawn = _numbered_copies(df).withColumn("_h", F.xxhash64(F.lit(seed), *cols, "_copy"))
    drawn = drawn.withColumn("_slice", F.shiftrightunsigned("_h", 48))
    counts = drawn.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(group)
    upto = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    target = F.greatest(F.lit(1), F.round(F.sum("_rows").over(whole) * fraction))
    wanted = counts.select(group, "_slice", (target - F.sum("_rows").over(upto) + F.col("_rows")).alias("_take"))
    rank = F.row_number().over(Window.partitionBy(group, "_slice").orderBy("_h", *cols, "_copy"))
    return (drawn.join(wanted.where(F.col("_take") > 0), [group, "_slice"])
            .withColumn("_rank", rank).where(F.col("_rank") <= F.col("_take")).select(*cols))


def counted_median(counts: DataFrame, key: str, value: str, count: str) -> DataFrame:
    """Exact median per ``key`` (mean of the two middle values for an even number) of counted values.

    ``counts`` has one row per key and distinct value, with how often it occurs,
    so the work per key grows with its distinct values, not with its rows.
    """
    w = Window.partitionBy(key)
    upto = w.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(key, value, F.sum(count).over(upto).alias("_upto"), F.sum(count).over(w).alias("_n"))
    lower = F.min(F.when(2 * F.col("_upto") >= F.col("_n"), F.col(value)))
    upper = F.min(F.when(2 * F.col("_upto") > F.col("_n"), F.col(value)))
    return ranked.groupBy(key).agg(((lower + upper) / 2).alias("median"))


def price_outliers(lines: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Lines whose robust z-score of unit price within their DC item exceeds ``threshold``.

    Median ``m`` and MAD (the median of ``|price - m|``) are exact;
    ``z = (price - m) / (1.4826 * MAD)``, NULL when MAD is 0. Lines are counted
    per item and price; both medians and the far prices come from those counts,
    and only the far prices are joined back to the lines.
    """
    item = "asdcitemid"
    priced = lines.where(F.col("unit_price").isNotNull()).select("asinvoiceid", item, "unit_price")
    prices = priced.groupBy(item, "unit_price").agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn("_p", F.col("unit_price").cast("double"))
    median = counted_median(prices, item, "_p", "_n").withColumnRenamed("median", "median_price")
    apart = prices.join(median, item).withColumn("_dev", F.abs(F.col("_p") - F.col("median_price")))
    mad = counted_median(apart.groupBy(item, "_dev").agg(F.sum("_n").alias("_n")), item, "_dev", "_n")
    z = F.when(F.col("median") != 0, (F.col("_p") - F.col("median_price")) / (F.lit(1.4826) * F.col("median")))
    far = apart.join(mad, item).select(item, "unit_price", "_p", "median_price", z.alias("z")) \
        .where(F.abs(F.col("z")) > threshold)
    return priced.join(far, [item, "unit_price"]).select(
        "asinvoiceid", item, F.col("_p").alias("unit_price"), "median_price", "z")


def monthly_store_sketches(fact: DataFrame) -> DataFrame:
    """One mergeable sketch of the stores served per level-4 category and invoice month."""
    return fact.groupBy("category_l4", "invoice_month").agg(F.hll_sketch_agg("restaurant_number", SKETCH_BITS).alias("stores"))


def store_reach_by_span(sketches: DataFrame) -> DataFrame:
    """Approximate number of distinct stores per category for every span between two of its months.

    The months of a category come together in order, and from each first month on
    one sketch takes in month after month, so no sketch is copied for each span.
    """
    months = sketches.where(F.col("invoice_month").isNotNull()).groupBy("category_l4").agg(
        F.sort_array(F.collect_list(F.struct("invoice_month", "stores"))).alias("months"))
    starts = months.select("category_l4", F.posexplode("months").alias("at", "first"), "months")
    none = F.array().cast("array<struct<last_month:date,stores:bigint>>")

    def take_in(held, month):
        stores = F.hll_union(held["sketch"], month["stores"])
        span = F.struct(month["invoice_month"].alias("last_month"), F.hll_sketch_estimate(stores).alias("stores"))
        return F.struct(stores.alias("sketch"), F.array_append(held["spans"], span).alias("spans"))

    later = F.slice("months", F.col("at") + 1, F.size("months"))
    spans = F.aggregate(later, F.struct(F.col("first.stores").alias("sketch"), none.alias("spans")), take_in, lambda held: held["spans"])
    return (starts.select("category_l4", F.col("first.invoice_month").alias("first_month"), F.explode(spans).alias("span"))
            .select("category_l4", "first_month", "span.last_month", "span.stores"))
