"""Contiguous shards of near equal size, from global prefix sums.

Rows are range-partitioned by their order; the partitions' totals give every
partition the number of bytes and rows before it, and a running sum inside the
partition does the rest. The sums are cut at equal targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION_ROWS = 2_000_000


def balanced_shards(rows: DataFrame, n_shards: int) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, its place in the shard, counted from 0.

    The first columns give the order and the last, a long, is the size of a row.
    A row belongs to the shard in whose share of all bytes its middle lies, so
    shards differ by at most about one row. Equal rows are counted first and
    dealt out afterwards, so that no number of repeats weighs on one task; pass
    narrow rows. Nulls come first in the order; a null size counts as 0.
    """
    *_, size = names = rows.columns
    n_parts = 1 + max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // PARTITION_ROWS)
    known = rows.groupBy(*names).agg(F.count("*").alias("_n")).withColumn("_size", F.coalesce(size, F.lit(0)))
    known = known.repartitionByRange(n_parts, *names).withColumn("_part", F.spark_partition_id()).checkpoint()

    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = known.groupBy("_part").agg(F.sum(F.col("_n") * F.col("_size")).alias("_bytes"), F.sum("_n").alias("_rows"))
    totals = totals.select(
        "_part", F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"), F.sum("_bytes").over(Window.partitionBy()).alias("_all"))
    inside = Window.partitionBy("_part").orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    placed = known.join(F.broadcast(totals), "_part").select(
        *names, "_n", "_size", "_all",
        (F.col("_bytes_before") + F.coalesce(F.sum(F.col("_n") * F.col("_size")).over(inside), F.lit(0))).alias("_from"),
        (F.col("_rows_before") + F.coalesce(F.sum("_n").over(inside), F.lit(0))).alias("_row"))

    middle = F.col("_from") + F.col("_copy") * F.col("_size") + F.col("_size") / 2
    shard = F.least(F.floor(middle * n_shards / F.greatest("_all", F.lit(1))), F.lit(n_shards - 1)).cast("int")
    dealt = placed.withColumn("_copy", F.explode(F.expr("sequence(0L, _n - 1)"))).select(
        *names, (F.col("_row") + F.col("_copy")).alias("_row"), shard.alias("shard"))
    firsts = dealt.groupBy("shard").agg(F.min("_row").alias("_first"))
    return dealt.join(F.broadcast(firsts), "shard").select(*names, "shard", (F.col("_row") - F.col("_first")).alias("slot"))


def shard_documents(docs: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """``key``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row of ``docs``, in the order of ``key``.

    The size is that of the text in UTF-8 plus 1; a null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = docs.select(F.col(key), F.crc32(text).alias("text_crc32"), (F.octet_length(text) + 1).cast("long").alias("size"))
    return balanced_shards(sized, n_shards).select(key, "size", "text_crc32", "shard", "slot")
