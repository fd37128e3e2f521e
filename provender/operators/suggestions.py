"""Products whose names resemble those of invoiced items that the crosswalk doesn't map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def _words(name: str) -> Column:
    """Sorted different lower-case words of a name, split at blanks."""
    return F.array_sort(F.array_distinct(F.filter(F.split(F.lower(name), " "), lambda w: w != "")))


def _rare_words(names: DataFrame, frequency: DataFrame, min_score: float) -> DataFrame:
    """The rarest words of each word set, enough of them that two similar sets share one.

    Sets with a Jaccard similarity of ``min_score`` share at least that part of
    the larger set's words, so they can't differ in all of the ``n - ceil(min_score * n) + 1`` rarest.
    """
    ranked = (names.select("words", F.explode("words").alias("word")).join(frequency, "word")
              .groupBy("words").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("_r")))
    size = F.size("words")
    first = (size - F.ceil(size * min_score) + 1).cast("int")
    return ranked.select("words", F.explode(F.slice("_r", F.lit(1), first)).alias("_w")).select("words", "_w.word")


def crosswalk_suggestions(invoices: DataFrame, item_mapping: DataFrame, products: DataFrame,
                          min_score: float = 0.5, most: int = 3) -> DataFrame:
    """Up to ``most`` products for each invoiced DC item without a product number, most similar names first.

    Similarity is the share of words that two names have in common. Names are
    reduced to distinct word sets, and only sets that share a rare word are compared.
    """
    mapped = item_mapping.where(F.col("extid") != "").select("asdcitemid")
    items = (invoices.where(F.col("asdcitemid").isNotNull()).select("asdcitemid", "dc_product_name").distinct()
             .join(mapped, "asdcitemid", "left_anti")
             .select("asdcitemid", _words("dc_product_name").alias("words")).where(F.size("words") > 0).distinct())
    named = (products.where(F.col("product_number").isNotNull())
             .select("product_number", _words("product_name").alias("words")).where(F.size("words") > 0).distinct())
    item_names, product_names = items.select("words").distinct(), named.select("words").distinct()
    frequency = (item_names.unionByName(product_names).select(F.explode("words").alias("word"))
                 .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    left = _rare_words(item_names, frequency, min_score).withColumnRenamed("words", "item_words")
    right = _rare_words(product_names, frequency, min_score).withColumnRenamed("words", "product_words")
    shared = F.size(F.array_intersect("item_words", "product_words"))
    score = shared / (F.size("item_words") + F.size("product_words") - shared)
    pairs = (left.join(right, "word").select("item_words", "product_words").distinct()
             .withColumn("score", score).where(F.col("score") >= min_score))
    scored = (items.withColumnRenamed("words", "item_words").join(pairs, "item_words")
              .join(named.withColumnRenamed("words", "product_words"), "product_words")
              .groupBy("asdcitemid", "product_number").agg(F.max("score").alias("score")))
    best = Window.partitionBy("asdcitemid").orderBy(F.desc("score"), "product_number")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .select("asdcitemid", "rank", "product_number", "score"))
