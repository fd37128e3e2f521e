"""Data-quality audits of the feeds: crosswalk gaps, tombstones, copies and late lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from provender.config import DEFAULT, Settings
from provender.functions.columns import content_key


def _blank(c):
    return c.isNull() | (c == F.lit(""))


def _gaps(feed: str, fact: DataFrame, fact_key: str, mapping: DataFrame, blank) -> DataFrame:
    counts = fact.groupBy(F.col(fact_key).alias("feed_id")).agg(F.count(F.lit(1)).alias("fact_rows"))
    status = mapping.groupBy(F.col(fact_key).alias("feed_id")).agg(F.max(blank).alias("_blank"))
    return (
        counts.join(status, "feed_id", "left")
        .select(F.lit(feed).alias("feed"), "feed_id",
                F.when(F.col("_blank").isNull(), F.lit("unmapped"))
                .when(F.col("_blank"), F.lit("blank")).alias("problem"), "fact_rows")
        .where(F.col("problem").isNotNull())
    )


def crosswalk_gaps(invoices: DataFrame, snapshots: DataFrame, customer_mapping: DataFrame,
                   item_mapping: DataFrame) -> DataFrame:
    """Feed ids without a crosswalk row ('unmapped') or with a blank mapped key ('blank')."""
    item_blank = _blank(F.col("extid")) | _blank(F.col("dcextid"))
    return (
        _gaps("invoice_customer", invoices, "ascustomerid", customer_mapping, _blank(F.col("extid")))
        .unionByName(_gaps("invoice_item", invoices, "asdcitemid", item_mapping, item_blank))
        .unionByName(_gaps("snapshot_item", snapshots, "asdcitemid", item_mapping, item_blank))
    )


def _tombstone_stats(target: str, tombstones: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    per_id = tombstones.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    fact_rows = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return per_id.join(fact_rows, key, "left").agg(
        F.sum("_n").alias("tombstone_rows"), F.count(F.lit(1)).alias("distinct_ids"),
        F.count("_rows").alias("matched_ids"), F.count(F.when(F.col("_rows").isNull(), 1)).alias("unmatched_ids"),
        F.count(F.when(F.col("_n") >= 2, 1)).alias("repeated_ids"),
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("fact_rows_removed"),
    ).select(F.lit(target).alias("target"), "*")


def tombstone_audit(invoice_deletes: DataFrame, invoices: DataFrame, snapshot_deletes: DataFrame,
                    snapshots: DataFrame) -> DataFrame:
    """Match statistics of the invoice and snapshot tombstones against their facts."""
    cols = ["target", "tombstone_rows", "distinct_ids", "matched_ids", "unmatched_ids", "repeated_ids",
            "fact_rows_removed"]
    a = _tombstone_stats("invoice", invoice_deletes, invoices, "asinvoiceid").select(*cols)
    b = _tombstone_stats("snapshot", snapshot_deletes, snapshots, "asdcinventoryid").select(*cols)
    return a.unionByName(b).select(
        "target", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols[1:]])


def duplicate_invoice_lines(invoices: DataFrame) -> DataFrame:
    """Line ids with two or more rows, and how their copies differ.

    Lines without an id count as copies of one line. Lines are counted per id first. Only those of repeated ids are grouped by
    their content (NULL equal to NULL), for which a fingerprint stands, so the last step sees distinct versions.
    """
    repeated = invoices.groupBy(F.col("asinvoiceid").alias("_id")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    versions = ["asinvoiceid", "loaded_at", "delivered_quantity"]
    lines = invoices.select(*versions, content_key([F.col(c) for c in invoices.columns]).alias("_content"))
    copies = lines.join(repeated, F.col("asinvoiceid").eqNullSafe(F.col("_id")))
    contents = copies.groupBy(*versions, "_content").agg(F.count(F.lit(1)).alias("_copies"))
    return (
        contents.groupBy("asinvoiceid").agg(
            F.sum("_copies").alias("row_count"),
            F.countDistinct("loaded_at").alias("versions"),
            (F.count(F.lit(1)) == 1).alias("identical"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            (F.countDistinct(F.struct("delivered_quantity")) > 1).alias("quantity_changed"),
        )
    )


def late_invoice_lines(invoices: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Lines loaded more than ``late_days`` after midnight of their invoice date (copies kept)."""
    due = F.date_add(F.col("invoice_date"), settings.late_days).cast("timestamp")
    return invoices.where(F.col("invoice_date").isNotNull() & (F.col("loaded_at") > due)).select(
        "asinvoiceid", "asdcitemid", "invoice_date", "loaded_at",
        F.datediff(F.to_date(F.col("loaded_at")), F.col("invoice_date")).alias("lag_days"))
