"""Feed cleaning: crosswalk mapping, tombstones and line versions.

Facts arrive with feed ids; crosswalks map them to store, product and DC keys.
A fact without a crosswalk row drops out, a blank mapped key is kept under a
placeholder, and tombstone rows remove facts by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from provender.config import DEFAULT, Settings
from provender.functions.columns import blank_default


def live_invoices(invoices: DataFrame, customer_mapping: DataFrame, item_mapping: DataFrame,
                  invoice_deletes: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Invoice lines with both crosswalk rows and no tombstone.

    Keeps every invoice column, the raw mapped keys (``store_key``,
    ``product_key``, ``dc_key``) for dimension lookups, and the labelled keys
    ``restaurant_number``, ``product_number`` and ``dc_number``. Repeated lines
    and repeated crosswalk ids repeat rows; a line tombstoned twice is removed
    once (anti join).
    """
    cm = customer_mapping.select("ascustomerid", F.col("extid").alias("store_key"))
    im = item_mapping.select("asdcitemid", F.col("extid").alias("product_key"), F.col("dcextid").alias("dc_key"))
    tomb = invoice_deletes.select("asinvoiceid")
    ph = settings.placeholder
    return (
        invoices.join(tomb, "asinvoiceid", "left_anti")
        .join(im, "asdcitemid", "inner")
        .join(cm, "ascustomerid", "inner")
        .withColumn("restaurant_number", blank_default(F.col("store_key"), ph))
        .withColumn("product_number", blank_default(F.col("product_key"), ph))
        .withColumn("dc_number", blank_default(F.col("dc_key"), ph))
    )


def live_snapshots(snapshots: DataFrame, item_mapping: DataFrame, snapshot_deletes: DataFrame,
                   settings: Settings = DEFAULT) -> DataFrame:
    """Stock snapshot rows with an item crosswalk row and no tombstone.

    Adds ``product_number`` and ``trading_partner_number`` (the DC), each the
    placeholder when blank, so blank products of one DC share one series.
    """
    im = item_mapping.select("asdcitemid", F.col("extid").alias("_extid"), F.col("dcextid").alias("_dcextid"))
    ph = settings.placeholder
    return (
        snapshots.join(snapshot_deletes.select("asdcinventoryid"), "asdcinventoryid", "left_anti")
        .join(im, "asdcitemid", "inner")
        .withColumn("product_number", blank_default(F.col("_extid"), ph))
        .withColumn("trading_partner_number", blank_default(F.col("_dcextid"), ph))
        .drop("_extid", "_dcextid")
    )


def repeated_tombstones(invoice_deletes: DataFrame) -> DataFrame:
    """Number of tombstone rows (``tombstones``) of each invoice line id that has several."""
    counts = invoice_deletes.groupBy("asinvoiceid").agg(F.count(F.lit(1)).alias("tombstones"))
    return counts.where(F.col("tombstones") > 1)


def with_tombstone_multiplicity(invoices: DataFrame, invoice_deletes: DataFrame) -> DataFrame:
    """Adds ``weight``: how many rows a left join to the tombstones gives (1 when none).

    The weekly and week-to-date invoice fallbacks of the daily position count
    tombstoned lines, once per tombstone row; the weight expresses that fan-out
    without materialising it. Only ids tombstoned more than once are joined.
    """
    return (
        invoices.join(repeated_tombstones(invoice_deletes), "asinvoiceid", "left")
        .withColumn("weight", F.coalesce(F.col("tombstones"), F.lit(1)))
        .drop("tombstones")
    )


def crosswalk_weights(customer_mapping: DataFrame, item_mapping: DataFrame, products: DataFrame):
    """Fan-out of the inner crosswalk joins and the product lookup, per feed id.

    Returns ``(customer_weight, item_weight)``: rows per ``ascustomerid`` in the
    customer crosswalk, and per ``asdcitemid`` the sum over its item crosswalk
    rows of the number of product rows with that product number (1 when none).
    """
    cw = customer_mapping.groupBy("ascustomerid").agg(F.count(F.lit(1)).alias("customer_weight"))
    pcount = products.groupBy("product_number").agg(F.count(F.lit(1)).alias("_pc"))
    iw = (
        item_mapping.join(pcount, item_mapping["extid"] == pcount["product_number"], "left")
        .groupBy("asdcitemid")
        .agg(F.sum(F.coalesce(F.col("_pc"), F.lit(1))).alias("item_weight"))
    )
    return cw, iw


def invoice_lines_latest(invoices: DataFrame, invoice_deletes: DataFrame) -> DataFrame:
    """Current version of each invoice line id: greatest ``loaded_at`` wins.

    Rows equal in id and ``loaded_at`` are copies, so any of them stands for
    the version. Ids named by a tombstone are removed. Aggregation (not a
    window) keeps a hot id from landing whole in one sorted partition.
    """
    cols = [c for c in invoices.columns if c != "asinvoiceid"]
    latest = (
        invoices.groupBy("asinvoiceid")
        .agg(F.max_by(F.struct(*cols), F.col("loaded_at")).alias("v"))
        .select("asinvoiceid", "v.*")
    )
    return latest.join(invoice_deletes.select("asinvoiceid"), "asinvoiceid", "left_anti")
