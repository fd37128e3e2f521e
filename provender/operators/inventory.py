"""Stock measures and the invoice-based repairs of reported sales.

Weekly (W1) and week-to-date (WTD) sales are reported on each snapshot; when a
figure is NULL or 0 it is rebuilt from invoice lines of the DC item. Invoice
quantities are first summed per item and day (partial aggregation absorbs hot
items), then spread over the reporting days they feed: a day feeds every later
day of its Sunday-started week (WTD), a week feeds every day of the following
week (W1). The result is one small table keyed by item and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from provender.functions.columns import as_double, week_start, zero_fallback, zero_fill

MEASURES = [
    *[f"week_{i}_sales" for i in range(2, 14)],
    "total_on_hand_qty", "boh_cs_store", "commit_qty", "adjustments", "unavailable_qty", "days_on_hand",
    "days_on_hand_on_order", "days_until_appt", "doh_days_until_appt", "total_on_order", "total_rcvd_wtd",
    "last_rcvd_qty",
]


def balance_on_hand(c_boh: Column, c_on_hand: Column, c_commit: Column, c_unavailable: Column) -> Column:
    """Reported BOH unless NULL or 0; else on hand − committed − unavailable, which is 0 when any is NULL."""
    return zero_fallback(c_boh, c_on_hand - c_commit - c_unavailable)


def boh_expr(prefix: str = "") -> Column:
    return balance_on_hand(F.col(prefix + "boh_qty"), F.col(prefix + "total_on_hand_qty"),
                           F.col(prefix + "commit_qty"), F.col(prefix + "unavailable_qty"))


def po_slot_columns() -> list[Column]:
    cols = []
    for n in range(1, 6):
        cols += [
            F.col(f"po{n}_num").alias(f"po{n}_number"),
            as_double(zero_fill(F.col(f"po{n}_qty"))).alias(f"po{n}_quantity"),
            F.col(f"po{n}_req_date"),
            F.col(f"po{n}_dlv_date"),
        ]
    return cols


def stock_measures(snapshots: DataFrame) -> DataFrame:
    """Zero-filled measures and renamed purchase-order slots per snapshot row."""
    return snapshots.select(
        "asdcinventoryid",
        *[as_double(zero_fill(F.col(m))).alias(m) for m in MEASURES],
        *po_slot_columns(),
        "last_rcvd_date", "last_rcvd_trx_date", "inventory_status", "max_allowed_qty", "number_of_stores",
    )


def open_purchase_orders(live: DataFrame) -> DataFrame:
    """One row per live snapshot and filled purchase-order slot (NULL number means empty)."""
    slots = F.array(*[
        F.struct(F.lit(n).alias("slot"), F.col(f"po{n}_num").alias("po_number"),
                 as_double(zero_fill(F.col(f"po{n}_qty"))).alias("quantity"),
                 F.col(f"po{n}_req_date").alias("req_date"), F.col(f"po{n}_dlv_date").alias("dlv_date"))
        for n in range(1, 6)
    ])
    return (
        live.select("asdcinventoryid", "asdcitemid", "inventory_date", F.explode(slots).alias("s"))
        .where(F.col("s.po_number").isNotNull())
        .select("asdcinventoryid", "asdcitemid", "inventory_date", "s.*")
    )


def invoiced_by_day(weighted_invoices: DataFrame) -> DataFrame:
    """Weighted invoiced quantity per DC item and invoice date (``qty``, NULL when all quantities are NULL)."""
    w = F.col("weight").cast("decimal(12,0)")
    return (
        weighted_invoices.where(F.col("asdcitemid").isNotNull() & F.col("invoice_date").isNotNull())
        .groupBy("asdcitemid", "invoice_date")
        .agg(F.sum(F.col("delivered_quantity") * w).alias("qty"))
    )


def invoice_sales_by_day(daily: DataFrame) -> DataFrame:
    """Invoiced WTD and previous-week quantities per DC item and day.

    ``wtd_invoiced`` sums invoice days from the Sunday of the day's week through
    the day; ``w1_invoiced`` sums the whole previous Sunday-to-Saturday week.
    Both are NULL when there are no lines or all quantities are NULL. Each
    invoice day is spread once over the days it feeds: the rest of its week
    (WTD) and every day of the following week (W1), at most 14 rows, with
    plain day offsets so the spread stays in generated code.
    """
    d = F.col("invoice_date")
    k = F.col("_k")
    day = F.date_add(week_start(d), k)
    return (
        daily.select("asdcitemid", "invoice_date", "qty", F.explode(F.sequence(F.lit(0), F.lit(13))).alias("_k"))
        .where((k >= 7) | (day >= d))
        .groupBy("asdcitemid", day.alias("inventory_date"))
        .agg(F.sum(F.when(k < 7, F.col("qty"))).alias("wtd_invoiced"),
             F.sum(F.when(k >= 7, F.col("qty"))).alias("w1_invoiced"))
    )
