"""Daily stock position per DC item, with gaps filled and sales repaired.

Plan, per reporting day of the snapshot feed:

1. live snapshots (crosswalk inner join, tombstones anti-joined);
2. bounded carry-forward per (DC, product) series, on distinct dates only;
3. the month's, next month's and previous month's contract price groups,
   joined to the narrow carried rows before any wide column is attached;
4. invoiced W1 and WTD per item and day from a pre-aggregated invoice table;
5. one regroup, in which rows equal on every report column merge and their
   invoiced WTD adds up. Up to here a row holds keys, prices, sales and
   fingerprints that stand for the wide snapshot, partner and product columns;
6. the wide columns, fetched once per remaining row.

The variant over the purchase-order feed counts only invoices with both
crosswalk rows (with the crosswalks' and product table's fan-out), regroups
without the DC item and returns distinct rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from provender.config import DEFAULT, Settings
from provender.functions.columns import (as_double, content_key, month_start, operator_label,
                                         week_start, zero_fallback, zero_fill)
from provender.operators.feeds import crosswalk_weights, live_snapshots, with_tombstone_multiplicity
from provender.operators.inventory import (MEASURES, balance_on_hand, boh_expr, invoice_sales_by_day, invoiced_by_day,
                                          po_slot_columns)
from provender.operators.pricing import monthly_delivered_price, price_neighbourhood
from provender.operators.temporal import (SERIES, calendar_dates, carried_snapshots, carry_forward, latest_date,
                                         with_calendar_flags)
from provender.sources.tables import Tables

PARTNER_COLUMNS = ["trading_partner_type", "is_active", "trading_partner_name", "shipping_city",
                   "shipping_state", "shipping_zip", "shipping_longitude", "shipping_latitude",
                   "ipc_region", "ipc_zone", "ipc_zdm", "ipc_rdm", "gln", "trading_partner_number",
                   "shipping_country"]
PRODUCT_COLUMNS = ["gtin", "product_number", "brand_name", "product_name", "product_group", "category_l1",
                   "category_l2", "category_l3", "category_l4", "category_l5", "product_deleted",
                   "product_country", "manufacturer_number", "manufacturer_name"]
SNAPSHOT_KEYS = [
    "dc_product_number", "mfr_product_number", "number_of_stores", "pack", "pack_size",
    *[f"po{n}_{s}" for n in range(1, 6) for s in ("num", "req_date", "dlv_date")],
    "last_rcvd_date", "last_rcvd_trx_date", "inventory_status", "max_allowed_qty",
    "total_wtd_sales_qty", "total_on_hand_qty", *[f"week_{i}_sales" for i in range(1, 14)],
    "boh_qty", "commit_qty", "unavailable_qty", "boh_cs_store", "adjustments", "days_on_hand",
    "days_on_hand_on_order", "days_until_appt", "doh_days_until_appt", "total_on_order",
    *[f"po{n}_qty" for n in range(1, 6)], "total_rcvd_wtd", "last_rcvd_qty",
]


def snapshot_invoice_sales(t: Tables, mapped_only: bool) -> DataFrame:
    """Invoiced WTD and W1 per DC item and reporting day, as the position counts them.

    Tombstoned lines count once per tombstone row. With ``mapped_only`` lines
    need both crosswalk rows and count once per crosswalk and product match.
    """
    inv = with_tombstone_multiplicity(
        t.invoices.select("asinvoiceid", "ascustomerid", "asdcitemid", "invoice_date", "delivered_quantity"),
        t.invoice_deletes)
    if mapped_only:
        cw, iw = crosswalk_weights(t.customer_mapping, t.item_mapping, t.products)
        inv = (inv.join(iw, "asdcitemid", "inner").join(cw, "ascustomerid", "inner")
               .withColumn("weight", F.col("weight") * F.col("item_weight") * F.col("customer_weight")))
    return invoice_sales_by_day(invoiced_by_day(inv))


def _snapshot_output() -> list[Column]:
    """Report columns that follow from the snapshot alone."""
    c = F.col
    return [
        c("dc_product_number"), c("mfr_product_number"), c("number_of_stores"), c("pack"), c("pack_size"),
        *[as_double(zero_fill(c(m))).alias(m) for m in MEASURES],
        as_double(boh_expr()).alias("boh_qty"), *po_slot_columns(),
        c("last_rcvd_date"), c("last_rcvd_trx_date"), c("inventory_status"), c("max_allowed_qty"),
    ]


def _counted_rows(df: DataFrame, columns: list[str], prefix: str) -> DataFrame:
    """Distinct rows of a lookup table under prefixed names, with a key for their content and how often each occurs."""
    named = df.select(*[F.col(c).alias(prefix + c) for c in columns])
    counted = named.groupBy(*named.columns).agg(F.count(F.lit(1)).alias(f"{prefix}times"))
    return counted.withColumn(f"{prefix}row", content_key([F.col(c) for c in named.columns]))


def _carried_prices(t: Tables, live: DataFrame, settings: Settings) -> DataFrame:
    """Carried days of each series with the prices of the report date's month and of the months around it."""
    known_dc = t.partners.select(F.col("trading_partner_number").alias("buyer_number")).distinct()
    known_product = t.products.select("product_number").distinct()
    monthly = (monthly_delivered_price(t.prices).join(known_dc, "buyer_number", "left_semi")
               .join(known_product, "product_number", "left_semi"))
    prices = price_neighbourhood(monthly).drop("priced").withColumnRenamed("buyer_number", "trading_partner_number")
    carried = carry_forward(live, calendar_dates(t.snapshots), settings.lookback_days)
    return (carried.withColumn("reporting_month", month_start(F.col("last_reported")))
            .join(prices, [*SERIES, "reporting_month"], "left").drop("reporting_month"))


def _position(t: Tables, settings: Settings, purchase_orders: bool) -> DataFrame:
    """The 97-column daily position; ``purchase_orders`` selects the variant over that feed."""
    c = F.col
    content = content_key([c(k) for k in SNAPSHOT_KEYS]).alias("content")
    live = live_snapshots(t.snapshots, t.item_mapping, t.snapshot_deletes, settings).select(
        "asdcitemid", "inventory_date", *SERIES, F.struct("asdcinventoryid", content).alias("snapshot"),
        content_key(_snapshot_output()).alias("shown"), "total_wtd_sales_qty", "week_1_sales")
    partners = _counted_rows(t.partners, PARTNER_COLUMNS, "t_")
    products = _counted_rows(t.products, PRODUCT_COLUMNS, "p_")
    seasonal = _counted_rows(t.seasonal, ["cal_date", "cad_moving_seasonal_factor", "moving_seasonal_factor"], "s_")
    partner_keys, product_keys = ["t_trading_partner_number", "t_row"], ["p_product_number", "p_row"]
    season = ["s_cad_moving_seasonal_factor", "s_moving_seasonal_factor"]

    times = [F.coalesce(c(f"{side}_times"), F.lit(1)).cast("decimal(6,0)") for side in "tps"]
    rows = (
        carried_snapshots(_carried_prices(t, live, settings), live)
        .join(snapshot_invoice_sales(t, mapped_only=purchase_orders), ["asdcitemid", "inventory_date"], "left")
        .join(partners.select(*partner_keys, "t_times", "t_shipping_country"), c("trading_partner_number") == c("t_trading_partner_number"), "left")
        .join(products.select(*product_keys, "p_times"), c("product_number") == c("p_product_number"), "left")
        .join(seasonal, c("last_reported") == c("s_cal_date"), "left")
        .withColumn("wtd_invoiced", reduce(Column.__mul__, times, c("wtd_invoiced")))
    )
    keys = [*([] if purchase_orders else ["asdcitemid"]), "inventory_date", "last_reported", "snapshot.content", "price", "price_nm", "price_pm",
            "w1_invoiced", *partner_keys, "t_shipping_country", *product_keys, *season]
    merged = rows.groupBy(*keys).agg(
        F.sum("wtd_invoiced").alias("wtd_invoiced"), F.min("snapshot.asdcinventoryid").alias("asdcinventoryid"),
        *[F.any_value(k).alias(k) for k in ("shown", "total_wtd_sales_qty", "week_1_sales")])
    narrow = merged.select(
        "inventory_date", "last_reported", F.struct("asdcinventoryid", "content").alias("snapshot"), "shown", *partner_keys, *product_keys,
        *[F.coalesce(c(k), F.lit(0.0)).alias(k) for k in ("price", "price_nm", "price_pm")],
        as_double(zero_fallback(c("total_wtd_sales_qty"), c("wtd_invoiced"))).alias("wtd_sales"),
        as_double(zero_fallback(c("week_1_sales"), c("w1_invoiced"))).alias("w1_sales"),
        F.when(c("t_shipping_country") == F.lit(settings.canada), c(season[0])).otherwise(c(season[1])).alias("moving_seasonal_factor"))
    if purchase_orders:
        narrow = narrow.groupBy(*[k for k in narrow.columns if k != "snapshot"]).agg(F.min("snapshot").alias("snapshot"))

    wide = t.snapshots.select(F.struct("asdcinventoryid", content).alias("snapshot"), *_snapshot_output()).dropDuplicates(["snapshot"])
    full = (narrow.join(wide, "snapshot").join(partners.drop("t_times"), partner_keys, "left").join(products.drop("p_times"), product_keys, "left"))
    return with_calendar_flags(full, latest_date(t.snapshots)).select(*_output(settings))


def _output(settings: Settings) -> list[Column]:
    c = F.col
    return [
        c("inventory_date"), c("last_reported"), c("latest_inventory_date"), c("latest_day"), c("month_end"),
        c("t_trading_partner_type").alias("trading_partner_type"), c("t_is_active").alias("dc_active"),
        c("t_trading_partner_name").alias("dc_name"), c("t_trading_partner_number").alias("dc_number"),
        c("t_shipping_city").alias("dc_city"), c("t_shipping_state").alias("dc_state"),
        c("t_shipping_zip").alias("dc_zip"), c("t_shipping_country").alias("dc_country"),
        c("t_shipping_longitude").alias("dc_longitude"), c("t_shipping_latitude").alias("dc_latitude"),
        *[c("t_" + n).alias(n) for n in ("ipc_region", "ipc_zone", "ipc_zdm", "ipc_rdm", "gln")],
        *[c("p_" + n).alias(n) for n in PRODUCT_COLUMNS],
        c("dc_product_number"), c("mfr_product_number"), c("number_of_stores"),
        operator_label(c("t_shipping_country"), settings).alias("operator"),
        c("pack"), c("pack_size"),
        c("price").alias("lcr_delivered_price"), c("price_nm").alias("lcr_delivered_price_nm"),
        c("price_pm").alias("lcr_delivered_price_pm"), (c("price") * c("total_on_hand_qty")).alias("inventory_value"),
        c("week_start_date"), c("wtd_sales").alias("total_wtd_sales_qty"), c("w1_sales").alias("week_1_sales"),
        *[c(f"week_{i}_sales") for i in range(2, 14)], c("total_on_hand_qty"), c("boh_qty"),
        *[c(m) for m in MEASURES if m not in {f"week_{i}_sales" for i in range(2, 14)}
          | {"total_on_hand_qty", "total_rcvd_wtd", "last_rcvd_qty"}],
        *[c(f"po{n}_{x}") for n in range(1, 6) for x in ("number", "quantity", "req_date", "dlv_date")],
        c("total_rcvd_wtd"), c("last_rcvd_qty"),
        c("last_rcvd_date"), c("last_rcvd_trx_date"), c("inventory_status"), c("max_allowed_qty"),
        c("moving_seasonal_factor"),
    ]


def inventory_daily(t: Tables, settings: Settings = DEFAULT) -> DataFrame:
    """97-column daily position over the daily snapshot feed, all invoices behind W1 and WTD."""
    return _position(t, settings, purchase_orders=False)


def inventory_daily_po(t: Tables, settings: Settings = DEFAULT) -> DataFrame:
    """The position over the purchase-order snapshot feed: mapped invoices only, no item key, distinct rows."""
    return _position(t, settings, purchase_orders=True)


def carried_rows(t: Tables, settings: Settings = DEFAULT) -> DataFrame:
    """Carried snapshots: each carry-forward day joined to its series' live snapshots on ``last_reported``.

    All snapshot columns are kept, plus ``age_days``.
    """
    live = live_snapshots(t.snapshots, t.item_mapping, t.snapshot_deletes, settings)
    carried = carry_forward(live, calendar_dates(t.snapshots), settings.lookback_days)
    return _with_age(carried_snapshots(carried, live))


def _with_age(carried: DataFrame) -> DataFrame:
    return carried.withColumn("age_days", F.datediff(F.col("inventory_date"), F.col("last_reported")))


def repaired_sales(t: Tables, settings: Settings = DEFAULT) -> DataFrame:
    """Per carried snapshot: reported and repaired W1 and WTD, with all invoices counted."""
    carried = carried_rows(t, settings)
    sales = snapshot_invoice_sales(t, mapped_only=False)
    return (
        carried.join(sales, ["asdcitemid", "inventory_date"], "left")
        .select(
            "inventory_date", "asdcinventoryid", "asdcitemid",
            week_start(F.col("inventory_date")).alias("week_start_date"),
            F.col("week_1_sales").alias("reported_week_1"),
            as_double(zero_fallback(F.col("week_1_sales"), F.col("w1_invoiced"))).alias("week_1_sales"),
            F.col("total_wtd_sales_qty").alias("reported_wtd"),
            as_double(zero_fallback(F.col("total_wtd_sales_qty"), F.col("wtd_invoiced")))
            .alias("total_wtd_sales_qty"),
        )
    )


def seasonal_factor_pick(t: Tables, settings: Settings = DEFAULT) -> DataFrame:
    """Seasonal factor per carried product, DC and day, Canadian or default by the DC's country."""
    live = live_snapshots(t.snapshots, t.item_mapping, t.snapshot_deletes, settings)
    carried = carry_forward(live, calendar_dates(t.snapshots), settings.lookback_days)
    partners = t.partners.select(F.col("trading_partner_number").alias("_tp"), "shipping_country")
    seasonal = t.seasonal.withColumnRenamed("cal_date", "last_reported")
    return (
        carried.join(partners, F.col("trading_partner_number") == F.col("_tp"), "left")
        .join(seasonal, "last_reported", "left")
        .select("inventory_date", "trading_partner_number", "product_number", "last_reported",
                F.when(F.col("shipping_country") == F.lit(settings.canada), F.col("cad_moving_seasonal_factor"))
                .otherwise(F.col("moving_seasonal_factor")).alias("moving_seasonal_factor"))
    )


def stale_dc_items(t: Tables, settings: Settings = DEFAULT) -> DataFrame:
    """DC items whose latest live snapshot is older than the look-back on the feed's latest day."""
    live = live_snapshots(t.snapshots, t.item_mapping, t.snapshot_deletes, settings)
    latest = t.snapshots.agg(F.max("inventory_date").alias("_latest"))
    return (
        live.groupBy("asdcitemid", "product_number", "trading_partner_number")
        .agg(F.max("inventory_date").alias("last_reported"))
        .crossJoin(F.broadcast(latest))
        .select("asdcitemid", "product_number", "trading_partner_number", "last_reported",
                F.datediff(F.col("_latest"), F.col("last_reported")).alias("days_since"))
        .withColumn("stale", F.col("days_since") > F.lit(settings.lookback_days))
    )


def current_dc_position(t: Tables, settings: Settings = DEFAULT) -> DataFrame:
    """Carried snapshots of the feed's latest reporting day.

    That day is looked up first, so that the scan reads only the snapshots that can stand for it.
    """
    day = t.snapshots.agg(F.max("inventory_date")).first()[0]
    recent = t.snapshots.where(F.col("inventory_date") >= F.date_sub(F.lit(day).cast("date"), settings.lookback_days))
    live = live_snapshots(recent, t.item_mapping, t.snapshot_deletes, settings)
    today = calendar_dates(recent).where(F.col("inventory_date") == F.lit(day).cast("date"))
    return (
        _with_age(carried_snapshots(carry_forward(live, today, settings.lookback_days), live))
        .select("trading_partner_number", "product_number", "asdcitemid", "asdcinventoryid",
                "last_reported", "age_days",
                as_double(zero_fill(F.col("total_on_hand_qty"))).alias("total_on_hand_qty"),
                as_double(balance_on_hand(F.col("boh_qty"), F.col("total_on_hand_qty"), F.col("commit_qty"),
                                          F.col("unavailable_qty"))).alias("boh_qty"))
    )
