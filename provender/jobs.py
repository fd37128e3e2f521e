"""Runnable jobs: one function per report or operator, each taking ``(spark, root)``.

``root`` is the folder that holds the input feeds (see
``provender.sources.tables``). Every job reads whole tables and returns a
DataFrame; jobs that store results (the invoice fact and the streaming jobs)
keep them under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from provender.config import DEFAULT
from provender.functions.columns import as_double
from provender.operators import (approx, demand, feeds, inventory, items, pricing, quality, replenishment, sales,
                                 suggestions)
from provender.operators.temporal import (calendar_dates, carry_forward, date_spine as spine,
                                         reporting_calendar as calendar_of)
from provender.plans import inventory_daily as daily
from provender.plans.invoice_fact import build_invoice_fact, invoice_fact_columns, priced_invoice_lines
from provender.plans.item_master import item_master as build_item_master
from provender.sources import store
from provender.sources.storage import job_dir
from provender.sources.tables import Tables, path_exists, table_path
from provender.streaming import jobs as streams

LIVE_INVOICE_COLUMNS = ["asinvoiceid", "ascustomerid", "asdcitemid", "invoice_date", "delivered_quantity",
                        "delivered_cost", "restaurant_number", "product_number", "dc_number"]


def _tables(spark: SparkSession, root: str, snapshots: str = "dc_inventory") -> Tables:
    return Tables(spark, root, snapshots)


def _fact_store(spark: SparkSession, root: str) -> str:
    return job_dir(spark, "invoice_fact", root)


def _fact(spark: SparkSession, root: str) -> DataFrame:
    """The enriched invoice fact: the stored one, brought up to date, when it exists, else built in the plan."""
    location = _fact_store(spark, root)
    if store.stored_fact_exists(spark, location):
        store.refresh_invoice_fact(spark, _tables(spark, root), location)
        return store.scan_invoice_fact(spark, location)
    return invoice_fact_columns(build_invoice_fact(_tables(spark, root)))


# ---- feeds ---------------------------------------------------------------------------------------

def live_invoices(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return feeds.live_invoices(t.invoices, t.customer_mapping, t.item_mapping, t.invoice_deletes).select(
        *LIVE_INVOICE_COLUMNS)


def live_snapshots(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return feeds.live_snapshots(t.snapshots, t.item_mapping, t.snapshot_deletes).select(
        "asdcinventoryid", "asdcitemid", "inventory_date", "product_number", "trading_partner_number")


def invoice_lines_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each invoice line, merged batch by batch into a stored table.

    Each run merges the line and tombstone files that arrived since the last
    run (newer ``loaded_at`` wins, tombstones delete, also when they come
    first); progress is checkpointed, so no batch is applied twice.
    """
    return streams.stream_invoice_upsert(spark, root, job_dir(spark, "invoice_lines_latest", root))


def invoice_lines_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """The same table as ``invoice_lines_latest``, recomputed from the whole feeds in one pass."""
    t = _tables(spark, root)
    return feeds.invoice_lines_latest(t.invoices, t.invoice_deletes).select(*t.invoices.columns)


# ---- invoice fact ----------------------------------------------------------------------------------

def invoice_fact(spark: SparkSession, root: str) -> DataFrame:
    """Build the enriched invoice fact, store it as a new generation and read it back."""
    location = _fact_store(spark, root)
    store.materialize_invoice_fact(spark, _tables(spark, root), location)
    return store.scan_invoice_fact(spark, location)


def invoice_fact_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Recompute the stored fact's changed months (all months on first run) and read it back."""
    location = _fact_store(spark, root)
    store.refresh_invoice_fact(spark, _tables(spark, root), location)
    return store.scan_invoice_fact(spark, location)


def stored_invoices_since(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact from the default cutoff on; stores it first when there is none."""
    location = _fact_store(spark, root)
    store.refresh_invoice_fact(spark, _tables(spark, root), location)
    return store.scan_invoice_fact(spark, location, since=DEFAULT.cutoff)


def invoice_contract_value(spark: SparkSession, root: str) -> DataFrame:
    return priced_invoice_lines(_tables(spark, root)).select(
        "asinvoiceid", "product_number", "dc_number", "invoice_month", "lcr_delivered_price", "lcr_inventory_value")


# ---- pricing -----------------------------------------------------------------------------------------

def monthly_landed_cost(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return pricing.monthly_landed_cost(t.prices, t.products)


def monthly_delivered_price(spark: SparkSession, root: str) -> DataFrame:
    return pricing.monthly_delivered_price(_tables(spark, root).prices)


def adjacent_month_prices(spark: SparkSession, root: str) -> DataFrame:
    return pricing.adjacent_month_prices(pricing.monthly_delivered_price(_tables(spark, root).prices))


def price_change_history(spark: SparkSession, root: str) -> DataFrame:
    return pricing.price_change_history(pricing.monthly_delivered_price(_tables(spark, root).prices))


def latest_fob(spark: SparkSession, root: str) -> DataFrame:
    return pricing.latest_fob(_tables(spark, root).category_prices)


def latest_cogs(spark: SparkSession, root: str) -> DataFrame:
    return pricing.latest_invoice_day_prices(_fact(spark, root)).select(
        "dc_number", "dc_name", "category_l4", "cogs")


def latest_sell_price(spark: SparkSession, root: str) -> DataFrame:
    return pricing.latest_invoice_day_prices(_fact(spark, root)).select(
        "dc_number", "dc_name", "category_l4", "avgsellprice")


def invoice_line_margin(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return pricing.invoice_line_margin(t.invoices, t.invoice_deletes, t.item_mapping, t.partners, t.prices)


def contract_price_list(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return pricing.contract_price_list(t.prices, t.products, t.partners)


# ---- item master -------------------------------------------------------------------------------------

def parent_market(spark: SparkSession, root: str) -> DataFrame:
    return items.parent_markets(_tables(spark, root).stores)


def item_universe(spark: SparkSession, root: str) -> DataFrame:
    return items.item_universe(_fact(spark, root))


def item_universe_ordered(spark: SparkSession, root: str) -> DataFrame:
    return items.item_universe_ordered(_fact(spark, root))


def compartment_type(spark: SparkSession, root: str) -> DataFrame:
    return items.compartment_type(_tables(spark, root).products)


def open_store_count(spark: SparkSession, root: str) -> DataFrame:
    return items.open_store_count(_tables(spark, root).stores)


def market_names(spark: SparkSession, root: str) -> DataFrame:
    return items.market_names(_tables(spark, root).stores)


def country_labels(spark: SparkSession, root: str) -> DataFrame:
    from provender.functions.columns import base_currency, operator_label
    p = _tables(spark, root).partners
    return p.select("trading_partner_number", "shipping_country",
                    operator_label(F.col("shipping_country")).alias("operator"),
                    base_currency(F.col("shipping_country")).alias("unit_base_currency"))


def item_master(spark: SparkSession, root: str) -> DataFrame:
    """Item master over the stored invoice fact when one exists, else over a fact built in the plan."""
    t = _tables(spark, root)
    return build_item_master(_fact(spark, root), t.category_prices, t.products, t.stores)


# ---- daily position ----------------------------------------------------------------------------------

def reporting_calendar(spark: SparkSession, root: str) -> DataFrame:
    return calendar_of(_tables(spark, root).snapshots)


def date_spine(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    live = feeds.live_snapshots(t.snapshots, t.item_mapping, t.snapshot_deletes)
    return spine(live, calendar_of(t.snapshots))


def carry_forward_days(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    live = feeds.live_snapshots(t.snapshots, t.item_mapping, t.snapshot_deletes)
    return carry_forward(live, calendar_dates(t.snapshots), DEFAULT.lookback_days)


def carry_forward_stored(spark: SparkSession, root: str) -> DataFrame:
    """The same days as ``carry_forward_days``, stored; only days that new, late or deleted snapshots affect are recomputed."""
    location = job_dir(spark, "carried_days", root)
    manifest = store.refresh_carried_days(spark, _tables(spark, root), location)
    return store.scan_parts(spark, location, manifest, "day")


def carried_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return daily.carried_rows(_tables(spark, root)).select(
        "inventory_date", "trading_partner_number", "product_number", "last_reported", "asdcinventoryid",
        "asdcitemid", "age_days")


def prior_week_sales(spark: SparkSession, root: str) -> DataFrame:
    return daily.repaired_sales(_tables(spark, root)).select(
        "inventory_date", "asdcinventoryid", "asdcitemid", "reported_week_1", "week_1_sales")


def week_to_date_sales(spark: SparkSession, root: str) -> DataFrame:
    return daily.repaired_sales(_tables(spark, root)).select(
        "inventory_date", "asdcinventoryid", "asdcitemid", "reported_wtd", "total_wtd_sales_qty")


def balance_on_hand(spark: SparkSession, root: str) -> DataFrame:
    s = _tables(spark, root).snapshots
    return s.select("asdcinventoryid", "inventory_date", as_double(inventory.boh_expr()).alias("boh_qty"))


def stock_measures(spark: SparkSession, root: str) -> DataFrame:
    return inventory.stock_measures(_tables(spark, root).snapshots)


def seasonal_factor_pick(spark: SparkSession, root: str) -> DataFrame:
    return daily.seasonal_factor_pick(_tables(spark, root))


def open_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return inventory.open_purchase_orders(feeds.live_snapshots(t.snapshots, t.item_mapping, t.snapshot_deletes))


def stale_dc_items(spark: SparkSession, root: str) -> DataFrame:
    return daily.stale_dc_items(_tables(spark, root))


def current_dc_position(spark: SparkSession, root: str) -> DataFrame:
    return daily.current_dc_position(_tables(spark, root))


def inventory_daily(spark: SparkSession, root: str) -> DataFrame:
    return daily.inventory_daily(_tables(spark, root))


def inventory_daily_po(spark: SparkSession, root: str) -> DataFrame:
    """The purchase-order variant; reads ``dc_inv_po`` when present, else the daily snapshot feed."""
    return daily.inventory_daily_po(_order_feed(spark, root))


def daily_stock_value(spark: SparkSession, root: str) -> DataFrame:
    d = daily.inventory_daily(_tables(spark, root))
    return d.groupBy("inventory_date", "dc_number").agg(
        F.sum("inventory_value").alias("inventory_value"), F.sum("boh_qty").alias("boh"),
        F.sum("total_on_hand_qty").alias("on_hand"), F.countDistinct("product_number").alias("products"))


def month_end_stock_value(spark: SparkSession, root: str) -> DataFrame:
    d = daily.inventory_daily(_tables(spark, root)).where(F.col("month_end") == F.lit("Y"))
    return d.groupBy("inventory_date", "dc_number", "category_l4").agg(
        F.sum("inventory_value").alias("inventory_value"), F.sum("total_on_hand_qty").alias("on_hand"),
        F.sum("boh_qty").alias("boh"), F.count(F.lit(1)).alias("rows"))


def sales_repair_audit(spark: SparkSession, root: str) -> DataFrame:
    r = daily.repaired_sales(_tables(spark, root))
    w1_missing = F.coalesce(F.col("reported_week_1"), F.lit(0)) == 0
    wtd_missing = F.coalesce(F.col("reported_wtd"), F.lit(0)) == 0
    return r.groupBy("week_start_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(w1_missing, 1)).alias("w1_missing"),
        F.count(F.when(w1_missing & (F.col("week_1_sales") != 0), 1)).alias("w1_repaired"),
        F.count(F.when(wtd_missing, 1)).alias("wtd_missing"),
        F.count(F.when(wtd_missing & (F.col("total_wtd_sales_qty") != 0), 1)).alias("wtd_repaired"),
    )


# ---- sales rollups -----------------------------------------------------------------------------------

def weekly_item_sales(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return sales.item_sales(t.invoices, t.invoice_deletes, by="week")


def daily_item_sales(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return sales.item_sales(t.invoices, t.invoice_deletes, by="day")


def dc_category_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.dc_category_monthly_sales(_fact(spark, root))


def contract_price_variance(spark: SparkSession, root: str) -> DataFrame:
    return sales.contract_price_variance(_fact(spark, root))


def contract_price_coverage(spark: SparkSession, root: str) -> DataFrame:
    return sales.contract_price_coverage(_fact(spark, root))


def store_monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    return sales.store_monthly_spend(_fact(spark, root))


def store_demand_by_market(spark: SparkSession, root: str) -> DataFrame:
    return sales.store_demand_by_market(_fact(spark, root))


# ---- data quality --------------------------------------------------------------------------------------

def crosswalk_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.crosswalk_gaps(t.invoices, t.snapshots, t.customer_mapping, t.item_mapping)


def tombstone_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.tombstone_audit(t.invoice_deletes, t.invoices, t.snapshot_deletes, t.snapshots)


def duplicate_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_invoice_lines(_tables(spark, root).invoices)


def late_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_invoice_lines(_tables(spark, root).invoices)


# ---- sketches, samples, outliers -----------------------------------------------------------------------

def _live(t: Tables) -> DataFrame:
    return feeds.live_invoices(t.invoices, t.customer_mapping, t.item_mapping, t.invoice_deletes)


def approx_stores_per_item(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_stores_per_item(_live(_tables(spark, root)))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_price_quantiles(_fact(spark, root))


def store_reach_by_span(spark: SparkSession, root: str) -> DataFrame:
    """Stores reached per category over any span of months, from summaries kept beside the stored fact."""
    location = _fact_store(spark, root)
    manifest = store.refresh_invoice_fact(spark, _tables(spark, root), location)
    return approx.store_reach_by_span(store.monthly_summary(spark, location, manifest, "category_stores", approx.monthly_store_sketches))


def heavy_items_per_dc(spark: SparkSession, root: str) -> DataFrame:
    return approx.heavy_items_per_dc(_live(_tables(spark, root)))


def invoice_sample_by_dc(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of each DC's live invoice lines, the same rows for the same seed."""
    return approx.sample_by_group(live_invoices(spark, root), "dc_number", fraction, seed)


def invoice_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    return approx.price_outliers(_live(_tables(spark, root)))


# ---- demand --------------------------------------------------------------------------------------------

def weekly_demand_series(spark: SparkSession, root: str, until_last_complete_week: bool = False) -> DataFrame:
    t = _tables(spark, root)
    weekly = sales.item_sales(t.invoices, t.invoice_deletes, by="week")
    if not until_last_complete_week:
        return demand.weekly_series(weekly)
    last = demand.last_complete_week(t.invoices)
    weekly = weekly.join(F.broadcast(last), F.col("week_start_date") <= F.col("last_week"), "left_semi")
    return demand.weekly_series(weekly, until=last)


def weekly_demand_smoothing(spark: SparkSession, root: str) -> DataFrame:
    return demand.exponential_smoothing(weekly_demand_series(spark, root), alpha=0.3).select(
        "asdcitemid", "week_start_date", "quantity", "smoothed")


def weekly_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The next four weeks of each DC item with at least 26 weeks of history."""
    return demand.forecast_weekly_demand(*forecast_inputs(spark, root))


def forecast_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Weekly series, up to the last complete week, of the items with enough history, and the weeks' seasonal factors."""
    t = _tables(spark, root)
    lasting = demand.items_with_history(sales.item_sales(t.invoices, t.invoice_deletes, by="week"))
    series = weekly_demand_series(spark, root, until_last_complete_week=True)
    return series.join(lasting, "asdcitemid", "left_semi"), demand.weekly_factors(t.seasonal)


def _order_feed(spark: SparkSession, root: str) -> Tables:
    """The tables with the purchase-order snapshot feed, or the daily one where that is missing."""
    name = "dc_inv_po" if path_exists(spark, table_path(spark, root, "dc_inv_po")) else "dc_inventory"
    return _tables(spark, root, snapshots=name)


def _item_days(spark: SparkSession, root: str) -> DataFrame:
    t = _order_feed(spark, root)
    return replenishment.item_days(t.snapshots, t.snapshot_deletes)


def stockout_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each DC item runs out of stock within two weeks, learned from all items' past."""
    examples = demand.stockout_examples(_item_days(spark, root))
    return demand.stockout_risk(examples, demand.fit_stockout_model(examples))


def stockout_episodes(spark: SparkSession, root: str) -> DataFrame:
    return replenishment.stockout_episodes(_item_days(spark, root))


def purchase_order_slippage(spark: SparkSession, root: str) -> DataFrame:
    t = _order_feed(spark, root)
    return replenishment.purchase_order_slippage(t.snapshots, t.snapshot_deletes)


def replenishment_plan(spark: SparkSession, root: str) -> DataFrame:
    t = _order_feed(spark, root)
    return replenishment.replenishment_plan(t.snapshots, t.snapshot_deletes, t.item_mapping)


def stockout_open_orders(spark: SparkSession, root: str) -> DataFrame:
    return replenishment.stockout_open_orders(stockout_episodes(spark, root), purchase_order_slippage(spark, root))


def manufacturer_delivery_record(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return replenishment.manufacturer_delivery_record(purchase_order_slippage(spark, root), t.item_mapping, t.products)


def stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _order_feed(spark, root)
    return replenishment.stock_reconciliation(t.snapshots, t.snapshot_deletes)


def crosswalk_suggestions(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return suggestions.crosswalk_suggestions(t.invoices, t.item_mapping, t.products)


# ---- streaming -----------------------------------------------------------------------------------------

def stream_live_invoices(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_live_invoices(spark, root, job_dir(spark, "stream_live_invoices", root))


def stream_invoice_upsert(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_invoice_upsert(spark, root, job_dir(spark, "stream_invoice_upsert", root))


def stream_daily_item_sales(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_daily_item_sales(spark, root, job_dir(spark, "stream_daily_item_sales", root))


def stream_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_latest_snapshot(spark, root, job_dir(spark, "stream_latest_snapshot", root))


def stream_hourly_load_volume(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_hourly_load_volume(spark, root, job_dir(spark, "stream_hourly_load_volume", root))
