"""Stock balances over time, stock-outs, purchase orders that move, and what to order next.

All functions read the purchase-order snapshot feed, whose rows may be
repeated, sent again under a new id, or lack the figures behind a balance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from provender.config import DEFAULT, Settings
from provender.functions.columns import blank_default, month_start, week_start
from provender.operators.temporal_joins import join_overlapping

SALES = [f"week_{n}_sales" for n in range(1, 14)]


def known_balance() -> Column:
    """Reported balance unless NULL or 0, else on hand less committed and unavailable stock; NULL when unknown."""
    return F.coalesce(F.when(F.col("boh_qty") != 0, F.col("boh_qty")),
                      F.col("total_on_hand_qty") - F.col("commit_qty") - F.col("unavailable_qty"))


def _order_number(n: int) -> Column:
    """Slot ``n``'s order number in upper case without outer blanks; NULL when nothing is left."""
    number = F.upper(F.trim(F.col(f"po{n}_num")))
    return F.when(number != "", number)


def _weekly_demand() -> Column:
    """Mean of the 13 reported weeks, without unknown ones and without a last week of 0 (not reported yet)."""
    known = F.array_compact(F.array(F.when(F.col(SALES[0]) != 0, F.col(SALES[0])), *[F.col(c) for c in SALES[1:]]))
    total = F.aggregate(known, F.lit(0).cast("decimal(28,4)"), lambda s, x: (s + x).cast("decimal(28,4)"))
    return F.when(F.size(known) > 0, total.cast("double") / F.size(known)).otherwise(0.0)


def _on_order() -> Column:
    return sum((F.when(_order_number(n).isNotNull(), F.coalesce(F.col(f"po{n}_qty"), F.lit(0))).otherwise(0)
                for n in range(1, 6)), F.lit(0)).cast("double")


def _live(snapshots: DataFrame, deletes: DataFrame) -> DataFrame:
    return snapshots.join(deletes.select("asdcinventoryid"), "asdcinventoryid", "left_anti")


def item_days(snapshots: DataFrame, deletes: DataFrame) -> DataFrame:
    """One row per DC item and day with a known balance: ``balance``, ``on_order`` and ``weekly_demand``.

    Of several snapshots of a day the one loaded last counts, then the one with the smallest id.
    """
    rows = _live(snapshots, deletes).select(
        "asdcitemid", "inventory_date", F.struct("loaded_at", -F.col("asdcinventoryid")).alias("_order"),
        F.struct(known_balance().cast("double").alias("balance"), _on_order().alias("on_order"),
                 _weekly_demand().alias("weekly_demand")).alias("_v")).where(F.col("_v.balance").isNotNull())
    return (rows.groupBy("asdcitemid", "inventory_date").agg(F.max_by("_v", "_order").alias("_v"))
            .select("asdcitemid", "inventory_date", "_v.*"))


def stockout_episodes(days: DataFrame, max_gap: int = DEFAULT.lookback_days) -> DataFrame:
    """Each run of item-days with a balance at or below 0: its first and last day, length, and the day stock was back.

    A gap of more than ``max_gap`` days to the item's next day ends an episode
    with no known day of return (NULL).
    """
    item = Window.partitionBy("asdcitemid").orderBy("inventory_date")
    day, out = F.col("inventory_date"), F.col("balance") <= 0
    following = F.lead("inventory_date").over(item)
    goes_on = F.lag(out).over(item) & (F.datediff(day, F.lag("inventory_date").over(item)) <= max_gap)
    marked = days.select("asdcitemid", "inventory_date", out.alias("_out"),
                         F.when(F.datediff(following, day) <= max_gap, following).alias("_next"),
                         (out & ~F.coalesce(goes_on, F.lit(False))).cast("int").alias("_starts"))
    return (marked.withColumn("_episode", F.sum("_starts").over(item)).where("_out")
            .groupBy("asdcitemid", "_episode")
            .agg(F.min("inventory_date").alias("start_date"), F.max("inventory_date").alias("last_out_date"),
                 F.max_by("_next", "inventory_date").alias("back_date"))
            .select("asdcitemid", "start_date", "last_out_date", "back_date",
                    (F.datediff("last_out_date", "start_date") + 1).alias("days_out")))


def purchase_order_slippage(snapshots: DataFrame, deletes: DataFrame) -> DataFrame:
    """First and last delivery date and quantity of each DC item's purchase orders, and the days they slipped.

    An order is listed in any of five slots on every day that it is open. The
    first value is that of the earliest day that gives one (the least, if that
    day gives several), the last that of the latest day (the greatest).
    """
    slots = F.array(*[F.struct(_order_number(n).alias("po_number"), F.col(f"po{n}_dlv_date").alias("dlv"),
                               F.col(f"po{n}_qty").alias("qty")) for n in range(1, 6)])
    listed = (_live(snapshots, deletes).select("asdcitemid", "inventory_date", F.explode(slots).alias("s"))
              .select("asdcitemid", "inventory_date", "s.*").where(F.col("po_number").isNotNull()))

    def dated(value: str) -> Column:
        return F.when(F.col(value).isNotNull(), F.struct("inventory_date", value))

    ends = listed.groupBy("asdcitemid", "po_number").agg(
        F.min("inventory_date").alias("first_seen"), F.max("inventory_date").alias("last_seen"),
        F.min(dated("dlv"))["dlv"].alias("first_dlv_date"), F.max(dated("dlv"))["dlv"].alias("last_dlv_date"),
        F.min(dated("qty"))["qty"].alias("first_quantity"), F.max(dated("qty"))["qty"].alias("last_quantity"))
    return ends.select("asdcitemid", "po_number", "first_seen", "last_seen", "first_dlv_date", "last_dlv_date",
                       F.datediff("last_dlv_date", "first_dlv_date").alias("slip_days"),
                       "first_quantity", "last_quantity")


def replenishment_plan(snapshots: DataFrame, deletes: DataFrame, item_mapping: DataFrame, cover_weeks: int = 4,
                       settings: Settings = DEFAULT) -> DataFrame:
    """What to order per DC item now: demand of ``cover_weeks`` weeks less balance and open orders, never below 0.

    Uses each item's latest day with a known balance, and leaves out items
    whose latest such day is older than the look-back.
    """
    latest = snapshots.agg(F.max("inventory_date").alias("_latest"))
    last = Window.partitionBy("asdcitemid")
    current = (item_days(snapshots, deletes).withColumn("last_reported", F.max("inventory_date").over(last))
               .where("inventory_date = last_reported").crossJoin(F.broadcast(latest))
               .where(F.datediff("_latest", "last_reported") <= settings.lookback_days))
    named = item_mapping.select(
        "asdcitemid", blank_default(F.col("extid"), settings.placeholder).alias("product_number"),
        blank_default(F.col("dcextid"), settings.placeholder).alias("trading_partner_number")).distinct()
    needed = cover_weeks * F.col("weekly_demand") - F.col("balance") - F.col("on_order")
    return current.join(named, "asdcitemid").select(
        "asdcitemid", "product_number", "trading_partner_number", "last_reported", "balance", "on_order",
        "weekly_demand", F.greatest(needed, F.lit(0.0)).alias("order_quantity"))


def stockout_open_orders(episodes: DataFrame, orders: DataFrame) -> DataFrame:
    """Each stock-out with the purchase orders of its item that were open during it, one row without an order if none was.

    ``overdue`` tells whether an order had first been promised for the day the
    stock-out began, or earlier.
    """
    listed = orders.select("asdcitemid", "po_number", "first_seen", "last_seen", "first_dlv_date")
    out = episodes.select("asdcitemid", "start_date", "last_out_date")
    pairs = join_overlapping(out, listed, "asdcitemid", ("start_date", "last_out_date"), ("first_seen", "last_seen"))
    return (out.join(pairs.drop("last_out_date", "first_seen", "last_seen"), ["asdcitemid", "start_date"], "left")
            .select("asdcitemid", "start_date", "last_out_date", "po_number", "shared_days", "first_dlv_date",
                    (F.col("first_dlv_date") <= F.col("start_date")).alias("overdue")))


def manufacturer_delivery_record(orders: DataFrame, item_mapping: DataFrame, products: DataFrame) -> DataFrame:
    """Per manufacturer and month of first promised delivery: orders, and how many came later or smaller.

    An order counts once for each manufacturer of its item's products, and under
    NULL if none is known.
    """
    makers = (item_mapping.select("asdcitemid", F.col("extid").alias("product_number")).join(products, "product_number")
              .select("asdcitemid", "manufacturer_number").where(F.col("manufacturer_number").isNotNull()).distinct())
    return (orders.join(makers, "asdcitemid", "left").groupBy("manufacturer_number", month_start(F.col("first_dlv_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count(F.when(F.col("slip_days") > 0, 1)).alias("late_orders"),
                 F.count(F.when(F.col("last_quantity") < F.col("first_quantity"), 1)).alias("reduced_orders"),
                 F.avg("slip_days").alias("mean_slip_days")))


def stock_reconciliation(snapshots: DataFrame, deletes: DataFrame) -> DataFrame:
    """Weekly stock account per DC item: what opening stock, receipts and sales leave unexplained of the closing stock.

    A week runs from Sunday and needs two days with stock, receipts and reported
    sales (0 means not reported). Receipts and sales are to date in the week, so
    their last figures less their first ones are those between the two days.
    """
    figures = {"stock": "total_on_hand_qty", "received": "total_rcvd_wtd", "sold": "total_wtd_sales_qty"}
    known = _live(snapshots, deletes).dropna(subset=list(figures.values())).where("total_wtd_sales_qty != 0")
    days = known.groupBy("asdcitemid", "inventory_date").agg(
        F.max_by(F.struct(*[F.col(c).alias(n) for n, c in figures.items()]), F.struct("loaded_at", -F.col("asdcinventoryid"))).alias("v"))
    weeks = days.groupBy("asdcitemid", week_start(F.col("inventory_date")).alias("week_start_date")).agg(
        F.min("inventory_date").alias("first_date"), F.max("inventory_date").alias("last_date"),
        F.min_by("v", "inventory_date").alias("a"), F.max_by("v", "inventory_date").alias("b")).where("first_date < last_date")
    moved = weeks.select("asdcitemid", "week_start_date", "first_date", "last_date", F.col("a.stock").alias("opening"), F.col("b.stock").alias("closing"),
                         *[(F.col(f"b.{c}") - F.col(f"a.{c}")).cast("decimal(22,4)").alias(c) for c in ("received", "sold")])
    left = F.col("closing") - (F.col("opening") + F.col("received") - F.col("sold"))
    return moved.withColumn("unexplained", left.cast("decimal(22,4)"))
