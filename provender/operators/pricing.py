"""Contract prices: monthly means, adjacent months and latest-date prices.

A contract price applies in the calendar month it starts. Monthly groups are
keyed by buyer, product, month and currency; reports join them without the
currency, so two currencies give two rows. Means are computed from exact
decimal sums, cast to double once and divided once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from provender.config import DEFAULT, Settings
from provender.functions.columns import base_currency, blank_default, exact_mean, month_start
from provender.operators.feeds import invoice_lines_latest
from provender.operators.temporal_joins import join_latest


def monthly_landed_cost(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Mean of the distinct landed costs per buyer, known product, month and currency.

    A NULL landed cost counts as 0. The product key is the product table's own
    number, NULL when the price names an unknown product.
    """
    known = products.select(F.col("product_number").alias("_known")).distinct()
    rows = (
        prices.join(known, prices["product_number"] == known["_known"], "left")
        .select(
            "procurer_number",
            F.col("_known").alias("product_number"),
            month_start(F.col("start_date")).alias("reporting_month"),
            "currency",
            F.coalesce(F.col("landed_cost_total"), F.lit(0).cast("decimal(18,4)")).alias("landed"),
        )
        .distinct()
    )
    return rows.groupBy("procurer_number", "product_number", "reporting_month", "currency").agg(
        exact_mean(F.col("landed")).alias("contract_delivered_price")
    )


def monthly_delivered_price(prices: DataFrame) -> DataFrame:
    """Plain mean of ``delivered_price`` per buyer, product, month and currency (NULL skipped)."""
    return prices.groupBy(
        F.col("procurer_number").alias("buyer_number"),
        "product_number",
        month_start(F.col("start_date")).alias("reporting_month"),
        "currency",
    ).agg(exact_mean(F.col("delivered_price")).alias("contract_delivered_price"))


def price_neighbourhood(monthly: DataFrame) -> DataFrame:
    """This month's, next month's and previous month's price groups per buyer, product and month.

    One row per combination of a group of the month (or none), of the next
    month (or none) and of the previous month (or none), for every month that
    is next to or equal to some priced month. Columns ``price``, ``price_nm``
    and ``price_pm`` are NULL when absent; ``priced`` tells whether the month
    itself has a group. Missing months are never skipped over.

    Each group is emitted once per role (its own month, as the next month of
    the month before, as the previous month of the month after) and regrouped
    by month, so the monthly aggregate is computed once. A regrouped key holds
    at most three entries per currency.
    """
    k = ["buyer_number", "product_number"]
    g = monthly.where(
        F.col("buyer_number").isNotNull() & F.col("product_number").isNotNull()
        & F.col("reporting_month").isNotNull()
    )
    entry = F.struct(F.col("contract_delivered_price").alias("p"))
    m = F.col("reporting_month")
    roles = F.array(*[
        F.struct(month.alias("reporting_month"), F.lit(role).alias("role"), entry.alias("e"))
        for role, month in ((0, m), (1, F.add_months(m, -1)), (2, F.add_months(m, 1)))
    ])
    tagged = g.select(*k, F.explode(roles).alias("t")).select(*k, "t.*")
    grouped = tagged.groupBy(*k, "reporting_month").agg(
        *[F.collect_list(F.when(F.col("role") == role, F.col("e"))).alias(name)
          for role, name in ((0, "_cur"), (1, "_nm"), (2, "_pm"))])
    none = F.array(F.struct(F.lit(None).cast("double").alias("p")))

    def options(c: str):
        return F.when(F.size(c) > 0, F.col(c)).otherwise(none)

    return (
        grouped.withColumn("priced", F.size("_cur") > 0)
        .select(*k, "reporting_month", "priced", F.explode(options("_cur")).alias("_c"), "_nm", "_pm")
        .select(*k, "reporting_month", "priced", "_c", F.explode(options("_nm")).alias("_n"), "_pm")
        .select(*k, "reporting_month", "priced", F.col("_c.p").alias("price"), F.col("_n.p").alias("price_nm"),
                F.explode(options("_pm")).alias("_p"))
        .select(*k, "reporting_month", "priced", "price", "price_nm", F.col("_p.p").alias("price_pm"))
    )


def adjacent_month_prices(monthly: DataFrame) -> DataFrame:
    """Price, next-month price and previous-month price for each priced buyer, product and month."""
    on = ["buyer_number", "product_number", "reporting_month"]
    return price_neighbourhood(monthly).where(F.col("priced")).select(
        *on, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("price", "price_nm", "price_pm")])


def price_change_history(monthly: DataFrame) -> DataFrame:
    """Change of the monthly price against the latest earlier priced month, per buyer, product and currency."""
    k = ["buyer_number", "product_number", "currency"]
    g = monthly.where(
        F.col("buyer_number").isNotNull() & F.col("product_number").isNotNull()
        & F.col("reporting_month").isNotNull() & F.col("currency").isNotNull()
        & F.col("contract_delivered_price").isNotNull()
    )
    w = Window.partitionBy(*k).orderBy("reporting_month")
    return g.select(
        *k, "reporting_month", F.col("contract_delivered_price").alias("price"),
        F.lag("reporting_month").over(w).alias("prev_month"),
        F.lag("contract_delivered_price").over(w).alias("prev_price"),
    ).withColumn("change", F.col("price") - F.col("prev_price"))


def _on_latest_day(per_day: DataFrame, keys: list[str], date_col: str) -> DataFrame:
    """The rows of each group's greatest date; ``per_day`` is aggregated already, so groups are short."""
    latest = F.max(date_col).over(Window.partitionBy(*keys))
    return per_day.withColumn("_latest", latest).where(F.col(date_col) == F.col("_latest")).drop("_latest")


def latest_fob(category_prices: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Mean delivered price on each buyer's and category's latest pricing date.

    The latest date is found first; sellers that are NULL or look like
    redistributors are dropped afterwards, so a day priced only by them gives
    no row. Rows are aggregated per day first, and the latest day is picked from those.
    """
    keys = ["buyer_number", "category_l4"]
    cp = category_prices.where(F.col("pricing_start_date") >= F.lit(settings.cutoff)).dropna(subset=keys)
    kept = F.col("seller_number").isNotNull() & ~F.col("seller_number").like(settings.redistributor_pattern)
    per_day = cp.groupBy(*keys, "pricing_start_date", "buyer_name").agg(
        F.sum(F.when(kept, F.col("delivered_price"))).alias("_s"),
        F.count(F.when(kept, F.col("delivered_price"))).alias("_n"),
        F.count(F.when(kept, F.lit(1))).alias("_rows"),
    )
    return (
        _on_latest_day(per_day, keys, "pricing_start_date")
        .groupBy("buyer_number", "buyer_name", "category_l4")
        .agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n"), F.sum("_rows").alias("_rows"))
        .where(F.col("_rows") > 0)
        .select("buyer_number", "buyer_name", "category_l4",
                F.try_divide(F.col("_s").cast("double"), F.col("_n")).alias("fob"))
    )


def latest_invoice_day_prices(fact: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """COGS and store sell price from the lines of each DC's and category's latest invoice date.

    Over enriched invoice lines on or after the cutoff: per (DC, category) the
    latest invoice date, then its lines whose DC does not look like a
    redistributor. Per (DC, DC name, category): ``cogs`` is the mean contract
    price (unpriced lines count as 0) and ``avgsellprice`` total cost over total
    quantity, 0 when the quantity sums to 0.
    """
    keys = ["dc_number", "category_l4"]
    f = fact.where(F.col("invoice_date") >= F.lit(settings.cutoff)).dropna(subset=keys)
    per_day = (
        f.where(~F.col("dc_number").like(settings.redistributor_pattern))
        .groupBy(*keys, "invoice_date", "dc_name")
        .agg(
            F.sum("lcr_delivered_price").alias("_p"),
            F.count("lcr_delivered_price").alias("_n"),
            F.sum("delivered_cost").alias("_cost"),
            F.sum("delivered_quantity").alias("_qty"),
        )
    )
    agg = (
        _on_latest_day(per_day, keys, "invoice_date")
        .groupBy("dc_number", "dc_name", "category_l4")
        .agg(F.sum("_p").alias("_p"), F.sum("_n").alias("_n"),
             F.sum("_cost").alias("_cost"), F.sum("_qty").alias("_qty"))
    )
    return agg.select(
        "dc_number", "dc_name", "category_l4",
        F.try_divide(F.col("_p"), F.col("_n")).alias("cogs"),
        F.when(F.col("_qty") == 0, F.lit(0.0))
        .otherwise(F.try_divide(F.col("_cost").cast("double"), F.col("_qty").cast("double")))
        .alias("avgsellprice"),
    )


def contract_price_list(prices: DataFrame, products: DataFrame, partners: DataFrame) -> DataFrame:
    """Every contract price with the names of its buyer, seller and manufacturer; each distinct row once.

    One list of partner names serves all three roles. Prices stay without a
    match, and a partner with two names gives a row for each.
    """
    names = partners.select("trading_partner_number", "trading_partner_name").distinct()
    made_by = products.select(F.col("product_number").alias("_product"), "manufacturer_number").distinct()
    listed = prices.join(made_by, F.col("product_number") == F.col("_product"), "left")
    for role, number in (("buyer", "procurer_number"), ("seller", "seller_number"), ("manufacturer", "manufacturer_number")):
        of_role = names.toDF(f"_{role}", f"{role}_name")
        listed = listed.join(of_role, F.col(number) == F.col(f"_{role}"), "left")
    return listed.select("procurer_number", "buyer_name", "seller_number", "seller_name", "product_number", "manufacturer_number",
                         "manufacturer_name", "currency", "start_date", "landed_cost_total", "delivered_price").distinct()


def invoice_line_margin(invoices: DataFrame, deletes: DataFrame, item_mapping: DataFrame, partners: DataFrame, prices: DataFrame,
                        max_age_days: int = 90, settings: Settings = DEFAULT) -> DataFrame:
    """Margin of each current invoice line over the latest contract price in force on its date.

    A price counts for its buying DC, product and the DC's currency, for at most
    ``max_age_days`` days; several on one day are averaged. Lines without one stay,
    with NULL in its place.
    """
    lines = invoice_lines_latest(
        invoices.select("asinvoiceid", "asdcitemid", "invoice_date", "delivered_quantity", "delivered_cost", "loaded_at"), deletes)
    named = item_mapping.select("asdcitemid", blank_default(F.col("extid"), settings.placeholder).alias("product_number"),
                                blank_default(F.col("dcextid"), settings.placeholder).alias("dc_number")).distinct()
    canadian = partners.where(F.col("shipping_country") == settings.canada).select(F.col("trading_partner_number").alias("dc_number"), "shipping_country").distinct()
    sold = (lines.join(named, "asdcitemid").join(canadian, "dc_number", "left")
            .withColumn("currency", base_currency(F.col("shipping_country"), settings)))
    per_day = (prices.where(F.col("delivered_price").isNotNull())
               .groupBy(F.col("procurer_number").alias("dc_number"), "product_number", F.upper("currency").alias("currency"), F.col("start_date").alias("price_date"))
               .agg(exact_mean(F.col("delivered_price")).alias("contract_price")))
    value = F.col("contract_price") * F.col("delivered_quantity").cast("double")
    return join_latest(sold, per_day, ["dc_number", "product_number", "currency"], "invoice_date", "price_date", max_age_days).select(
        "asinvoiceid", "product_number", "dc_number", "invoice_date", "currency", "price_date", "contract_price",
        value.alias("contract_value"), (F.col("delivered_cost").cast("double") - value).alias("margin"))
