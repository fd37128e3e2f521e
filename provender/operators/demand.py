"""Weekly demand series, exponential smoothing, forecasts and a stock-out model.

Series are built per DC item from weekly invoiced quantities with the missing
weeks filled with 0, so every per-item step sees one row per week, not per
line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from provender.functions.columns import week_start


def weekly_series(weekly: DataFrame, until: DataFrame | None = None) -> DataFrame:
    """Every week from an item's first to its last week (or to ``until.last_week``), missing weeks 0."""
    bounds = weekly.groupBy("asdcitemid").agg(F.min("week_start_date").alias("_first"),
                                              F.max("week_start_date").alias("_last"))
    if until is not None:
        bounds = bounds.crossJoin(F.broadcast(until)).withColumn("_last", F.greatest("_last", "last_week"))
    weeks = bounds.select("asdcitemid", "_first", F.explode(
        F.sequence(F.col("_first"), F.col("_last"), F.expr("INTERVAL 7 DAYS"))).alias("week_start_date"))
    return (
        weeks.join(weekly.select("asdcitemid", "week_start_date", "quantity"), ["asdcitemid", "week_start_date"],
                   "left")
        .select("asdcitemid", "week_start_date", F.coalesce(F.col("quantity"), F.lit(0.0)).alias("quantity"),
                (F.datediff("week_start_date", "_first") / 7).cast("int").alias("week_index"))
    )


def exponential_smoothing(series: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Adds ``smoothed``: s_0 = q_0, s_t = alpha * q_t + (1 - alpha) * s_(t-1).

    The recursion runs over each item's weeks in order, as one array of a few
    hundred weeks at most, with the same floating-point steps as the definition.
    """
    def step(done, week):
        quantity = week["quantity"]
        previous = F.try_element_at(done, F.lit(-1))
        return F.concat(done, F.array(F.coalesce(alpha * quantity + (1.0 - alpha) * previous, quantity)))

    weeks = F.array_sort(F.collect_list(F.struct("week_index", "week_start_date", "quantity")))
    nothing = F.array().cast("array<double>")
    return (series.groupBy("asdcitemid").agg(weeks.alias("_w"))
            .withColumn("_s", F.aggregate("_w", nothing, step))
            .select("asdcitemid", F.explode(F.arrays_zip("_w", "_s")).alias("_z"))
            .select("asdcitemid", "_z._w.week_start_date", "_z._w.quantity", "_z._w.week_index",
                    F.col("_z._s").alias("smoothed")))


def last_complete_week(invoices: DataFrame) -> DataFrame:
    """One row: the Sunday of the last week whose Saturday is on or before the latest invoice date."""
    d = F.max("invoice_date")
    return invoices.agg(F.when(F.dayofweek(d) == 7, week_start(d))
                        .otherwise(F.date_sub(week_start(d), 7)).alias("last_week"))


def weekly_factors(seasonal: DataFrame) -> DataFrame:
    """Mean seasonal factor of each Sunday-started week; weeks without a positive one are absent."""
    return (seasonal.groupBy(week_start(F.col("cal_date")).alias("week_start_date"))
            .agg(F.avg("moving_seasonal_factor").alias("factor")).where(F.col("factor") > 0))


SMOOTHING_WEIGHTS = (0.05, 0.1, 0.2, 0.3, 0.5, 0.7)


def _tried(alpha: float, seasonal: bool) -> Column:
    """Smooths ``_w`` with one weight: its error when each level forecasts the next week, and the last level."""
    def step(state, week):
        factor = week["factor"] if seasonal else F.lit(1.0)
        quantity, level = week["quantity"] / factor, state["level"]
        miss = F.coalesce(F.abs(week["quantity"] - level * factor), F.lit(0.0))
        return F.struct((state["error"] + miss).alias("error"),
                        F.coalesce(alpha * quantity + (1.0 - alpha) * level, quantity).alias("level"))

    start = F.struct(F.lit(0.0).alias("error"), F.lit(None).cast("double").alias("level"))
    return F.aggregate("_w", start, step, lambda end: F.struct(
        end["error"].alias("error"), F.lit(alpha).alias("alpha"), F.lit(seasonal).alias("seasonal"),
        end["level"].alias("level")))


def forecast_weekly_demand(series: DataFrame, factors: DataFrame, horizon: int = 4) -> DataFrame:
    """Forecast of the ``horizon`` weeks after each item's series, never below 0.

    For each item the smoothing weight, and whether demand follows the seasonal
    factor, are those that would have forecast its own history best. ``factors``
    has one row per calendar week; a week that it lacks counts as 1.
    """
    factors = F.broadcast(factors)
    week = F.struct("week_index", "week_start_date", "quantity", F.coalesce("factor", F.lit(1.0)).alias("factor"))
    history = series.join(factors, "week_start_date", "left").groupBy("asdcitemid").agg(
        F.array_sort(F.collect_list(week)).alias("_w"), F.max("week_start_date").alias("_last"))
    tried = F.array(*[_tried(alpha, seasonal) for alpha in SMOOTHING_WEIGHTS for seasonal in (False, True)])
    weeks = history.select("asdcitemid", "_last", F.array_min(tried).alias("_best"),
                           F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"))
    factor = F.when(F.col("_best.seasonal"), F.coalesce("factor", F.lit(1.0))).otherwise(1.0)
    return (weeks.withColumn("week_start_date", F.date_add("_last", F.col("_h") * 7))
            .join(factors, "week_start_date", "left")
            .select("asdcitemid", "week_start_date",
                    F.greatest(F.col("_best.level") * factor, F.lit(0.0)).alias("forecast")))


def forecast_backtest(series: DataFrame, factors: DataFrame, hidden_weeks: int = 8) -> DataFrame:
    """Summed absolute error over each item's last weeks, hidden from the fit: the model's, and repeating the last week's."""
    end = F.max("week_start_date").over(Window.partitionBy("asdcitemid"))
    hidden = F.datediff("_end", "week_start_date") < 7 * hidden_weeks
    rows = series.withColumn("_end", end)
    train, actual = rows.where(~hidden).drop("_end"), rows.where(hidden).select(
        "asdcitemid", "week_start_date", "quantity")
    last = train.groupBy("asdcitemid").agg(F.max_by("quantity", "week_index").alias("_last"))
    return (forecast_weekly_demand(train, factors, hidden_weeks).join(actual, ["asdcitemid", "week_start_date"])
            .join(last, "asdcitemid")
            .agg(F.sum(F.abs(F.col("forecast") - F.col("quantity"))).alias("model_error"),
                 F.sum(F.abs(F.col("_last") - F.col("quantity"))).alias("naive_error"),
                 F.countDistinct("asdcitemid").alias("items")))


def items_with_history(weekly: DataFrame, min_weeks: int = 26) -> DataFrame:
    """Items with at least ``min_weeks`` weeks from their first to their last invoiced week."""
    weeks = F.datediff(F.max("week_start_date"), F.min("week_start_date")) / 7 + 1
    return weekly.groupBy("asdcitemid").agg(weeks.alias("_n")).where(F.col("_n") >= min_weeks).select("asdcitemid")


STOCKOUT_FEATURES = ["balance", "days_of_stock", "weekly_demand", "on_order", "out_rate", "is_out"]


def stockout_examples(days: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Per item-day: features, and whether the balance is at or below 0 on a later day within the horizon.

    ``days`` comes from :func:`provender.operators.replenishment.item_days`, so
    days without a known balance take no part. ``labelled`` is false where the
    feed does not reach to the end of the horizon, or reports no day within it.
    ``out_rate`` is the share of the item's earlier days without stock. Windows
    run per item over its days.
    """
    day = F.datediff(F.col("inventory_date"), F.lit("1970-01-01"))
    item = Window.partitionBy("asdcitemid").orderBy(day)
    ahead, before = item.rangeBetween(1, horizon_days), item.rangeBetween(Window.unboundedPreceding, -1)
    is_out = (F.col("balance") <= 0).cast("double")
    latest = days.agg(F.max("inventory_date").alias("_latest"))
    stock = F.greatest(F.col("balance"), F.lit(0.0)) / F.greatest(F.col("weekly_demand") / 7, F.lit(0.01))
    return (
        days.withColumn("is_out", is_out)
        .withColumn("out_rate", F.coalesce(F.avg("is_out").over(before), F.lit(0.0)))
        .withColumn("days_of_stock", F.least(stock, F.lit(60.0)))
        .withColumn("label", F.max("is_out").over(ahead))
        .crossJoin(F.broadcast(latest))
        .withColumn("labelled", F.col("label").isNotNull()
                    & (F.date_add(F.col("inventory_date"), horizon_days) <= F.col("_latest")))
        .drop("_latest")
    )


def fit_stockout_model(examples: DataFrame):
    """Logistic regression on standardised features, trained on labelled examples."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=STOCKOUT_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    return pipe.fit(examples.where(F.col("labelled")))


def stockout_risk(examples: DataFrame, model) -> DataFrame:
    """Probability of a stock-out within the horizon, from each item's latest day with a known balance."""
    from pyspark.ml.functions import vector_to_array
    latest = Window.partitionBy("asdcitemid")
    current = examples.withColumn("_last", F.max("inventory_date").over(latest)).where("inventory_date = _last")
    return model.transform(current).select(
        "asdcitemid", "inventory_date", F.col("balance").alias("boh_qty"),
        vector_to_array("probability")[1].alias("stockout_probability"))
