"""Approximate, sampled and learned jobs checked against exact values and held-out data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from provender import jobs
from provender.operators import demand
from tests.conftest import data_root

ROOT = "odd"


def test_approx_stores_within_five_percent(spark):
    root = data_root(ROOT)
    exact = jobs.live_invoices(spark, root).groupBy("asdcitemid").agg(F.countDistinct("restaurant_number").alias("n"))
    got = jobs.approx_stores_per_item(spark, root).join(exact, "asdcitemid", "full_outer").collect()
    assert got
    for r in got:
        assert abs(r["stores"] - r["n"]) <= max(1, 0.05 * r["n"]), r


def test_price_quantiles_rank_within_one_percent(spark):
    root = data_root(ROOT)
    fact = jobs.invoice_fact(spark, root).where(F.col("invoice_date").isNotNull() & (F.col("unit_price") != 0))
    prices = fact.select("category_l4", F.trunc("invoice_date", "month").alias("month"),
                         F.col("unit_price").cast("double").alias("p"))
    q = jobs.approx_price_quantiles(spark, root)
    checked = (
        prices.join(q.withColumnRenamed("category_l4", "c"),
                    F.col("category_l4").eqNullSafe(F.col("c")) & (prices["month"] == q["month"]))
        .groupBy("c", q["month"], "p50", "p90", "rows")
        .agg(F.count(F.lit(1)).alias("n"),
             F.sum((F.col("p") < F.col("p50")).cast("int")).alias("lt50"),
             F.sum((F.col("p") <= F.col("p50")).cast("int")).alias("le50"),
             F.sum((F.col("p") < F.col("p90")).cast("int")).alias("lt90"),
             F.sum((F.col("p") <= F.col("p90")).cast("int")).alias("le90"))
        .collect()
    )
    assert checked
    for r in checked:
        n = r["n"]
        assert r["rows"] == n
        assert r["lt50"] <= 0.5 * n + 0.01 * n + 1 and r["le50"] >= 0.5 * n - 0.01 * n - 1, r
        assert r["lt90"] <= 0.9 * n + 0.01 * n + 1 and r["le90"] >= 0.9 * n - 0.01 * n - 1, r


def test_heavy_items_are_exact(spark):
    root = data_root(ROOT)
    live = jobs.live_invoices(spark, root).where(F.col("delivered_quantity") > 0)
    per = live.groupBy("dc_number", "asdcitemid").agg(F.sum("delivered_quantity").alias("q"))
    tot = per.groupBy("dc_number").agg(F.sum("q").alias("t"))
    exact = {(r[0], r[1]): float(r[2]) / float(r[3]) for r in per.join(tot, "dc_number")
             .select("dc_number", "asdcitemid", "q", "t").collect()}
    got = {(r[0], r[1]): r[2] for r in jobs.heavy_items_per_dc(spark, root).collect()}
    assert {k for k, v in exact.items() if v >= 0.01} <= set(got)
    assert all(exact[k] >= 0.009 and abs(exact[k] - v) <= 0.001 for k, v in got.items())


def test_sample_sizes_rows_and_repeatability(spark):
    root = data_root(ROOT)
    live = jobs.live_invoices(spark, root)
    sizes = dict(live.groupBy("dc_number").count().collect())
    sample = jobs.invoice_sample_by_dc(spark, root)
    got = dict(sample.groupBy("dc_number").count().collect())
    for dc, n in sizes.items():
        k = got.get(dc, 0)
        assert k >= 1 and abs(k - 0.01 * n) <= max(2, 0.2 * 0.01 * n), (dc, n, k)
    assert sample.columns == live.columns
    assert sample.exceptAll(live).count() == 0
    again = jobs.invoice_sample_by_dc(spark, root)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, sample.collect()))


def test_smoothing_recursion(spark):
    # Made-up weekly series: one item, weeks 0..3 with a missing week filled by 0.
    weekly = spark.createDataFrame(
        [(1, "2024-01-07", 10.0), (1, "2024-01-14", 20.0), (1, "2024-01-28", 5.0)],
        "asdcitemid long, week_start_date string, quantity double",
    ).withColumn("week_start_date", F.to_date("week_start_date"))
    got = [r["smoothed"] for r in demand.exponential_smoothing(demand.weekly_series(weekly), 0.3)
           .orderBy("week_start_date").collect()]
    expected, s = [], None
    for q in (10.0, 20.0, 0.0, 5.0):
        s = q if s is None else 0.3 * q + 0.7 * s
        expected.append(s)
    assert all(abs(a - b) < 1e-9 for a, b in zip(got, expected))


def test_forecast_covers_items_with_half_a_year_and_beats_repeating_the_last_week(spark):
    root = data_root("sf0.01")
    score = demand.forecast_backtest(*jobs.forecast_inputs(spark, root)).first()
    assert score["items"] > 0
    assert score["model_error"] <= score["naive_error"]
    weeks = jobs.weekly_demand_smoothing(spark, root).groupBy("asdcitemid").count()
    long_enough = {r[0] for r in weeks.where("count >= 26").collect()}
    forecast = jobs.weekly_demand_forecast(spark, root).groupBy("asdcitemid").agg(
        F.countDistinct("week_start_date").alias("n"), F.min("forecast").alias("lo")).collect()
    assert {r["asdcitemid"] for r in forecast} == long_enough
    assert all(r["n"] == 4 and r["lo"] >= 0 for r in forecast)


def test_forecast_follows_the_season_only_where_demand_does(spark):
    # Made-up demand: item 1 moves with the factor, item 2 sells the same every week.
    weeks = [(w, 2.0 if w % 4 == 0 else 1.0) for w in range(44)]
    dated = spark.createDataFrame(weeks, "week_index int, factor double").withColumn(
        "week_start_date", F.expr("date_add(DATE '2024-01-07', 7 * week_index)"))
    series = dated.where("week_index < 40").select(
        F.explode(F.expr("array(1L, 2L)")).alias("asdcitemid"), "week_index", "week_start_date",
        "factor").withColumn("quantity", F.expr("IF(asdcitemid = 1, 10 * factor, 10.0)")).drop("factor")
    got = demand.forecast_weekly_demand(series, dated.drop("week_index")).orderBy("asdcitemid", "week_start_date")
    assert [round(r["forecast"], 6) for r in got.collect()] == [20, 10, 10, 10, 10, 10, 10, 10]


def test_stockout_model_beats_the_base_rate_on_later_days(spark):
    import math
    from provender.operators.replenishment import item_days
    from provender.sources.tables import Tables
    from pyspark.ml.functions import vector_to_array
    t = Tables(spark, data_root("sf0.01"), "dc_inv_po")
    ex = demand.stockout_examples(item_days(t.snapshots, t.snapshot_deletes)).where("labelled").persist()
    days = sorted(r[0] for r in ex.select("inventory_date").distinct().collect())
    split = days[int(len(days) * 0.7)]
    train, held = ex.where(F.col("inventory_date") < split), ex.where(F.col("inventory_date") >= split)
    base = train.agg(F.avg("label")).first()[0]
    scored = demand.fit_stockout_model(train).transform(held).select(
        "label", vector_to_array("probability")[1].alias("p")).collect()
    assert {r["label"] for r in scored} == {0.0, 1.0}

    def loss(p, y):
        return -math.log(p if y else 1 - p)

    model_loss = sum(loss(r["p"], r["label"]) for r in scored) / len(scored)
    base_loss = sum(loss(base, r["label"]) for r in scored) / len(scored)
    assert model_loss < 0.9 * base_loss
    probs = [r["stockout_probability"] for r in jobs.stockout_risk_model(spark, data_root("sf0.01")).collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)


def test_counted_median_matches_a_full_sort(spark):
    import random
    import statistics
    from provender.operators.approx import counted_median
    rng = random.Random(3)
    # Made-up values: ties in most groups, continuous values in others, odd and even sizes.
    rows = [(k, float(rng.choice([1, 2, 2, 3, 5, 8, 13]) if k % 3 else rng.gauss(0, 1)))
            for k in range(40) for _ in range(rng.randint(1, 60))]
    counts = spark.createDataFrame(rows, "k long, v double").groupBy("k", "v").count()
    got = dict(counted_median(counts, "k", "v", "count").collect())
    for k in {r[0] for r in rows}:
        assert abs(got[k] - statistics.median(v for kk, v in rows if kk == k)) < 1e-12


def test_sample_depends_on_rows_and_seed_only(spark):
    from provender.operators.approx import sample_by_group
    # Made-up groups: one of 3,000 rows, a third of them equal; one of 5 rows.
    df = spark.range(3005).selectExpr("IF(id < 3000, 'a', 'b') AS g", "IF(id < 1000, 0, id) AS v")
    one = sample_by_group(df.coalesce(1), "g", 0.1, seed=7).collect()
    many = sample_by_group(df.repartition(13), "g", 0.1, seed=7).collect()
    assert sorted(one) == sorted(many) and sorted(one) != sorted(sample_by_group(df, "g", 0.1, seed=8).collect())
    assert [sum(r["g"] == g for r in one) for g in "ab"] == [300, 1]
    assert 60 <= sum(r["v"] == 0 for r in one) <= 140


@pytest.mark.parametrize("root", ["sf0.001", "sf0.01", "odd"])
def test_store_reach_is_close_for_every_span(spark, root):
    fact = jobs.invoice_fact(spark, data_root(root)).where("invoice_date IS NOT NULL")
    pairs = fact.select("category_l4", F.trunc("invoice_date", "month").alias("month"), "restaurant_number").distinct().collect()
    by_month = {}
    for category, month, store in pairs:
        by_month.setdefault(category, {}).setdefault(month, set()).add(store)
    exact = {(c, a, b): len(set().union(*(s for m, s in months.items() if a <= m <= b)))
             for c, months in by_month.items() for a in months for b in months if a <= b}
    found = {(r.category_l4, r.first_month, r.last_month): r.stores for r in jobs.store_reach_by_span(spark, data_root(root)).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_store_reach_reads_stored_summaries_not_lines(spark):
    jobs.store_reach_by_span(spark, data_root("sf0.001")).count()
    files = jobs.store_reach_by_span(spark, data_root("sf0.001")).inputFiles()
    assert files and all("/category_stores/" in f for f in files)
