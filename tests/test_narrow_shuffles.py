"""Large jobs move narrow rows: wide columns are fetched after a shuffle, and stream state is updated once."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter, functions as F

from provender.config import DEFAULT
from provender.operators.quality import duplicate_invoice_lines
from provender.sources import store
from provender.sources.schemas import SCHEMAS
from provender.sources.tables import Tables
from provender.streaming import changelog
from tests.conftest import data_root


def optimized(df) -> list[str]:
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


def test_fact_is_dealt_by_month_before_lookup_columns_are_attached(spark):
    plan = optimized(store._fact_by_month(Tables(spark, data_root("sf0.001")), DEFAULT))
    dealt = next(i for i, line in enumerate(plan) if "RebalancePartitions" in line)
    assert not any("restaurant_address1" in line or "manufacturer_name" in line for line in plan[dealt:dealt + 2])
    assert sum("Join LeftOuter" in line for line in plan[:dealt]) == 3


def test_repeated_lines_are_joined_without_their_texts(spark):
    plan = optimized(duplicate_invoice_lines(spark.createDataFrame([], SCHEMAS["dc_invoice_transaction"]).union(
        spark.range(9).select(*[F.col("id").cast(f.dataType) if f.name == "asinvoiceid" else F.lit(None).cast(f.dataType).alias(f.name)
                                for f in SCHEMAS["dc_invoice_transaction"]]))))
    assert not any("Join LeftSemi" in line for line in plan)


def test_newest_row_of_a_log_with_a_replayed_batch(spark):
    day = dt.date(2024, 1, 1)
    log = spark.createDataFrame([(1, day, 0, 0), (1, None, 0, 2), (1, None, 0, 2), (2, day, 0, 1), (None, day, 0, 1)],
                                "id long, day date, _pos long, _epoch long")
    expected = sorted(map(repr, changelog.latest(log, ["id"]).select(log.columns).collect()))
    assert sorted(map(repr, changelog.latest_row(log, "id").select(log.columns).collect())) == expected


@pytest.mark.parametrize("own", ["0", "3"])
def test_wide_rows_are_stored_by_part_without_a_sort(spark, scratch, monkeypatch, own):
    setting, during, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet

    def seen(writer, *args, **options):
        during.append(int(spark.conf.get(setting)))
        write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", seen)
    spark.conf.set(setting, own)
    try:
        # More parts in one task than files may be open at once, and rows without a date.
        rows = spark.range(0, 300, 1, 1).selectExpr("id", "IF(id % 100 = 0, NULL, date_add(DATE '2024-01-01', int(id % 100))) AS day")
        parts = store._write_parts(spark, rows, scratch, "g", "day")
        assert during == [int(own) or store.PARTS_AT_ONCE] and spark.conf.get(setting) == own
    finally:
        spark.conf.unset(setting)
    assert len(parts) == 100 and None in parts
    stored = spark.read.parquet(f"{scratch}/data/gen=g").select("id", "day")
    assert stored.count() == 300 and stored.exceptAll(rows).isEmpty()
