"""The stored invoice fact: refresh after new lines and tombstones equals a rebuild."""

from __future__ import annotations

import datetime as dt
import os
import time
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from provender import jobs
from provender.config import DEFAULT
from provender.plans.invoice_fact import build_invoice_fact, invoice_fact_columns
from provender.sources import store
from provender.sources.storage import job_dir
from provender.sources.tables import Tables
from tests.compare import rows_of
from tests.conftest import data_root
from tests.feeds import add_parts, copy_as_folders


def test_refresh_recomputes_changed_months_only_and_equals_rebuild(spark):
    src = data_root("sf0.001")
    parts = {"dc_invoice_transaction": 2, "dc_invoice_delete": 2}
    root = copy_as_folders(src, parts, keep={"dc_invoice_transaction": 1, "dc_invoice_delete": 1})
    jobs.invoice_fact(spark, root).count()
    location = job_dir(spark, "invoice_fact", root)
    first = store.read_manifest(spark, location)

    unchanged = store.refresh_invoice_fact(spark, Tables(spark, root), location)
    assert unchanged.gen == first.gen

    add_parts(src, root, "dc_invoice_transaction", 2, [1])
    add_parts(src, root, "dc_invoice_delete", 2, [1])
    refreshed = jobs.invoice_fact_refresh(spark, root)
    rebuilt = invoice_fact_columns(build_invoice_fact(Tables(spark, root)))
    assert rows_of(refreshed.collect()) == rows_of(rebuilt.collect())

    after = store.read_manifest(spark, location)
    kept = [m for m, gen in after.parts.items() if gen == first.parts.get(m)]
    redone = [m for m, gen in after.parts.items() if gen == after.gen]
    assert redone and set(kept).isdisjoint(redone) and len(kept) + len(redone) == len(after.parts)


def test_item_master_reads_the_stored_fact(spark):
    root = copy_as_folders(data_root("sf0.001"))
    jobs.invoice_fact(spark, root).count()
    location = job_dir(spark, "invoice_fact", root)
    files = jobs.item_master(spark, root).inputFiles()
    assert any(f"{location}/data/gen=" in f for f in files)
    assert not any("dc_invoice_transaction" in f for f in files)


def test_reports_over_the_stored_fact_see_lines_that_arrived_later(spark):
    src = data_root("sf0.001")
    root = copy_as_folders(src, {"dc_invoice_transaction": 2}, keep={"dc_invoice_transaction": 1})
    jobs.invoice_fact(spark, root).count()
    add_parts(src, root, "dc_invoice_transaction", 2, [1])
    total = jobs.dc_category_monthly_sales(spark, root)
    fresh = copy_as_folders(src)
    assert rows_of(total.collect()) == rows_of(jobs.dc_category_monthly_sales(spark, fresh).collect())


def test_refresh_drops_undated_lines_that_were_tombstoned(spark):
    root = copy_as_folders(data_root("sf0.001"), {"dc_invoice_delete": 2})
    undated = jobs.invoice_fact(spark, root).where("invoice_date IS NULL")
    ids = [r[0] for r in jobs.live_invoices(spark, root).where("invoice_date IS NULL").select("asinvoiceid").distinct().collect()]
    assert ids and undated.count()
    tombstones = Tables(spark, root).invoice_deletes
    (spark.createDataFrame([(i,) for i in ids], "asinvoiceid long").withColumn("deleted_at", F.lit("2024-12-31").cast(tombstones.schema["deleted_at"].dataType))
     .coalesce(1).write.mode("append").parquet(f"{root}/dc_invoice_delete"))
    assert jobs.invoice_fact_refresh(spark, root).where("invoice_date IS NULL").count() == 0


def test_backfilled_files_with_old_times_are_merged(spark):
    src = data_root("sf0.001")
    root = copy_as_folders(src, {"dc_invoice_transaction": 2}, keep={"dc_invoice_transaction": 1})
    jobs.invoice_lines_latest(spark, root).count()
    folder = Path(root, "dc_invoice_transaction")
    before = set(folder.iterdir())
    add_parts(src, root, "dc_invoice_transaction", 2, [1])
    for f in set(folder.iterdir()) - before:
        os.utime(f, (time.time() - 30 * 86400,) * 2)
    assert rows_of(jobs.invoice_lines_latest(spark, root).collect()) == rows_of(jobs.invoice_lines_rebuild(spark, root).collect())


def read_again(path, change=lambda rows: rows):
    """Writes a file again with other contents, or the same ones."""
    rows = pq.read_table(path)
    pq.write_table(change(rows), path)
    os.utime(path, (time.time() + 5,) * 2)


def assert_refresh_equals_rebuild(spark, root):
    refreshed = jobs.invoice_fact_refresh(spark, root)
    rebuilt = invoice_fact_columns(build_invoice_fact(Tables(spark, root)))
    assert rows_of(refreshed.collect()) == rows_of(rebuilt.collect())


@pytest.fixture(scope="module")
def stored(spark):
    """A stored fact over lines and tombstones in six files each, in order of arrival."""
    src = data_root("sf0.001")
    root = copy_as_folders(src, {"dc_invoice_transaction": 6, "dc_invoice_delete": 6, "contract_pricing_ew": 3})
    jobs.invoice_fact(spark, root).count()
    return root, job_dir(spark, "invoice_fact", root)


def test_refresh_survives_inputs_that_change_no_month(spark, stored):
    root, location = stored
    before = store.read_manifest(spark, location)
    read_again(f"{root}/dc_invoice_transaction/part-00002.parquet")
    read_again(f"{root}/product_details/part-00000.parquet")
    unknown = pa.table({"asinvoiceid": [-5], "deleted_at": pa.array([0], pa.timestamp("us"))})
    pq.write_table(unknown, f"{root}/dc_invoice_delete/unknown.parquet")
    price = Tables(spark, root).prices.limit(1).withColumn("start_date", F.lit("1990-01-01").cast("date"))
    price.coalesce(1).write.mode("append").parquet(f"{root}/contract_pricing_ew")
    assert_refresh_equals_rebuild(spark, root)
    after = store.read_manifest(spark, location)
    assert after.gen != before.gen and after.parts == before.parts
    assert store.refresh_invoice_fact(spark, Tables(spark, root), location).gen == after.gen


@pytest.mark.parametrize("table,part,change", [
    ("dc_invoice_transaction", 1, lambda rows: rows.slice(5)),
    ("dc_invoice_delete", 3, lambda rows: rows.slice(2)),
    ("contract_pricing_ew", 0, lambda rows: rows.slice(0, 3)),
    ("restaurant_details", 0, lambda rows: rows.slice(1)),
])
def test_refresh_follows_rows_taken_out_of_a_file(spark, stored, table, part, change):
    read_again(f"{stored[0]}/{table}/part-{part:05d}.parquet", change)
    assert_refresh_equals_rebuild(spark, stored[0])


@pytest.mark.parametrize("table", ["dc_invoice_delete", "dc_invoice_transaction"])
def test_refresh_follows_files_that_disappear(spark, stored, table):
    Path(stored[0], table, "part-00004.parquet").unlink()
    assert_refresh_equals_rebuild(spark, stored[0])


def test_refresh_reads_only_touched_files_and_those_of_their_months(spark, stored, monkeypatch):
    root, location = stored
    read, plain = [], Tables.read_files
    monkeypatch.setattr(Tables, "read_files", lambda self, name, paths: (read.append((name, paths)), plain(self, name, paths))[1])
    day = [r.asDict() | {"asinvoiceid": 10**12} for r in Tables(spark, root).invoices.where("invoice_date = '2024-12-30'").limit(1).collect()]
    spark.createDataFrame(day, Tables(spark, root).invoices.schema).coalesce(1).write.mode("append").parquet(f"{root}/dc_invoice_transaction")
    store.refresh_invoice_fact(spark, Tables(spark, root), location)
    (name, new), (_, month) = read
    assert name == "dc_invoice_transaction" and len(new) == 1 and set(new) < set(month)
    assert len(month) < len(list(Path(root, name).glob("*.parquet")))
    monkeypatch.undo()
    assert_refresh_equals_rebuild(spark, root)


def test_refresh_with_other_settings_builds_anew(spark, stored):
    root, location = stored
    settings = replace(DEFAULT, po_placeholder="NO ORDER")
    store.refresh_invoice_fact(spark, Tables(spark, root), location, settings)
    orders = {r[0] for r in store.scan_invoice_fact(spark, location).select("po_number").distinct().collect()}
    assert "NO ORDER" in orders and DEFAULT.po_placeholder not in orders


def test_carried_days_follow_late_and_deleted_snapshots(spark):
    src = data_root("sf0.001")
    root = copy_as_folders(src, {"dc_inventory": 5, "dc_inventory_delete": 4}, keep={"dc_inventory": 4, "dc_inventory_delete": 3})
    location = job_dir(spark, "carried_days", root)

    def assert_current():
        assert rows_of(jobs.carry_forward_stored(spark, root).collect()) == rows_of(jobs.carry_forward_days(spark, root).collect())
        return store.read_manifest(spark, location)

    first = assert_current()
    late = Tables(spark, root).snapshots.where("inventory_date = '2024-05-14'").limit(1).withColumn("asdcinventoryid", F.lit(-1).cast("long"))
    late.withColumn("inventory_date", F.lit("2024-05-15").cast("date")).coalesce(1).write.mode("append").parquet(f"{root}/dc_inventory")
    after = assert_current()
    redone = {day for day, gen in after.parts.items() if gen == after.gen}
    assert redone and redone <= {dt.date(2024, 5, 15) + dt.timedelta(i) for i in range(11)} and after.parts.keys() >= first.parts.keys()

    add_parts(src, root, "dc_inventory", 5, [4])
    add_parts(src, root, "dc_inventory_delete", 4, [3])
    assert_current()
    read_again(f"{root}/dc_inventory_delete/part-00001.parquet", lambda rows: rows.slice(3))
    Path(root, "dc_inventory", "part-00002.parquet").unlink()
    assert_current()
    read_again(f"{root}/dc_item_mapping/part-00000.parquet", lambda rows: rows.slice(2))
    assert_current()
