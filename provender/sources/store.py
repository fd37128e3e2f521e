"""Stored results that are kept up to date part by part: the invoice fact and the carried days.

Layout under a result's folder::

    data/gen=<g>/<part column>=<p>/part-*.parquet   # parts written by generation g
    files/gen=<g>/part-*.parquet                    # the ledger of input files, as of generation g
    manifest/gen=<g>/part-*.parquet                 # which generation holds each part
    <summary>/gen=<g>/run=<r>/part-*.parquet        # summaries of generation g's parts

A build or refresh writes the ledger and the parts it recomputes into a new
generation and then a new manifest; readers use the latest manifest only. Nothing
is deleted or overwritten, so a job that dies halfway leaves the previous
manifest, and with it the previous result, intact.

A refresh reads the input files that are new or were written again, and
recomputes the parts that changed ones have, or had, rows in. A change in the rows
of a crosswalk or dimension table, in the settings or in the plan can touch every
part and triggers a rebuild.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from provender.config import DEFAULT, Settings
from provender.operators.feeds import live_snapshots
from provender.operators.temporal import carry_forward
from provender.plans.invoice_fact import PLAN_VERSION, invoice_fact_columns, priced_invoice_lines, with_lookup_columns
from provender.sources import ledger
from provender.sources.ledger import UNDATED, Feeds
from provender.sources.tables import Tables, is_directory, path_exists

FACT_FEEDS = Feeds(
    dates={"dc_invoice_transaction": "invoice_date", "contract_pricing_ew": "start_date"},
    facts="dc_invoice_transaction", tombstones="dc_invoice_delete", id="asinvoiceid",
    dimensions=("dc_customer_mapping", "dc_item_mapping", "restaurant_details", "product_details", "trading_partner_details"))
DAY_FEEDS = Feeds(dates={"dc_inventory": "inventory_date"}, facts="dc_inventory", tombstones="dc_inventory_delete",
                  id="asdcinventoryid", dimensions=("dc_item_mapping",), grain="day")
MANIFEST = "part date, data_gen string, schema string, built_by string"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
PARTS_AT_ONCE = 64  # a task that meets more parts than this sorts the rows of the others


@dataclass
class Manifest:
    gen: str
    parts: dict  # a part's first day (None for undated rows) -> the generation that holds its rows
    schema: str
    built_by: str  # settings and plan version


def _built_by(settings: Settings) -> str:
    return f"{PLAN_VERSION} {settings}"


def _new_generation() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def read_manifest(spark: SparkSession, store: str) -> Manifest | None:
    """The latest published state; None if there is none, or none that this version can read."""
    gens = sorted(_child_values(spark, f"{store}/manifest", "gen="))
    if not gens:
        return None
    df = spark.read.parquet(f"{store}/manifest/gen={gens[-1]}")
    if df.columns != [c.split()[0] for c in MANIFEST.split(", ")]:
        return None
    rows = df.collect()
    return Manifest(gens[-1], {r.part: r.data_gen for r in rows if r.data_gen is not None}, rows[0].schema, rows[0].built_by)


def _child_values(spark: SparkSession, parent: str, prefix: str) -> list[str]:
    """Values of the ``prefix<value>`` sub-folders of ``parent`` (none when it does not exist)."""
    if not is_directory(spark, parent):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(parent)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().getName()[len(prefix):] for st in fs.listStatus(path)
            if st.isDirectory() and st.getPath().getName().startswith(prefix)]


@contextmanager
def _one_file_per_part(spark: SparkSession) -> Iterator[None]:
    """Lets a task keep a file open for each part that it meets, unless the session sets a number of its own.

    Otherwise Spark sorts the rows by part before it writes them, and wide rows spill several times what is stored.
    """
    before = spark.conf.get(OPEN_FILES)
    if int(before) == 0:
        spark.conf.set(OPEN_FILES, PARTS_AT_ONCE)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def _write_parts(spark: SparkSession, rows: DataFrame, store: str, gen: str, column: str) -> dict:
    """Writes rows, which come dealt by part, under a new generation; returns the parts that got any."""
    target = f"{store}/data/gen={gen}"
    with _one_file_per_part(spark):
        rows.write.mode("errorifexists").partitionBy(column).parquet(target)
    names = _child_values(spark, target, f"{column}=")
    return {None if n == "__HIVE_DEFAULT_PARTITION__" else dt.date.fromisoformat(n): gen for n in names}


def _publish(spark: SparkSession, store: str, gen: str, parts: dict, rows: DataFrame, settings: Settings) -> Manifest:
    """Writes the manifest, which makes the new state visible."""
    schema, built_by = rows.schema.json(), _built_by(settings)
    entries = [(p, g, schema, built_by) for p, g in parts.items()] or [(None, None, schema, built_by)]
    spark.createDataFrame(entries, MANIFEST).coalesce(1).write.mode("errorifexists").parquet(f"{store}/manifest/gen={gen}")
    return Manifest(gen, parts, schema, built_by)


def _build(t: Tables, store: str, feeds: Feeds, column: str, settings: Settings, rows: DataFrame) -> Manifest:
    """Store all parts as a new generation.

    The ledger is written before the rows are computed, so that the next refresh
    sees a file that changes in between.
    """
    gen = _new_generation()
    ledger.new_ledger(t, feeds, gen).write.parquet(f"{store}/files/gen={gen}")
    return _publish(t.spark, store, gen, _write_parts(t.spark, rows, store, gen, column), rows, settings)


def _refresh(t: Tables, store: str, feeds: Feeds, column: str, settings: Settings,
             recompute: Callable[[ledger.Changes | None], tuple[set, DataFrame]]) -> Manifest:
    """Bring a stored result up to date.

    ``recompute`` returns the parts to replace and their rows; without changes to go by, all of them.
    """
    spark, old = t.spark, read_manifest(t.spark, store)
    if old is None or old.built_by != _built_by(settings):
        return _build(t, store, feeds, column, settings, recompute(None)[1])
    gen = _new_generation()
    changes = ledger.compare(t, feeds, spark.read.parquet(f"{store}/files/gen={old.gen}"), gen)
    if changes is None:
        return old
    if changes.rebuild:
        return _build(t, store, feeds, column, settings, recompute(None)[1])
    changes.files.write.parquet(f"{store}/files/gen={gen}")
    redone, rows = recompute(changes)
    new = _write_parts(spark, rows, store, gen, column) if redone else {}
    return _publish(spark, store, gen, {p: g for p, g in old.parts.items() if p not in redone} | new, rows, settings)


def _first_days(parts: set[str]) -> set[dt.date | None]:
    return {None if p == UNDATED else dt.date.fromisoformat(p) for p in parts}


def materialize_invoice_fact(spark: SparkSession, t: Tables, store: str, settings: Settings = DEFAULT) -> Manifest:
    """Build all months of the fact into a new generation and publish it."""
    return _build(t, store, FACT_FEEDS, "invoice_month", settings, _fact_by_month(t, settings))


def _fact_by_month(t: Tables, settings: Settings, months: set | None = None) -> DataFrame:
    """The fact, or some months of it, dealt by month while its lines are still narrow."""
    lines = priced_invoice_lines(t, settings)
    if months is not None:
        lines = lines.where(_in_months(months))
    return with_lookup_columns(_by_part(lines, "invoice_month"), t, settings)


def _by_part(rows: DataFrame, column: str) -> DataFrame:
    return rows.hint("rebalance", column)  # few files per part, and large parts split


def refresh_invoice_fact(spark: SparkSession, t: Tables, store: str, settings: Settings = DEFAULT) -> Manifest:
    """Bring the stored fact up to date, recomputing only months that changed files have, or had, rows in."""
    def recompute(changes: ledger.Changes | None) -> tuple[set, DataFrame]:
        if changes is None:
            return set(), _fact_by_month(t, settings)
        months = _first_days(changes.parts)
        lines = ledger.files_with(changes.files, FACT_FEEDS.facts, changes.parts)
        return months, _fact_by_month(t.with_files(FACT_FEEDS.facts, lines), settings, months)

    return _refresh(t, store, FACT_FEEDS, "invoice_month", settings, recompute)


def _in_months(months: set) -> Column:
    dated = F.col("invoice_date").isNull() if None in months else F.lit(False)
    for m in months - {None}:
        dated |= (F.col("invoice_date") >= F.lit(m)) & (F.col("invoice_date") < F.add_months(F.lit(m), 1))
    return dated


def refresh_carried_days(spark: SparkSession, t: Tables, store: str, settings: Settings = DEFAULT) -> Manifest:
    """Bring the stored carry-forward up to date.

    A snapshot stands for its own day and the look-back after it, so a late or
    deleted one changes these days only. They are recomputed from the snapshot
    files that have rows in the look-back before them.
    """
    ahead = range(settings.lookback_days + 1)

    def recompute(changes: ledger.Changes | None) -> tuple[set, DataFrame]:
        if changes is None:
            days, source = None, t
        else:
            days = {d + dt.timedelta(i) for d in _first_days(changes.parts) - {None} for i in ahead}
            needed = {(d - dt.timedelta(i)).isoformat() for d in days for i in ahead}
            source = t.with_files(DAY_FEEDS.facts, ledger.files_with(changes.files, DAY_FEEDS.facts, needed))
        calendar = source.snapshots.select("inventory_date").dropna().distinct()
        if days is not None:
            calendar = calendar.where(F.col("inventory_date").isin(sorted(days)))
        live = live_snapshots(source.snapshots, source.item_mapping, source.snapshot_deletes, settings)
        carried = carry_forward(live, calendar, settings.lookback_days).withColumn("day", F.col("inventory_date"))
        return days or set(), _by_part(carried, "day")

    return _refresh(t, store, DAY_FEEDS, "day", settings, recompute)


def scan_parts(spark: SparkSession, store: str, manifest: Manifest, column: str, since: dt.date | None = None) -> DataFrame:
    """The stored rows of all parts, or of those from ``since`` on; other parts are not even listed."""
    held = {p: g for p, g in manifest.parts.items() if since is None or (p is not None and p >= since)}
    if not held:
        return _no_rows(spark, manifest).drop(column)
    base = f"{store}/data"
    paths = [f"{base}/gen={gen}/{column}={_partition_name(part)}" for part, gen in held.items()]
    return spark.read.schema(T.StructType.fromJson(json.loads(manifest.schema))).option("basePath", base).parquet(*paths).drop("gen", column)


def scan_invoice_fact(spark: SparkSession, store: str, since=None) -> DataFrame:
    """Read the stored fact (63 columns) from its latest manifest, optionally from ``since`` on."""
    m = read_manifest(spark, store)
    if m is None:
        raise FileNotFoundError(f"no stored invoice fact under {store}")
    fact = scan_parts(spark, store, m, "invoice_month", since.replace(day=1) if since else None)
    return invoice_fact_columns(fact if since is None else fact.where(F.col("invoice_date") >= F.lit(since)))


def monthly_summary(spark: SparkSession, store: str, manifest: Manifest, name: str,
                    summarise: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``summarise`` makes of the stored fact, month by month, kept beside the fact.

    The result of ``summarise`` has a row or more per ``invoice_month``. Each
    generation of the fact is summarised once; later calls read the summaries
    of the months as they stand, not the lines.
    """
    parts = []
    for gen in sorted(set(manifest.parts.values())):
        base = f"{store}/{name}/gen={gen}"
        runs = [r for r in _child_values(spark, base, "run=") if path_exists(spark, f"{base}/run={r}/_SUCCESS")]
        if not runs:
            runs = [uuid.uuid4().hex]
            summarise(spark.read.parquet(f"{store}/data/gen={gen}")).write.parquet(f"{base}/run={runs[0]}")
        months = [m for m, g in manifest.parts.items() if g == gen]
        held = F.col("invoice_month").isin([m for m in months if m is not None])
        parts.append(spark.read.parquet(f"{base}/run={runs[0]}").where(held | F.col("invoice_month").isNull() if None in months else held))
    return reduce(DataFrame.union, parts) if parts else summarise(_no_rows(spark, manifest))


def _no_rows(spark: SparkSession, manifest: Manifest) -> DataFrame:
    return spark.createDataFrame([], T.StructType.fromJson(json.loads(manifest.schema)))


def _partition_name(month) -> str:
    return "__HIVE_DEFAULT_PARTITION__" if month is None else month.isoformat()


def stored_fact_exists(spark: SparkSession, store: str) -> bool:
    return path_exists(spark, f"{store}/manifest") and read_manifest(spark, store) is not None
