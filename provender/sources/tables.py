"""Readers for the input feeds.

Each feed lives under one root folder as ``<name>.parquet`` (a file or a folder
of part files) or as a plain ``<name>`` folder. Reads always apply the declared
schema, so scans prune columns and push filters into Parquet.
"""

from __future__ import annotations

import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from provender.sources.schemas import SCHEMAS


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def table_path(spark: SparkSession, root: str, name: str) -> str:
    root = root.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    if path_exists(spark, candidate):
        return candidate
    return f"{root}/{name}"


def _escaped(path: str) -> str:
    """A path in which no character stands for a pattern."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one feed with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(spark, root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one feed as a file stream.

    A file stream watches a folder; when the feed is a single file the stream
    watches a pattern that matches exactly that file.
    """
    path = table_path(spark, root, name)
    if not is_directory(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    # Spark skips files much older than the newest one by default; a backfill keeps its old times.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


class Tables:
    """Lazily loaded input feeds under one root folder.

    ``snapshots`` names the stock snapshot feed, so that the same reports run
    over the daily feed or the purchase-order feed.
    """

    def __init__(self, spark: SparkSession, root: str, snapshots: str = "dc_inventory"):
        self.spark = spark
        self.root = root
        self.snapshots_name = snapshots

    def read(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.root, name)

    def read_files(self, name: str, paths: list[str] | None) -> DataFrame:
        """Only the named files of a feed, or all of it if ``paths`` is None."""
        if paths is None:
            return self.read(name)
        if not paths:
            return self.spark.createDataFrame([], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(*[_escaped(p) for p in paths])

    def with_files(self, name: str, paths: list[str]) -> Tables:
        """The same tables, with the rows of the named files only in one feed."""
        limited = Tables(self.spark, self.root, self.snapshots_name)
        held, plain = self.read_files(name, paths), limited.read
        limited.read = lambda feed: held if feed == name else plain(feed)
        return limited

    @cached_property
    def invoices(self) -> DataFrame:
        return self.read("dc_invoice_transaction")

    @cached_property
    def invoice_deletes(self) -> DataFrame:
        return self.read("dc_invoice_delete")

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.read(self.snapshots_name)

    @cached_property
    def snapshot_deletes(self) -> DataFrame:
        return self.read("dc_inventory_delete")

    @cached_property
    def item_mapping(self) -> DataFrame:
        return self.read("dc_item_mapping")

    @cached_property
    def customer_mapping(self) -> DataFrame:
        return self.read("dc_customer_mapping")

    @cached_property
    def stores(self) -> DataFrame:
        return self.read("restaurant_details")

    @cached_property
    def products(self) -> DataFrame:
        return self.read("product_details")

    @cached_property
    def partners(self) -> DataFrame:
        return self.read("trading_partner_details")

    @cached_property
    def prices(self) -> DataFrame:
        return self.read("contract_pricing_ew")

    @cached_property
    def category_prices(self) -> DataFrame:
        return self.read("contract_pricing_ew_mvw")

    @cached_property
    def seasonal(self) -> DataFrame:
        return self.read("seasonal_factor")
