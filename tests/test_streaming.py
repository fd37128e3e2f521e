"""Streaming and incremental jobs equal their batch definitions, over several batches and restarts."""

from __future__ import annotations

import pytest

from provender import jobs
from tests.compare import rows_of
from tests.conftest import data_root
from tests.feeds import add_parts, copy_as_folders

PARTS = {"dc_invoice_transaction": 4, "dc_invoice_delete": 3, "dc_inventory": 4, "dc_inventory_delete": 3}


def same(a, b):
    ra, rb = rows_of(a.collect()), rows_of(b.collect())
    assert a.columns == b.columns
    if ra != rb:
        only_a, only_b = list((ra - rb).elements()), list((rb - ra).elements())
        raise AssertionError(f"{sum(ra.values())} vs {sum(rb.values())} rows; "
                             f"only left {len(only_a)}: {only_a[:3]}; only right {len(only_b)}: {only_b[:3]}")


def test_incremental_line_table_equals_rebuild(spark):
    src = data_root("odd")
    root = copy_as_folders(src, PARTS, keep={"dc_invoice_transaction": 1, "dc_invoice_delete": 1})
    jobs.invoice_lines_latest(spark, root).collect()
    for table in ("dc_invoice_transaction", "dc_invoice_delete"):
        add_parts(src, root, table, PARTS[table], range(1, PARTS[table]))
    same(jobs.invoice_lines_latest(spark, root), jobs.invoice_lines_rebuild(spark, root))
