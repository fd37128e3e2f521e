"""Tiny input tables written with the declared schemas, for hand-computed cases."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import tempfile
from decimal import Decimal

from provender.sources.schemas import SCHEMAS

_ids = itertools.count(1)

D = dt.date
T0 = dt.datetime(2024, 1, 1, 8, 0, 0)


def dec(x):
    return None if x is None else Decimal(str(x))


def write_tables(spark, tables: dict[str, list[dict]]) -> str:
    """Writes every input table (the given rows, others empty) under a fresh folder and returns it."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in SCHEMAS.items():
        if name == "dc_inv_po" and name not in tables:
            continue
        rows = []
        for r in tables.get(name, []):
            row = []
            for f in schema.fields:
                v = r.get(f.name)
                if v is not None and f.dataType.typeName() == "decimal":
                    v = dec(v)
                row.append(v)
            rows.append(tuple(row))
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def line(item=1, customer=1, date=D(2024, 1, 10), qty=1, cost=None, price=None, **kw):
    r = {"asinvoiceid": next(_ids), "ascustomerid": customer, "asdcitemid": item, "invoice_date": date,
         "delivered_quantity": qty, "delivered_cost": cost, "unit_price": price, "loaded_at": T0}
    r.update(kw)
    return r


def snap(item=1, date=D(2024, 1, 9), **kw):
    r = {"asdcinventoryid": next(_ids), "asdcitemid": item, "inventory_date": date, "loaded_at": T0}
    r.update(kw)
    return r
