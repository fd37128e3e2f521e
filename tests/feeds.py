"""Splits test tables into several files, to feed the incremental and streaming jobs in batches."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from provender.sources.schemas import SCHEMAS


def copy_as_folders(src: str, parts: dict[str, int] | None = None, keep: dict[str, int] | None = None) -> str:
    """Copies every input table of ``src`` into ``<new root>/<name>/part-*.parquet``.

    ``parts`` splits a table into that many files in arrival order (``loaded_at``
    or ``deleted_at``); ``keep`` writes only the first few of those files, so a
    test can add the rest later with :func:`add_parts`.
    """
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in SCHEMAS:
        path = os.path.join(src, f"{name}.parquet")
        if os.path.exists(path):
            n = (parts or {}).get(name, 1)
            add_parts(src, root, name, n, range(min(n, (keep or {}).get(name, n))))
    return root


def _slices(src: str, name: str, n: int):
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    order = next((c for c in ("loaded_at", "deleted_at") if c in table.column_names), None)
    if order:
        table = table.sort_by(order)
    size = -(-table.num_rows // n) if table.num_rows else 0
    return [table.slice(i * size, size) for i in range(n)]


def add_parts(src: str, root: str, name: str, n: int, which) -> None:
    folder = os.path.join(root, name)
    os.makedirs(folder, exist_ok=True)
    slices = _slices(src, name, n)
    for i in which:
        pq.write_table(slices[i], os.path.join(folder, f"part-{i:05d}.parquet"))
