"""A ledger of input files: what each held when a stored result was last compared with it.

Stored results are cut into parts, one per month or day. A refresh lists the
files, reads only those that are new or were written again, and learns from the
ledger which parts the others can affect. An entry holds a file's feed, path,
size and time, a fingerprint of its rows that does not depend on their order, the
parts that its rows belong to, and the range of the ids that tombstones name. For
tombstones the parts are those of the rows they hit.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F

from provender.sources.tables import Tables, path_exists, table_path

UNDATED = ""  # the part of rows without a date
ENTRY = ("feed string, path string, size long, modified timestamp, rows long, hash_a long, hash_b long, "
         "parts array<string>, low long, high long, read_by string")
COLUMNS = [column.split()[0] for column in ENTRY.split(", ")]
CONTENT = ("rows", "hash_a", "hash_b")
HALF = 0xFFFFFFFF
PRIME = 2**61 - 1


@dataclass(frozen=True)
class Feeds:
    """Input feeds of a stored result.

    ``dates`` names the feeds whose rows belong to a part by their date. Rows of
    ``facts`` are taken out by ``tombstones`` with the same ``id``. A change in one
    of the ``dimensions`` can touch every part.
    """

    dates: dict[str, str]
    facts: str
    tombstones: str
    id: str
    dimensions: tuple[str, ...]
    grain: str = "month"

    @property
    def names(self) -> list[str]:
        return [*self.dimensions, *self.dates, self.tombstones]

    def part(self, feed: str) -> Column:
        """The part that a row belongs to, by its first day."""
        return F.coalesce(F.date_trunc(self.grain, F.col(self.dates[feed])).cast("date").cast("string"), F.lit(UNDATED))


@dataclass
class Changes:
    """What a comparison with the ledger found."""

    files: DataFrame  # the ledger as it is now
    parts: set[str]  # parts that changed files have, or had, rows in
    rebuild: bool = False  # a dimension changed


def list_files(spark: SparkSession, root: str, feeds: list[str]) -> DataFrame:
    """``feed``, ``path``, ``size`` and ``modified`` of every input file, listed by Spark without reading them."""
    found = [
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        .select(F.lit(feed).alias("feed"), "path", F.col("length").alias("size"), F.col("modificationTime").alias("modified"))
        for feed in feeds if path_exists(spark, path := table_path(spark, root, feed))
    ]
    return reduce(DataFrame.union, found)


def _file_path(file: str = "_metadata.file_path") -> Column:
    """The file that a row comes from, written as in a listing."""
    return F.url_decode(F.replace(F.col(file), F.lit("+"), F.lit("%2B")))


def _hash_sum(sums: str) -> Column:
    """Order-free sum of hashes, from sums of some of them, that fits a long however many rows there are."""
    return F.pmod(F.sum(F.col(sums).cast("decimal(20,0)")), F.lit(PRIME).cast("decimal(20,0)")).cast("long").alias(sums)


def _read_entries(t: Tables, feeds: Feeds, feed: str, paths: list[str] | None, read_by: str) -> DataFrame:
    """Entries of one feed's files (all of them if ``paths`` is None), without size and time, and for tombstones without parts.

    Rows are summed up per file and date first, in plain longs, and only these sums are put together.
    """
    rows = t.read_files(feed, paths)
    columns = [F.col(c) for c in rows.columns]
    dated = feed in feeds.dates
    date = F.col(feeds.dates[feed]) if dated else F.lit(None).cast("date")
    ids = [f(F.col(feeds.id)) if feed == feeds.facts else F.lit(None).cast("long") for f in (F.min, F.max)]
    hashes = {"hash_a": F.xxhash64(*columns), "hash_b": F.hash(*columns).cast("long")}
    days = rows.groupBy(F.col("_metadata.file_path").alias("file"), date.alias(feeds.dates[feed] if dated else "date")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(h.bitwiseAND(F.lit(HALF))).alias(name) for name, h in hashes.items()],
        ids[0].alias("low"), ids[1].alias("high"))
    parts = F.collect_set(feeds.part(feed)) if dated else F.array().cast("array<string>")
    return days.groupBy(_file_path("file").alias("path")).agg(
        F.sum("rows").alias("rows"), *[_hash_sum(name) for name in hashes], parts.alias("parts"), F.min("low").alias("low"),
        F.max("high").alias("high")).select(F.lit(feed).alias("feed"), "*", F.lit(read_by).alias("read_by"))


def _tombstone_parts(t: Tables, feeds: Feeds, paths: list[str] | None, facts: DataFrame | None) -> DataFrame:
    """Per tombstone file the parts of the rows that it hits (``path`` and ``hit``).

    With the facts' ledger entries given, only files whose range of ids overlaps that of the tombstones are read.
    """
    tombs = t.read_files(feeds.tombstones, paths).select(feeds.id, _file_path().alias("path")).distinct()
    near = None
    if facts is not None:
        low, high = tombs.agg(F.min(feeds.id), F.max(feeds.id)).first()
        near = [r.path for r in facts.where((F.col("low") <= F.lit(high)) & (F.col("high") >= F.lit(low))).select("path").collect()]
    rows = t.read_files(feeds.facts, near).select(feeds.id, feeds.dates[feeds.facts])
    return rows.join(tombs, feeds.id).groupBy("path").agg(F.collect_set(feeds.part(feeds.facts)).alias("hit"))


def new_ledger(t: Tables, feeds: Feeds, read_by: str) -> DataFrame:
    """Entries of all input files."""
    listed = list_files(t.spark, t.root, feeds.names)
    present = {r.feed for r in listed.select("feed").distinct().collect()}
    content = reduce(DataFrame.union, [_read_entries(t, feeds, feed, None, read_by) for feed in feeds.names if feed in present])
    hits = _tombstone_parts(t, feeds, None, None)
    parts = F.coalesce(F.when(F.col("feed") == feeds.tombstones, F.col("hit")), F.col("parts"), F.array())
    return (listed.join(content, ["feed", "path"], "left").join(hits, "path", "left").withColumn("parts", parts)
            .na.fill(0, list(CONTENT)).na.fill(read_by, ["read_by"]).select(*COLUMNS))


def compare(t: Tables, feeds: Feeds, known: DataFrame, read_by: str) -> Changes | None:
    """What has changed since ``known`` was written; None if no file was touched."""
    touched = _touched_files(known, list_files(t.spark, t.root, feeds.names))
    if not touched:
        return None
    entries = _read_touched(t, feeds, touched, read_by)
    changed = [r for r in touched if r.old is None or r.path_now is None or _content(r.old) != _content(entries[r.feed, r.path])]
    if _dimensions_differ(feeds, changed, entries):
        return Changes(known, set(), rebuild=True)

    names = t.spark.createDataFrame([(r.feed, r.path) for r in touched], "feed string, path string")
    rest = known.join(names, ["feed", "path"], "left_anti").select(*COLUMNS)
    facts = rest.where(F.col("feed") == feeds.facts).union(_entry_rows(t.spark, [e for e in entries.values() if e["feed"] == feeds.facts]))
    tombs = [r.path for r in changed if r.feed == feeds.tombstones and r.path_now is not None]
    for hit in _tombstone_parts(t, feeds, tombs, facts).collect() if tombs else []:
        entries[feeds.tombstones, hit.path]["parts"] = hit.hit
    parts = _affected_parts(feeds, changed, entries, known)
    for old in [r.old for r in touched if r.old is not None and r.path_now is not None]:
        entry = entries[old.feed, old.path]
        if _content(entry) == _content(old):  # the same rows, written again
            entry |= {"parts": old.parts, "read_by": old.read_by}
    return Changes(rest.union(_entry_rows(t.spark, list(entries.values()))).coalesce(1), parts)


def files_with(files: DataFrame, feed: str, parts: set[str]) -> list[str]:
    """Paths of the feed's files that have rows in any of the parts."""
    if not parts:
        return []
    held = files.where((F.col("feed") == feed) & F.arrays_overlap("parts", F.lit(sorted(parts))))
    return [r.path for r in held.select("path").collect()]


def _touched_files(known: DataFrame, listed: DataFrame) -> list[Row]:
    """Files that are new, gone or have another size or time than in the ledger, with their old entry if any."""
    old = known.select("feed", "path", F.struct(*known.columns).alias("old"))
    both = listed.withColumn("path_now", F.col("path")).join(old, ["feed", "path"], "full")
    same = F.coalesce((F.col("size") == F.col("old.size")) & (F.col("modified") == F.col("old.modified")), F.lit(False))
    return both.where(~same).collect()


def _read_touched(t: Tables, feeds: Feeds, touched: list[Row], read_by: str) -> dict:
    """New ledger entries, by feed and path, of the touched files that still exist."""
    entries = {}
    for feed in {r.feed for r in touched}:
        there = [r for r in touched if r.feed == feed and r.path_now is not None]
        read = {e.path: e.asDict() for e in _read_entries(t, feeds, feed, [r.path for r in there], read_by).collect()} if there else {}
        empty = dict.fromkeys(CONTENT, 0) | {"parts": [], "low": None, "high": None, "read_by": read_by}
        for r in there:
            entries[feed, r.path] = read.get(r.path, empty) | {"feed": feed, "path": r.path, "size": r.size, "modified": r.modified}
    return entries


def _entry_rows(spark: SparkSession, entries: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(e[c] for c in COLUMNS) for e in entries], ENTRY)


def _content(entry: Row | dict) -> tuple:
    return tuple(entry[c] for c in CONTENT)


def _dimensions_differ(feeds: Feeds, changed: list[Row], entries: dict) -> bool:
    """Whether a dimension table has other rows than before, however they are spread over files."""
    for feed in feeds.dimensions:
        files = [r for r in changed if r.feed == feed]
        gone = [_content(r.old) for r in files if r.old is not None]
        came = [_content(entries[feed, r.path]) for r in files if r.path_now is not None]
        if any((sum(e[i] for e in gone) - sum(e[i] for e in came)) % PRIME for i in range(len(CONTENT))):
            return True
    return False


def _affected_parts(feeds: Feeds, changed: list[Row], entries: dict, known: DataFrame) -> set[str]:
    """Parts in which changed files have rows, or had them.

    A tombstone file that changes or disappears may also have hit rows that were
    read after it, so the parts of those count as well.
    """
    parts = {p for r in changed if r.path_now is not None for p in entries[r.feed, r.path]["parts"]}
    parts |= {p for r in changed if r.old is not None for p in r.old.parts}
    since = min((r.old.read_by for r in changed if r.feed == feeds.tombstones and r.old is not None), default=None)
    if since is not None:
        later = known.where((F.col("feed") == feeds.facts) & (F.col("read_by") > since)).select(F.explode("parts").alias("p")).distinct()
        parts |= {r.p for r in later.collect()}
    return parts
