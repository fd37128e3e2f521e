"""Collocations: phrases whose words occur together more often than apart, per language.

Texts are parsed into overlapping chunks that start at trigger words, chosen by
the words' own hashes, so that equal passages give equal chunks wherever they
stand. Phrases are counted once in each distinct chunk, weighted by how often
the chunk occurs. A chunk ends with the first words of the next one; a phrase
belongs to the chunk in which it starts.

A phrase can be frequent only if all shorter phrases inside it are. So words, pairs
and triples are counted by hash first, each only where the level before allows it,
and those found often enough are marked in bitmaps of fixed size. This spares most
rare phrases the count. The counts themselves compare whole phrases.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provender.llm import text as tx
from provender.sources.storage import shared_dir

BREAKS = ".,;:!?\n\v\f\r"
LONGEST = 4
LEAST = 30
SPACING = 32
BITMAP_BITS = 26
CODE_BITS = 40  # of the hashes by which words and pairs are counted first

PLAIN = np.arange(256, dtype=np.uint8)  # bytes as they are compared: A-Z as a-z, breaks as line feeds
PLAIN[65:91] += 32
PLAIN[list(BREAKS.encode())] = 10


def _spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes between pairs of positions, and where each span starts and the last one ends in them."""
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    return data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])], offsets


def _texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def _places(words: tx.Words) -> tuple[np.ndarray, np.ndarray]:
    """The text and the piece of each word; a break starts a new piece."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    return text, np.cumsum(words.data == 10)[words.starts] + text


def _chunks(longest: int, spacing: int):
    """Cuts texts into chunks, one row for each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches):
            data, offsets = tx.utf8(part.column("text"))
            words = tx.find_words(pa.LargeStringArray.from_buffers(part.num_rows, pa.py_buffer(offsets), pa.py_buffer(PLAIN[data])))
            text, piece = _places(words)
            starts = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (words.codes % np.uint64(spacing) == 0))
            owned = np.diff(starts, append=len(text))
            ends = np.minimum(starts + owned + longest - 1, words.first[1:][text[starts]])
            spaced, at = _spans(np.append(words.data, np.uint8(32)), words.starts, words.ends + 1)
            spaced[at[1:] - 1] = np.where(np.diff(piece, append=-1) == 0, 32, 10)
            chunks = _texts(*_spans(spaced, at[starts], at[ends] - 1))
            yield pa.record_batch([part.column("lang").take(pa.array(text[starts])), chunks, owned.astype(np.int32)], ["lang", "chunk", "owned"])

    return run


def parse(docs: DataFrame, longest: int = LONGEST, spacing: int = SPACING) -> DataFrame:
    """Distinct chunks per language: ``lang``, ``chunk``, how many of its first words it owns, and ``times`` found.

    One word in ``spacing`` starts a chunk. Up to ``longest`` - 1 words of the next
    chunk follow the owned ones. Line feeds stand for punctuation marks and line breaks, which no phrase crosses.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    chunks = texts.mapInArrow(_chunks(longest, spacing), "lang string, chunk string, owned int")
    return chunks.groupBy("lang", "chunk", "owned").agg(F.count("*").alias("times"))


def _owned_words(part: pa.RecordBatch) -> tuple[tx.Words, np.ndarray, np.ndarray, np.ndarray]:
    """The chunks' words, the chunk of each, which of them their chunk owns, and which have the next one in their piece."""
    words = tx.find_words(part.column("chunk"))
    chunk, piece = _places(words)
    return words, chunk, np.arange(len(chunk)) - words.first[chunk] < part.column("owned").to_numpy()[chunk], np.diff(piece, append=-1) == 0


def _marked(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = (codes >> np.uint64(64 - CODE_BITS)) & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _next(mask: np.ndarray) -> np.ndarray:
    """For each word, what the mask says of the one behind it."""
    return np.append(mask[1:], np.zeros(min(1, len(mask)), bool))


def _possible(words: tx.Words, followed: np.ndarray, marks: list[Broadcast]) -> list[np.ndarray]:
    """Where phrases of 1, 2, ... words start that can be frequent by the marks known; one length more than there are marks."""
    masks = [np.ones(len(words.codes), bool)]
    for n, mark in enumerate(marks, 1):
        masks[-1] = masks[-1] & _marked(mark.value, tx.windows(words, n)[0] if n > 1 else words.codes)
        masks.append(masks[-1] & _next(masks[-1]) & followed)
    return masks


def _bitmap(chunks: DataFrame, codes_of: Callable, least: int, bits: int) -> Broadcast:
    """A bitmap of 2**``bits`` bits in 64-bit words that marks the codes found at least ``least`` times.

    ``codes_of`` gives the codes of a chunk's words and which of them to count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches, "chunk"):
            words, chunk, owned, followed = _owned_words(part)
            codes, held = codes_of(words, owned, followed)
            found, which = np.unique(codes[held], return_inverse=True)
            times = np.zeros(len(found), np.int64)
            np.add.at(times, which, part.column("times").to_numpy()[chunk[held]])
            yield pa.record_batch([(found >> np.uint64(64 - CODE_BITS)).view(np.int64), times], ["code", "times"])

    counts = chunks.mapInArrow(run, "code long, times long").groupBy("code").agg(F.sum("times").alias("times"))
    place = F.shiftright(F.col("code").bitwiseAND(F.lit((1 << bits) - 1)), 6).cast("int")
    marks = counts.where(F.col("times") >= least).select(place.alias("at"), F.expr("shiftleft(1L, CAST(code & 63 AS INT))").alias("bit"))
    found = marks.groupBy("at").agg(F.bit_or("bit").alias("word")).toArrow()
    bitmap = np.zeros(1 << (bits - 6), np.uint64)
    bitmap[found["at"].to_numpy()] = found["word"].to_numpy().view(np.uint64)
    return chunks.sparkSession.sparkContext.broadcast(bitmap)


def _frequent(chunks: DataFrame, marks: list[Broadcast], least: int, bits: int) -> Broadcast:
    """Marks of the next longer phrases."""
    n = len(marks) + 1
    return _bitmap(chunks, lambda words, owned, followed: (tx.windows(words, n)[0] if n > 1 else words.codes, owned & _possible(words, followed, marks)[-1]), least, bits)


def _paired(chunks: DataFrame, marks: list[Broadcast], bits: int) -> Broadcast:
    """Marks of the words that stand in a frequent pair; no other word is part of a longer phrase.

    A word that starts a chunk ends a pair of the chunk before, so words count that their chunk doesn't own.
    """
    def either(words: tx.Words, owned: np.ndarray, followed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = _possible(words, followed, marks)[1]
        return words.codes, first | np.append(np.zeros(min(1, len(first)), bool), first[:-1])

    return _bitmap(chunks, either, 1, bits)


def phrase_counts(chunks: DataFrame, longest: int = LONGEST, least: int = LEAST, bits: int = BITMAP_BITS) -> DataFrame:
    """``lang``, ``phrase``, number of ``words`` and ``times`` of each phrase of up to ``longest`` words found ``least`` times or more."""
    marks = []
    for _ in range(1, longest):
        marks.append(_frequent(chunks, marks, least, bits))
    paired = _paired(chunks, marks[:2], bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches, "chunk"):
            words, chunk, owned, followed = _owned_words(part)
            for n, possible in enumerate(_possible(words, followed, marks), 1):
                at = np.flatnonzero(owned & possible & (_marked(paired.value, words.codes) if n == 1 else True))
                held = pa.table({"lang": part.column("lang").take(pa.array(chunk[at])), "phrase": _texts(*_spans(words.data, words.starts[at], words.ends[at + n - 1])),
                                 "times": part.column("times").take(pa.array(chunk[at]))})
                sums = held.group_by(["lang", "phrase"]).aggregate([("times", "sum")])
                sums = pa.table([sums["lang"], sums["phrase"], pa.array(np.full(len(sums), n, np.int32)), sums["times_sum"]], ["lang", "phrase", "words", "times"])
                yield from sums.to_batches()

    counted = chunks.mapInArrow(run, "lang string, phrase string, words int, times long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("times").alias("times")).where(F.col("times") >= least)


def _part(first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def _best_cuts(phrases: DataFrame) -> DataFrame:
    """Each phrase of two or more words with the counts of both parts at its weakest cut, and the score there."""
    cuts = phrases.where("words > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("*", _part(F.lit(1), F.col("k")).alias("head"), _part(F.col("k") + 1, F.col("words")).alias("tail"))
    parts = phrases.select("lang", F.col("phrase").alias("part"), F.col("times").alias("part_times"))
    for end, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(parts.withColumnsRenamed({"part": end, "part_times": name}), ["lang", end])
    score = F.expr("(CAST(times AS DECIMAL(19, 0)) * 2000000BD) DIV (CAST(l AS DECIMAL(19, 0)) + r)")
    return cuts.groupBy("lang", "phrase", "words", "times").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))


def _covering(phrases: DataFrame) -> DataFrame:
    """For each phrase inside a longer one, how often the most frequent of these occurs."""
    longer = phrases.where("words > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = longer.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("first"))
    inner = inner.select("lang", _part(F.col("first"), F.col("size")).alias("phrase"), F.col("times").alias("longer"))
    return inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))


def collocations(docs: DataFrame, most: int = 2000, longest: int = LONGEST, least: int = LEAST, covered: int = 80) -> DataFrame:
    """The ``most`` strongest collocations of each language, by falling score.

    Reads ``text`` and ``lang`` of ``docs``; a null text is empty and a null
    language ``und``. A-Z count as a-z. Words are what blanks and tabs separate;
    no phrase runs across one of ``.,;:!?`` or a line break. Phrases of 2 to
    ``longest`` words that occur ``least`` times or more compete. A phrase's
    score is 2,000,000 times its count over the summed counts of its two parts,
    at the cut where that is least. Phrases are left out when a longer one holds
    them and reaches ``covered`` percent of their count. Repeated documents count
    each time; an empty table gives no rows. The chunks are kept under the cluster's shared folder.
    """
    spark = docs.sparkSession
    folder = f"{shared_dir(spark)}/provender/collocations/{uuid.uuid4().hex}"
    parse(docs, longest).write.parquet(folder, compression="zstd")
    chunks = spark.read.parquet(folder)
    phrases = phrase_counts(chunks, longest, least).checkpoint()
    total = chunks.groupBy("lang").agg(F.sum(F.col("owned") * F.col("times")).alias("n"))
    best = (_best_cuts(phrases).join(_covering(phrases), ["lang", "phrase"], "left")
            .where(F.expr(f"longer IS NULL OR CAST(longer AS DECIMAL(19, 0)) * 100 < CAST(times AS DECIMAL(19, 0)) * {covered}")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("times"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("times").alias("a"), "cut.l", "cut.r", "n", F.col("cut.score").alias("score"))
