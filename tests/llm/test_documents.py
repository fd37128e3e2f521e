"""Operators on document texts against plain versions of the same rules."""

import array
import base64
import collections
import math
import os
import random
import time
import zlib

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from provender.llm import decontaminate, encode, interpolated_lm, language_id, ngram_join, quality, sharding, token_counts
from provender.llm.components import connected_components
from provender.llm.pieces import Vocabulary
from tests.llm.samples import SYLLABLES, WORD, documents, lower, odd_texts, prose

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def rows_of(df):
    return collections.Counter(map(tuple, df.collect()))


def grams(text):
    words = WORD.findall(lower(text))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def similar(rows):
    """Groups by connected links, and links per row, over all pairs."""
    sets, links, group = [grams(t) for _, t in rows], [0] * len(rows), list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group, links


def test_similar_documents_equal_a_comparison_of_all_pairs(spark):
    rows = odd_texts() + [(100 + i, " ".join([*prose(9, 150).split()[:i], f"new{i}", *prose(9, 150).split()[i:]])) for i in range(0, 150, 10)]
    group, links = similar(rows)
    least = {g: min((k for (k, _), h in zip(rows, group, strict=True) if h == g and k is not None), default=None) for g in group}
    expected = collections.Counter((k, least[g], n) for (k, _), g, n in zip(rows, group, links, strict=True))
    docs = documents(spark, rows)
    assert rows_of(ngram_join.similar_documents(docs)) == expected
    kept = ngram_join.one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_blocks_of_a_large_group_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 4)
    words = prose(5, 200).split()
    rows = [(i, " ".join([*words[:i], "changed", *words[i + 1:]])) for i in range(0, 190, 8)]
    _, links = similar(rows)
    assert sorted(r.n_links for r in ngram_join.similar_documents(documents(spark, rows)).collect()) == sorted(links)


def test_texts_compared_in_a_chain_grow_with_its_length(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 16)
    sent, meetings = [], ngram_join._meetings

    def counted(*args):
        found = meetings(*args).checkpoint()
        sent.append(found.agg(F.sum(F.size("others"))).first()[0])
        return found

    monkeypatch.setattr(ngram_join, "_meetings", counted)
    words = prose(77, 2100).split()
    for size in (100, 400):
        rows = [(i, " ".join(words[5 * i:5 * i + 100])) for i in range(size)]
        # each text is similar to the next two on both sides: 91 of 101 and 86 of 106 runs of five words are common
        found = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.similar_documents(documents(spark, rows)).collect()}
        assert found == {i: (0, min(i, 2) + min(size - 1 - i, 2)) for i in range(size)}
    assert sent[1] < 5 * sent[0]


def test_links_among_near_copies_grow_with_their_number(spark, monkeypatch):
    given, components = [], ngram_join.connected_components

    def counted(edges):
        a, b = edges.columns
        given.append(edges.where(F.col(a) != F.col(b)).distinct().count())
        return components(edges)

    monkeypatch.setattr(ngram_join, "connected_components", counted)
    words = prose(6, 200).split()
    rows = [(i, " ".join([*words[:i], f"new{i}", *words[i + 1:]])) for i in range(0, 200, 2)]
    assert {r.class_id for r in ngram_join.similar_documents(documents(spark, rows)).collect()} == {0}
    assert given[0] < 2 * len(rows)  # one for each text, not one for each band that it shares


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.root for r in connected_components(edges).where("node < 50").collect()} == {0}


def test_quality_counts_equal_plain_counts(spark):
    rows = odd_texts()

    def plain(text):
        text = text or ""
        words = WORD.findall(text)
        seen = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {k for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed

    found = quality.quality_verdicts(documents(spark, rows)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert rows_of(found) == collections.Counter((k, *plain(t)) for k, t in rows)


def test_compression_bands_reject_repetition_and_noise():
    noise = "".join(chr(0x4E00 + zlib.crc32(str(i).encode()) % 20000) + " " * (i % 9 == 0) for i in range(3000))
    rising = " ".join(f"item{i}" for i in range(3000))
    kept = quality.measure(pa.array([prose(1, 800), noise, rising])).column("kept").to_pylist()
    assert kept[0] and not kept[2]
    assert quality.in_band(5000, 2.0) and not quality.in_band(5000, 1.0)


def test_encoded_and_repetitive_texts_go_and_prose_stays(spark):
    good = [(i, prose(i, 300 + i)) for i in range(200)]
    # Junk made up for the test: random bytes in base64, and words that all end in one of few symbol runs.
    encoded = [(1000 + n, base64.encodebytes(random.Random(n).randbytes(n)).decode()) for n in (1500, 2000, 6000, 20_000)]
    marked = [(50_000 + n, " ".join(w + ("***", "&&&", "$$$")[len(w) % 3] for w in prose(n, n).split())) for n in (280, 320, 1500)]
    docs = documents(spark, good + encoded + marked)
    found = quality.quality_verdicts(docs)
    assert found.where("base_failed").count() == 0
    assert {r.doc_id for r in found.where("kept").collect()} == {k for k, _ in good}
    assert {r.doc_id for r in quality.good_documents(docs).collect()} == {k for k, _ in good}


def test_copies_of_one_text_do_not_set_the_limits(spark):
    good = [(i, prose(i, 400)) for i in range(60)]
    hot = " ".join(w + "***" for w in prose(999, 280).split())  # made up for the test
    found = quality.quality_verdicts(documents(spark, good + [(-1, hot)] * 500))
    assert {r.doc_id for r in found.where("kept").collect()} == {k for k, _ in good}


@pytest.fixture(scope="module")
def texts():
    return [t for _, t in odd_texts()] + ["    def f(x_1):\n\treturn  x²", "é à 😀 漢字", "  two  spaces ", "<s> \0"]


def test_pieces_equal_those_of_the_library(spark, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    docs = documents(spark, list(enumerate(texts)))
    found = {r.doc_id: r for r in encode.encode_documents(docs, MODEL).collect()}
    for i, text in enumerate(texts):
        assert found[i].piece_ids == (None if text is None else library.encode(text))
        assert found[i].round_trip is (None if text is None else True)
    back = encode.decode_documents(encode.encode_documents(docs, MODEL), MODEL)
    assert rows_of(back) == collections.Counter(enumerate(texts))
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, MODEL).collect()}
    assert counts == {i: None if t is None else len(library.encode(t)) for i, t in enumerate(texts)}


def test_very_long_words_take_seconds():
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(3)
    words = ["".join(rng.choices(letters, k=size)) for letters, size in (
        ("abcdefghijklmnopqrstuvwxyz", 2_000_000), ("ACGT", 300_000), ("漢字仮名交じり文𠀀", 50_000), ("é_²x", 9000))]
    words += ["a" * 100_000, "abc" * 5000, "漢字仮名" * 3000 + "x" * 9000, "　" * 9000, prose(8, 30_000).replace(" ", ""), "short"]
    vocabulary = Vocabulary(MODEL)
    started = time.monotonic()
    found = encode.Encoder(vocabulary).encode(words)
    counts = token_counts.Counter(vocabulary).count(words)
    assert time.monotonic() - started < 60
    for word, ids, count in zip(words, found, counts, strict=True):
        expected = library.encode(word)
        assert array.array("i", ids).tolist() == expected and count == len(expected)


def test_leaks_are_found_with_edits_and_clean_texts_are_left(spark):
    item = prose(50, 40)
    edited = item[:60] + "#" + item[62:150] + item[151:]
    rows = [(1, f"{prose(51, 50)}\n{item.upper()} {prose(52, 9)}"), (2, f"{prose(53, 50)} {edited}."), (3, prose(54, 300)), (4, item[:len(item) // 2]), *odd_texts()[4:]]
    tests = spark.createDataFrame([(7, item), (9, item), (8, None), (10, ""), (11, "short")], "item_id long, text string")
    docs = documents(spark, rows)
    found = {r.doc_id: (r.item_id, r.distance) for r in decontaminate.find_leaks(docs, tests).collect()}
    assert found == {1: (7, 0), 2: (7, 3)}
    assert decontaminate.clean_documents(docs, tests).count() == len(rows) - 2


def test_short_items_are_found_as_whole_words(spark):
    items = [(1, "Who wrote  Hamlet?"), (2, "art is long"), (3, "法国的首都是哪里"), (4, "the end"), (5, None)]
    rows = [(1, f"{prose(61, 30)} who wrote\nhamlet? {prose(62, 9)}"), (2, "Part is longer, smart is long, art is longing"), (3, "So art is long."), (4, "请问法国的首都是哪里？"), (5, "the end"), (6, "who wrote hamlets?"), (7, "Art is long")]
    tests, docs = spark.createDataFrame(items, "item_id long, text string"), documents(spark, rows)
    assert rows_of(decontaminate.find_leaks(docs, tests).select("doc_id", "item_id", "distance")) == collections.Counter([(1, 1, 0), (3, 2, 0), (4, 3, 0), (7, 2, 0)])
    assert {r.doc_id for r in decontaminate.clean_documents(docs, tests).collect()} == {2, 5, 6}


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rows = odd_texts()[4:] * 3 + [(1000, "copy")] * 500 + [(i, prose(i, i % 60)) for i in range(2000, 2600)]
    found = sharding.shard_documents(documents(spark, rows), 4).collect()
    assert collections.Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == collections.Counter(
        (k, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t in rows)
    sizes = [sum(r["size"] for r in found if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in found)
    for s in range(4):
        slots = sorted(r.slot for r in found if r.shard == s)
        assert slots == list(range(len(slots)))


def test_language_model_counts_and_gain(spark):
    shared = [prose(i, 60) for i in range(20)]
    rows = odd_texts() + [(200 + i, f"{shared[i % 20]} {prose(i + 500, 20)}") for i in range(200)]
    held_out = F.coalesce(F.col("doc_id") % 5 == 1, F.lit(False))
    found = interpolated_lm.score_documents(documents(spark, rows), held_out).collect()
    tokens = [((k or 0) % 5 == 1, k, [*WORD.findall(lower(t)), "\n"]) for k, t in rows]
    counts = collections.Counter(w for out, _, words in tokens if not out for w in words)
    total, types = sum(counts.values()), len(counts)
    base = [(k or -1, out, len(w), sum(counts[x] > 0 for x in w), total, sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (types + 1))) for x in w)) for out, k, w in tokens]
    got = sorted((r.doc_id or -1, *r[1:6]) for r in found)
    for a, b in zip(sorted(base), got, strict=True):
        assert a[:5] == b[:5] and a[5] == pytest.approx(b[5], rel=1e-9)
    unseen = [r for r in found if r.held_out and (r.doc_id or 0) >= 200]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_language_is_learned_and_odd_texts_are_undetermined(spark):
    rows = [(i, prose(i, 40, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 60)] + [(900, None, "en"), (901, prose(1, 9), None)]
    net = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(i, prose(i + 5000, 12, lang)) for i, lang in enumerate(list(SYLLABLES) * 20)] + [(500, None), (501, ""), (502, "123 !?"), (503, "th" * 500)]
    found = {r.doc_id: r for r in language_id.detect_languages(documents(spark, tests), net).collect()}
    assert sum(found[i].lang_pred == lang for i, lang in enumerate(list(SYLLABLES) * 20)) >= 58
    assert [found[i].lang_pred for i in (500, 501, 502)] == ["und"] * 3 and found[503].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in found.values())


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, [])
    tests = spark.createDataFrame([], "item_id long, text string")
    net = language_id.fit(docs.withColumn("lang", F.lit("en")))
    for found in (
        ngram_join.similar_documents(docs), ngram_join.one_of_each(docs), quality.quality_verdicts(docs), quality.good_documents(docs),
        encode.encode_documents(docs, MODEL), token_counts.count_tokens(docs, MODEL), decontaminate.find_leaks(docs, tests), sharding.shard_documents(docs, 4),
        language_id.detect_languages(docs, net), language_id.documents_with_language(docs, net), interpolated_lm.score_documents(docs, F.lit(False))):
        assert found.count() == 0
