"""Collocations against a plain count of every phrase."""

import collections
import re

import pytest

from provender.llm.collocations import collocations
from tests.llm.samples import lower, odd_texts, prose


def plain(rows, most, least):
    """The same ranking from counts of all phrases of up to four words."""
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = []
    for lang, c in counts.items():
        rivals = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        covered = {p[i:i + n] for p, a in rivals.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 80 * c[p[i:i + n]]}
        ranked = []
        for p in rivals.keys() - covered:
            score, k = min((2_000_000 * c[p] // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        found += [(lang, r, p.decode(), -a, left, right, total[lang], -score) for r, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(found)


def texts():
    """Odd texts, sayings that recur in different surroundings and across line breaks, and one word repeated."""
    rows = [(text, lang) for _, text in odd_texts() for lang in ("en", None)]
    rows += [(f"{prose(i, 9)} Kith and kin\t alike, by and\nlarge {prose(i + 50, 7)} by and large. kith  and kin", "en") for i in range(40)]
    return rows + [("again " * 300, "fr"), ("Ünder ünder  the weather", "de"), ("a b c d e", "und")] * 9


@pytest.mark.parametrize("most", [2000, 7])
def test_collocations_equal_a_count_of_every_phrase(spark, most):
    docs = spark.createDataFrame([(t, lang, "x", 1) for t, lang in texts()], "text string, lang string, phrase string, times int")
    found = sorted(map(tuple, collocations(docs, most=most, least=9).collect()))
    assert found == plain(texts(), most, 9) and found


def test_no_text_gives_no_collocations(spark):
    docs = spark.createDataFrame([(None, "en"), ("", None), (" ., \n", "en")], "text string, lang string")
    assert collocations(docs).count() == 0
    assert collocations(docs.limit(0)).count() == 0
