"""Word windows over columns with very few words."""

import pyarrow as pa
import pytest

from provender.llm import ngram_join, quality
from provender.llm import text as tx
from tests.llm.samples import documents


@pytest.mark.parametrize("n_words", range(7))
def test_windows_of_a_column_with_few_words(n_words):
    codes, whole = tx.windows(tx.find_words(pa.array([" ".join("abcdefg"[:n_words])])), 5)
    assert len(codes) == n_words and whole.sum() == max(0, n_words - 4)


@pytest.mark.parametrize("n_words", [2, 3])
def test_tables_of_one_short_text(spark, n_words):
    docs = documents(spark, [(1, " ".join("abc"[:n_words]))]).coalesce(1)
    assert [(r.n_words, r.kept) for r in quality.quality_verdicts(docs).collect()] == [(n_words, False)]
    assert ngram_join.similar_documents(docs).count() == 1
