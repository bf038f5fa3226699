"""Packed token files and length histograms against plain computations."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from motorlens.llm import byte_pair, library_tokens, token_files, token_lengths

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], m.TOKENIZER_FILE) for m in (byte_pair, token_files)]
TEXTS = [
    "The cat.", "", None, "ΣΑΣ İstanbul é \x1c x", "a <|endoftext|> b", "日本 語ՙ", "It's 2024, they'll\n\n go",
    "two  and   three \n \n spaces \n", " a \0 b", "a\n b\n\n c", "THE CAT'S 12",
    "The cat.", "word " * 40_000,
]


@pytest.mark.parametrize("path", FILES)
def test_wordwise_ids_equal_library(path):
    library, wordwise = Tokenizer.from_file(path), library_tokens.WordwiseTokenizer(path)

    @settings(max_examples=300, deadline=None)
    @given(text=st.text(max_size=60))
    def check(text):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(wordwise.encode(text), "<u4").tolist() == expected

    check()
    for text in filter(None, TEXTS):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(wordwise.encode(text), "<u4").tolist() == expected


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 70_000), st.integers(0, 2**32 - 1)), max_size=300))
def test_packing_round_trip(ids):
    words = token_files.pack(np.array(ids, np.uint32))
    assert token_files.unpack(words, len(ids)).tolist() == ids


def test_files_keep_order_and_ids(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 20)
    rows = [(i // 2 if i != 4 else None, text, 7) for i, text in enumerate(TEXTS)][::-1]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(4)
    path = tempfile.mkdtemp(prefix="run-") + "/ids"
    token_files.write_token_files(docs, FILES[1], path)
    read = sorted(token_files.read_token_files(spark, path).collect(), key=lambda row: row.start)
    library = Tokenizer.from_file(FILES[1])
    assert [row.doc_id for row in read] == sorted((i for i, _, _ in rows), key=lambda i: -1 if i is None else i)
    found = [np.frombuffer(row.ids, "<u4").tolist() for row in read]
    assert sorted(found) == sorted(library.encode(t or "", add_special_tokens=False).ids + [2] for t in TEXTS)
    assert [row.start for row in read] == np.cumsum([0] + [len(ids) for ids in found])[:-1].tolist()
    empty = tempfile.mkdtemp(prefix="run-") + "/ids"
    token_files.write_token_files(docs.limit(0), FILES[1], empty)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_context_limits_equal_direct_sums(spark):
    docs = spark.createDataFrame([(text, 1) for text in TEXTS], "text string, n_tokens int")
    library = Tokenizer.from_file(FILES[0])
    lengths = [len(library.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    rows = token_lengths.context_limits(token_lengths.length_histogram(docs, FILES[0])).collect()
    assert sorted(row.n_tokens for row in rows) == sorted(set(lengths))
    for row in rows:
        assert row.documents == lengths.count(row.n_tokens)
        assert row.documents_longer == sum(n > row.n_tokens for n in lengths)
        assert row.tokens_total == sum(lengths)
        assert row.tokens_truncated == sum(min(n, row.n_tokens) for n in lengths)
        assert row.share_within == pytest.approx(sum(n <= row.n_tokens for n in lengths) / len(lengths))
    assert token_lengths.context_limits(token_lengths.length_histogram(docs.limit(0), FILES[0])).count() == 0
