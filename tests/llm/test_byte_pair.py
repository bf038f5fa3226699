"""Byte-pair coding against the tokenizers library, and the word automaton."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from motorlens.llm import byte_pair
from motorlens.llm.word_automaton import Lexicon, compile_lexicon

PATH = os.path.join(os.environ["TOKENIZER_DIR"], byte_pair.TOKENIZER_FILE)
ODD_TEXTS = [
    "", " ", "  two  spaces ", "a<|endoftext|>b", "x" * 5000, "ab" * 4000, "\x1c\x1d a", "日本語 テスト\n\n x",
    "I'll don't ՘ՙ", "😀😀 x", "٣٤ ½²",
    "two  and   three \n \n spaces \n", " a \0 b", "a\n b\n\n c", "a, b. (c) 'd'",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@settings(max_examples=20, deadline=None)
@given(text=st.text(max_size=80))
def test_decodes_as_library(library, text):
    expected = library.encode(text, add_special_tokens=False).ids
    assert byte_pair.Decoder(PATH).decode(expected) == library.decode(expected, skip_special_tokens=False)


@settings(max_examples=200, deadline=None)
@given(entries=st.dictionaries(st.binary(max_size=6), st.lists(st.integers(0, 2**32 - 1), max_size=4), max_size=40))
def test_automaton_returns_what_was_compiled(tmp_path_factory, entries):
    path = str(tmp_path_factory.mktemp("lexicon") / "words.automaton")
    compile_lexicon(entries, path)
    lexicon = Lexicon(path)
    for word in list(entries) + [b"absent", b"a", b""]:
        assert lexicon.get(word) == entries.get(word)


def test_operator_encodes_and_decodes_every_row(spark, library):
    rows = [(i % 9, text, "replaced") for i, text in enumerate(ODD_TEXTS + [None, "the cat", "the cat"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    lexicon = byte_pair.compile_frequent_words(docs, PATH, words=5)
    result = byte_pair.decode_ids(byte_pair.encode_texts(docs, PATH, lexicon), PATH).collect()
    assert sorted(result, key=str) == sorted(byte_pair.encode_and_decode(docs, PATH, lexicon).collect(), key=str)
    assert len(result) == len(rows)
    for row in result:
        assert row.decoded == (row.text or "")
        assert row.token_ids == library.encode(row.text or "", add_special_tokens=False).ids
    empty = docs.limit(0)
    assert byte_pair.encode_texts(empty, PATH, byte_pair.compile_frequent_words(empty, PATH)).count() == 0
