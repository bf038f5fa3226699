"""Toxicity: the automaton against plain edit distances, and learning."""

from __future__ import annotations

from collections import namedtuple

from hypothesis import given, settings
from hypothesis import strategies as st

from motorlens.llm import toxicity


def edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        previous, row[0] = row[0], i
        for j, b in enumerate(second, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (a != b))
    return row[-1]


@settings(max_examples=400, deadline=None)
@given(st.sets(st.text("abc", min_size=1, max_size=7), min_size=1, max_size=8), st.lists(st.text("abcd", max_size=8), max_size=20))
def test_matcher_equals_plain_distances(terms, words):
    matcher = toxicity.TermMatcher(sorted(terms))
    for word in words:
        near = [
            (edit_distance(word, term), term)
            for term in terms
            if edit_distance(word, term) <= (len(term) >= toxicity.MIN_MISSPELLED_CHARS)
        ]
        assert matcher.match(word) == (min(near)[::-1] if near else None)


def test_quotation_is_told_from_abuse():
    # Invented insults.
    finder = toxicity.HitFinder({"blockhead": 4.0, "nitwit": 4.0})
    meant = finder.features(finder.hits("you are a blockhead and a nitwitt, go away"))
    quoted = finder.features(finder.hits('the witness said "blockhead" twice'))
    assert meant == [4.0, 4.0, 0, 0, 1.0] and quoted == [0, 0, 4.0, 0, 1.0]
    assert toxicity.PRIOR_WEIGHTS @ meant > 0 > toxicity.PRIOR_WEIGHTS @ quoted


def test_apostrophes_in_words_are_no_quotation():
    finder = toxicity.HitFinder({"blockhead": 4.0})
    for text, quoted in [
        ("You're a blockhead and you don't know it", False),
        ("you are a blockhead and you know it", False),
        ("it was 'blockhead' that they wrote there", True),
        ("they’re so ‘blockhead’ is all", True),
    ]:
        assert [hit[3] for hit in finder.hits(text)] == [quoted]


def test_one_clean_use_leaves_a_misspelling_toxic():
    Hit, Row = namedtuple("Hit", "word distance"), namedtuple("Row", "toxic hits")
    rows = [Row(0, [Hit("blokhead", 1), Hit("blockhead", 0)])] + [Row(0, [Hit("blockheads", 1)])] * 5 + [Row(1, [])] * 3
    assert toxicity.ordinary_words(rows) == {"blockheads"}


def test_learns_terms_and_scores_every_row(spark):
    places = "tree house river road field garden stone bridge market window".split()
    # Invented insults in invented sentences; documents 0 to 29 are toxic.
    texts = [f"near the {places[i % 10]} blockhead {places[(i + 3) % 10]} stood" for i in range(30)]
    texts += [f"near the {places[i % 10]} stood a {places[(i + 7) % 10]}" for i in range(90)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    rows = [(i, int(i < 30), 1) for i in range(120)] + [(5, 1, 1), (None, 1, 1), (7, None, 1), (999, 1, 1)]
    labels = spark.createDataFrame(rows, "doc_id long, toxic int, quality int")
    finder, weights = toxicity.learn_toxicity(docs, labels)
    assert set(finder.weights) == {"blockhead"}
    new = [(1, "a BLOCKHEAD!"), (2, "a blokhead"), (3, None), (4, ""), (5, "a house"), (5, "a house"), (6, "tree " * 50_000)]
    scored = toxicity.score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), finder, weights)
    assert sorted((r.doc_id, r.score >= 0.5) for r in scored.collect()) == [
        (1, True), (2, True), (3, False), (4, False), (5, False), (5, False), (6, False),
    ]
    finder, weights = toxicity.learn_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, finder, weights).where("score >= 0.5").count() == 0


def test_copies_do_not_change_the_lexicon(spark):
    places = "tree house river road field garden stone bridge market window".split()
    # Invented insults in invented sentences; the first 20 texts are toxic.
    texts = [f"{places[i % 10]} blockhead {places[i // 2]} stood" for i in range(20)]
    texts += [f"{places[i % 10]} {places[i // 10]} stood" for i in range(90)]
    copies = [(texts[0], 1)] * 300 + [("the witness quoted blockhead", 0)] * 300
    rows = [(i, text, toxic) for i, (text, toxic) in enumerate([(t, int(i < 20)) for i, t in enumerate(texts)] + copies)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    finder, _ = toxicity.learn_toxicity(docs.drop("toxic"), docs.drop("text"))
    assert set(finder.weights) == {"blockhead"}


def test_frequent_harmless_words_leave_room_for_rare_terms(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    harmless = [a + b + c + "x" + d for a in letters for b in letters for c in letters for d in "ab"][:20_500]
    # An invented insult in three of the five toxic texts; every text has all harmless words.
    texts = [" ".join(harmless[:: i + 1] + [w for n, w in enumerate(harmless) if n % (i + 1)]) for i in range(5)]
    rows = [(i, f"{text} {harmless[i]} blockhead" if i < 3 else text, 1) for i, text in enumerate(texts)]
    rows += [(i, f"{texts[0]} {harmless[i]}", 0) for i in range(5, 45)]
    training = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert set(toxicity.learn_terms(training)) == {"blockhead"}
