"""Toxicity of documents from a learned lexicon that tolerates misspelling.

Labelled documents teach which words mark abuse. The words form a trie, and
every word of a text runs through that trie together with a Levenshtein
automaton, so terms one edit away are found as well. The words around a hit
decide whether it is quoted or meant; a logistic model weighs both kinds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.llm.language import is_held_out
from motorlens.session import cut_lineage
from motorlens.sources.tables import read_table

# Labelled documents to learn from.
TRAINING_DOCUMENTS = 20_000

# Distinct toxic texts that hold a term, and distinct words before it in them.
MIN_DOCUMENTS = 3
MIN_PLACES = 3
MIN_LOG_ODDS = 3.0
# Shorter terms have too many ordinary words within one edit.
MIN_MISSPELLED_CHARS = 5
# Clean documents that must use a near miss to make it a word of its own.
MIN_ORDINARY = 2
WINDOW_CHARS = 60
REMEMBERED_PARTS = 400_000

WORD = re.compile(r"[^\W\d_]+")
# An apostrophe between two letters belongs to a word.
QUOTE_MARK = re.compile(r"[\"“”„«»]|(?<![^\W\d_])['‘’]|['‘’](?![^\W\d_])")
REPORTING = re.compile(r"\b(?:said|says|quot\w+|called|wrote|citation|citó|dijo|sagte|zitat|dit|cité)\b")

# Weights before any evidence: per unit of log-odds for exact and misspelled
# hits that are meant, then for those that are quoted, then the constant.
PRIOR_WEIGHTS = np.array([1.0, 0.9, 0.3, 0.27, -3.0])
# Until there is evidence, a misspelled hit counts for this share of an exact one,
# whatever exact ones turn out to weigh.
MISSPELLED_SHARE = 0.9


class TermMatcher:
    """Finds the lexicon term within one edit of a word.

    The automaton's states are sets of (trie node, edits so far); each is
    worked out when a word first reaches it and then kept.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.terms: dict[int, str] = {}
        for term in terms:
            node = 0
            for char in term:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                node = self.children[node][char]
            self.terms[node] = term
        self.numbers: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.start = self._number({(0, 0)})

    def _number(self, nodes: set[tuple[int, int]]) -> int:
        # A term's letter may be missing from the word.
        skipped = {(child, 1) for node, edits in nodes if not edits for child in self.children[node].values()}
        members = frozenset(nodes | skipped)
        if members not in self.numbers:
            self.numbers[members] = len(self.members)
            self.members.append(members)
            self.steps.append({})
        return self.numbers[members]

    def _step(self, state: int, char: str) -> int:
        reached = set()
        for node, edits in self.members[state]:
            if char in self.children[node]:
                reached.add((self.children[node][char], edits))
            if not edits:
                reached.add((node, 1))
                reached.update((child, 1) for child in self.children[node].values())
        following = self.steps[state][char] = self._number(reached)
        return following

    def match(self, word: str) -> tuple[str, int] | None:
        """The closest term and its distance (0 or 1); ties go to the term
        that sorts first."""
        state, steps = self.start, self.steps
        for char in word:
            state = steps[state].get(char) or self._step(state, char)
            if not self.members[state]:
                return None
        found = [
            (edits, self.terms[node])
            for node, edits in self.members[state]
            if node in self.terms and (not edits or len(self.terms[node]) >= MIN_MISSPELLED_CHARS)
        ]
        return min(found)[::-1] if found else None


@dataclass
class HitFinder:
    """Finds lexicon hits in texts, leaving out ordinary words."""

    weights: dict[str, float]
    ordinary: frozenset[str] = frozenset()

    def __post_init__(self):
        self.matcher = TermMatcher(sorted(self.weights))
        self.harmless: set[str] = set()

    def _match(self, word: str) -> tuple[str, int] | None:
        return None if word in self.ordinary else self.matcher.match(word)

    def hits(self, text: str) -> Counter:
        """(word, term, distance, quoted) of every hit, with its count."""
        text = text.lower()
        found = Counter()
        unseen = set(text.split()) - self.harmless
        harmless = {part for part in unseen if not any(map(self._match, WORD.findall(part)))}
        if len(self.harmless) >= REMEMBERED_PARTS:
            self.harmless.clear()
        self.harmless |= harmless
        if len(harmless) == len(unseen):
            return found
        for match in WORD.finditer(text):
            hit = self._match(match.group())
            if hit:
                found[match.group(), *hit, is_quoted(text, *match.span())] += 1
        return found

    def features(self, hits: Counter) -> list[float]:
        """Log-odds of distinct terms: exact and misspelled, meant and quoted."""
        sums = [0.0, 0.0, 0.0, 0.0, 1.0]
        for term, distance, quoted in {hit[1:] for hit in hits if hit[0] not in self.ordinary}:
            sums[2 * quoted + distance] += self.weights[term]
        return sums


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether the words around a hit report it: quotation marks on both sides,
    or a reporting verb, within the window."""
    first = max(0, start - WINDOW_CHARS)
    marked = QUOTE_MARK.search(text, first, start) and QUOTE_MARK.search(text, end, end + WINDOW_CHARS)
    return marked is not None or REPORTING.search(text, first, start) is not None


def learn_terms(training: DataFrame) -> dict[str, float]:
    """Words far more common in toxic documents, with their log-odds.

    Copies of a toxic text count once, and copies of a clean one never make its
    words more common. A term must also follow several different words, since
    near-copies of one toxic text repeat all their words in the same surroundings.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))
    texts = training.groupBy("text").agg(F.max("toxic").alias("toxic"), F.count("*").alias("copies"))
    texts = cut_lineage(texts.select("toxic", "copies", F.monotonically_increasing_id().alias("row"), words.alias("words")))
    totals = texts.groupBy("toxic").agg(F.count("*").alias("texts"), F.sum("copies").alias("documents")).collect()
    totals = {row.toxic: (row.texts, row.documents) for row in totals}
    toxic, (clean, clean_copies) = totals.get(1, (0, 0))[0], totals.get(0, (0, 0))
    pairs = F.arrays_zip(
        F.concat(F.array(F.lit("")), F.col("words")).alias("before"), F.col("words").alias("word")
    )
    in_toxic = (
        texts.where("toxic = 1")
        .select("row", F.explode(F.array_distinct(pairs)).alias("pair"))
        .where("pair.word IS NOT NULL")
        .groupBy("pair.word")
        .agg(F.approx_count_distinct("row").alias("toxic_docs"), F.approx_count_distinct("pair.before").alias("places"))
        .where((F.col("toxic_docs") >= MIN_DOCUMENTS) & (F.col("places") >= MIN_PLACES))
    )
    in_toxic = cut_lineage(in_toxic)
    in_clean = (
        texts.where("toxic = 0")
        .select("copies", F.explode(F.array_distinct("words")).alias("word"))
        .join(in_toxic.select("word"), "word")
        .groupBy("word")
        .agg(F.count("*").alias("clean_docs"), F.sum("copies").alias("clean_copies"))
    )
    clean_share = F.least(
        (F.coalesce("clean_docs", F.lit(0)) + 1) / (clean + 1), (F.coalesce("clean_copies", F.lit(0)) + 1) / (clean_copies + 1)
    )
    odds = F.log((F.col("toxic_docs") + 0.5) / (toxic + 1)) - F.log(clean_share)
    rows = in_toxic.join(in_clean, "word", "left").select("word", odds.alias("odds")).where(F.col("odds") >= MIN_LOG_ODDS)
    return {row.word: row.odds for row in rows.collect()}


def fit_weights(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression drawn towards the prior weights."""
    # What is fitted for misspelled hits is their difference from exact ones.
    shared = np.eye(5)
    shared[1, 0] = shared[3, 2] = MISSPELLED_SHARE
    features, prior = features @ shared, np.linalg.solve(shared, PRIOR_WEIGHTS)
    weights = prior.copy()
    for _ in range(50):
        fitted = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (toxic - fitted) - (weights - prior)
        curvature = (features * (fitted * (1 - fitted))[:, None]).T @ features + np.eye(len(weights))
        step = np.linalg.solve(curvature, slope)
        weights += step / max(1.0, np.abs(step).max())
    weights = shared @ weights
    # More or clearer hits never make a text less toxic.
    return np.append(np.maximum(weights[:4], 0), weights[4])


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[HitFinder, np.ndarray]:
    """Lexicon and weights from at most ``TRAINING_DOCUMENTS`` labelled rows.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). A document labelled both
    ways counts as toxic; unlabelled ones and null texts teach nothing.
    """
    chosen = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = cut_lineage(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))
    training = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    training = cut_lineage(training.select(F.col("toxic").cast("int"), "text"))
    weights = learn_terms(training)
    finder = HitFinder(weights)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [list(finder.hits(text.as_py())) for text in batch.column(1)]
            rows = [[dict(zip(("word", "term", "distance", "quoted"), hit)) for hit in found] for found in hits]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, HITS)], ["toxic", "hits"])

    found = training.mapInArrow(
        find, "toxic int, hits array<struct<word:string,term:string,distance:int,quoted:boolean>>"
    ).collect()
    finder = HitFinder(weights, ordinary_words(found))
    features = np.array([finder.features(Counter(map(tuple, row.hits))) for row in found]).reshape(-1, 5)
    return finder, fit_weights(features, np.array([row.toxic for row in found], float))


def ordinary_words(found: list) -> frozenset[str]:
    """Near misses that are words of their own: clean documents use them, and
    in a clearly larger share than toxic ones do. A single document, which may
    quote or be labelled wrongly, decides nothing."""
    documents, uses = Counter(row.toxic for row in found), {0: Counter(), 1: Counter()}
    for row in found:
        uses[row.toxic].update({hit.word for hit in row.hits if hit.distance})
    share = lambda word, toxic: uses[toxic][word] / max(1, documents[toxic])
    return frozenset(word for word, times in uses[0].items() if times >= MIN_ORDINARY and share(word, 0) > share(word, 1) / 2)


HITS = pa.list_(
    pa.struct([("word", pa.string()), ("term", pa.string()), ("distance", pa.int32()), ("quoted", pa.bool_())])
)


def score_toxicity(docs: DataFrame, finder: HitFinder, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score``, the probability that ``text`` is toxic.

    Every row is kept and scored on its text alone; null and empty texts get
    the score of a text without hits. A column named ``score`` is replaced.
    """

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            features = [finder.features(finder.hits(text.as_py() or "")) for text in texts]
            odds = np.array(features).reshape(-1, 5) @ weights
            yield pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return docs.withColumn("score", F.arrow_udf(score, "double")(F.col("text").cast("string")))


def toxicity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score and verdict for every document, learned from four fifths of them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(~is_held_out(0, 5))
    scored = score_toxicity(docs, *learn_toxicity(docs, labels))
    return scored.select(
        "doc_id", is_held_out(0, 5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
