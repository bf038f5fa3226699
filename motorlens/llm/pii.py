"""Personal data in free text: emails, IP addresses, card and phone numbers.

Fixed patterns give the base spans. Wider patterns propose further spans in
unusual notations (``name at host dot org``, phone numbers without ``+``,
cards with dots, IPv6). No hand-labelled spans exist, so four labelers vote on
every proposed span: its pattern, its check digits or ranges, lists of known
prefixes and endings, and the words in front of it. Expectation-maximisation
estimates how reliable each labeler is; a logistic classifier trained on the
resulting probabilities decides which proposals join the base spans.

One pass reads the texts. The model sees only counts per combination of votes,
of which there are a few hundred whatever the size of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.session import cut_lineage
from motorlens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behinds and possessive repeats change no match; they keep the scan
# linear on very long runs of digits.
IP_RUN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_RUN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

DIGIT = re.compile("[0-9]")

# Kind, a text that every match holds, and the pattern.
PROPOSALS = (
    (EMAIL, "dot", re.compile(r"\b[A-Za-z0-9_%+-]{1,64} ?[\[(]? ?at ?[\])]? ?[A-Za-z0-9-]{1,63} ?[\[(]? ?dot ?[\])]? ?[A-Za-z]{2,10}\b")),
    (IP, ":", re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])")),
    (CARD, "", re.compile(r"(?<![0-9./])[0-9]{4}(?:[./][0-9]{4}){3}(?![0-9./])")),
    (PHONE, "", re.compile(r"(?<![0-9+().-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])")),
)

# Endings of common mail domains, card issuer prefixes, and country calling codes.
MAIL_ENDINGS = frozenset("com org net edu gov io info biz de fr es uk sg eu".split())
ISSUER_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "60", "62", "65")
CALLING_CODES = ("1", "20", "27", "3", "4", "5", "6", "7", "81", "82", "84", "86", "9")

CONTEXT_CHARS = 40
CONTEXT_FOR = {
    EMAIL: re.compile(r"mail|contact|write|reach|correo|courriel", re.I),
    IP: re.compile(r"\bip\b|address|server|host|login|adresse", re.I),
    CARD: re.compile(r"card|visa|master|payment|karte|carte|tarjeta", re.I),
    PHONE: re.compile(r"call|phone|tel|mobile|fax|whatsapp|ruf", re.I),
}
CONTEXT_AGAINST = re.compile(r"order|invoice|version|serial|isbn|part no|ticket|sku|figure", re.I)

SPANS = "array<struct<start:int,kind:int,end:int,votes:int,base:boolean>>"
SPAN_TYPE = pa.list_(
    pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("votes", pa.int32()), ("base", pa.bool_())])
)


def luhn_valid(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    total = 0
    for place, char in enumerate(reversed(digits)):
        value = ord(char) - 48
        if place % 2:
            value = value * 2 - 9 if value > 4 else value * 2
        total += value
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every base span: leftmost matches per kind that
    do not overlap, minus those failing their check."""
    found = []
    end = 0
    for domain in DOMAIN_AT.finditer(text):
        at = domain.start()
        low = max(end, text.rfind("@", end, at) + 1)
        start = low + len(text[low:at].rstrip(LOCAL_CHARS))
        if start < at:
            end = domain.end()
            found.append((start, EMAIL, end))
    if not DIGIT.search(text):
        return found
    for match in IP_RUN.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in [p.lstrip("0") for p in match.group().split(".")]):
            found.append((match.start(), IP, match.end()))
    for match in CARD_RUN.finditer(text):
        if match.end() - match.start() >= 14:
            digits = match.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn_valid(digits):
                found.append((match.start(), CARD, match.end()))
    if "+" in text:
        for match in PHONE_RUN.finditer(text):
            if 10 <= sum(map(str.isdigit, match.group())) <= 15:
                found.append((match.start(), PHONE, match.end()))
    return found


def labeler_votes(text: str, start: int, end: int, kind: int, base: bool) -> int:
    """Votes of the four labelers on a span, as a number in base 3.

    Each digit is 0 (against), 1 (no opinion) or 2 (for), in the order
    pattern, checks, gazetteer, context.
    """
    span = text[start:end]
    digits = re.sub("[^0-9]", "", span)
    if kind == EMAIL:
        checks = 1
        gazetteer = 2 if re.split("[^A-Za-z]+", span)[-1].lower() in MAIL_ENDINGS else 0
    elif kind == IP:
        checks = 2 if base or len(set(span.split(":"))) > 2 else 0
        gazetteer = 0 if span.startswith(("0.", "0:0:0:0:")) else 1
    elif kind == CARD:
        checks = 2 if luhn_valid(digits) else 0
        gazetteer = 2 if digits.startswith(ISSUER_PREFIXES) else 0
    else:
        checks = 2 if base or digits[0] not in "01" else 0
        gazetteer = 2 if span[0] == "+" and digits.startswith(CALLING_CODES) else 1
    before = text[max(0, start - CONTEXT_CHARS) : start]
    context = 0 if CONTEXT_AGAINST.search(before) else 2 if CONTEXT_FOR[kind].search(before) else 1
    return (((2 if base else 1) * 3 + checks) * 3 + gazetteer) * 3 + context


def candidate_spans(text: str | None) -> list[dict]:
    """Base spans and proposals of one text with the labelers' votes."""
    if not text:
        return []
    base = base_spans(text)
    spans = [(s, k, e, labeler_votes(text, s, e, k, True), True) for s, k, e in base]
    has_digit = DIGIT.search(text) is not None
    for kind, part, pattern in PROPOSALS:
        if part not in text or not (has_digit or kind == EMAIL):
            continue
        for match in pattern.finditer(text):
            start, end = match.span()
            if not any(s < end and start < e for s, _, e in base):
                spans.append((start, kind, end, labeler_votes(text, start, end, kind, False), False))
    return [dict(zip(("start", "kind", "end", "votes", "base"), span)) for span in sorted(spans)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [candidate_spans(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPAN_TYPE)], ["doc_id", "candidates"])


def vote_digits(votes: np.ndarray) -> np.ndarray:
    """One column per labeler, holding 0, 1 or 2."""
    return np.stack([votes // 27 % 3, votes // 9 % 3, votes // 3 % 3, votes % 3], axis=1)


def estimate_truth(kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that a span with these votes is personal data.

    Expectation-maximisation with labelers that are independent given the
    truth; each has one table of vote probabilities per truth value, and each
    kind its own share of true spans. It starts from the majority vote.
    """
    digits = vote_digits(votes)
    truth = 1 / (1 + np.exp(-(digits.sum(axis=1) - 4.0)))
    for _ in range(rounds):
        log_odds = np.zeros(len(votes))
        for kind in np.unique(kinds):
            of_kind = kinds == kind
            true_share = (np.dot(truth[of_kind], counts[of_kind]) + 1) / (counts[of_kind].sum() + 2)
            log_odds[of_kind] = np.log(true_share / (1 - true_share))
        for labeler in range(digits.shape[1]):
            table = np.ones((2, 3))
            np.add.at(table[1], digits[:, labeler], truth * counts)
            np.add.at(table[0], digits[:, labeler], (1 - truth) * counts)
            table /= table.sum(axis=1, keepdims=True)
            log_odds += np.log(table[1] / table[0])[digits[:, labeler]]
        truth = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return truth


def fit_span_classifier(kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Logistic regression on kind and votes with the estimated truth as soft
    labels; returns the fitted probability of every row."""
    digits = vote_digits(votes)
    features = np.concatenate([np.eye(len(KINDS))[kinds]] + [np.eye(3)[digits[:, i]] for i in range(4)], axis=1)
    weights = np.zeros(features.shape[1])
    share = counts / counts.sum()
    for _ in range(30):
        fitted = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (share * (truth - fitted)) - 1e-3 * weights
        curvature = (features * (share * fitted * (1 - fitted))[:, None]).T @ features + 1e-3 * np.eye(len(weights))
        weights += np.linalg.solve(curvature, slope)
    return 1 / (1 + np.exp(-features @ weights))


def find_personal_data(docs: DataFrame, min_probability: float = 0.9) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs`` (``doc_id``, ``text``).

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``
    (position in ``KINDS``), ``votes`` and ``base``. Spans are ordered by start,
    then kind. Null and empty texts have no spans; repeated rows each keep
    their own; an empty table gives an empty result; other columns are ignored.
    """
    candidates = cut_lineage(
        docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
            _scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, candidates {SPANS}"
        )
    )
    counted = (
        candidates.select(F.explode("candidates").alias("span")).groupBy("span.kind", "span.votes").count().collect()
    )
    accepted = []
    if counted:
        kinds, votes, counts = (np.array(column) for column in zip(*counted))
        truth = estimate_truth(kinds, votes, counts)
        probability = fit_span_classifier(kinds, votes, counts, truth)
        accepted = [int(k * 81 + v) for k, v, p in zip(kinds, votes, probability) if p >= min_probability]
    is_accepted = lambda span: (span["kind"] * 81 + span["votes"]).isin(accepted) if accepted else F.lit(False)
    return candidates.select(
        "doc_id", F.filter("candidates", lambda span: span["base"] | is_accepted(span)).alias("spans")
    )


def spans_text(spans) -> F.Column:
    """``kind:start:end`` of every span, joined by commas."""
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(
                ":", F.get(kinds, span["kind"]), span["start"].cast("string"), span["end"].cast("string")
            ),
        ),
        ",",
    )


def count_kind(spans, kind: int) -> F.Column:
    """Number of spans of one kind."""
    # One argument only: Spark would pass the place in the array as a second.
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: counts of base spans by kind, a digest of the base spans,
    and all spans as text."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))
    base = F.filter("spans", lambda span: span["base"])
    counts = [count_kind(base, kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text("spans").alias("spans")
    )
