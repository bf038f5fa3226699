"""Personal data: patterns against a plain reading, and the voting model."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from motorlens.llm import pii

PLAIN = {
    pii.EMAIL: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    pii.IP: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    pii.CARD: r"[0-9]([\x20-]?[0-9])+",
    pii.PHONE: r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match.group())
            if kind == pii.IP and any(int(part) > 255 for part in match.group().split(".")):
                continue
            if kind == pii.CARD and not (14 <= len(digits) <= 19 and pii.luhn_valid(digits)):
                continue
            if kind == pii.PHONE and not 10 <= len(digits) <= 15:
                continue
            found.append((match.start(), kind, match.end()))
    return sorted(found)


@settings(max_examples=600, deadline=None)
@given(st.text(alphabet="a1@.+- (2)5é", max_size=60))
def test_base_spans_equal_plain_patterns(text):
    assert sorted(pii.base_spans(text)) == plain_spans(text)


def test_known_spans():
    # Invented addresses and numbers.
    text = "é mail ana@mail.example.org, +65 (555) 010-0199, 10.0.0.256, 10.0.0.1, 4111 1111 1111 1111"
    spans = {text[s:e]: pii.KINDS[k] for s, k, e in pii.base_spans(text)}
    assert spans == {
        "ana@mail.example.org": "email",
        "+65 (555) 010-0199": "phone",
        "10.0.0.1": "ip",
        "4111 1111 1111 1111": "card",
    }


def test_long_runs_are_scanned_in_linear_time():
    for text in ("a" * 500_000, "1" * 500_000, "@" * 500_000, "+1(" * 200_000, "1." * 200_000):
        pii.candidate_spans(text)


def test_estimation_separates_reliable_votes():
    kinds = np.zeros(3, int)
    # All labelers in favour; all against; pattern undecided with no support.
    votes = np.array([80, 0, 27 + 3 + 1])
    counts = np.array([500, 400, 100])
    truth = pii.estimate_truth(kinds, votes, counts)
    assert truth[0] > 0.99 and truth[1] < 0.01
    fitted = pii.fit_span_classifier(kinds, votes, counts, truth)
    assert fitted[0] > 0.9 and fitted[1] < 0.1


def test_operator_keeps_every_row(spark):
    rows = [
        (1, "ana@mail.example.org", "x"),
        (1, "ana@mail.example.org", "x"),
        (2, None, "x"),
        (None, "", "x"),
        (3, "word " * 50_000 + "10.0.0.1", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {(r.doc_id, len(r.spans)) for r in pii.find_personal_data(docs).collect()}
    assert found == {(1, 1), (2, 0), (None, 0), (3, 1)}
    assert pii.find_personal_data(docs).count() == 5
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_report_counts_base_spans_by_kind(spark, tmp_path):
    # Invented addresses and numbers.
    texts = {
        1: "ana@mail.example.org, bo@mail.example.org, 10.0.0.1 and +65 555 010 0199",
        2: "10.0.0.1, 10.0.0.2, 10.0.0.3, then 4111 1111 1111 1111",
        3: None,
    }
    rows = [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for row in pii.personal_data_report(spark, str(tmp_path)).collect():
        spans = plain_spans(texts[row.doc_id] or "")
        kinds = [kind for _, kind, _ in spans]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [kinds.count(kind) for kind in range(4)]
        listed = ",".join(f"{pii.KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
