"""Repeated passages: chunks rebuild their text, repeats go, other text stays."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from motorlens.llm import line_dedup


def sentences(seed: int, count: int) -> str:
    random.seed(seed)
    return "".join(" ".join(random.choices("abcdefgh", k=5) + [str(random.random())[2:9]]) + ". " for _ in range(count))


def test_chunks_join_to_the_text(spark):
    texts = ["", "one line", "a. b. c.", sentences(1, 200), "x\n\n\n y, z", "." * 500, None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in line_dedup.split_chunks(docs).collect():
        assert "".join(row.chunks) == (row.text or "")


def test_shared_passage_stays_in_one_document(spark):
    passage = sentences(7, 12)
    own = {i: (sentences(100 + i, 9), sentences(200 + i, 9)) for i in range(5)}
    rows = [(i, f"{own[i][0]}{passage}{own[i][1]}", i) for i in range(4)] + [(4, "".join(own[4]), 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed_chars int").repartition(3)
    result = {r.doc_id: r for r in line_dedup.remove_repeated_chunks(docs).collect()}
    assert result[0].text == rows[0][1] and result[4].text == rows[4][1]
    for i in (1, 2, 3):
        assert len(result[i].text) == len(rows[i][1]) - result[i].removed_chars
        assert result[i].removed_chars > len(passage) / 3
        assert result[i].text.startswith(own[i][0][:-40]) and result[i].text.endswith(own[i][1][40:])


def test_odd_rows(spark):
    text = sentences(3, 30)
    rows = [(1, text), (1, text), (2, text), (None, text), (3, None), (4, ""), (5, "short. short. "), (6, "short. short. ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    result = line_dedup.remove_repeated_chunks(docs).collect()
    assert len(result) == len(rows)
    for row in result:
        if row.doc_id in (2, None):
            # Ends shorter than a passage may stay.
            assert len(row.text) < 2 * line_dedup.MIN_CHUNK_CHARS
        else:
            assert (row.doc_id, row.text) in rows
    assert line_dedup.remove_repeated_chunks(docs.limit(0)).count() == 0


def test_other_columns_keep_clashing_names(spark):
    passage = sentences(3, 12)
    docs = spark.createDataFrame([(i, passage, "a", 5, "b") for i in (1, 2)], "doc_id long, text string, chunks string, row_key int, lines string")
    first, second = line_dedup.remove_repeated_chunks(docs).orderBy("doc_id").collect()
    assert first[:5] == (1, passage, "a", 5, "b") and first.removed_chars == 0
    assert (second.chunks, second.row_key, second.lines) == ("a", 5, "b") and second.removed_chars > len(passage) / 2


def test_short_passages_go_whole(spark):
    def words(seed: int, count: int) -> str:
        return " ".join(str(random.Random(seed * 1000 + i).random())[2:9] for i in range(count))

    # One inner mark; one long line; a short line at either end; many tiny lines.
    passages = [f" {words(1, 30)}, {words(2, 30)}.", f" {words(3, 50)}.", f" a, {words(4, 40)}. b.", " c. d, e; f: g! h? i. j, k; l: m! n? o. p, q; r: s!"]
    for number, passage in enumerate(passages):
        own = [(f"{words(10 + i, 5)}. {words(20 + i, 9)}.", f" {words(30 + i, 3)}, {words(40 + i, 8)}") for i in range(6)]
        docs = spark.createDataFrame([(i, before + passage + after) for i, (before, after) in enumerate(own)], "doc_id long, text string")
        result = {r.doc_id: r for r in line_dedup.remove_repeated_chunks(docs).collect()}
        assert result[0].text == own[0][0] + passage + own[0][1], number
        for i in range(1, 6):
            assert (result[i].text, result[i].removed_chars) == ("".join(own[i]), len(passage)), number


def test_passages_are_sought_chunk_by_chunk(spark):
    text = "a, b. " + sentences(5, 20) + "\n\nno mark at the end of this last and rather long line"
    docs = line_dedup.split_chunks(spark.createDataFrame([(text,)], "text string"))
    row = docs.select("chunks", F.regexp_extract_all("text", F.lit(line_dedup.PASSAGE_HEAD), F.lit(0)).alias("found")).first()
    # Each match is one chunk, up to the last that a passage can start at.
    assert row.found == row.chunks[: len(row.found)]
    assert len("".join(row.chunks[len(row.found) :])) < line_dedup.MIN_CHUNK_CHARS
