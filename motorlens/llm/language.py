"""Language identification by cross-parsing.

For every language, labelled text is compiled into a suffix automaton, which
recognises every substring of that text. A new text is cut from left to right
into the longest phrases each automaton knows. The better the languages agree,
the longer the phrases and the fewer of them: the language with the fewest
phrases, weighted by the bits that name one place in its training text, wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlens.session import cut_lineage
from motorlens.sources.tables import read_table

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")

# Training text: pieces of whole documents, chosen by hash from all positions.
DOCS_PER_LANGUAGE = 300
PIECE_CHARS = 250
PIECES_PER_LANGUAGE = 160

# Texts are parsed in blocks of this many characters, so that a batch holding
# one very long text still keeps many automaton walks going side by side.
BLOCK_CHARS = 2048


class CrossParser:
    """Counts the phrases each language needs for a text.

    One table holds the automata of all languages. Its entry for a state and a
    character is twice the next state, plus one where the character could not
    extend the phrase and a new phrase begins with it.
    """

    def __init__(self, training: dict[str, str]):
        self.languages = sorted(training)
        chars = sorted(set("".join(training.values())))
        # Code 0 stands for every character no training text holds.
        self.codes = np.zeros(0x110000, np.uint16)
        self.codes[[ord(char) for char in chars]] = np.arange(1, len(chars) + 1)
        tables, self.roots, self.bits = [], [], []
        offset = 0
        for language in self.languages:
            links = suffix_automaton([self.codes[ord(char)] for char in training[language]])
            table = np.zeros((len(links), len(chars) + 1), np.int64)
            for state, edges in enumerate(links):
                for code, target in edges.items():
                    table[state, code] = 2 * (target + offset)
            restart = np.where(table[0] > 0, table[0], 2 * offset) + 1
            tables.append(np.where(table > 0, table, restart))
            self.roots.append(offset)
            self.bits.append(np.log2(len(training[language]) + 1))
            offset += len(links)
        self.width = len(chars) + 1
        self.table = np.concatenate(tables).astype(np.int32).ravel()

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Number of phrases per text (rows) and language (columns)."""
        owners, blocks = [], []
        for number, text in enumerate(texts):
            codes = self.codes[np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)]
            for start in range(0, len(codes), BLOCK_CHARS):
                owners.append(number)
                blocks.append(codes[start : start + BLOCK_CHARS])
        totals = np.zeros((len(texts), len(self.languages)), np.int64)
        if not blocks:
            return totals
        order = np.argsort([-len(block) for block in blocks], kind="stable")
        lengths = np.array([len(blocks[i]) for i in order])
        columns = np.zeros((lengths[0], len(blocks)), np.uint16)
        for column, i in enumerate(order):
            columns[: len(blocks[i]), column] = blocks[i]
        running = len(blocks) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
        states = np.repeat(np.array(self.roots, np.int32)[:, None], len(blocks), axis=1)
        counts = np.ones(states.shape, np.int32)
        for position, active in enumerate(running):
            step = self.table[states[:, :active] * self.width + columns[position, :active]]
            counts[:, :active] += step & 1
            states[:, :active] = step >> 1
        np.add.at(totals, np.array(owners)[order], counts.T)
        return totals

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and confidence of texts that hold a letter.

        The confidence is the share of bits saved against the second-best
        language, or 1 if only one language is known. Ties go to the language
        whose name sorts first.
        """
        cost = self.phrases(texts) * np.array(self.bits)
        best = cost.argmin(axis=1)
        if len(self.languages) == 1:
            scores = np.ones(len(texts))
        else:
            lowest = np.partition(cost, 1, axis=1)[:, :2]
            scores = 1 - lowest[:, 0] / lowest[:, 1]
        return [self.languages[i] for i in best], scores.tolist()


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that knows every substring."""
    links, edges, lengths = [-1], [{}], [0]
    last = 0
    for code in codes:
        state = len(edges)
        edges.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        before, last = last, state
        while before >= 0 and code not in edges[before]:
            edges[before][code] = state
            before = links[before]
        if before < 0:
            continue
        target = edges[before][code]
        if lengths[target] > lengths[before] + 1:
            copy = len(edges)
            edges.append(dict(edges[target]))
            lengths.append(lengths[before] + 1)
            links.append(links[target])
            links[target] = copy
            while before >= 0 and edges[before].get(code) == target:
                edges[before][code] = copy
                before = links[before]
            target = copy
        links[state] = target
    return edges


def training_text(labelled: DataFrame) -> dict[str, str]:
    """A bounded text per language from ``labelled`` (``text``, ``lang``).

    Documents and pieces are chosen by the hash of their text, so the choice
    depends neither on order nor on partitioning, and copies count once.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    keys = usable.select("lang", F.xxhash64("text").alias("key")).distinct()
    by_key = Window.partitionBy("lang").orderBy("key")
    chosen = keys.withColumn("place", F.row_number().over(by_key)).where(F.col("place") <= DOCS_PER_LANGUAGE)
    chosen = cut_lineage(chosen.select("lang", "key"))
    texts = usable.withColumn("key", F.xxhash64("text")).join(F.broadcast(chosen), ["lang", "key"])
    pieces = texts.select(
        "lang", F.explode(F.expr(f"regexp_extract_all(text, '(?s).{{1,{PIECE_CHARS}}}', 0)")).alias("piece")
    )
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("piece"), "piece")
    rows = (
        pieces.distinct()
        .withColumn("place", F.row_number().over(by_hash))
        .where(F.col("place") <= PIECES_PER_LANGUAGE)
        .orderBy("lang", "place")
        .collect()
    )
    training: dict[str, str] = {}
    for row in rows:
        training[row.lang] = training.get(row.lang, "") + row.piece.lower() + "\n"
    return training


def identify_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``.

    ``labelled`` gives ``text`` and ``lang``; rows lacking either teach
    nothing. Only the text of ``docs`` is looked at; its other columns pass
    through. A text that is null or has no letter, and every text when nothing
    was learned, gets ``und`` with score 0.
    """
    training = training_text(labelled)
    parser = CrossParser(training) if training else None

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            result = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=texts.index)
            known = [i for i, text in enumerate(texts) if text and LETTER.search(text)]
            # Blocks of rows bound the memory a batch of long texts takes.
            for start in range(0, len(known), 1000) if parser else ():
                rows = known[start : start + 1000]
                languages, scores = parser.predict([texts.iat[i] for i in rows])
                result.iloc[rows, 0] = languages
                result.iloc[rows, 1] = scores
            yield result

    predicted = F.pandas_udf(predict, "lang_pred string, score double")(F.col("text"))
    others = [F.col(name) for name in docs.columns if name not in ("lang_pred", "score", "_predicted")]
    return docs.select(*others, predicted.alias("_predicted")).select(*others, "_predicted.*")


def is_held_out(remainder: int, divisor: int):
    """Whether a document belongs to the fold kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor == remainder, F.lit(False))


def language_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, base_dir, "documents").withColumn("held_out", is_held_out(2, 4))
    return identify_language(
        docs.select("doc_id", "held_out", "text"), docs.where(~F.col("held_out")).select("text", "lang")
    ).select("doc_id", "held_out", "lang_pred", "score")
