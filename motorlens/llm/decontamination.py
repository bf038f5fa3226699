"""Benchmark passages in documents, found by greedy string tiling.

A running Karp-Rabin hash finds every stretch of five words that a document
shares with a benchmark item. The stretches grow into matches, and the longest
match that touches no earlier one is marked until none is left. Since every tile
may lie anywhere in the document, passages whose parts were reordered are
covered too. An item counts as leaked if tiles cover enough of its words.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.sources.tables import read_table

WORD = re.compile(r"\w+")
MIN_TILE_WORDS = 5
MIN_COVERAGE = 0.5
# Benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 20_000_000
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

MATCH_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int32()), ("longest", pa.int32())])
)
MATCHES = "array<struct<item_id:long,coverage:double,tiles:int,longest:int>>"


def running_hashes(words: np.ndarray, length: int = MIN_TILE_WORDS) -> np.ndarray:
    """Karp-Rabin hash of every stretch of ``length`` word numbers."""
    hashes = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for place in range(length):
        hashes = hashes * HASH_BASE + words[place : place + len(hashes)].astype(np.uint64)
    return hashes


def tile(item: np.ndarray, text: np.ndarray, seeds: np.ndarray) -> list[int]:
    """Lengths of the tiles that greedy tiling marks.

    ``seeds`` holds the start pairs (in item, in text) of equal stretches. Of
    equally long matches, the one that starts first in the item comes first.
    """
    diagonal = seeds[:, 1] - seeds[:, 0]
    seeds = seeds[np.lexsort((seeds[:, 0], diagonal))]
    breaks = np.flatnonzero((np.diff(seeds[:, 0]) != 1) | (np.diff(seeds[:, 1]) != 1)) + 1
    firsts, lasts = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(seeds)]]) - 1
    queue = [
        (-int(seeds[last, 0] - seeds[first, 0] + MIN_TILE_WORDS), *seeds[first].tolist())
        for first, last in zip(firsts, lasts)
    ]
    heapq.heapify(queue)
    in_item, in_text = np.zeros(len(item), bool), np.zeros(len(text), bool)
    tiles = []
    while queue and not in_item.all():
        length, start, place = heapq.heappop(queue)
        taken = in_item[start : start - length] | in_text[place : place - length]
        if not taken.any():
            tiles.append(-length)
            in_item[start : start - length] = in_text[place : place - length] = True
            continue
        # What earlier tiles left of this match waits for its own turn.
        edges = np.flatnonzero(np.diff(np.concatenate([[True], taken, [True]]).astype(np.int8)))
        for low, high in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if high - low >= MIN_TILE_WORDS:
                heapq.heappush(queue, (low - high, start + low, place + low))
    return tiles


class Benchmark:
    """Finds the items of one block of a benchmark in texts."""

    def __init__(self, items: list[tuple[int, str]], min_coverage: float):
        self.min_coverage = min_coverage
        self.numbers: dict[str, int] = {}
        self.items = []
        stretches = []
        for place, (item_id, text) in enumerate(items):
            words = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in WORD.findall(text.lower())]
            self.items.append((item_id, np.array(words, np.int64)))
            hashes = running_hashes(self.items[-1][1])
            stretches += zip(hashes.tolist(), repeat(place), range(len(hashes)))
        stretches.sort()
        self.hashes = np.array([stretch[0] for stretch in stretches], np.uint64)
        self.places = np.array([stretch[1:] for stretch in stretches], np.int64).reshape(-1, 2)

    def find(self, text: str | None) -> list[dict]:
        """Leaked items of a text with their coverage, ordered by item."""
        number = self.numbers.get
        words = np.array([number(word, 0) for word in WORD.findall((text or "").lower())], np.int64)
        hashes = running_hashes(words)
        first = np.searchsorted(self.hashes, hashes)
        shared = np.flatnonzero(self.hashes[np.minimum(first, len(self.hashes) - 1)] == hashes) if len(self.hashes) else []
        seeds = defaultdict(list)
        for place in shared:
            for match in range(first[place], np.searchsorted(self.hashes, hashes[place], side="right")):
                item, start = self.places[match].tolist()
                stretch = self.items[item][1][start : start + MIN_TILE_WORDS]
                if np.array_equal(stretch, words[place : place + MIN_TILE_WORDS]):
                    seeds[item].append((start, place))
        found = []
        for item in sorted(seeds):
            item_id, item_words = self.items[item]
            covered = len({start + step for start, _ in seeds[item] for step in range(MIN_TILE_WORDS)})
            # Tiles cannot cover words that no shared stretch holds.
            if covered < self.min_coverage * len(item_words):
                continue
            tiles = tile(item_words, words, np.array(seeds[item]))
            coverage = sum(tiles) / len(item_words)
            if coverage >= self.min_coverage:
                found.append(dict(item_id=item_id, coverage=coverage, tiles=len(tiles), longest=max(tiles)))
        return found


def leak_finder(searched: Benchmark):
    """Column function from texts to the items that leaked into them."""

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([searched.find(text.as_py()) for text in texts], MATCH_TYPE)

    return F.arrow_udf(find, MATCHES)


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``docs`` with ``leaks``: the items of ``benchmark`` (``item_id``,
    ``text``) of which tiles cover at least ``min_coverage``.

    Each leak has the item's id, its coverage, the number of tiles and the
    longest one. Words are compared in lower case without punctuation. Items of
    fewer than five words match nothing. Null and empty texts have no leaks;
    every row and all other columns are kept, and a column ``leaks`` is replaced.
    """
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-characters // BLOCK_CHARS)
    leaks = F.array().cast(MATCHES)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        find = leak_finder(Benchmark([tuple(row) for row in rows], min_coverage))
        leaks = F.concat(leaks, find(F.col("text").cast("string")))
    return docs.withColumn("leaks", leaks)


def leaked_items_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark items, one row per document and item."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
