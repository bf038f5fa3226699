"""Hard negatives for contrastive training, by a secondary sort.

An anchor's positives are the rows of its own label most similar to it. A hard
negative of a positive has another label and is nearly as similar to the anchor.
Scored pairs travel under keys of anchor, falling score and id, so that one pass
over the sorted stream of an anchor opens a window at each positive, fills it
with the negatives that follow and closes it. No anchor's pairs are ever held.

Of the pairs in a tile, only those that can still matter are sent: its best
positives first, then for each positive the best negatives in its window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.rdd import portable_hash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlens.llm.vector_tiles import BLOCK, NOTHING, best_of, exact_products, is_usable, score_tiles, to_matrix
from motorlens.session import cut_lineage

SCALE = 256
# A negative scores at least this percentage of its positive's score, and at most 100.
LOWEST_PERCENT = 80

PAIRS = "anchor_id long, vec_id long, score long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def lowest_score(positive: int) -> int:
    """Smallest score that is ``LOWEST_PERCENT`` of a positive's."""
    return -(-LOWEST_PERCENT * positive // 100)


def scored_blocks(anchors: pa.Table, rows: pa.Table, same_label: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Numbers of some anchors, of some rows in order of their ids, and the
    scores of all pairs of these, ``NOTHING`` where the label rules a pair out."""
    if not (anchors.num_rows and rows.num_rows):
        return
    left, right = (np.floor(SCALE * matrix) for matrix in to_matrix(anchors["vector"], rows["vector"]))
    anchor_ids, row_ids = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    anchor_labels, row_labels = anchors["label"].to_numpy(), rows["label"].to_numpy()
    order = np.argsort(row_ids)
    for start in range(0, len(left), BLOCK):
        some = np.arange(start, min(start + BLOCK, len(left)))
        for first in range(0, len(right), BLOCK):
            others = order[first : first + BLOCK]
            wanted = (anchor_labels[some, None] == row_labels[others]) == same_label
            wanted &= anchor_ids[some, None] != row_ids[others]
            scores = exact_products(left[some], right[others], wanted)
            yield some, others, np.where(wanted, scores, NOTHING)


def pairs_table(anchors: pa.Table, rows: pa.Table, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.Table:
    """Pairs of anchor number, row number and score as columns of ``PAIRS``."""
    none = np.empty(0, np.int64)
    left, right, scores = (np.concatenate([none, *part]) for part in (zip(*found) if found else ((), (), ())))
    return pa.table(
        {
            "anchor_id": anchors["vec_id"].take(pa.array(left)),
            "vec_id": rows["vec_id"].take(pa.array(right)),
            "score": pa.array(scores),
        }
    )


def best_positives(keep: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best ``keep`` rows of each anchor's label, block by block."""

    def score(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        for some, others, scores in scored_blocks(anchors, rows, same_label=True):
            i, j = best_of(scores.copy(), keep)
            found.append((some[i], others[j], scores[i, j]))
        return pairs_table(anchors, rows, found)

    return score


def best_negatives(keep: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best ``keep`` rows of other labels within each positive's window."""

    def score(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        windows = anchors["positive_scores"].to_pylist()
        for some, others, scores in scored_blocks(anchors, rows, same_label=False):
            places = []
            for number in range(max(len(windows[anchor]) for anchor in some)):
                # An anchor with fewer positives gets a window that nothing fits.
                highest = [windows[anchor][number] if number < len(windows[anchor]) else NOTHING for anchor in some]
                lowest = np.array([0 if score == NOTHING else lowest_score(score) for score in highest])
                fits = (scores >= lowest[:, None]) & (scores <= np.array(highest)[:, None])
                i, j = best_of(np.where(fits, scores, NOTHING), keep)
                places.append(i * scores.shape[1] + j)
            i, j = np.divmod(np.unique(np.concatenate(places)), scores.shape[1])
            found.append((some[i], others[j], scores[i, j]))
        return pairs_table(anchors, rows, found)

    return score


def open_windows(pairs: Iterator[tuple[tuple, None]], keep: int) -> Iterator[tuple]:
    """Rows of ``MINED`` from keys (anchor, -score, is negative, id) in order."""
    current, windows = None, []
    for (anchor, falling, is_negative, vec_id), _ in pairs:
        if anchor != current:
            current, windows = anchor, []
        score = -falling
        if not is_negative:
            windows.append([vec_id, score, 0])
            continue
        # Scores only fall from here on, so a window passed once stays closed.
        windows = [w for w in windows if w[2] < keep and 100 * score >= LOWEST_PERCENT * w[1]]
        for window in windows:
            window[2] += 1
            yield anchor, window[0], window[2], vec_id, window[1], score


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5) -> DataFrame:
    """For every anchor and each of its best ``positives`` rows of the same
    label, the first ``negatives`` rows of other labels by falling score whose
    score is 80 to 100 percent of the positive's.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a
    condition on ``vec_id``. Components become ``floor(256 * x)``, and the score
    is the inner product with the anchor; ties go to the smaller ``vec_id``. A
    row is never its own positive. Rows without id or label, and vectors that
    are null or hold null or non-finite components take no part. Of rows that
    share a ``vec_id``, the smallest by label and components counts. Vectors of
    different width are compared as if padded with zeros. Anchors without
    positives, and positives without negatives, give no rows. Fails if a score
    does not fit a long.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"),
    ).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_usable(F.col("vector")))
    rows = cut_lineage(rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))
    anchors = rows.where(is_anchor)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    found = score_tiles(anchors, rows, best_positives(positives), PAIRS)
    found = cut_lineage(found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).drop("place"))
    scores = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("positive_scores"))
    others = score_tiles(cut_lineage(anchors.join(scores, "vec_id")), rows, best_negatives(negatives), PAIRS)

    # Of equal scores, positives come first: their windows include the score.
    key = F.struct("anchor_id", -F.col("score"), "is_negative", "vec_id")
    pairs = found.withColumn("is_negative", F.lit(False)).unionByName(others.withColumn("is_negative", F.lit(True)))
    keyed = pairs.select(key.alias("key")).rdd.map(lambda row: (tuple(row.key), None))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = keyed.repartitionAndSortWithinPartitions(tasks, lambda key: portable_hash(key[0]))
    return in_order.mapPartitions(lambda pairs: open_windows(pairs, negatives)).toDF(MINED)
