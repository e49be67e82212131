"""Hard negatives: for an anchor and each of its nearest rows of the same label, close rows of other labels.

The vectors are scanned by dimension.  Each anchor reads the dimensions in which
it is largest first.  What the remaining ones can add at least and at most
follows from their smallest and largest values, so most rows soon prove too far
away or too close, and leave the bitmap of candidates.  Only the rest is scored
in full.

The anchors are dealt to blocks and the rows to groups.  A task keeps one block
and lets one group of rows pass, and its best rows so far narrow the search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.results import top_n_per_group
from quarry.session import pin


class WindowSearch:
    """The best ``keep`` rows of one anchor in each of its score windows, over all rows seen so far."""

    def __init__(self, anchor: int, label: int, vector: np.ndarray, windows: np.ndarray, keep: int, same: bool):
        self.anchor, self.label, self.vector, self.keep, self.same = anchor, label, vector, keep, same
        self.low, self.high = windows.reshape(-1, 2).T
        self.order = np.argsort(-np.abs(vector), kind="stable")
        self.found = [(np.empty(0), np.empty(0, np.int64)) for _ in self.low]

    def _least(self, window: int) -> float:
        """Rows with a lower score are of no use to a window."""
        scores = self.found[window][0]
        return max(self.low[window], scores[-1]) if len(scores) == self.keep else self.low[window]

    def scan(self, ids: np.ndarray, labels: np.ndarray, columns: np.ndarray, lowest: np.ndarray, highest: np.ndarray, step: int = 8) -> None:
        """Look through rows given by dimension; ``lowest`` and ``highest`` are each dimension's extremes."""
        order, weights = self.order, self.vector[self.order]
        ends = np.sort(np.stack([weights * lowest[order], weights * highest[order]]), axis=0)
        rest = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1))], axis=1)
        alive = np.flatnonzero(((labels == self.label) == self.same) & (ids != self.anchor))
        score = np.zeros(len(alive))
        least = [self._least(w) for w in range(len(self.low))]
        for at in range(0, len(order), step):
            if not len(alive):
                return
            score += weights[at:at + step] @ columns[order[at:at + step]][:, alive]
            until = min(at + step, len(order))
            floor, ceiling = score + rest[0, until], score + rest[1, until]
            useful = np.zeros(len(alive), bool)
            for w, (low, high) in enumerate(zip(self.low, self.high)):
                inside = floor[(floor >= low) & (ceiling <= high)]
                if len(inside) >= self.keep:
                    least[w] = max(least[w], np.partition(inside, -self.keep)[-self.keep])
                useful |= (ceiling >= least[w]) & (floor <= high)
            alive, score = alive[useful], score[useful]
        for w, high in enumerate(self.high):
            hit = (score >= least[w]) & (score <= high)
            scores, others = np.concatenate([self.found[w][0], score[hit]]), np.concatenate([self.found[w][1], ids[alive[hit]]])
            best = np.lexsort((others, -scores))[:self.keep]
            self.found[w] = scores[best], others[best]


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as one array, a row for each dimension; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    wide, flat = int(lengths.max(initial=0)), vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == wide).all():
        return np.ascontiguousarray(flat.reshape(len(lengths), wide).T)
    filled = np.zeros((len(lengths), wide))
    filled[np.arange(wide) < lengths[:, None]] = flat
    return np.ascontiguousarray(filled.T)


def _fit(values: np.ndarray, wide: int) -> np.ndarray:
    """Cut or fill the last dimensions with zeros."""
    return np.concatenate([values[:wide], np.zeros((max(0, wide - len(values)), *values.shape[1:]))])


def best_in_windows(rows: DataFrame, anchors: DataFrame, keep: int, same: bool, anchors_per_block: int = 4096, rows_per_group: int = 8192) -> DataFrame:
    """``anchor_id, window, other_id, score``: an anchor's best rows in each of its score windows.

    ``rows`` (``id, label, vector``) and ``anchors`` (these and ``windows``, the
    lowest and highest score of each) are stored tables.  ``same`` tells whether
    to look among the rows of the anchor's label or among all others.
    """
    spark = rows.sparkSession
    blocks = max(1, -(-anchors.count() // anchors_per_block))
    groups = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // rows_per_group)))
    place = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = (anchors.select(place(blocks).alias("block"), every(groups).alias("group"), F.lit(0).alias("kind"), "id", "label", "vector", "windows")
             .unionByName(rows.select(every(blocks).alias("block"), place(groups).alias("group"), F.lit(1).alias("kind"), "id", "label", "vector",
                                      F.lit(None).cast("array<double>").alias("windows"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, searches = None, []

        def results() -> Iterator[pa.RecordBatch]:
            found = [(s.anchor, w, other, score) for s in searches for w, (scores, others) in enumerate(s.found) for other, score in zip(others, scores)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.int64(), pa.float64()))],
                                                 ["anchor_id", "window", "other_id", "score"])

        for batch in batches:
            marks = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "group", "kind")])
            cuts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for start, until in zip(cuts, cuts[1:]):
                if start == until:
                    continue
                part = batch.slice(start, until - start)
                ids, labels = (part.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
                columns = _matrix(part.column("vector"))
                if tuple(marks[:2, start]) != current:
                    yield from results()
                    current, searches = tuple(marks[:2, start]), []
                if marks[2, start] == 0:
                    searches += [WindowSearch(i, label, vector, np.array(windows), keep, same)
                                 for i, label, vector, windows in zip(ids.tolist(), labels.tolist(), columns.T, part.column("windows").to_pylist())]
                    continue
                lowest, highest = columns.min(axis=1), columns.max(axis=1)
                for s in searches:
                    wide = len(s.vector)
                    fit = [columns, lowest, highest] if wide == len(columns) else [_fit(x, wide) for x in (columns, lowest, highest)]
                    s.scan(ids, labels, *fit)
        yield from results()

    found = (dealt.repartition("block", "group").sortWithinPartitions("block", "group", "kind")
             .mapInArrow(search, "anchor_id long, window int, other_id long, score double"))
    return top_n_per_group(found, ["anchor_id", "window"], [F.col("score").desc(), F.col("other_id")], keep)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels whose score lies in a band below the positive's.

    ``vectors`` has ``vec_id, label, embedding``; other columns are ignored.
    Each component ``x`` counts as the whole number ``floor(scale * x)``, so
    scores are exact, while they stay under 2**53.  Positives are the
    ``positives`` rows of the anchor's label with the highest inner product;
    a negative's score is ``low_percent`` to ``high_percent`` percent of the
    positive's.  Equal scores go by ``vec_id``.

    A row takes no part if its id, label, vector or a component is null or a
    component is not finite.  Missing last components count as 0.  Rows with
    the anchor's id are never its positives or negatives; if several anchors
    share an id, the least by label and vector counts.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~F.exists("embedding", broken)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = pin(vectors.where(sound).select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector"),
                                           F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")))
    chosen = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("x")).select("id", "x.*")
    anywhere = F.array(F.lit(float("-inf")), F.lit(float("inf")))
    near = pin(best_in_windows(rows.drop("is_anchor"), pin(chosen.withColumn("windows", anywhere)), positives, same=True)
               .select("anchor_id", F.col("rank").alias("place"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")))
    ends = F.array(F.ceil(F.col("positive_score") * low_percent / 100).cast("double"), F.floor(F.col("positive_score") * high_percent / 100).cast("double"))
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("place", ends.alias("ends")))), lambda x: x["ends"])).alias("windows"))
    far = best_in_windows(rows.drop("is_anchor"), pin(chosen.join(windows, "id")), negatives, same=False)
    return (far.withColumn("place", F.col("window") + 1).join(near, ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"),
                    F.col("positive_score").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score")))
