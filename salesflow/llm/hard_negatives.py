"""Hard negatives: rows of another label that score nearly as high as a positive.

Candidates are dealt to shards of bounded size, each with a cover tree.  Anchors are
the stated queries; every block of them goes to every shard, and the best rows of all
shards are ranked again.  One search finds each anchor's positives, a second one the
negatives within the window that each positive's score sets.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm import cover_tree
from salesflow.llm.storage import stored

SHARD_ROWS = 8192
BLOCK_ROWS = 4096  # queries that meet a shard in one task
TOGETHER = 64  # queries that descend a tree together


def usable_vectors(rows: DataFrame, vector_id: Column, vector: Column, label: Column, scale: int = 256) -> DataFrame:
    """``vec_id``, ``vector`` (components times ``scale``, rounded down) and ``label``.

    Rows with a null among the three, or with a null or non-finite component, take no
    part.  Of rows that share an id, the smallest by label and vector stays.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    found = rows.select(vector_id.cast("long").alias("vec_id"), vector.cast("array<double>").alias("vector"), label.cast("long").alias("label"))
    found = found.where("vec_id is not null and vector is not null and label is not null").where(F.forall("vector", finite))
    return (found.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))


def _matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Rows of equal width; missing components at the end are 0."""
    sizes = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(sizes), max(width, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.concatenate([c.flatten().to_numpy() for c in vectors.chunks] or [np.empty(0)])
    return out


def _trees(vectors: DataFrame, shards: int) -> DataFrame:
    def plant(rows: pa.Table) -> pa.Table:
        tree = cover_tree.build(_matrix(rows["vector"]), rows["vec_id"].to_numpy(), rows["label"].to_numpy())
        return pa.table({"shard": rows["shard"][:1], "tree": pa.array([pickle.dumps(tree)], pa.binary())})

    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard")
    return stored(vectors.select(shard, "*").groupBy("shard").applyInArrow(plant, "shard int, tree binary"), "cover-trees")


def _search(trees: DataFrame, shards: int, queries: DataFrame, count: int, same_label: bool) -> DataFrame:
    """The best ``count`` rows for each of ``queries`` (``query``, ``vec_id``, ``vector``,
    ``label``, ``least``, ``most``): ``query``, ``found_id``, ``score``, ``rank``."""
    def search(asked: pa.Table, planted: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and planted.num_rows:
            tree = pickle.loads(planted["tree"][0].as_py())
            width = tree.vectors.shape[1]
            vectors = _matrix(asked["vector"], width)[:, :width]
            query, vec_id, label, least, most = (asked[c].to_numpy() for c in ("query", "vec_id", "label", "least", "most"))
            for start in range(0, len(query), TOGETHER):
                some = slice(start, start + TOGETHER)
                which, ids, scores = cover_tree.best_in_window(
                    tree, vectors[some], count, label[some], same_label, vec_id[some], least[some], most[some])
                found.append((query[some][which], ids, scores))
        columns = [np.concatenate([np.empty(0), *c]).astype("i8") for c in zip(*found)] or [np.empty(0, "i8")] * 3
        return pa.table(dict(zip(("query", "found_id", "score"), columns)))

    blocks = -(-queries.count() // BLOCK_ROWS)
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    dealt = queries.select("*", F.pmod(F.xxhash64("query"), F.lit(max(blocks, 1))).cast("int").alias("block")).select("*", everywhere)
    copies = trees.select("*", F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))).alias("block"))
    found = (dealt.groupBy("shard", "block").cogroup(copies.groupBy("shard", "block"))
             .applyInArrow(search, "query long, found_id long, score long"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        least_share: int = 30, most_share: int = 90) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score`` for ``vectors`` as ``usable_vectors`` returns them.

    A score is the inner product with the anchor; its size stays under 2**53, where
    doubles are exact.  Higher scores come first, ties by smaller id.  An anchor's
    positives are its best ``positives`` other rows of its label.  For each, the best
    ``negatives`` rows of other labels follow that score ``least_share`` to ``most_share``
    percent of it.  Fewer rows than asked for give fewer results; a positive with a
    negative score has no negatives.  Shorter vectors count as filled up with zeros.
    """
    vectors = stored(vectors, "vectors")
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    trees = _trees(vectors, shards)
    anchors = vectors.where(is_anchor)
    unbounded = anchors.select(F.col("vec_id").alias("query"), "*", F.lit(float("-inf")).alias("least"), F.lit(float("inf")).alias("most"))
    pairs = _search(trees, shards, unbounded, positives, True).select(
        F.col("query").alias("vec_id"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    pairs = stored(pairs.withColumn("query", F.monotonically_increasing_id()), "positives")
    windows = pairs.join(anchors, "vec_id").select(
        "query", "vec_id", "vector", "label",
        F.ceil(F.col("positive_score") * least_share / 100).cast("double").alias("least"),
        F.floor(F.col("positive_score") * most_share / 100).cast("double").alias("most"))
    found = _search(trees, shards, windows.where("least <= most"), negatives, False)
    return found.join(pairs, "query").select(
        F.col("vec_id").alias("anchor_id"), "positive_id", "rank", F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
