"""Top-k, bottom-k, leaderboards and numbered sorts.

A global top-k uses ``orderBy(...).limit(k)``, which Spark plans as a
per-partition top-k followed by a merge of k rows per partition
(``TakeOrderedAndProject``); numbering those k rows afterwards touches only k
rows.  Per-group top-k uses ``row_number`` over a group window with a
``<= k`` filter, which Spark turns into a ``WindowGroupLimit`` that trims each
group before the shuffle.  A numbered sort of a whole table uses the
range-partitioned numbering in ``ordering`` instead of one global window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.operators.ordering import global_row_number


def _cols(order):
    return [c if isinstance(c, Column) else F.col(c) for c in order]


def top_k(df: DataFrame, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows of ``df`` by ``order`` (a total order), numbered from 1."""
    cols = _cols(order)
    limited = df.orderBy(*cols).limit(k)
    # at most k rows reach this window
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*cols)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows of each group by ``order``, numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))


def numbered_sort(df: DataFrame, order: list, position_col: str = "position") -> DataFrame:
    """Every row numbered by its place in ``order`` (a total order)."""
    out = global_row_number(df, order, name="_pos")
    return out.withColumn(position_col, F.col("_pos").cast("int")).drop("_pos")


def sort_records(df: DataFrame, measure: str, descending: bool = True,
                 tie_breaker: str = "shop_id", position_col: str = "position") -> DataFrame:
    """Sort records by a chosen measure and direction, ties by ``tie_breaker``."""
    m = F.col(measure).desc() if descending else F.col(measure).asc()
    return numbered_sort(df, [m, F.col(tie_breaker).asc()], position_col)


def top_k_as_of(intervals: DataFrame, start: str, end: str, order: list,
                probes: DataFrame, point: str, k: int, rank_col: str = "rank",
                point_range: tuple[int, int] | None = None) -> DataFrame:
    """For every probe, the ``k`` intervals that hold at its point, ranked.

    ``intervals`` hold over integer points ``start <= p < end`` (for example
    a shop's running total from the batch that set it until the batch that
    next changed it).  Each interval is placed on the maximal dyadic blocks
    that tile it -- at most two per level, so O(log range) rows -- and each
    block keeps only its ``k`` best intervals (a limited ``row_number``,
    trimmed per partition before the shuffle).  A probe point lies in one
    block per level; the best ``k`` among those blocks' lists are its answer.
    Exact, because an interval holding at the point sits on exactly one
    block of that path, and a block's dropped intervals are beaten by ``k``
    intervals that also hold there.  No probe is paired with every interval.

    ``point_range`` (lowest, highest possible probe point) spares a pass over
    the probes when the caller knows it, e.g. from a cheap scan of ids.

    Returns the probe columns plus the interval columns and ``rank_col``.
    """
    order_cols = _cols(order)
    probe_bounds = point_range or probes.agg(F.min(point), F.max(point)).first()
    if probe_bounds[0] is None:
        return _empty_answer(probes, intervals, rank_col)
    # nothing past the last probe can be asked for, so clip open ends there
    low, high = probe_bounds[0], probe_bounds[1] + 1
    intervals = intervals.where((F.col(start) < F.lit(high)) & (F.col(end) > F.lit(low)))
    base = low
    span = max(1, high - low + 1)
    levels = max(1, (span - 1).bit_length() + 1)

    s = (F.greatest(F.col(start), F.lit(low)) - F.lit(base)).cast("long")
    e = (F.least(F.col(end), F.lit(high)) - F.lit(base)).cast("long")

    # At each level the first and the last aligned block can belong to the tiling: the first if
    # its number is odd, the last if it is even, as their parents then reach beyond the interval.
    # Levels are rows, as an expression with all of them is too long to be compiled.
    node = F.when(F.col("_side") == 0, F.expr("-shiftright(-_s, _level)")).otherwise(F.expr("shiftright(_e, _level) - 1"))
    placed = (intervals.withColumns({"_s": s, "_e": e}).where("_s < _e")
              .select("*", F.explode(F.expr("sequence(0, 2 * length(bin(_e - _s)) - 1)")).alias("_i"))
              .withColumns({"_level": F.expr("shiftright(_i, 1)"), "_side": F.expr("_i & 1")}).withColumn("_node", node)
              .where("(_node & 1) != _side and shiftleft(_node, _level) >= _s and shiftleft(_node + 1, _level) <= _e")
              .drop("_s", "_e", "_i", "_side"))
    per_block = top_k_per_group(placed, ["_level", "_node"], order_cols, k, "_block_rank")

    p = (F.col(point) - F.lit(base)).cast("long")
    path = F.array(*[F.struct(F.lit(lv).alias("level"), F.shiftright(p, lv).alias("node"))
                     for lv in range(levels)])
    probe_cols = probes.columns
    walked = (probes.where(F.col(point).isNotNull()).select("*", F.explode(path).alias("_b"))
              .select(*probe_cols, F.col("_b.level").alias("_level"), F.col("_b.node").alias("_node")))
    candidates = walked.join(per_block.drop("_block_rank"), ["_level", "_node"], "inner")
    ranked = top_k_per_group(candidates, probe_cols, order_cols, k, rank_col)
    return ranked.drop("_level", "_node")


def _empty_answer(probes: DataFrame, intervals: DataFrame, rank_col: str) -> DataFrame:
    """No probe points: an empty answer with the result's columns."""
    from pyspark.sql import types as T
    fields = list(probes.schema.fields) + [f for f in intervals.schema.fields
                                           if f.name not in probes.columns]
    schema = T.StructType(fields + [T.StructField(rank_col, T.IntegerType())])
    return probes.sparkSession.createDataFrame([], schema)
