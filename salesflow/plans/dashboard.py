"""The live shop dashboard: revenue totals, rankings, grand total and curve.

All results count committed orders only: the highest attempt of each feed
batch, each message once (see ``operators.deliveries``).  The streaming job in
``streaming.dashboard`` maintains the same tables incrementally; these batch
forms are what it must converge to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.functions.keys import money_text
from salesflow.operators import curve as C
from salesflow.operators import shops as S
from salesflow.operators.cells import store_puts
from salesflow.operators.deliveries import commit_times, committed_orders, first_touch_deltas
from salesflow.operators.lookups import (
    asof_latest, attach_names, lagged_second, lookup_left, request_tokens,
)
from salesflow.operators.parse import parse_shop_orders
from salesflow.operators.ranking import sort_records
from salesflow.operators.silence import silences
from salesflow.operators.state import merge_batches_skip_replayed, resume_batches
from salesflow.session import ensure_checkpoint_dir
from salesflow.sources.tables import read_table

CURVE_LAG_MS = 2000
CORRECTION_BATCH = 999_999_999


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return committed_orders(read_table(spark, data_dir, "order_msgs"))


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_names")


def top_shops(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten shops with the most committed revenue, ranked numerically."""
    return S.top_shops(_orders(spark, data_dir), n)


def full_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shop's name, revenue and order count (the leaderboard table)."""
    return S.leaderboard(_orders(spark, data_dir), _names(spark, data_dir))


def rank_leaderboard(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """The first rows of the leaderboard, ranked from 1, as the panel shows."""
    return S.leaderboard_top(full_leaderboard(spark, data_dir), n)


def sort_by_measure(spark: SparkSession, data_dir: str, measure: str = "order_count",
                    descending: bool = True) -> DataFrame:
    """Every leaderboard record numbered by a chosen measure and direction."""
    board = full_leaderboard(spark, data_dir)
    return sort_records(board, measure, descending).select(
        "position", "shop_id", "order_count", "amt_sum")


def shop_dashboard_opaque(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-shop totals as the retry-replacing store holds them after the feed:
    key, value, prev_value, batch_id."""
    return S.opaque_totals(_orders(spark, data_dir))


def shop_dashboard_transactional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-shop totals when each shop ignores repeated deliveries of a batch
    it is already stamped with: key, value, batch_id."""
    return S.transactional_totals(first_touch_deltas(read_table(spark, data_dir, "order_msgs")))


def merge_at_least_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-shop totals when every delivery is added, retries included."""
    parsed = parse_shop_orders(read_table(spark, data_dir, "order_msgs").select("value"))
    return S.at_least_once_totals(parsed.where(F.col("reason").isNull()))


def _batch_deltas(orders: DataFrame) -> DataFrame:
    return orders.groupBy(F.col("shop_id").alias("key"), "batch_id").agg(F.sum("amt").alias("delta"))


def merge_skip_replayed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored totals after the committed batches of the feed are merged into them; a shop
    that is already stamped with a batch skips it: key, value, batch_id."""
    stored = read_table(spark, data_dir, "stored_totals").withColumnRenamed("shop_id", "key")
    return merge_batches_skip_replayed(stored, _batch_deltas(_orders(spark, data_dir)))


def dashboard_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of a dashboard that takes up the work of a run which stopped halfway
    through a batch: that batch is undone, then the feed is applied: key, value."""
    stored = read_table(spark, data_dir, "stored_totals").withColumnRenamed("shop_id", "key")
    batches = read_table(spark, data_dir, "order_msgs").select("batch_id")
    return resume_batches(stored, _batch_deltas(_orders(spark, data_dir)), batches)


def shop_silence_alerts(spark: SparkSession, data_dir: str, seconds: int = 600) -> DataFrame:
    """An alert for every time that a shop stopped selling for more than ten minutes."""
    ends = read_table(spark, data_dir, "order_msgs").agg(F.max("received_at")).first()[0]
    found = silences(_orders(spark, data_dir), "shop_id", "received_at", seconds, F.lit(ends).cast("timestamp"))
    return found.withColumnRenamed("last_at", "last_order_at")


def state_grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grand total row ``kfk-all``: key, value, batch_id."""
    return S.grand_total(_orders(spark, data_dir))


def state_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per committed batch, the new total of every shop it touched."""
    return S.change_feed(_orders(spark, data_dir))


def state_overwrite(spark: SparkSession, data_dir: str,
                    batch: int = CORRECTION_BATCH) -> DataFrame:
    """Shop totals after manual corrections stored as cell puts."""
    from salesflow.functions.text import SIGNED_DIGITS, strict_bigint
    base = S.opaque_totals(_orders(spark, data_dir))
    cells = store_puts(read_table(spark, data_dir, "cell_mutations"))
    fixes = (cells.where((F.col("table_name") == "shop_totals") & (F.col("family") == "info")
                         & (F.col("qualifier") == "shop_amtSum"))
             .select(F.col("row_key").alias("key"),
                     strict_bigint(F.col("value"), SIGNED_DIGITS).alias("value"))
             .where(F.col("value").isNotNull()))
    return S.overwrite_totals(base, fixes, batch)


def label_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop totals with display names; unknown shops keep a null name."""
    totals = S.opaque_totals(_orders(spark, data_dir)).select(
        F.col("key").alias("shop_id"), F.col("value").alias("amt_sum"))
    return attach_names(totals, _names(spark, data_dir)).select("shop_id", "shop_name", "amt_sum")


def labeled_leaderboard(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ranking panel: top shops with names and money text."""
    top = S.top_shops(_orders(spark, data_dir), n)
    return (attach_names(top, _names(spark, data_dir))
            .select("rank", "shop_id", "shop_name", "amt_sum",
                    money_text(F.col("amt_sum")).alias("amt_text")))


def money_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shop's revenue as display text."""
    board = full_leaderboard(spark, data_dir)
    return board.select("shop_id", "amt_sum", money_text(F.col("amt_sum")).alias("amt_text"))


def running_total_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second cumulative revenue curve: x_time, ts, amt_sum."""
    return C.running_total_curve(_orders(spark, data_dir))


def agg_series_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest point of the curve on each UTC day."""
    return C.series_peak(running_total_curve(spark, data_dir))


def curve_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: closing total, revenue added, peak and number of points."""
    return C.curve_day_summary(running_total_curve(spark, data_dir))


def chart_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart form of every curve point."""
    return C.chart_points(running_total_curve(spark, data_dir))


def series_day_grid(spark: SparkSession, data_dir: str, day: str = "2026-11-04") -> DataFrame:
    """The curve of one day on a one-slot-per-second axis."""
    return C.day_grid(spark, running_total_curve(spark, data_dir), day)


def _curve_polls(spark: SparkSession, data_dir: str, lag_ms: int) -> DataFrame:
    polls = read_table(spark, data_dir, "poll_requests").where(F.col("function_name") == "xtime_Amt")
    return polls.select("request_id", lagged_second(F.col("requested_at"), lag_ms).alias("_lagged"))


def lookup_lagged_point(spark: SparkSession, data_dir: str,
                        lag_ms: int = CURVE_LAG_MS) -> DataFrame:
    """Each curve poll answered with the point at exactly its lagged second."""
    polls = _curve_polls(spark, data_dir, lag_ms)
    curve = running_total_curve(spark, data_dir).select(F.col("ts").alias("_lagged"), "amt_sum")
    return (polls.join(curve, "_lagged", "left")
            .select("request_id", F.date_format("_lagged", "yyyyMMdd-HH:mm:ss").alias("x_time"),
                    "amt_sum"))


def lookup_asof_point(spark: SparkSession, data_dir: str,
                      lag_ms: int = CURVE_LAG_MS) -> DataFrame:
    """Each curve poll answered with the latest point at or before its lagged
    second, so an empty second falls back to the previous point."""
    polls = _curve_polls(spark, data_dir, lag_ms)
    curve = running_total_curve(spark, data_dir).select("ts", F.col("x_time").alias("point_time"),
                                                        "amt_sum")
    hits = asof_latest(polls, "_lagged", curve, "ts", ["point_time", "amt_sum"])
    return hits.select("request_id", F.date_format("_lagged", "yyyyMMdd-HH:mm:ss").alias("x_time"),
                       "point_time", "amt_sum")


def lookup_state_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand-total requests: each requested key with its stored total or null."""
    tokens = request_tokens(read_table(spark, data_dir, "poll_requests"), "all_Amt")
    state = state_grand_total(spark, data_dir).select(F.col("key").alias("re_key"), "value")
    return lookup_left(tokens.withColumnRenamed("token", "re_key"), state, "re_key", "re_key") \
        .select("request_id", "pos", "re_key", "value")


def dashboard_poll_service(spark: SparkSession, data_dir: str,
                           lag_ms: int = CURVE_LAG_MS) -> DataFrame:
    """Dashboard polls answered against what was committed when they arrived.

    A batch is committed when the last row of its committed (highest) attempt
    has been read, and never before an earlier batch.  The grand total after each commit time is a
    prefix sum over the commit series (one row per commit time), and each
    poll takes the latest commit at or before its arrival through an as-of
    lookup, so the work is linear in polls plus batches.

    Columns: request_id, function_name, requested_at, committed_batch (the
    last batch committed by then), grand_total (the kfk-all total then),
    x_time and point_amt (for curve polls: the lagged second and the curve
    point stored there, from batches committed by then), ranking (for ranking
    polls: the top ten shops as committed then, as a JSON array of {shop_id,
    shop_name, amt_sum} in rank order).

    The ranking as of a batch comes from ``top_k_as_of``: each shop total
    holds from the batch that set it until the shop's next batch, and the
    top ten at every polled batch is found once, without pairing polls with
    shops.
    """
    from salesflow.operators.ordering import prefix_sum_by_bucket
    msgs = read_table(spark, data_dir, "order_msgs")
    commits = commit_times(msgs)
    ensure_checkpoint_dir(spark)
    # totals, curve points and rankings all read the orders: parse and choose copies once
    orders = committed_orders(msgs).select("batch_id", "shop_id", "received_at", "amt").checkpoint()
    per_batch = orders.groupBy("batch_id").agg(F.sum("amt").alias("_amt"))
    per_time = (commits.join(per_batch, "batch_id", "left")
                .groupBy("committed_at")
                .agg(F.coalesce(F.sum("_amt"), F.lit(0)).alias("_amt"),
                     F.max("batch_id").alias("committed_batch"))
                .withColumn("_day", F.to_date("committed_at")))
    series = prefix_sum_by_bucket(per_time, "_day", "committed_at", "_amt", "grand_total")
    # the batch committed last by a time is the largest batch committed up to then
    last_batch = Window.partitionBy("_day").orderBy("committed_at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    series = series.withColumn("committed_batch", F.max("committed_batch").over(last_batch))
    polls = read_table(spark, data_dir, "poll_requests").select(
        "request_id", "function_name", "requested_at")
    answered = asof_latest(polls, "requested_at",
                           series.select("committed_at", "grand_total", "committed_batch"),
                           "committed_at", ["grand_total", "committed_batch"])
    # one row per poll, read by two branches below: materialise it once
    answered = answered.checkpoint(eager=True)
    is_curve = F.col("function_name") == "xtime_Amt"
    answered = answered.withColumn("_lagged", F.when(is_curve, lagged_second(F.col("requested_at"), lag_ms)))
    # committed batches are feed batch ids, so their range comes from one
    # cheap column scan instead of evaluating the polls twice
    batch_range = tuple(msgs.agg(F.min("batch_id"), F.max("batch_id")).first())
    points = C.points_as_of(orders, answered.where(is_curve).select("request_id", "committed_batch", "_lagged"), batch_range)
    rankings = _rankings_as_of(orders, _names(spark, data_dir), answered.where(F.col("function_name") == "shop_ranking")
                               .select("committed_batch").distinct(), batch_range)
    is_ranking = F.col("function_name") == "shop_ranking"
    out = answered.join(points, "request_id", "left").join(rankings, "committed_batch", "left")
    return out.select("request_id", "function_name", "requested_at", "committed_batch",
                      F.when(F.col("function_name") == "all_Amt",
                             F.coalesce("grand_total", F.lit(0))).alias("grand_total"),
                      F.date_format("_lagged", "yyyyMMdd-HH:mm:ss").alias("x_time"),
                      "point_amt",
                      F.when(is_ranking, F.coalesce("ranking", F.lit("[]"))).alias("ranking"))


def ranking_as_of_poll(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ranking panel as each ranking poll found it: the top shops over all batches
    committed by then."""
    msgs = read_table(spark, data_dir, "order_msgs")
    commits = commit_times(msgs).groupBy("committed_at").agg(F.max("batch_id").alias("committed_batch"))
    polls = read_table(spark, data_dir, "poll_requests").where("function_name = 'shop_ranking'").select("request_id", "requested_at")
    seen = asof_latest(polls, "requested_at", commits, "committed_at", ["committed_batch"]).where("committed_batch is not null")
    ensure_checkpoint_dir(spark)
    seen = seen.select("request_id", "committed_batch").checkpoint()
    batch_range = tuple(msgs.agg(F.min("batch_id"), F.max("batch_id")).first())
    top = _top_as_of(committed_orders(msgs), seen.select("committed_batch").distinct(), batch_range, n)
    return (attach_names(seen.join(top, "committed_batch"), _names(spark, data_dir))
            .select("request_id", "rank", "shop_id", "shop_name", "amt_sum"))


def _top_as_of(orders: DataFrame, batches: DataFrame, batch_range: tuple, n: int) -> DataFrame:
    """committed_batch, rank, shop_id, amt_sum: the top ``n`` shops as of each batch."""
    from salesflow.operators.ranking import top_k_as_of
    per_batch = orders.groupBy("shop_id", "batch_id").agg(F.sum("amt").alias("_d"))
    # one row per (shop, batch): the window per shop is bounded by batches
    w = Window.partitionBy("shop_id").orderBy("batch_id")
    intervals = (per_batch
                 .withColumn("amt_sum", F.sum("_d").over(w.rowsBetween(Window.unboundedPreceding,
                                                                        Window.currentRow)))
                 .withColumn("_until", F.coalesce(F.lead("batch_id").over(w),
                                                  F.lit(2 ** 62).cast("long")))
                 .select("shop_id", "amt_sum", F.col("batch_id").alias("_from"), "_until"))
    probes = batches.where(F.col("committed_batch").isNotNull()).withColumnRenamed("committed_batch", "_at")
    return top_k_as_of(intervals, "_from", "_until",
                       [F.col("amt_sum").desc(), F.col("shop_id").asc()], probes, "_at", n,
                       point_range=batch_range if batch_range[0] is not None else None
                       ).select(F.col("_at").alias("committed_batch"), "rank", "shop_id", "amt_sum")


def _rankings_as_of(orders: DataFrame, names: DataFrame, batches: DataFrame, batch_range: tuple, n: int = 10) -> DataFrame:
    """committed_batch, ranking: the top ``n`` shops as of each batch, as a
    compact JSON array in rank order."""
    top = _top_as_of(orders, batches, batch_range, n)
    arr = F.sort_array(F.collect_list(F.struct("rank", "shop_id", "shop_name", "amt_sum")))
    body = F.to_json(F.transform(arr, lambda x: F.struct(x["shop_id"].alias("shop_id"), x["shop_name"].alias("shop_name"),
                                                         x["amt_sum"].alias("amt_sum"))), {"ignoreNullFields": "false"})
    return attach_names(top, names).groupBy("committed_batch").agg(body.alias("ranking"))
