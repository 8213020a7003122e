"""Streams over the feed split into ordered files must end where the batch
plans are, whatever the micro-batch split, including across a restart."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from salesflow.plans import sales, users, words
from salesflow.sources.tables import read_table
from salesflow.streaming import feeds, running_totals
from tests.oracle import spark_rows, _key


def split_feed(src: str, dest: str, order: list[str], parts: int, first: int | None = None):
    """Write the table at ``src`` as ``parts`` ordered files into ``dest``;
    only the first ``first`` files when given.  Returns the file names."""
    os.makedirs(dest, exist_ok=True)
    table = pq.read_table(src)
    idx = pc.sort_indices(table, sort_keys=[(c, "ascending") for c in order])
    table = table.take(idx)
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts if first is None else first):
        name = os.path.join(dest, f"part-{i:03d}.parquet")
        if not os.path.exists(name):
            pq.write_table(table.slice(i * size, size), name)
            os.utime(name, (1_000_000 + i, 1_000_000 + i))
        names.append(name)
    return names


def same_rows(a, b):
    assert sorted(spark_rows(a), key=_key) == sorted(spark_rows(b), key=_key)


def test_word_count_stream_matches_batch(spark, sf_small, tmp_path):
    feed = str(tmp_path / "feed")
    split_feed(os.path.join(sf_small, "sentence_msgs.parquet"), feed, ["received_at"], 4)
    out = str(tmp_path / "out")
    feeds.run_word_count(spark, feed, str(tmp_path / "ckpt"), out, max_files_per_trigger=1)
    same_rows(feeds.read_word_counts(spark, out), words.word_count_service(spark, sf_small))


def test_daily_sales_and_orders_streams_match_batch(spark, sf_small, tmp_path):
    feed = str(tmp_path / "feed")
    split_feed(os.path.join(sf_small, "sales_msgs.parquet"), feed, ["received_at"], 4)
    out = str(tmp_path / "out")
    feeds.run_daily_sales(spark, feed, str(tmp_path / "ckpt1"), out, max_files_per_trigger=1)
    same_rows(feeds.read_daily_sales(spark, out), sales.daily_sales_store(spark, sf_small))
    feeds.run_sales_orders(spark, feed, str(tmp_path / "ckpt2"), str(tmp_path / "orders"),
                           max_files_per_trigger=2)
    same_rows(feeds.read_sales_orders(spark, str(tmp_path / "orders")),
              sales.sales_orders_append(spark, sf_small))


def test_user_enrichment_stream_matches_batch(spark, sf_small, tmp_path):
    feed = str(tmp_path / "feed")
    split_feed(os.path.join(sf_small, "app_users.parquet"), feed, ["user_id"], 3)
    out = str(tmp_path / "out")
    feeds.run_user_enrichment(spark, feed, read_table(spark, sf_small, "user_depts"),
                              read_table(spark, sf_small, "departments"),
                              str(tmp_path / "ckpt"), out, max_files_per_trigger=1)
    same_rows(feeds.read_enriched_users(spark, out), users.user_enrichment_append(spark, sf_small))


def test_line_count_picks_up_new_files(spark, tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    texts = {}

    def add(name, n, stamp):
        # made-up access log lines
        lines = [f"app-{i % 3}\t2026-11-02 00:{i % 60:02d}\tcart" if i % 9 else "" for i in range(n)]
        (folder / name).write_text("\n".join(lines) + "\n")
        os.utime(folder / name, (stamp, stamp))
        texts[name] = lines

    add("svc-000.log", 120, 1_000_000)
    add("svc-001.log", 80, 1_000_001)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    feeds.run_line_count(spark, str(folder), ckpt, out, max_files_per_trigger=1)
    add("svc-002.log", 50, 1_000_002)
    feeds.run_line_count(spark, str(folder), ckpt, out)
    got = {(os.path.basename(r.file_name), r.line_no): (r.line, r.num)
           for r in feeds.read_numbered_lines(spark, out).collect()}
    want, num = {}, 0
    for name in sorted(texts):
        for i, line in enumerate(texts[name]):
            num += 1
            want[(name, i + 1)] = (line, num)
    assert got == want


def test_count_window_stream_matches_batch(spark, sf_small, tmp_path):
    feed = str(tmp_path / "feed")
    split_feed(os.path.join(sf_small, "sales_msgs.parquet"), feed,
               ["received_at", "topic_partition", "msg_offset"], 5)
    out = str(tmp_path / "out")
    feeds.run_count_windows(spark, feed, str(tmp_path / "ckpt"), out, max_files_per_trigger=1)
    same_rows(feeds.read_count_windows(spark, out), sales.win_sliding_delta(spark, sf_small))


def test_word_count_restart_adds_only_new_messages(spark, sf_small, tmp_path):
    feed = str(tmp_path / "feed")
    src = os.path.join(sf_small, "sentence_msgs.parquet")
    ckpt, out = str(tmp_path / "ckpt"), str(tmp_path / "out")
    split_feed(src, feed, ["received_at"], 5, first=2)
    feeds.run_word_count(spark, feed, ckpt, out)
    split_feed(src, feed, ["received_at"], 5)
    feeds.run_word_count(spark, feed, ckpt, out, max_files_per_trigger=2)
    same_rows(feeds.read_word_counts(spark, out), words.word_count_service(spark, sf_small))


@pytest.mark.parametrize("parts", [2, 5])
def test_running_totals_and_time_windows_match_batch_for_any_split(spark, sf_small, tmp_path, parts):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    split_feed(os.path.join(sf_small, "sales_msgs.parquet"), feed,
               ["received_at", "topic_partition", "msg_offset"], parts)
    running_totals.run_running_totals(spark, feed, str(tmp_path / "ckpt1"), out, max_files_per_trigger=1)
    same_rows(running_totals.read_running_totals(spark, out), sales.grouped_running_totals(spark, sf_small))
    feeds.run_time_windows(spark, feed, str(tmp_path / "ckpt2"), out, "4 seconds", "3 seconds", max_files_per_trigger=1)
    same_rows(feeds.read_time_windows(spark, out), sales.win_sliding_time(spark, sf_small))


def test_running_totals_follow_arrival_when_files_come_late(spark, sf_small, tmp_path):
    source, feed, out = (str(tmp_path / n) for n in ("source", "feed", "out"))
    files = split_feed(os.path.join(sf_small, "sales_msgs.parquet"), source, ["received_at"], 3)
    os.makedirs(feed)
    for i in (2, 0, 1):  # the last file comes first, each in a run of its own
        os.link(files[i], os.path.join(feed, os.path.basename(files[i])))
        running_totals.run_running_totals(spark, feed, str(tmp_path / "ckpt"), out, slot_seconds=86_400)
    same_rows(running_totals.read_running_totals(spark, out), sales.grouped_running_totals(spark, sf_small))


def test_order_validation_stores_accepted_orders_and_dead_letters(spark, tmp_path):
    folder, out = tmp_path / "logs", str(tmp_path / "out")
    folder.mkdir()
    # made-up order lines: good, over the limit, too short, bad date, good
    (folder / "a.log").write_text("o1\t20.505\t2026-11-02 10:00:00\tp\tu\no2\t100.01\t2026-11-02 10:00:00\tp\tu\no3\n")
    (folder / "b.log").write_text("o4\t5\t3026-11-02 10:00:00\tp\tu\no5\t-1\t2026-11-02 10:00:00\tp\tu\n")
    feeds.run_order_validation(spark, str(folder), str(tmp_path / "ckpt"), out, max_files_per_trigger=1)
    accepted = feeds.read_accepted_orders(spark, out).collect()
    assert sorted((os.path.basename(r.file_name), r.line_no, str(r.amount)) for r in accepted) == [
        ("a.log", 1, "20.51"), ("b.log", 2, "-1.00")]
    dead = feeds.read_dead_letters(spark, out).collect()
    assert sorted((r.line.split("\t")[0], r.reason, r.attempts) for r in dead) == [
        ("o2", "amount", 3), ("o3", "short", 3), ("o4", "date", 3)]
