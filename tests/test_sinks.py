"""Tables that streams append to: repeated micro-batches change nothing."""

import pytest

from salesflow.streaming import sinks


def test_a_repeated_micro_batch_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = lambda *r: spark.createDataFrame(r, "k int, v string")
    sinks.append_epoch(rows((1, "a"), (2, "a")), table, 0)
    for _ in range(2):
        sinks.append_epoch(rows((2, "b"), (None, "c")), table, 1)
    sinks.append_epoch(rows(), table, 10)
    found = sinks.newest_rows(spark, table, ["k"])
    assert found.columns == ["k", "v"]
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "a"), (2, "b"), (None, "c")]
    assert sorted(r.v for r in sinks.previous_epoch(spark, table, 2, "k int, v string").collect()) == ["b", "c"]


def test_missing_history_is_an_error(spark, tmp_path):
    table = str(tmp_path / "t")
    assert sinks.previous_epoch(spark, table, 0, "rn long").isEmpty()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        sinks.previous_epoch(spark, table, 1, "rn long").count()
