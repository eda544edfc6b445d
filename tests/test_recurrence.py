import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.session import scratch_path
from tessera.streaming.monitoring import advise
from tessera.streaming.recurrence import appended, count_windows, microseconds, recurrence


def smooth(row, state):
    value = 0.9 * state[0] + 0.1 * row.x
    return (row.at, value), (value,)


def record(row, state):
    """The largest value so far, and only when it grows."""
    return ((row.at, row.x), (row.x,)) if row.x > state[0] else (None, state)


def windows(length, stride):
    return count_windows(length, stride, lambda row: row.x, lambda number, row, held: ((number, sum(held)), ()))


def batch(rows, step, state):
    out = []
    for row in rows:
        result, state = step(row, state)
        out += [result] if result is not None else []
    return out


@pytest.mark.parametrize("step, start, schema", [
    (smooth, (0.0,), "s double"), (record, (-1.0,), "s double"),
    (windows(5, 2), (0, 0, []), "n int, skip int, held array<double>"), (windows(3, 3), (0, 0, []), "n int, skip int, held array<double>"),
    (windows(2, 5), (0, 0, []), "n int, skip int, held array<double>"),
])
def test_stream_equals_batch_after_restarts(spark, step, start, schema):
    root = scratch_path(spark, "recurrence")
    rng = random.Random(3)
    rows = [(key, at, float(rng.randrange(100))) for at in range(40) for key in ("a", "b")[: 1 + at % 2]]
    source = f"{root}/source"
    for low in range(0, len(rows), 20):  # every third row comes twice, also in the next file
        part = rows[low : low + 20] + rows[max(0, low - 3) : low + 20 : 3]
        rng.shuffle(part)
        spark.createDataFrame(part, "key string, at long, x double").coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema("key string, at long, x double").parquet(source)
        got = appended(recurrence(stream, "key", [F.col("at")], step, start, schema, "key string, i long, y double"), f"{root}/table", f"{root}/state")
    frame = spark.createDataFrame(rows, "key string, at long, x double").collect()
    expected = [(key, *r) for key in "ab" for r in batch([r for r in frame if r.key == key], step, start)]
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected) and expected


def test_windows_follow_their_definition():
    class Row:
        def __init__(self, x):
            self.x = x

    for length, stride in ((4, 1), (4, 4), (4, 3), (2, 7)):
        found = batch([Row(x) for x in range(30)], windows(length, stride), (0, 0, []))
        assert found == [(w, sum(range(w * stride, w * stride + length))) for w in range(30) if w * stride + length <= 30]


def test_advice_on_a_run_that_stops_improving():
    class Row:
        epoch = batch = 0
        logged_at = None

        def __init__(self, loss):
            self.val_loss = loss

    rows = batch([Row(x) for x in [math.nan, 3.0, 2.0, math.inf, *[2.0] * 10, 1.0, 5.0]], advise, (None, 0, 1.0))
    assert [r[3] for r in rows] == [None, 3.0, *[2.0] * 12, 1.0, 1.0]
    assert [r[4] for r in rows] == [1, 0, *range(12), 0, 1]
    assert [r[5] for r in rows] == [1.0] * 7 + [0.5] * 5 + [0.25] * 4
    assert [r[6] for r in rows] == [False] * 12 + [True] * 2 + [False] * 2


def test_microseconds_keep_the_order(spark):
    times = [dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.datetime(1970, 1, 1), dt.datetime(2020, 3, 29, 2, 30, 1, 5), dt.datetime(2020, 3, 29, 2, 30, 1, 6)]
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").select(microseconds("t").alias("n")).collect()
    assert [r["n"] for r in rows] == [(t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1) for t in times]
