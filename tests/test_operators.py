"""Operator tests on small rows built here, including odd rows (nulls, copies, resets)."""

import datetime as dt
import random

import pytest
from pyspark.sql import Row, Window
from pyspark.sql import functions as F
from changeflow.functions.sequences import offset_bucket, with_next, with_position, with_previous, with_prior_max
from changeflow.operators import monitoring as M
from changeflow.operators import offsets as O

UTC = dt.timezone.utc


def test_next_offsets_takes_largest_plus_one(spark):
    df = spark.createDataFrame([("t", 0, 3), ("t", 0, 4), ("t", 0, 9), ("t", 0, 9)], "topic string, partition int, offset bigint")
    assert O.next_offsets(df).collect() == [Row(topic="t", partition=0, next_offset=10)]


def test_last_commit_wins_even_backwards(spark):
    ts = dt.datetime(2026, 5, 1, tzinfo=UTC)
    commits = spark.createDataFrame(
        [("g", "t", 0, 10, 1, ts), ("g", "t", 0, 7, 2, ts), ("g", "t", 0, 7, 2, ts)],
        "consumer_group string, topic string, partition int, next_offset bigint, commit_seq bigint, committed_at timestamp",
    )
    assert O.commit_positions(commits).collect()[0].position == 7


def test_lag_report_totals_and_floor(spark):
    positions = spark.createDataFrame(
        [("g", "t", 0, 12), ("g", "t", 1, 5)], "consumer_group string, topic string, partition int, position bigint"
    )
    ends = spark.createDataFrame([("t", 0, 10), ("t", 1, 8)], "topic string, partition int, end_offset bigint")
    report = O.lag_reports(positions, ends).collect()[0]
    assert report.total_lag == 3
    assert report.report_json == '{"consumerGroup":"g","totalLag":3,"partitions":{"t":{"0":0,"1":3}}}'


def test_lag_of_partition_missing_from_log_is_an_error(spark):
    positions = spark.createDataFrame([("g", "t", 9, 12)], "consumer_group string, topic string, partition int, position bigint")
    ends = spark.createDataFrame([("t", 0, 10)], "topic string, partition int, end_offset bigint")
    with pytest.raises(Exception):
        O.partition_lag(positions, ends).collect()


def test_counter_rate_with_reset(spark):
    t0 = dt.datetime(2026, 5, 1, 12, 0, tzinfo=UTC)
    rows = [(t0 + dt.timedelta(seconds=30 * i), "committed_offset", "g", "t", 0, v) for i, v in enumerate([0, 600, 1200, 300, 900])]
    samples = spark.createDataFrame(rows, "sample_ts timestamp, metric string, consumer_group string, topic string, partition int, value bigint")
    got = sorted(M.commit_rate(samples, "g").collect())
    per_s = [None if r.per_second is None else round(r.per_second, 2) for r in got]
    assert per_s == [None, 20.0, 20.0, 16.67, 16.67]


def _brute_previous(rows):
    out = {}
    by_key = {}
    for k, o, v in rows:
        by_key.setdefault(k, []).append((o, v))
    for k, items in by_key.items():
        items.sort()
        prev = None
        for o, v in items:
            out[(k, o)] = prev
            prev = v
    return out


def test_bucketed_sequence_helpers_match_a_single_sorted_pass(spark):
    rnd = random.Random(7)
    rows = []
    for key in ["a", "b", None]:
        offsets = rnd.sample(range(0, 500), 120)
        rows += [(key, o, rnd.randint(0, 1000)) for o in offsets]
    df = spark.createDataFrame(rows, "k string, offset bigint, v bigint")
    tiny = offset_bucket("offset", 16)
    prev = {(r.k, r.offset): r.prev_v for r in with_previous(df, ["k"], ["offset"], ["v"], tiny).collect()}
    assert prev == _brute_previous(rows)
    nxt = {(r.k, r.offset): r.next_v for r in with_next(df, ["k"], ["offset"], ["v"], tiny).collect()}
    w = Window.partitionBy("k").orderBy("offset")
    ref = df.select(
        "k", "offset", F.lead("v").over(w).alias("n"), (F.row_number().over(w) - 1).alias("pos"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("pm"),
    ).collect()
    ref_next = {(r.k, r.offset): r.n for r in ref}
    assert nxt == ref_next
    pos = {(r.k, r.offset): r.position for r in with_position(df, ["k"], ["offset"], tiny).collect()}
    assert pos == {(r.k, r.offset): r.pos for r in ref}
    pm = {(r.k, r.offset): r.pm for r in with_prior_max(df, ["k"], ["offset"], "v", tiny, "pm").collect()}
    assert pm == {(r.k, r.offset): r.pm for r in ref}


def test_forecast_is_null_with_a_single_time(spark):
    samples = spark.createDataFrame([("2026-05-04 00:00:00", "lag", "g", "t", 0, 5)], "sample_ts string, metric string, consumer_group string, topic string, partition int, value long")
    row = M.lag_growth_forecast(samples.withColumn("sample_ts", F.to_timestamp("sample_ts"))).first()
    assert (row.slope_per_hour, row.fitted_now, row.forecast_1h, row.hours_to_zero) == (None,) * 4


def test_headers_with_huge_message_indexes_are_unreadable():
    from changeflow.functions.codec import split_frame

    assert split_frame(b"\x00\x00\x00\x00\x01\x02" + b"\xff" * 8 + b"\x01rest") == (True, None, None, None)


def test_commit_lag_ignores_retries(spark):
    from changeflow.functions.codec import encode_envelope
    from changeflow.operators import log_profile as LP
    from changeflow.schemas import ENVELOPE_TYPE

    row = lambda part, off, scn, ts, at: (part, off, f'{{"op":"u","ts_ms":{ts},"transaction_id":"x","source":{{"db":"A","scn":"{scn}","commit_scn":7}}}}', at)
    rows = [row(0, 1, 1, 1000, 3.0), row(1, 1, 2, 2000, 5.5), row(1, 1, 2, 2000, 5.5), row(1, 9, 2, 2000, 90.0)]
    log = spark.createDataFrame(rows, "partition int, offset bigint, js string, at double").select(
        F.lit("t").alias("topic"), "partition", "offset", F.timestamp_millis((F.col("at") * 1000).cast("bigint")).alias("timestamp"),
        encode_envelope(F.from_json("js", ENVELOPE_TYPE)).alias("value"),
    )
    out = LP.transaction_commit_lag(log).collect()
    assert [(r.source_db, r.transaction_id, r.changes, r.partitions, r.lag_ms) for r in out] == [("A", "x", 2, 2, 3500)]


def test_event_times_convert_as_far_as_timestamps_reach(spark):
    from changeflow.functions.changes import event_time

    df = spark.createDataFrame([(2**63 - 1,), (10**15,), (-1_500,), (None,)], "ts_ms bigint")
    assert [r[0] for r in df.select(F.unix_micros(event_time("ts_ms"))).collect()] == [None, 10**18, -1_500_000, None]


def test_dashboard_has_every_sample_time_of_group_or_topic(spark):
    at = lambda s: dt.datetime(2026, 5, 1, 0, 0, s, tzinfo=UTC)
    samples = spark.createDataFrame(
        [
            (at(0), "committed_offset", "g", "t", 0, 10), (at(0), "end_offset", None, "t", 0, 14), (at(0), "lag", "g", "t", 0, 4),
            (at(30), "committed_offset", "g", "t", 0, 40), (at(30), "end_offset", None, "t", 0, 29),
            (at(45), "committed_offset", "other", "t", 0, 1), (at(50), "committed_offset", "other", "u", 0, 1),
        ],
        "sample_ts timestamp, metric string, consumer_group string, topic string, partition int, value bigint",
    )
    rows = M.lag_dashboard(samples, "g", "t").orderBy("sample_ts").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (4, 10, None, None, None, 4),
        (None, 40, 1.0, 60.0, 30.0, 0),
        (None, None, 1.0, 60.0, 30.0, None),
    ]


def test_hourly_summaries_add_up_to_the_whole_series(spark):
    rnd = random.Random(3)
    t0 = dt.datetime(2026, 5, 1, 22, 59, 30, tzinfo=UTC)
    times = sorted(rnd.sample(range(0, 4 * 3600, 30), 200))
    values, v = [], 50
    for _ in times:
        v = rnd.randint(0, 5) if rnd.random() < 0.05 else v + rnd.randint(0, 9)
        values.append(v)
    rows = [(t0 + dt.timedelta(seconds=s), "end_offset", None, "t", 0, v) for s, v in zip(times, values)]
    samples = spark.createDataFrame(rows + rows[:9], "sample_ts timestamp, metric string, consumer_group string, topic string, partition int, value bigint")
    hours = M.hourly_summaries(samples)
    gained = sum(b - a if b >= a else b for a, b in zip(values, values[1:]))
    drops = sum(b < a for a, b in zip(values, values[1:]))
    total = hours.agg(F.sum("samples"), F.sum("increase"), F.sum("resets")).first()
    assert tuple(total) == (200, gained, drops)
    days = M.merge_summaries(hours, "day").orderBy("hour").collect()
    assert len(days) == 2 and sum(r.increase for r in days) == gained
    assert (days[0].first_value, days[-1].last_value) == (values[0], values[-1])


def test_rates_match_a_plain_scan_across_hours(spark):
    rnd = random.Random(5)
    t0 = dt.datetime(2026, 5, 1, 23, 50, tzinfo=UTC)
    rows = []
    for part in range(3):
        v = 0
        for s in range(part, 3 * 3600, 30):
            v = 0 if rnd.random() < 0.02 else v + rnd.randint(0, 50)
            if rnd.random() < 0.6:
                rows.append((t0 + dt.timedelta(seconds=s), "committed_offset", "g", "t", part, v))
    samples = spark.createDataFrame(rows, "sample_ts timestamp, metric string, consumer_group string, topic string, partition int, value bigint")

    def rate(at):
        rates = []
        for part in range(3):
            near = sorted((r[0], r[5]) for r in rows if r[4] == part and at - dt.timedelta(seconds=120) < r[0] <= at)
            if len(near) > 1:
                rise = sum(b[1] - a[1] if b[1] >= a[1] else b[1] for a, b in zip(near, near[1:]))
                rates.append(rise / (near[-1][0] - near[0][0]).total_seconds())
        return sum(rates) if rates else None

    got = M.commit_rate(samples, "g").select(F.unix_seconds("sample_ts"), "per_second").collect()
    want = {int(r[0].timestamp()): rate(r[0]) for r in rows}
    assert {k: None if v is None else round(v, 6) for k, v in got} == {k: None if v is None else round(v, 6) for k, v in want.items()}
