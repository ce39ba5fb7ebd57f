"""Monitoring jobs over exporter offset samples and the commit ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.operators import monitoring as M
from changeflow.session import configure
from changeflow.sources.tables import read_table

GROUP = "cdc-history-writer"
TOPIC = "crm.customers.cdc"


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return M.distinct_samples(read_table(spark, data_dir, "offset_samples"))


def group_lag(spark: SparkSession, data_dir: str, group: str = GROUP) -> DataFrame:
    """Summed partition lag of one group at every sample time."""
    return M.metric_total(_samples(spark, data_dir), "lag", "total_lag", group=group)


def committed_total(spark: SparkSession, data_dir: str, group: str = GROUP) -> DataFrame:
    """Sum of one group's committed offsets at every sample time."""
    return M.metric_total(_samples(spark, data_dir), "committed_offset", "committed", group=group)


def commit_rate(spark: SparkSession, data_dir: str, group: str = GROUP, range_s: int = 120) -> DataFrame:
    """Commit throughput per second and per minute over a trailing range."""
    return M.commit_rate(_samples(spark, data_dir), group, range_s)


def producer_rate(spark: SparkSession, data_dir: str, topic: str = TOPIC, range_s: int = 120) -> DataFrame:
    """Messages per minute arriving on one topic over a trailing range."""
    return M.producer_rate(_samples(spark, data_dir), topic, range_s)


def net_lag(spark: SparkSession, data_dir: str, topic: str = TOPIC, group: str = GROUP) -> DataFrame:
    """Summed end offsets of a topic minus summed commits of a group, floored after summing."""
    return M.net_lag(_samples(spark, data_dir), topic, group)


def lag_dashboard(spark: SparkSession, data_dir: str, group: str = GROUP, topic: str = TOPIC) -> DataFrame:
    """Lag and throughput dashboard series for one group and one topic."""
    return M.lag_dashboard(_samples(spark, data_dir), group, topic)


def counter_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples where an offset counter went down."""
    return M.counter_drops(_samples(spark, data_dir))


def sample_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missed exporter scrapes in every series."""
    return M.sample_gaps(_samples(spark, data_dir))


def lag_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line lag trend, one-hour forecast and time to catch up per group."""
    return M.lag_growth_forecast(_samples(spark, data_dir))


def exporter_ledger_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exporter committed-offset samples against the commit ledger's position."""
    return M.exporter_ledger_reconcile(_samples(spark, data_dir), read_table(spark, data_dir, "offset_commits"))


def offset_samples_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exporter samples condensed to one row per series and hour, so that old samples can be dropped."""
    configure(spark)
    return M.hourly_summaries(read_table(spark, data_dir, "offset_samples"))


def consumer_stalls(spark: SparkSession, data_dir: str, least_s: int = 120) -> DataFrame:
    """Periods in which a group had lag on a partition but committed nothing."""
    configure(spark)
    return M.consumer_stalls(read_table(spark, data_dir, "offset_samples"), least_s)


# Expected-result SQL (DuckDB, tables registered as views under their names) stating what the jobs
# above return, used by the tests.
GROUP_LAG_SQL = """
SELECT sample_ts, CAST(sum(value) AS BIGINT) AS total_lag
FROM (SELECT DISTINCT * FROM offset_samples)
WHERE metric = 'lag' AND consumer_group = 'cdc-history-writer' GROUP BY 1
"""

COMMITTED_TOTAL_SQL = """
SELECT sample_ts, CAST(sum(value) AS BIGINT) AS committed
FROM (SELECT DISTINCT * FROM offset_samples)
WHERE metric = 'committed_offset' AND consumer_group = 'cdc-history-writer' GROUP BY 1
"""

NET_LAG_SQL = """
WITH s AS (SELECT DISTINCT * FROM offset_samples),
e AS (SELECT sample_ts, sum(value) AS ends FROM s WHERE metric = 'end_offset' AND topic = 'crm.customers.cdc' GROUP BY 1),
c AS (SELECT sample_ts, sum(value) AS commits FROM s
      WHERE metric = 'committed_offset' AND consumer_group = 'cdc-history-writer' GROUP BY 1)
SELECT sample_ts, CAST(greatest(0, ends - commits) AS BIGINT) AS net_lag FROM e JOIN c USING (sample_ts)
"""

COUNTER_DROPS_SQL = """
WITH s AS (SELECT DISTINCT * FROM offset_samples WHERE metric IN ('end_offset', 'committed_offset')),
p AS (SELECT *, lag(value) OVER (PARTITION BY metric, consumer_group, topic, "partition" ORDER BY sample_ts) AS prev FROM s)
SELECT metric, consumer_group, topic, "partition", sample_ts, prev AS previous_value, value FROM p WHERE value < prev
"""

SAMPLE_GAPS_SQL = """
WITH s AS (SELECT DISTINCT metric, consumer_group, topic, "partition", sample_ts FROM offset_samples),
p AS (SELECT *, lag(sample_ts) OVER (PARTITION BY metric, consumer_group, topic, "partition" ORDER BY sample_ts) AS prev FROM s),
g AS (SELECT *, (epoch_us(sample_ts) - epoch_us(prev)) / 1e6 AS gap FROM p)
SELECT metric, consumer_group, topic, "partition", prev AS gap_after, sample_ts AS gap_before,
       CAST(round(gap / 30) - 1 AS BIGINT) AS missed
FROM g WHERE gap > 45
"""

OFFSET_SAMPLES_HOURLY_SQL = """
WITH s AS (SELECT metric, consumer_group, topic, "partition", sample_ts, max(value) AS value FROM offset_samples GROUP BY ALL),
p AS (SELECT *, lag(value) OVER (PARTITION BY metric, consumer_group, topic, "partition" ORDER BY sample_ts) AS prev FROM s)
SELECT metric, consumer_group, topic, "partition", date_trunc('hour', sample_ts) AS hour, count(*) AS samples,
       arg_min(value, sample_ts) AS first_value, arg_max(value, sample_ts) AS last_value,
       min(value) AS min_value, max(value) AS max_value,
       CASE WHEN metric <> 'lag' THEN CAST(sum(CASE WHEN prev IS NULL THEN 0 WHEN value < prev THEN value ELSE value - prev END) AS BIGINT) END AS increase,
       CASE WHEN metric <> 'lag' THEN count(*) FILTER (WHERE value < prev) END AS resets
FROM p GROUP BY 1, 2, 3, 4, 5
"""

CONSUMER_STALLS_SQL = """
WITH s AS (SELECT consumer_group AS g, topic AS t, "partition" AS p, sample_ts AS ts,
                  max(value) FILTER (WHERE metric = 'committed_offset') AS c, max(value) FILTER (WHERE metric = 'lag') AS l
           FROM offset_samples GROUP BY ALL HAVING c IS NOT NULL AND l IS NOT NULL),
n AS (SELECT *, coalesce(l > 0 AND lag(l) OVER w > 0 AND c = lag(c) OVER w, false) AS goes_on, max(ts) OVER (PARTITION BY g, t, p) AS series_end
      FROM s WINDOW w AS (PARTITION BY g, t, p ORDER BY ts)),
r AS (SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY g, t, p ORDER BY ts) AS run FROM n)
SELECT g AS consumer_group, t AS topic, p AS "partition", min(ts) AS stalled_from, max(ts) AS stalled_until, any_value(c) AS committed,
       arg_min(l, ts) AS lag_from, arg_max(l, ts) AS lag_until, max(ts) = any_value(series_end) AS ongoing
FROM r GROUP BY g, t, p, run HAVING min(l) > 0 AND epoch_us(max(ts)) - epoch_us(min(ts)) >= 120000000
"""
