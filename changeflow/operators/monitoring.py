"""Lag and throughput monitoring over exporter samples of end offsets, commits and lag.

Samples are a long table ``(sample_ts, metric, consumer_group, topic, partition, value)``; a
series is one (metric, consumer_group, topic, partition). Identical rows (a doubled exporter)
count once. Rates follow counter semantics: within a trailing range ``(t - range, t]`` the
increase is the sum of successive differences, a drop counting the new value (a reset),
divided by the seconds between the first and last sample in the range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.sequences import null_safe_left_join, time_bucket, with_previous, with_prior_max
from changeflow.operators.offsets import positions_as_of

SERIES = ["metric", "consumer_group", "topic", "partition"]
CONSUMED = ["consumer_group", "topic", "partition"]
COUNTERS = ["end_offset", "committed_offset"]
HOUR_US = 3_600_000_000
# Narrow enough that differences keep all their digits.
RATE = "decimal(28,12)"


def counter_step() -> Column:
    """What a counter gained since ``prev_value``: a drop is a reset and counts the new value. NULL on a
    series' first sample."""
    rise = F.col("value") - F.col("prev_value")
    return F.when(F.col("prev_value").isNotNull(), F.when(rise >= 0, rise).otherwise(F.col("value")))


def distinct_samples(samples: DataFrame) -> DataFrame:
    return samples.select("sample_ts", *SERIES, "value").dropDuplicates()


def _of(samples: DataFrame, metric: str, group: str | None = None, topic: str | None = None) -> DataFrame:
    cond = F.col("metric") == metric
    if group is not None:
        cond = cond & (F.col("consumer_group") == group)
    if topic is not None:
        cond = cond & (F.col("topic") == topic)
    return samples.where(cond)


def metric_total(samples: DataFrame, metric: str, out: str, group: str | None = None, topic: str | None = None) -> DataFrame:
    """Sum of one metric's values at each sample time, for a group and/or topic."""
    return _of(samples, metric, group, topic).groupBy("sample_ts").agg(F.sum("value").cast("bigint").alias(out))


def series_rates(series: DataFrame, times: DataFrame, metrics: list[str], range_s: int = 120) -> DataFrame:
    """Per evaluation time and metric: the sum of per-series counter rates over ``(t - range_s, t]``
    (NULL when no series has two samples in range).

    A series' rate only changes when a sample enters or leaves the range. Those changes are added up over
    all series and summed along time, so evaluation times never meet single series. Time is cut into slots that
    stand alone: each starts with the samples still in range, so the work of long spans is split evenly.
    """
    range_us = range_s * 1_000_000
    slot_us = max(range_us, HOUR_US)
    s = with_previous(series, SERIES, ["sample_ts"], ["value"], time_bucket("sample_ts"))
    t = F.unix_micros("sample_ts")
    s = s.select(*SERIES, t.alias("_t"), counter_step().alias("_d"), F.floor(t / slot_us).alias("_slot"))

    def point(slot: Column, at: Column, sample: bool) -> Column:
        d = F.col("_d") if sample else F.lit(None).cast("bigint")
        return F.struct(slot.alias("_slot"), at.alias("_t"), F.lit(sample).alias("_sample"), d.alias("_d"))

    left, following = F.col("_t") + range_us, F.col("_slot") + 1
    left_slot = F.floor(left / slot_us)
    own = [point(F.col("_slot"), F.col("_t"), True), point(left_slot, left, False)]
    carried = [point(following, F.col("_t"), True), point(following, following * slot_us, False)]
    points = s.select(
        *SERIES, F.inline(F.when(left_slot > F.col("_slot"), F.array(*own, *carried)).otherwise(F.array(*own)))
    )
    in_range = Window.partitionBy(*SERIES, "_slot").orderBy("_t").rangeBetween(-(range_us - 1), 0)
    sample = F.col("_sample")
    points = points.select(
        *SERIES,
        "_slot",
        "_t",
        F.count_if(sample).over(in_range).alias("_n"),
        F.min(F.when(sample, F.struct(F.col("_t").alias("t"), F.col("_d").alias("d")))).over(in_range).alias("_first"),
        F.max(F.when(sample, F.col("_t"))).over(in_range).alias("_last"),
        F.sum("_d").over(in_range).alias("_sum"),
    ).where(F.col("_t") >= F.col("_slot") * slot_us)
    increase = F.coalesce(F.col("_sum"), F.lit(0)) - F.coalesce(F.col("_first.d"), F.lit(0))
    rate = F.when(F.col("_n") >= 2, F.try_divide(increase.cast("double"), (F.col("_last") - F.col("_first.t")) / F.lit(1e6)))
    # Decimals, so that a rate that ends takes away exactly what it had added.
    points = points.withColumn("_rate", F.coalesce(rate.cast(RATE), F.lit(0).cast(RATE))).withColumn("_has", F.when(rate.isNotNull(), 1).otherwise(0))
    along = Window.partitionBy(*SERIES, "_slot").orderBy("_t")
    change = {c: F.col(c) - F.coalesce(F.lag(c).over(along), F.lit(0).cast(kind)) for c, kind in (("_rate", RATE), ("_has", "int"))}
    changes = points.select("metric", "_slot", "_t", change["_rate"].cast(RATE).alias("_rate"), change["_has"].alias("_has"))
    changes = changes.where((F.col("_rate") != 0) | (F.col("_has") != 0)).groupBy("metric", "_slot", "_t").agg(
        F.sum("_rate").cast(RATE).alias("_rate"), F.sum("_has").alias("_has")
    )
    asked = times.select(t.alias("_t")).distinct().select(
        F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric"), F.floor(F.col("_t") / slot_us).alias("_slot"), "_t",
        F.lit(0).cast(RATE).alias("_rate"), F.lit(0).cast("bigint").alias("_has"), F.lit(True).alias("_asked"),
    )
    so_far = Window.partitionBy("metric", "_slot").orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    summed = changes.withColumn("_asked", F.lit(False)).unionByName(asked).select(
        "metric", "_t", "_asked", F.sum("_rate").over(so_far).alias("_rate"), F.sum("_has").over(so_far).alias("_has")
    )
    return summed.where("_asked").select(
        F.timestamp_micros("_t").alias("sample_ts"), "metric", F.when(F.col("_has") > 0, F.col("_rate").cast("double")).alias("rate")
    )


def commit_rate(samples: DataFrame, group: str, range_s: int = 120) -> DataFrame:
    committed = _of(samples, "committed_offset", group)
    rates = series_rates(committed, committed.select("sample_ts"), ["committed_offset"], range_s)
    return rates.select("sample_ts", F.col("rate").alias("per_second"), (F.col("rate") * 60).alias("per_minute"))


def producer_rate(samples: DataFrame, topic: str, range_s: int = 120) -> DataFrame:
    ends = _of(samples, "end_offset", topic=topic)
    rates = series_rates(ends, ends.select("sample_ts"), ["end_offset"], range_s)
    return rates.select("sample_ts", (F.col("rate") * 60).alias("per_minute"))


def net_lag(samples: DataFrame, topic: str, group: str) -> DataFrame:
    """A topic's summed end offsets minus a group's summed commits, floored after summing."""
    ends = metric_total(samples, "end_offset", "_ends", topic=topic)
    commits = metric_total(samples, "committed_offset", "_commits", group=group)
    both = ends.join(commits, "sample_ts")
    return both.select("sample_ts", F.greatest(F.lit(0), F.col("_ends") - F.col("_commits")).cast("bigint").alias("net_lag"))


def lag_dashboard(samples: DataFrame, group: str, topic: str, range_s: int = 120) -> DataFrame:
    """All dashboard series for one group and one topic, one row per sample time of either."""
    relevant = samples.where((F.col("consumer_group") == group) | (F.col("topic") == topic))
    of_group, of_topic = F.col("consumer_group") == group, F.col("topic") == topic
    is_commit = (F.col("metric") == "committed_offset") & of_group
    is_end = (F.col("metric") == "end_offset") & of_topic

    def total(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("value"))).cast("bigint")

    totals = relevant.groupBy("sample_ts").agg(
        total((F.col("metric") == "lag") & of_group).alias("group_lag"),
        total(is_commit).alias("committed_total"),
        total(is_end).alias("_ends"),
    )
    rates = series_rates(relevant.where(is_commit | is_end), relevant.select("sample_ts"), COUNTERS, range_s)
    rates = rates.groupBy("sample_ts").agg(
        F.max(F.when(F.col("metric") == "committed_offset", F.col("rate"))).alias("_crate"),
        F.max(F.when(F.col("metric") == "end_offset", F.col("rate"))).alias("_erate"),
    )
    return totals.join(rates, "sample_ts", "left").select(
        "sample_ts",
        "group_lag",
        "committed_total",
        F.col("_crate").alias("commit_rate_per_s"),
        (F.col("_crate") * 60).alias("commit_rate_per_min"),
        (F.col("_erate") * 60).alias("producer_rate_per_min"),
        F.when(
            F.col("_ends").isNotNull() & F.col("committed_total").isNotNull(),
            F.greatest(F.lit(0), F.col("_ends") - F.col("committed_total")),
        )
        .cast("bigint")
        .alias("net_lag"),
    )


def counter_drops(samples: DataFrame) -> DataFrame:
    """Samples where an end-offset or committed-offset counter went down."""
    counters = samples.where(F.col("metric").isin(COUNTERS))
    prev = with_previous(counters, SERIES, ["sample_ts"], ["value"], time_bucket("sample_ts"))
    return prev.where(F.col("value") < F.col("prev_value")).select(
        *SERIES, "sample_ts", F.col("prev_value").alias("previous_value"), "value"
    )


def sample_gaps(samples: DataFrame, max_gap_s: int = 45, interval_s: int = 30) -> DataFrame:
    """Missed scrapes: neighbouring sample times of a series more than ``max_gap_s`` apart."""
    times = samples.select(*SERIES, "sample_ts").distinct()
    prev = with_previous(times, SERIES, ["sample_ts"], ["sample_ts"], time_bucket("sample_ts"))
    gap_s = (F.unix_micros("sample_ts") - F.unix_micros("prev_sample_ts")) / F.lit(1e6)
    return prev.where(gap_s > max_gap_s).select(
        *SERIES,
        F.col("prev_sample_ts").alias("gap_after"),
        F.col("sample_ts").alias("gap_before"),
        (F.round(gap_s / interval_s) - 1).cast("bigint").alias("missed"),
    )


def lag_growth_forecast(samples: DataFrame, window_h: float = 6.0) -> DataFrame:
    """Least-squares lag trend per group over the last ``window_h`` hours of total lag."""
    totals = samples.where(F.col("metric") == "lag").groupBy("consumer_group", "sample_ts").agg(F.sum("value").alias("y"))
    last = totals.groupBy("consumer_group").agg(F.max("sample_ts").alias("_last"))
    pts = totals.join(last, "consumer_group")
    h = (F.unix_micros("sample_ts") - F.unix_micros("_last")) / F.lit(3.6e9)
    pts = pts.withColumn("h", h).where(F.col("h") >= -window_h)
    agg = pts.groupBy("consumer_group").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("h").alias("sh"),
        F.sum(F.col("y").cast("double")).alias("sy"),
        F.sum(F.col("h") * F.col("h")).alias("shh"),
        F.sum(F.col("h") * F.col("y")).alias("shy"),
    )
    n = F.col("points")
    denom = n * F.col("shh") - F.col("sh") * F.col("sh")
    b = F.when(n >= 2, F.try_divide(n * F.col("shy") - F.col("sh") * F.col("sy"), denom))
    a = F.when(n >= 2, (F.col("sy") - b * F.col("sh")) / n)
    out = agg.select("consumer_group", "points", b.alias("slope_per_hour"), a.alias("fitted_now"))
    return out.select(
        "consumer_group",
        "points",
        "slope_per_hour",
        "fitted_now",
        F.when(F.col("slope_per_hour").isNotNull(), F.greatest(F.lit(0.0), F.col("fitted_now") + F.col("slope_per_hour"))).alias("forecast_1h"),
        F.when(F.col("slope_per_hour") < 0, -F.col("fitted_now") / F.col("slope_per_hour")).alias("hours_to_zero"),
    )


def exporter_ledger_reconcile(samples: DataFrame, commits: DataFrame) -> DataFrame:
    """Exporter committed-offset samples against the ledger position in force at each sample."""
    committed = samples.where(F.col("metric") == "committed_offset").select(
        "consumer_group", "topic", "partition", "sample_ts", "value"
    )
    ledger = positions_as_of(committed, commits)
    diff = F.abs(F.col("value") - F.col("ledger"))
    return ledger.groupBy("consumer_group", "topic", "partition").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("value") == F.col("ledger")).alias("matched"),
        F.count_if(F.col("ledger").isNotNull() & (F.col("value") != F.col("ledger"))).alias("mismatched"),
        F.count_if(F.col("ledger").isNull()).alias("no_ledger"),
        F.coalesce(F.max(diff), F.lit(0)).cast("bigint").alias("max_abs_diff"),
    )


def hourly_summaries(samples: DataFrame) -> DataFrame:
    """One row per series and hour that can stand for the hour's samples.

    ``increase`` and ``resets`` count from the sample before, also across hours, so hours add up to the whole
    series without gaps; they are NULL for ``lag``, which is no counter. Of several values at one time the largest counts.
    """
    values = samples.groupBy(*SERIES, "sample_ts").agg(F.max("value").alias("value"))
    steps = with_previous(values, SERIES, ["sample_ts"], ["value"], time_bucket("sample_ts"))
    counter = F.col("metric").isin(COUNTERS)
    dropped = F.coalesce(F.col("value") < F.col("prev_value"), F.lit(False))
    return steps.groupBy(*SERIES, F.date_trunc("hour", "sample_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.min_by("value", "sample_ts").alias("first_value"),
        F.max_by("value", "sample_ts").alias("last_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum(F.when(counter, F.coalesce(counter_step(), F.lit(0)))).alias("increase"),
        F.sum(F.when(counter, dropped.cast("bigint"))).alias("resets"),
    )


def merge_summaries(summaries: DataFrame, unit: str) -> DataFrame:
    """Summaries of a longer ``unit`` (day, week, month) from hourly ones; ``hour`` is then its start."""
    return summaries.groupBy(*SERIES, F.date_trunc(unit, "hour").alias("_start")).agg(
        F.sum("samples").alias("samples"),
        F.min_by("first_value", "hour").alias("first_value"),
        F.max_by("last_value", "hour").alias("last_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("increase").alias("increase"),
        F.sum("resets").alias("resets"),
    ).withColumnRenamed("_start", "hour")


def consumer_stalls(samples: DataFrame, least_s: int = 120) -> DataFrame:
    """Longest runs of neighbouring samples in which a group had lag on a partition but its committed
    offset stood still for at least ``least_s`` seconds. Missed scrapes don't end a run."""

    def value(metric: str) -> Column:
        return F.max(F.when(F.col("metric") == metric, F.col("value")))

    seen = samples.where(F.col("metric").isin("committed_offset", "lag")).groupBy(*CONSUMED, "sample_ts").agg(
        value("committed_offset").alias("committed"), value("lag").alias("lag")
    )
    seen = seen.where(F.col("committed").isNotNull() & F.col("lag").isNotNull())
    steps = with_previous(seen, CONSUMED, ["sample_ts"], ["committed", "lag"], time_bucket("sample_ts"))
    goes_on = (F.col("lag") > 0) & (F.col("prev_lag") > 0) & (F.col("committed") == F.col("prev_committed"))
    steps = steps.withColumn("_begins", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("sample_ts")))
    steps = with_prior_max(steps, CONSUMED, ["sample_ts"], "_begins", time_bucket("sample_ts"), "_began")
    runs = steps.groupBy(*CONSUMED, F.coalesce("_begins", "_began").alias("stalled_from")).agg(
        F.max("sample_ts").alias("stalled_until"),
        F.max("committed").alias("committed"),
        F.min_by("lag", "sample_ts").alias("lag_from"),
        F.max_by("lag", "sample_ts").alias("lag_until"),
    )
    ends = runs.groupBy(*CONSUMED).agg(F.max("stalled_until").alias("_end"))
    length = F.unix_micros("stalled_until") - F.unix_micros("stalled_from")
    stalls = runs.where((F.col("lag_from") > 0) & (length >= least_s * 1_000_000))
    return null_safe_left_join(stalls, ends, CONSUMED).select(
        *stalls.columns, (F.col("stalled_until") == F.col("_end")).alias("ongoing")
    )
