"""From landed API attempts to one record per request.

An attempt succeeds when its body is a JSON object whose status is exactly
REQUEST_SUCCEEDED; only attempts 1 to 3 count, and the first success wins.
Every per-request figure comes out of one partial aggregation keyed by
request_id, so exact copies of attempts cannot change a result and only the
winning body travels through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagegrid import schemas
from wagegrid.functions import responses as R
from wagegrid.functions import wages
from wagegrid.functions.codes import series_measure
from wagegrid.functions.values import parse_value
from wagegrid.operators.common import likely_in


def attempt_flags(attempts: DataFrame) -> DataFrame:
    """Attempts with the body parsed once into ``ok`` (a counted success),
    ``succeeded_any``, ``refused`` and ``thrown`` flags."""
    staged = attempts.withColumn("_v", R.parse_marked(F.col("body")))
    valid = R.whole_value(F.col("_v"), F.col("body"))
    status = R.marked_status(F.col("_v"), F.col("body"))
    is_obj = F.coalesce(F.col("body").rlike(r"^\s*\{") & valid, F.lit(False))
    succ = F.coalesce(is_obj & (status == schemas.REQUEST_SUCCEEDED), F.lit(False))
    in_range = F.col("attempt").between(1, schemas.MAX_ATTEMPTS)
    return (staged
            .withColumn("succeeded_any", succ)
            .withColumn("ok", succ & in_range)
            .withColumn("counted", in_range)
            .withColumn("refused", F.coalesce(valid & (status == schemas.REQUEST_NOT_PROCESSED),
                                              F.lit(False)))
            .withColumn("thrown", F.col("body").isNull())
            .drop("_v"))


def resolve_attempts(attempts: DataFrame) -> DataFrame:
    """Per request_id with at least one attempt: the first successful attempt
    of 1 to 3 and its body, and call counts over distinct attempt numbers."""
    flagged = attempt_flags(attempts)
    a = F.col("attempt")

    def distinct_attempts(cond):
        return F.size(F.collect_set(F.when(cond, a))).cast("int")

    return flagged.groupBy("request_id").agg(
        F.min(F.when(F.col("ok"), a)).alias("success_attempt"),
        F.min_by("body", F.when(F.col("ok"), a)).alias("body"),
        F.size(F.collect_set(a)).cast("int").alias("attempts_seen"),
        distinct_attempts(F.col("counted") & ~F.col("ok")).alias("failures"),
        F.max(F.col("succeeded_any") & (a > schemas.MAX_ATTEMPTS)).alias("late_success"),
        F.max_by("error_message", F.when(F.col("error_message").isNotNull(), a))
        .alias("last_error"),
        distinct_attempts(F.col("refused")).alias("refused_calls"),
        distinct_attempts(F.col("thrown")).alias("thrown_calls"),
    )


def first_successes(attempts: DataFrame) -> DataFrame:
    """The first counted success of each request that has one, with its body."""
    # Not filtered by ``ok`` first: that would parse each body once more.
    success = F.when(F.col("ok"), F.col("attempt"))
    return (attempt_flags(attempts).groupBy("request_id")
            .agg(F.min(success).alias("success_attempt"), F.min_by("body", success).alias("body"))
            .filter(F.col("success_attempt").isNotNull()))


def with_raw_responses(rows: DataFrame, attempts: DataFrame) -> DataFrame:
    """``rows`` with the raw response of each one's request, as response_processing
    gives it. Only bodies of these requests are moved, so reduce ``rows`` first."""
    found = first_successes(likely_in(attempts, rows.select("request_id"), "request_id"))
    has_series = F.size(R.series_of(F.col("body"))) > 0
    return rows.join(found.select("request_id", F.when(has_series, F.col("body")).alias("raw_api_response")), "request_id", "left")


def resolve_measures(attempts: DataFrame) -> DataFrame:
    """Per request_id with a counted success: the measures and the number of
    series of its body. Bodies are read where they lie; only numbers move."""
    # Not filtered by ``ok`` first: that would parse each body more than once.
    ok = attempt_flags(attempts).select("request_id", F.when(F.col("ok"), F.col("attempt")).alias("attempt"),
                                        F.when(F.col("ok"), R.series_of(F.col("body"))).alias("_series"))
    firsts = ok.select("request_id", "attempt", F.greatest(F.size("_series"), F.lit(0)).alias("series_count"),
                       R.series_first_values(F.col("_series")).alias("_firsts"))
    read = firsts.select("request_id", "attempt", "series_count", *[R.last_usable(F.col("_firsts"), m).alias(m) for m in R.MEASURES])
    return read.groupBy("request_id").agg(
        F.min("attempt").alias("success_attempt"),
        *[F.min_by(c, "attempt").alias(c) for c in ("series_count", *R.MEASURES)]).filter(F.col("success_attempt").isNotNull())


def attempt_resolution(attempts: DataFrame) -> DataFrame:
    return resolve_attempts(attempts).select(
        "request_id", "success_attempt", "body", "attempts_seen", "failures")


def series_observations(resolved: DataFrame) -> DataFrame:
    """One row per series of each successful body: position, id, measure,
    the first observation's texts and its parsed value."""
    ok = resolved.filter(F.col("body").isNotNull()).select(
        "request_id", R.series_of(F.col("body")).alias("_series"))
    rows = ok.select("request_id", F.posexplode("_series").alias("position", "_s"))
    first = F.get(F.col("_s.data"), 0)
    return rows.select(
        "request_id", F.col("position").cast("int"),
        F.col("_s.seriesID").alias("series_id"),
        series_measure(F.col("_s.seriesID")).alias("measure"),
        first["year"].alias("first_year"),
        first["value"].alias("first_value"),
        parse_value(first["value"]).alias("value"))


def measure_pivot(measured: DataFrame) -> DataFrame:
    """Per request with at least one series: the three measures, the last
    usable series of a measure winning, and the number of series."""
    return measured.filter(F.col("series_count") > 0).select("request_id", *R.MEASURES, F.col("series_count").cast("int"))


def single_year(requests: DataFrame) -> DataFrame:
    """The requests for one year, which give a record each."""
    return requests.filter(F.col("start_year") == F.col("end_year")).select(
        "request_id", "run_id", "request_kind", "occupation_code", F.col("start_year").alias("data_year"))


def measured_records(requests: DataFrame, measured: DataFrame) -> DataFrame:
    """The records of response_processing without their raw responses."""
    return single_year(requests).join(measured, "request_id", "left").select(
        "request_id", "run_id", "request_kind", "occupation_code", "data_year", *R.MEASURES,
        F.coalesce(*R.MEASURES).isNotNull().alias("data_available"), "success_attempt")


def response_processing(requests: DataFrame, resolved: DataFrame, with_body: bool = False) -> DataFrame:
    """One wide record per single-year request: three measures, an
    availability flag and the raw response, with the requested code and year
    whatever the response says.

    The body is parsed once and each series' first value once per row; the
    three measures are then read from that one array. ``with_body`` adds the whole
    body, with or without series.
    """
    joined = single_year(requests).join(resolved.select("request_id", "success_attempt", "body"),
                      "request_id", "left")
    has_series = F.coalesce(F.size(R.series_of(F.col("body"))) > 0, F.lit(False))
    staged = joined.select(
        "*", F.when(has_series, R.series_first_values(R.series_of(F.col("body")))).alias("_firsts"))
    measured = staged.select(
        "request_id", "run_id", "request_kind", "occupation_code", "data_year",
        *[R.last_usable(F.col("_firsts"), k).alias(k) for k in R.MEASURES],
        F.when(F.col("_firsts").isNotNull(), F.col("body")).alias("raw_api_response"),
        "success_attempt", "body")
    available = F.coalesce("employment", "mean_wage", "median_wage").isNotNull()
    return measured.select(
        "request_id", "run_id", "request_kind", "occupation_code", "data_year",
        "employment", "mean_wage", "median_wage", available.alias("data_available"),
        "raw_api_response", "success_attempt", *["body"] * with_body)


def with_derived_wages(records: DataFrame) -> DataFrame:
    """Adds hourly wages, the rounded ratio and the skew label."""
    med, mean = F.col("median_wage"), F.col("mean_wage")
    return records.select(
        "*",
        wages.hourly_wage(med).alias("median_hourly"),
        wages.hourly_wage(mean).alias("mean_hourly"),
        wages.wage_ratio(mean, med).alias("wage_ratio"),
        wages.wage_distribution(mean, med).alias("wage_distribution"))


def wage_derivation(records: DataFrame) -> DataFrame:
    return with_derived_wages(records).select(
        "request_id", "median_hourly", "mean_hourly", "wage_ratio", "wage_distribution")


def missing_responses(requests: DataFrame, resolved: DataFrame) -> DataFrame:
    """Manifest requests with no counted success, with the reason and the
    last error text."""
    joined = requests.select("request_id", "run_id", "occupation_code").join(
        resolved.select("request_id", "success_attempt", "attempts_seen",
                        "late_success", "last_error"), "request_id", "left")
    reason = (F.when(F.col("attempts_seen").isNull(), F.lit("no_attempt"))
              .when(F.col("late_success"), F.lit("late_success"))
              .otherwise(F.lit("all_failed")))
    return (joined.filter(F.col("success_attempt").isNull())
            .select("request_id", "run_id", "occupation_code", reason.alias("reason"),
                    F.coalesce("attempts_seen", F.lit(0)).cast("int").alias("attempts"),
                    "last_error"))


def late_attempts(attempts: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Calls that landed more than ``threshold_seconds`` after they were made."""
    micros = F.timestamp_diff("MICROSECOND", F.col("called_at"), F.col("landed_at"))
    late = attempts.filter(micros > F.lit(threshold_seconds * 1_000_000))
    return late.select(
        "request_id", "attempt", "called_at", "landed_at",
        F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")).distinct()


def attempt_retry_stats(requests: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per run: requests, calls, retried, failed, refused and thrown calls."""
    req = requests.filter(F.col("run_id").isNotNull()).select("request_id", "run_id")
    joined = req.join(resolved, "request_id", "left")

    def n(c):
        return F.coalesce(F.col(c), F.lit(0))

    return joined.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(n("attempts_seen")).cast("bigint").alias("calls"),
        F.count(F.when(F.col("attempts_seen") > 1, 1)).alias("retried_requests"),
        F.count(F.when(F.col("success_attempt").isNull(), 1)).alias("failed_requests"),
        F.sum(n("refused_calls")).cast("bigint").alias("refused_calls"),
        F.sum(n("thrown_calls")).cast("bigint").alias("thrown_calls"))


def year_discovery(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per occupation with a discovery request: the sorted distinct year
    texts of every observation of its successful discovery bodies; an empty
    array when they hold none, null when none succeeded."""
    disc = requests.filter(F.col("request_kind") == "discovery").select(
        "request_id", "occupation_code")
    resolved = resolve_attempts(likely_in(attempts, disc, "request_id"))
    joined = disc.join(resolved.select("request_id", "body"), "request_id", "left")
    years = F.flatten(F.transform(
        F.coalesce(R.series_of(F.col("body")), F.array()),
        lambda s: F.transform(F.coalesce(s["data"], F.array()), lambda d: d["year"])))
    per_req = joined.select("occupation_code", F.col("body").isNotNull().alias("_ok"),
                            F.when(F.col("body").isNotNull(), years).alias("_years"))
    found = (per_req.select("occupation_code", F.explode("_years").alias("year"))
             .filter(F.col("year").isNotNull())
             .groupBy("occupation_code").agg(F.collect_set("year").alias("_set")))
    codes = per_req.groupBy("occupation_code").agg(F.max("_ok").alias("_ok"))
    out = codes.join(found, "occupation_code", "left")
    return out.select(
        "occupation_code",
        F.when(F.col("_ok"), F.array_sort(F.coalesce(F.col("_set"), F.array().cast("array<string>"))))
        .alias("years"))


def value_revisions(records: DataFrame) -> DataFrame:
    """Per code and year of refresh records with data: fetches, distinct
    medians, the first and last median by request id, and a revision flag."""
    rows = records.filter((F.col("request_kind") == "refresh") & F.col("data_available"))
    out = rows.groupBy("occupation_code", "data_year").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("median_wage").alias("distinct_medians"),
        F.min_by("median_wage", "request_id").alias("first_median"),
        F.max_by("median_wage", "request_id").alias("last_median"))
    return out.withColumn("revised", F.col("distinct_medians") > 1)


def approx_distinct_occupations(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct occupations with data per year."""
    return (records.filter(F.col("data_available"))
            .groupBy("data_year")
            .agg(F.approx_count_distinct("occupation_code", rsd).cast("double")
                 .alias("approx_distinct")))
