"""Refresh runs as set-based Spark jobs: guard, run metrics, upsert and the
ordered replay of many runs.

A refresh run asks for one year and a set of occupations, turns the landed
responses into records, screens them with the fact table's rules, upserts
the accepted ones and logs one row. An unforced run is skipped when its
year already holds an available fact; the guard looks at the year only.

Replaying runs in (requested_at, run_id) order is a recurrence: whether a
run loads depends on the count of available facts of its year, which the
runs loaded before it change. Years are independent, and within a year the
count before a run is the initial count plus the sum of per-key flag
changes made by earlier loaded runs. The replay therefore guesses the
loaded set, computes every count with windows and running sums, derives a
new loaded set, and repeats until nothing changes. Each round fixes at
least the first wrong decision of every year, so it ends; on the test
tables it settles in two rounds, one deciding and one confirming. No run
is ever handled on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagegrid import schemas
from wagegrid.functions import codes
from wagegrid.functions.runs import refresh_duration_seconds, refresh_status
from wagegrid.operators import responses
from wagegrid.operators.facts import fact_rule_reasons
from wagegrid.session import checkpointed

ORDER = ["requested_at", "run_id"]
MAX_ERROR_DETAILS = 100


def normalized_set(c: Column) -> Column:
    """The occupation set trimmed and lower-cased."""
    return F.lower(codes.trim_space(c))


def valid_set(c: Column) -> Column:
    return F.coalesce(normalized_set(c).isin(schemas.OCCUPATION_SETS), F.lit(False))


def run_records(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Derived records of every request that belongs to a run."""
    return _records(requests.filter(F.col("run_id").isNotNull()), attempts)


def refresh_records(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Derived records of every refresh request, with or without a run."""
    return _records(requests.filter(F.col("request_kind") == "refresh"), attempts)


def _records(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    resolved = responses.resolve_attempts(attempts)
    recs = responses.response_processing(requests, resolved)
    return responses.with_derived_wages(recs)


def measured_run_records(requests: DataFrame, attempts: DataFrame, staged: bool = False) -> DataFrame:
    """The same records without their raw responses, which are never moved. ``staged``
    stores the grouped measures first, so that no task holds them next to the sorts of
    the join."""
    return _measured(requests.filter(F.col("run_id").isNotNull()), attempts, staged)


def measured_refresh_records(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """The records of refresh_records without their raw responses, staged."""
    return _measured(requests.filter(F.col("request_kind") == "refresh"), attempts, staged=True)


def _measured(requests: DataFrame, attempts: DataFrame, staged: bool) -> DataFrame:
    measured = responses.resolve_measures(attempts).drop("series_count")
    if staged:
        measured = measured.transform(checkpointed)
    return responses.with_derived_wages(responses.measured_records(requests, measured))


def screen_records(records: DataFrame, dim: DataFrame) -> DataFrame:
    """Records shaped as fact rows, with every fact rule they break. Records may
    lack their raw responses."""
    code = F.col("occupation_code")
    shaped = records.select(
        "request_id", "run_id", "occupation_code", "data_year", "employment",
        "median_wage", "mean_wage", "median_hourly", "mean_hourly", "wage_ratio",
        "wage_distribution", "data_available",
        codes.employment_series_id(code).alias("bls_employment_series_id"),
        codes.median_wage_series_id(code).alias("bls_median_wage_series_id"),
        codes.mean_wage_series_id(code).alias("bls_mean_wage_series_id"),
        *[c for c in records.columns if c == "raw_api_response"])
    return (fact_rule_reasons(shaped, dim, raw_is_json=True)
            .withColumn("accepted", F.size("reasons") == 0))


def stored_values(df: DataFrame) -> list[Column]:
    """Accepted record values at the stored types, rounded half up."""
    return [
        F.round(F.col("employment"), 0).cast("int").alias("employment"),
        F.round(F.col("median_wage"), 2).cast(schemas.WAGE).alias("median_wage"),
        F.round(F.col("mean_wage"), 2).cast(schemas.WAGE).alias("mean_wage"),
        F.col("median_hourly").cast(schemas.HOURLY).alias("median_hourly"),
        F.col("mean_hourly").cast(schemas.HOURLY).alias("mean_hourly"),
        F.col("wage_ratio").cast(schemas.RATIO).alias("wage_ratio"),
        F.col("wage_distribution"), F.col("data_available"),
        *[F.col(c) for c in df.columns if c == "raw_api_response"],
    ]


def refresh_guard(runs: DataFrame, state: DataFrame) -> DataFrame:
    """Per run: available facts its year already holds, and whether an
    unforced run is skipped for it. The per-year counts are one row per
    year, so joining them to the runs is cheap."""
    per_year = (state.filter(F.col("data_available")).groupBy("data_year")
                .agg(F.count(F.lit(1)).alias("existing_count")))
    out = runs.select("run_id", "data_year", "force_refresh").join(per_year, "data_year", "left")
    existing = F.coalesce(F.col("existing_count"), F.lit(0)).cast("bigint")
    return out.select(
        "run_id", "data_year", existing.alias("existing_count"),
        ((existing > 0) & ~F.coalesce(F.col("force_refresh"), F.lit(False))).alias("skip"))


def error_text(code: Column, reasons: Column) -> Column:
    return F.concat(F.coalesce(code, F.lit("")), F.lit(": "), F.array_join(reasons, ", "))


def run_metrics(runs: DataFrame, requests: DataFrame, screened: DataFrame) -> DataFrame:
    """Per run with a valid set: the log figures of the run.

    The error text keeps the first 100 rejected records by (code, request).
    Counts and error texts come from one window and one aggregation on the
    same run_id partitioning, so the records are shuffled once; a run holds
    only its own requests, and at most 100 texts are collected per run.
    """
    valid_runs = runs.filter(valid_set(F.col("occupation_set"))).select(
        "run_id", "fetch_started_at", "fetch_finished_at")
    n_req = (requests.filter(F.col("run_id").isNotNull()).groupBy("run_id")
             .agg(F.count(F.lit(1)).alias("occupations_requested")))
    w = Window.partitionBy("run_id").orderBy(F.col("accepted").asc(),
                                             F.col("occupation_code").asc_nulls_first(),
                                             F.col("request_id").asc())
    ranked = screened.withColumn("_rn", F.row_number().over(w))
    shown = ~F.col("accepted") & (F.col("_rn") <= MAX_ERROR_DETAILS)
    per_run = ranked.groupBy("run_id").agg(
        F.count(F.when(F.col("accepted") & F.col("data_available"), 1)).alias("occupations_successful"),
        F.count(F.when(~F.col("accepted"), 1)).alias("error_count"),
        F.array_sort(F.collect_list(F.when(shown, F.struct(
            "_rn", error_text(F.col("occupation_code"), F.col("reasons")).alias("t"))))).alias("_e"))
    out = valid_runs.join(n_req, "run_id", "left").join(per_run, "run_id", "left")
    req = F.coalesce(F.col("occupations_requested"), F.lit(0)).cast("int")
    ok = F.coalesce(F.col("occupations_successful"), F.lit(0)).cast("int")
    err = F.coalesce(F.col("error_count"), F.lit(0)).cast("int")
    details = F.array_join(F.transform(F.col("_e"), lambda x: x["t"]), "; ")
    return out.select(
        "run_id", req.alias("occupations_requested"), ok.alias("occupations_successful"),
        req.alias("api_calls_made"), err.alias("error_count"),
        F.when(err > 0, details).alias("error_details"),
        refresh_status(err, ok).alias("refresh_status"),
        refresh_duration_seconds(F.col("fetch_started_at"), F.col("fetch_finished_at"))
        .alias("refresh_duration_seconds"))


def occupation_set_coverage(runs: DataFrame, requests: DataFrame, dim: DataFrame) -> DataFrame:
    """Per run: requests outside its set, for unknown or inactive codes, and
    repeated codes. Requests are first counted per (run, code), so a code
    asked for in almost every run adds one row per run, not per request."""
    per_code = (requests.filter(F.col("run_id").isNotNull())
                .groupBy("run_id", "occupation_code").agg(F.count(F.lit(1)).alias("_n")))
    d = dim.select("occupation_code", "occupation_category", "is_active",
                   F.lit(True).alias("_known"))
    r = runs.select("run_id", normalized_set(F.col("occupation_set")).alias("_set"))
    j = per_code.join(d, "occupation_code", "left").join(r, "run_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    n = F.col("_n")
    off = known & F.col("_set").isin("core", "extended") & \
        ~F.coalesce(F.col("occupation_category") == F.col("_set"), F.lit(False))

    def total(cond):
        return F.sum(F.when(cond, n).otherwise(0)).cast("bigint")

    return j.groupBy("run_id").agg(
        F.sum(n).cast("bigint").alias("requests"),
        total(~known).alias("unknown_codes"),
        total(known & ~F.coalesce(F.col("is_active"), F.lit(False))).alias("inactive_codes"),
        total(off).alias("off_set"),
        F.sum(n - 1).cast("bigint").alias("repeated"))


def latest_per_key(accepted: DataFrame, within: list[str]) -> DataFrame:
    """Reduce accepted records to one per key (and ``within`` columns): the
    highest request_id wins. One partial aggregation, skew-proof."""
    key = [*within, "occupation_code", "data_year"]
    cols = [c for c in accepted.columns if c not in key]
    best = F.max(F.struct("request_id", *[c for c in cols if c != "request_id"])).alias("_b")
    reduced = accepted.groupBy(*key).agg(best)
    return reduced.select(*key, *[F.col(f"_b.{c}").alias(c) for c in cols])


def merge_writes(state: DataFrame, writes: DataFrame) -> DataFrame:
    """The fact rows after ``writes``: one row per key at stored types, with the
    times ``first_now`` and ``last_now`` of the key's first and last write.

    Keys only in the state are unchanged. Keys in both take the nine value columns
    of the write, nulls included, and its last time as ``updated_date``; they keep
    their creation date and series ids, null ones too. New keys get series ids
    built from the code, and their first time as ``created_date``.
    """
    code, values = F.col("occupation_code"), schemas.UPSERT_VALUE_COLUMNS
    new = writes.select(*schemas.FACT_KEY, F.struct(*values, "first_now", "last_now").alias("_new"))
    old = state.select(*schemas.FACT_KEY, F.struct(*schemas.FACT_COLUMNS).alias("_old"))
    built = {"bls_employment_series_id": codes.employment_series_id(code),
             "bls_median_wage_series_id": codes.median_wage_series_id(code),
             "bls_mean_wage_series_id": codes.mean_wage_series_id(code),
             "created_date": F.col("_new.first_now")}

    def merged(c: str) -> Column:
        if c in built:
            return F.when(F.col("_old").isNull(), built[c]).otherwise(F.col(f"_old.{c}"))
        written = F.col("_new.last_now" if c == "updated_date" else f"_new.{c}")
        return F.when(F.col("_new").isNotNull(), written).otherwise(F.col(f"_old.{c}"))

    return old.join(new, schemas.FACT_KEY, "full_outer").select(
        *[F.col(c) if c in schemas.FACT_KEY else merged(c).alias(c) for c in schemas.FACT_COLUMNS])


def merge_batch(state: DataFrame, batch: DataFrame, now: Column) -> DataFrame:
    """Upsert one batch (one row per key, stored types) at the time ``now``."""
    return merge_writes(state, batch.withColumns({"first_now": now, "last_now": now}))


def upsert_batch_from_screened(screened: DataFrame) -> DataFrame:
    """Accepted refresh records, highest request per key, at stored types."""
    acc = screened.filter(F.col("accepted")).select(
        "request_id", "occupation_code", "data_year", *stored_values(screened))
    return latest_per_key(acc, [])


def salary_upsert(state: DataFrame, screened: DataFrame, now: str) -> DataFrame:
    """Merge every accepted refresh record into the state at time ``now``."""
    batch = upsert_batch_from_screened(screened)
    return merge_batch(state, batch, F.lit(now).cast("timestamp_ntz"))


# Ordered replay of runs.

def classify_runs(runs: DataFrame, logged_ids: DataFrame) -> DataFrame:
    """Runs with their normalized set, run time and base outcome."""
    logged = logged_ids.select(F.col("id").alias("run_id")).distinct().withColumn("_logged", F.lit(True))
    r = runs.join(logged, "run_id", "left")
    norm = normalized_set(F.col("occupation_set"))
    outcome = (F.when(F.coalesce(F.col("_logged"), F.lit(False)), F.lit("logged"))
               .when(~valid_set(F.col("occupation_set")), F.lit("invalid_set")))
    return r.select(
        "run_id", "requested_at", "data_year",
        F.when(valid_set(F.col("occupation_set")), norm).otherwise(F.col("occupation_set"))
        .alias("occupation_set"),
        F.coalesce(F.col("force_refresh"), F.lit(False)).alias("forced"),
        F.coalesce(F.col("fetch_finished_at"), F.col("fetch_started_at")).alias("now"),
        outcome.alias("base_outcome"))


def run_writes(classified: DataFrame, screened: DataFrame, state: DataFrame) -> DataFrame:
    """One write per (candidate run, key): the highest accepted request of
    the key in the run, with the availability it writes and the key's
    availability in the initial state."""
    cand = classified.filter(F.col("base_outcome").isNull()).select("run_id", "requested_at", "now")
    acc = screened.filter(F.col("accepted")).select(
        "request_id", "run_id", "occupation_code", "data_year", *stored_values(screened))
    per_run = latest_per_key(acc, ["run_id"]).join(cand, "run_id")
    init = state.select(*schemas.FACT_KEY,
                        F.coalesce(F.col("data_available"), F.lit(False)).cast("int").alias("_init"))
    return (per_run.join(init, schemas.FACT_KEY, "left")
            .withColumn("_init", F.coalesce(F.col("_init"), F.lit(0)))
            .withColumn("_flag", F.coalesce(F.col("data_available"), F.lit(False)).cast("int")))


def counts_before(classified: DataFrame, writes: DataFrame, loaded: DataFrame,
                  init_counts: DataFrame) -> DataFrame:
    """For every candidate run: available facts of its year just before it,
    when the runs in ``loaded`` (run_id, _loaded) are the ones that load."""
    lw = writes.join(loaded.filter(F.col("_loaded")).select("run_id"), "run_id")
    by_key = Window.partitionBy(*schemas.FACT_KEY).orderBy(*ORDER)
    prev = F.lag("_flag").over(by_key)
    deltas = lw.withColumn("_delta", F.col("_flag") - F.coalesce(prev, F.col("_init")))
    per_run = (deltas.groupBy("data_year", *ORDER).agg(F.sum("_delta").alias("_v"))
               .withColumn("_kind", F.lit(1)))
    probes = (classified.filter(F.col("base_outcome").isNull())
              .select("data_year", *ORDER, F.lit(0).cast("bigint").alias("_v"), F.lit(0).alias("_kind")))
    events = per_run.unionByName(probes)
    w = (Window.partitionBy("data_year").orderBy(*ORDER, "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = events.withColumn("_sum", F.sum("_v").over(w)).filter(F.col("_kind") == 0)
    return (running.join(init_counts, "data_year", "left")
            .select("run_id", (F.coalesce(F.col("_init_count"), F.lit(0)) + F.col("_sum"))
                    .cast("bigint").alias("existing_count")))


def replay_runs(classified: DataFrame, writes: DataFrame, state: DataFrame) -> DataFrame:
    """Fixed point of the load decisions: per run its outcome and, for
    candidates, the count of available facts of its year before it."""
    init_counts = (state.filter(F.col("data_available")).groupBy("data_year")
                   .agg(F.count(F.lit(1)).alias("_init_count")))
    cand = classified.filter(F.col("base_outcome").isNull()).select("run_id", "forced")
    loaded = cand.select("run_id", F.lit(True).alias("_loaded")).transform(checkpointed)
    while True:
        counts = counts_before(classified, writes, loaded, init_counts)
        decided = (cand.join(counts, "run_id", "left")
                   .select("run_id", "existing_count",
                           (F.col("forced") | (F.coalesce(F.col("existing_count"), F.lit(0)) == 0))
                           .alias("_loaded"))
                   .transform(checkpointed))
        changed = (decided.join(loaded.withColumnRenamed("_loaded", "_old"), "run_id")
                   .filter(F.col("_loaded") != F.col("_old")).limit(1).count())
        loaded = decided
        if changed == 0:
            break
    outcome = (F.when(F.col("base_outcome").isNotNull(), F.col("base_outcome"))
               .when(F.col("_loaded"), F.lit("loaded")).otherwise(F.lit("skipped")))
    return (classified.join(loaded, "run_id", "left")
            .withColumn("outcome", outcome)
            .withColumn("existing_count", F.when(F.col("base_outcome").isNull(),
                                                 F.col("existing_count"))))


def replayed_facts(state: DataFrame, writes: DataFrame, decisions: DataFrame, attempts: DataFrame | None = None) -> DataFrame:
    """The fact rows after every loaded run's upsert, in run order: per key
    the last loaded write's values, the first write's time as creation time
    of a new key, the last write's time as update time. Writes without raw
    responses get theirs from ``attempts``, once only the last ones are left."""
    loaded = decisions.filter(F.col("outcome") == "loaded").select("run_id")
    order = F.struct(*ORDER)
    last = writes.join(loaded, "run_id").groupBy(*schemas.FACT_KEY).agg(
        F.max_by(F.struct("request_id", *[c for c in schemas.UPSERT_VALUE_COLUMNS if c in writes.columns],
                          F.col("now").alias("last_now")), order).alias("_last"),
        F.min_by("now", order).alias("first_now")).select(*schemas.FACT_KEY, "_last.*", "first_now")
    if "raw_api_response" not in last.columns:
        last = responses.with_raw_responses(last.transform(checkpointed), attempts)
    return merge_writes(state, last)


REFRESH_RESULT_COLUMNS = [
    "run_id", "data_year", "occupation_set", "outcome", "existing_count",
    "occupations_requested", "occupations_successful", "api_calls_made", "error_count",
    "error_details", "refresh_status", "refresh_duration_seconds"]


def refresh_results(decisions: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row per run: outcome, prior count, and metrics of loaded runs."""
    m = metrics.select("run_id", *[F.col(c).alias(f"_m_{c}") for c in REFRESH_RESULT_COLUMNS[5:]])
    j = decisions.join(m, "run_id", "left")
    loaded = F.col("outcome") == "loaded"
    return j.select(
        "run_id", "data_year", "occupation_set", "outcome", "existing_count",
        *[F.when(loaded, F.col(f"_m_{c}")).alias(c) for c in REFRESH_RESULT_COLUMNS[5:]])


def log_rows(results: DataFrame, classified: DataFrame) -> DataFrame:
    """A refresh log row per loaded run, id = run_id, dated at the run's time."""
    loaded = results.filter(F.col("outcome") == "loaded").join(
        classified.select("run_id", "now"), "run_id")
    return loaded.select(
        F.col("run_id").alias("id"), F.col("now").alias("refresh_date"), "data_year",
        "occupation_set", "occupations_requested", "occupations_successful", "api_calls_made",
        "refresh_duration_seconds", F.lit(None).cast("string").alias("bls_api_key_used"),
        "error_count", "error_details", "refresh_status")
