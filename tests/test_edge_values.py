"""Very small and very large wages, facts without a year, large years, damaged
JSON and what reports read."""

import pytest
from pyspark.sql import functions as F

from wagegrid import jobs, schemas
from wagegrid.functions import responses
from wagegrid.functions.wages import wage_distribution, wage_ratio
from wagegrid.operators.facts import fact_rule_reasons
from wagegrid.operators.responses import attempt_flags
from wagegrid.plans.maintenance import cascade_delete
from wagegrid.session import fresh_dir
from wagegrid.sources import store
from wagegrid.sources.tables import accept_repeated_names


def test_ratio_of_any_size(spark):
    df = spark.createDataFrame([(2e-7, 1e-7), (2e14, 1e14), (0.000002, 0.0000014), (57500.0, 50000.0), (1.0, 0.0)],
                               "mean double, median double")
    got = df.select(wage_ratio(F.col("mean"), F.col("median")).cast("string"),
                    wage_distribution(F.col("mean"), F.col("median"))).collect()
    assert [r[0] for r in got] == ["2.0000", "2.0000", "1.4286", "1.1500", None]
    assert got[0][1] == schemas.RIGHT_SKEWED and got[4][1] is None


def _fact(spark, rows):
    """Fact rows with the given columns set and all others null."""
    fields = {f.name: None for f in schemas.SALARY_FACTS.fields}
    return spark.createDataFrame([tuple({**fields, **r}.values()) for r in rows], schemas.SALARY_FACTS)


def test_huge_wages_break_the_wage_range(spark):
    facts = _fact(spark, [{"occupation_code": "11-1111", "data_year": 2020}]).withColumn("median_wage", F.lit(1e34))
    dim = spark.createDataFrame([("11-1111",)], "occupation_code string")
    assert "wage_range" in fact_rule_reasons(facts, dim).first().reasons


def test_cascade_delete_keeps_other_facts_without_a_year(spark):
    base = fresh_dir(spark, "cascade_test")
    fields = {f.name: None for f in schemas.OCCUPATION_DIMENSION.fields}
    dim = spark.createDataFrame([tuple({**fields, "occupation_code": c, "is_active": a}.values()) for c, a in (("gone", False), ("stays", True))],
                                schemas.OCCUPATION_DIMENSION)
    facts = _fact(spark, [{"occupation_code": c, "data_year": y} for c in ("gone", "stays") for y in (None, 2020)] + [{"occupation_code": "gone", "data_year": 2021}])
    store.Change(spark, base).replace("occupations", dim).replace("facts", facts).publish()
    deleted = cascade_delete(spark, base)
    left = store.read(spark, base, "facts", schemas.SALARY_FACTS)
    assert [tuple(r) for r in deleted.collect()] == [("gone", 3)]
    assert {(r.occupation_code, r.data_year) for r in left.collect()} == {("stays", None), ("stays", 2020)}


def test_a_large_year_is_written_as_several_files(spark):
    path = fresh_dir(spark, "large_year")
    made = {"data_year": F.when(F.col("id") >= 0, 2020), "raw_api_response": F.sha2(F.col("id").cast("string"), 256)}
    rows = spark.range(40_000).select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.SALARY_FACTS.fields])
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        store.Change(spark, path).replace("facts", rows).publish()
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert store.read(spark, path, "facts", schemas.SALARY_FACTS).select(F.input_file_name()).distinct().count() > 1


def test_only_a_whole_json_text_is_valid(spark):
    # Damaged bodies made up for this test.
    accept_repeated_names(spark)
    good = '{"status":"REQUEST_SUCCEEDED"}'
    cases = [(good, True), (f" {good}\n", True), ('{"a":1,"a":2,"status":"REQUEST_SUCCEEDED"}', True),
             (f"{good} junk", False), (f"{good}],[", False), (f"{good},1", False), (f"{good},1] junk", False),
             ("", False), (None, False), ('{"status":', False)]
    rows = spark.createDataFrame([(k, 1, body) for k, (body, _) in enumerate(cases)], "request_id int, attempt int, body string")
    body = F.col("body")
    got = attempt_flags(rows).select("request_id", "ok", responses.is_valid_json(body), responses.succeeded(body)).orderBy("request_id").collect()
    assert [tuple(r)[1:] for r in got] == [(ok, ok, ok) for _, ok in cases]


@pytest.mark.parametrize("job", [jobs.latest_available_year, jobs.data_exists, jobs.levels_by_wage, jobs.salary_with_names])
def test_reports_do_not_read_raw_responses(spark, root, job):
    plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "data_available" in plan and "raw_api_response" not in plan


def test_narrow_state_has_the_values_of_the_full_one(spark, root):
    columns = jobs.annual_table(spark, root).columns
    full = jobs.state_table(spark, root).select(columns)
    assert full.exceptAll(jobs.annual_table(spark, root)).isEmpty()
    assert jobs.annual_table(spark, root).exceptAll(full).isEmpty()
