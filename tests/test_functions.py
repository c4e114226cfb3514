"""Column functions on small hand-built rows, odd values included."""

from decimal import Decimal

from pyspark.sql import functions as F

from wagegrid import schemas
from wagegrid.functions import codes, runs, values, wages


def test_derived_fields_match_hand_worked_cases(spark):
    cases = [  # median, mean, median_hourly, mean_hourly, ratio, label
        (80000.0, 100000.0, "38.46", "48.08", "1.2500", schemas.RIGHT_SKEWED),
        (100000.0, 115000.0, "48.08", "55.29", "1.1500", schemas.SYMMETRIC),
        (100000.0, 115004.0, "48.08", "55.29", "1.1500", schemas.RIGHT_SKEWED),
        (100000.0, 85000.0, "48.08", "40.87", "0.8500", schemas.SYMMETRIC),
        (100000.0, 84996.0, "48.08", "40.86", "0.8500", schemas.LEFT_SKEWED),
        (1196.0, 1196.0, "0.58", "0.58", "1.0000", schemas.SYMMETRIC),
        (0.0, 50000.0, "0.00", "24.04", None, None),
        (None, 50000.0, None, "24.04", None, None),
    ]
    df = spark.createDataFrame([(c[0], c[1]) for c in cases], "median double, mean double")
    med, mean = F.col("median"), F.col("mean")
    got = df.select(wages.hourly_wage(med), wages.hourly_wage(mean), wages.wage_ratio(mean, med),
                    wages.wage_distribution(mean, med)).collect()
    for row, case in zip(got, cases):
        exp = [None if v is None else Decimal(v) for v in case[2:5]] + [case[5]]
        assert list(row) == exp


def test_parse_value_rejects_unusable_text(spark):
    texts = ["1200", " 1200 ", "-", "", "1,234", "n/a", "(8)", "Inf", "0x1A", "1e5", "1e999",
             "55870.25", None, "12d", "NaN"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(values.parse_value(F.col("t"))).collect()]
    assert got == [1200.0, 1200.0, None, None, None, None, None, None, None, 100000.0, None,
                   55870.25, None, None, None]


def test_series_ids_pad_without_truncating(spark):
    df = spark.createDataFrame([("13-1081",), ("131",), ("12-0003-714292",)], "c string")
    got = [r[0] for r in df.select(codes.employment_series_id(F.col("c"))).collect()]
    assert got == ["OEUN000000000000013108101", "OEUN000000000000000013101",
                   "OEUN0000000000000120003714292" + "01"]


def test_refresh_status_and_duration(spark):
    df = spark.createDataFrame([(0, 0), (1, 3), (2, 0)], "e int, s int")
    got = [r[0] for r in df.select(runs.refresh_status(F.col("e"), F.col("s"))).collect()]
    assert got == ["success", "partial", "failed"]
    t = spark.sql("SELECT TIMESTAMP_NTZ'2024-01-01 00:00:00' a, "
                  "TIMESTAMP_NTZ'2024-01-01 00:00:02.496' b, CAST(NULL AS TIMESTAMP_NTZ) c")
    row = t.select(runs.refresh_duration_seconds(F.col("a"), F.col("b")),
                   runs.refresh_duration_seconds(F.col("a"), F.col("c"))).first()
    assert list(row) == [3, None]


def test_retention_cutoff_keeps_six_years():
    assert runs.retention_cutoff(2025) == 2020
    assert runs.retention_message(2020) == "Cleaned data older than 2020"
