"""Analytical reports: wage history, trends, weighted averages, quantiles
and occupation clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagegrid.operators.reports import joined_available


def _with_median(state: DataFrame) -> DataFrame:
    return state.filter(F.col("data_available") & F.col("median_wage").isNotNull())


def wage_history(state: DataFrame) -> DataFrame:
    """Per code and year with an available median: the previous available
    year's median and the percentage change. A code's rows are its years, so
    each window partition is small."""
    rows = _with_median(state).select("occupation_code", "data_year", "median_wage")
    w = Window.partitionBy("occupation_code").orderBy("data_year")
    rows = (rows.withColumn("prev_year", F.lag("data_year").over(w))
            .withColumn("prev_median_wage", F.lag("median_wage").over(w)))
    prev = F.col("prev_median_wage")
    cur_d, prev_d = F.col("median_wage").cast("double"), prev.cast("double")
    change = F.when(prev.isNotNull() & (prev != 0), (cur_d - prev_d) / prev_d * 100)
    return rows.withColumn("change_pct", change)


def median_wage_forecast(state: DataFrame, min_years: int = 3) -> DataFrame:
    """Per code with an available median in at least ``min_years`` years: the
    least-squares line of median wage on year, projected one year past the
    latest. Sums are built by partial aggregation; no code's rows are held
    together."""
    rows = _with_median(state).select(
        "occupation_code", F.col("data_year").cast("double").alias("x"),
        F.col("median_wage").cast("double").alias("y"), "data_year")
    fit = rows.groupBy("occupation_code").agg(
        F.count_distinct("data_year").cast("int").alias("n_years"),
        F.max("data_year").alias("base_year"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("_intercept"))
    fit = fit.filter(F.col("n_years") >= min_years)
    return fit.select(
        "occupation_code", "n_years", F.col("base_year").cast("int"),
        (F.col("base_year") + 1).cast("int").alias("forecast_year"), "slope",
        (F.col("_intercept") + F.col("slope") * (F.col("base_year") + 1)).alias("predicted_median"))


def weighted_level_wages(state: DataFrame, dim: DataFrame) -> DataFrame:
    """Employment-weighted and plain average median wage per level and year."""
    rows = joined_available(state, dim, ["occupation_level"])
    both = F.col("employment").isNotNull() & F.col("median_wage").isNotNull()
    w_sum = F.sum(F.when(both, F.col("employment").cast("decimal(10,0)") * F.col("median_wage")))
    e_sum = F.sum(F.when(both, F.col("employment").cast("bigint")))
    out = rows.groupBy("occupation_level", "data_year").agg(
        F.avg("median_wage").cast("double").alias("plain_avg"),
        w_sum.alias("_w"), e_sum.alias("_e"))
    weighted = F.when(F.col("_e") != 0, F.col("_w") / F.col("_e")).cast("double")
    return out.select("occupation_level", "data_year", "plain_avg", weighted.alias("weighted_avg"))


def approx_wage_quantiles(state: DataFrame, dim: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of median wages per level and
    year. The sketch keeps rank error below ``1 / accuracy`` of the group
    size and returns values that occur in the group."""
    rows = joined_available(state, dim, ["occupation_level"]).filter(
        F.col("median_wage").isNotNull())
    qs = F.percentile_approx("median_wage", [0.25, 0.5, 0.75, 0.9], accuracy)
    out = rows.groupBy("occupation_level", "data_year").agg(
        F.count("median_wage").alias("n_values"), qs.alias("_q"))
    return out.select(
        "occupation_level", "data_year", F.col("n_values").cast("bigint"),
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])


def occupation_profiles(state: DataFrame, dim: DataFrame) -> DataFrame:
    """Per occupation: years with data, average log median wage, average log
    employment, average mean-to-median ratio and the yearly wage trend."""
    rows = joined_available(state, dim, ["occupation_level"]).filter(
        F.col("median_wage") > 0)
    prof = rows.groupBy("occupation_code", "occupation_level").agg(
        F.count(F.lit(1)).cast("int").alias("n_years"),
        F.avg(F.log(F.col("median_wage").cast("double"))).alias("log_median"),
        F.avg(F.log1p(F.coalesce(F.col("employment"), F.lit(0)).cast("double"))).alias("log_employment"),
        F.avg(F.coalesce(F.col("wage_ratio").cast("double"), F.lit(1.0))).alias("ratio"),
        F.coalesce(F.regr_slope(F.log(F.col("median_wage").cast("double")),
                                F.col("data_year").cast("double")), F.lit(0.0)).alias("trend"))
    return prof


def occupation_wage_clusters(state: DataFrame, dim: DataFrame, k: int = 4,
                             seed: int = 42, max_iter: int = 100, tol: float = 1e-6) -> DataFrame:
    """Cluster occupations by their multi-year wage and employment profile
    with distributed k-means, iterating until the centres move less than
    ``tol``. Should ``max_iter`` rounds not suffice, the same start is given
    twice as many. Features are standardised first."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    prof = occupation_profiles(state, dim)
    features = ["log_median", "log_employment", "ratio", "trend"]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed,
               maxIter=max_iter, tol=tol),
    ])
    model = pipe.fit(prof)
    while model.stages[-1].summary.numIter >= max_iter:
        max_iter *= 2
        pipe.getStages()[-1].setMaxIter(max_iter)
        model = pipe.fit(prof)
    out = model.transform(prof)
    return out.select(
        "occupation_code", "occupation_level", F.col("cluster").cast("int"), "n_years",
        F.exp("log_median").alias("typical_median_wage"),
        F.expm1("log_employment").alias("typical_employment"), "trend")


def wage_growth_by_function(state: DataFrame, dim: DataFrame) -> DataFrame:
    """Per function and year, the employment-weighted median wage and its change
    from the year just before; an older year never stands in."""
    both = F.col("employment").isNotNull() & F.col("median_wage").isNotNull()
    people = F.sum(F.when(both, F.col("employment"))).cast("double")
    wages = F.sum(F.when(both, F.col("employment").cast("double") * F.col("median_wage").cast("double")))
    rows = (state.filter("data_available").join(dim.select("occupation_code", "scm_function"), "occupation_code")
            .groupBy("scm_function", "data_year").agg((wages / F.nullif(people, F.lit(0.0))).alias("weighted_median")))
    by_year = Window.partitionBy("scm_function").orderBy("data_year")
    previous = F.when(F.lag("data_year").over(by_year) == F.col("data_year") - 1, F.lag("weighted_median").over(by_year))
    rows = rows.withColumn("prev_weighted_median", previous)
    change = F.col("weighted_median") - F.col("prev_weighted_median")
    return rows.withColumn("change_pct", change / F.nullif(F.col("prev_weighted_median"), F.lit(0.0)) * 100)


def wage_change_drivers(state: DataFrame, dim: DataFrame) -> DataFrame:
    """Per function and year, the change of the employment-weighted median wage, and
    how much of it comes from pay and from employment moving between the occupations
    that have figures for both years."""
    rows = (state.filter(F.col("data_available") & F.col("median_wage").isNotNull() & (F.col("employment") > 0))
            .join(dim.select("occupation_code", "scm_function"), "occupation_code")
            .select("occupation_code", "scm_function", "data_year", F.col("employment").cast("double").alias("n"), F.col("median_wage").cast("double").alias("w")))
    by_year = Window.partitionBy("occupation_code").orderBy("data_year")
    before = F.when(F.lag("data_year").over(by_year) == F.col("data_year") - 1, F.lag(F.struct("n", "w")).over(by_year))
    rows = rows.withColumn("_b", before)
    n, w, n0, w0 = F.col("n"), F.col("w"), F.col("_b.n"), F.col("_b.w")
    share = lambda x, people: F.sum(F.when(n0.isNotNull(), people * x)) / F.sum(F.when(n0.isNotNull(), people))
    sums = rows.groupBy("scm_function", "data_year").agg(
        (F.sum(n * w) / F.sum(n)).alias("_average"),
        ((share(w - w0, n) + share(w - w0, n0)) / 2).alias("pay_effect"),
        (share((w + w0) / 2, n) - share((w + w0) / 2, n0)).alias("mix_effect"))
    # A function with an effect has rows in the year before, so that is the last one.
    last = F.lag("_average").over(Window.partitionBy("scm_function").orderBy("data_year"))
    return (sums.withColumn("wage_change", F.col("_average") - last).filter(F.col("pay_effect").isNotNull())
            .select("scm_function", "data_year", "wage_change", "pay_effect", "mix_effect"))
