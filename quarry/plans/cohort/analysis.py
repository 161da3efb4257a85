"""Exploratory and inferential analysis of the patient cohort sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators import quality as Q
from quarry.operators import stats as T
from quarry.operators.aggregate import conditional_share, equal_width_histogram, value_counts
from quarry.operators.ranking import interpolated_quantiles, rank_table
from quarry.session import scratch_folder

NUMERIC = [
    "Age", "Year", "Genetic_Risk", "Air_Pollution", "Alcohol_Use", "Smoking", "Obesity_Level",
    "Treatment_Cost_USD", "Survival_Years", "Target_Severity_Score",
]
RISK_FACTORS = ["Genetic_Risk", "Air_Pollution", "Alcohol_Use", "Smoking", "Obesity_Level"]
CORRELATED = ["Age", *RISK_FACTORS, "Survival_Years", "Target_Severity_Score"]
CATEGORICAL = ["Gender", "Country_Region", "Cancer_Type", "Cancer_Stage"]
TARGET = "Target_Severity_Score"
# Stages counted as early diagnoses.
EARLY_STAGES = ["Stage 0", "Stage I"]
# Right-closed age bands (label, lower exclusive, upper inclusive).
AGE_BANDS = [("0-30", 0, 30), ("31-45", 30, 45), ("46-60", 45, 60), ("61-75", 60, 75), ("76+", 75, 100)]
MEASURES = {"cost": "Treatment_Cost_USD", "survival": "Survival_Years"}


def _long_numeric(df: DataFrame, cols) -> DataFrame:
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols]
    return df.select(F.explode(F.array(*structs)).alias("_c")).select("_c.column_name", "_c.value")


def profile(df: DataFrame) -> DataFrame:
    return Q.profile_columns(df)


def duplicates(df: DataFrame) -> DataFrame:
    return Q.count_duplicate_rows(df).select("total_rows", "duplicate_rows")


def describe(df: DataFrame, cols=NUMERIC) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric column.

    Moments come from one aggregate over the unpivoted columns; quartiles are exact order
    statistics from the distinct-value rank table, grouped by column.
    """
    long = _long_numeric(df, cols).where(F.col("value").isNotNull())
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"),
    )
    qs = interpolated_quantiles(long, "value", [0.25, 0.5, 0.75], by=["column_name"])
    wide = qs.groupBy("column_name").agg(
        *[F.max(F.when(F.abs(F.col("q") - q) < 1e-9, F.col("quantile"))).alias(name)
          for q, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]]
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(moments, "column_name", "left").join(wide, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min",
        "q25", "q50", "q75", "max",
    )


def approx_quartiles(df: DataFrame, cols=NUMERIC, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of every column in one pass (rank error at most n / accuracy)."""
    aggs = [F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"q{i}") for i, c in enumerate(cols)]
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"q{i}")[0].alias("q25"), F.col(f"q{i}")[1].alias("q50"),
                     F.col(f"q{i}")[2].alias("q75")) for i, c in enumerate(cols)]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def cancer_type_counts(df: DataFrame) -> DataFrame:
    return value_counts(df, "Cancer_Type", "patients")


def early_stage_rate(df: DataFrame) -> DataFrame:
    return conditional_share(df.where(F.col("Cancer_Type").isNotNull()), "Cancer_Type", "Cancer_Stage", EARLY_STAGES)


def age_band(c: str = "Age"):
    age = F.col(c)
    out = None
    for label, lo, hi in AGE_BANDS:
        cond = (age > lo) & (age <= hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def cost_burden(df: DataFrame) -> DataFrame:
    banded = df.withColumn("age_band", age_band())
    kept = banded.where(F.col("Country_Region").isNotNull() & F.col("age_band").isNotNull() & F.col("Gender").isNotNull())
    return kept.groupBy("Country_Region", "age_band", "Gender").agg(
        F.avg("Treatment_Cost_USD").alias("mean_cost"), F.count(F.lit(1)).cast("bigint").alias("patients")
    )


def cost_matrix(df: DataFrame) -> DataFrame:
    """Mean cost per age band (rows) and country (columns, sorted)."""
    banded = df.withColumn("age_band", age_band()).where(F.col("age_band").isNotNull() & F.col("Country_Region").isNotNull())
    countries = [r[0] for r in banded.select("Country_Region").distinct().orderBy("Country_Region").collect()]
    return banded.groupBy("age_band").pivot("Country_Region", countries).agg(F.avg("Treatment_Cost_USD")).orderBy("age_band")


def stage_outcomes(df: DataFrame) -> DataFrame:
    return df.where(F.col("Cancer_Stage").isNotNull()).groupBy("Cancer_Stage").agg(
        F.count(F.lit(1)).cast("bigint").alias("patients"),
        F.avg("Treatment_Cost_USD").alias("mean_cost"), F.avg("Survival_Years").alias("mean_survival"),
    )


def cost_histogram(df: DataFrame, bins: int = 30) -> DataFrame:
    return equal_width_histogram(df, "Treatment_Cost_USD", bins)


def category_codes(df: DataFrame, cols=CATEGORICAL) -> DataFrame:
    """Codes 0..k-1 for each column's distinct non-NULL values in code-point order.

    The window runs over the distinct values of one column at a time, not over rows.
    """
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]
    distinct = df.select(F.explode(F.array(*structs)).alias("_c")).select("_c.*").where(F.col("value").isNotNull()).distinct()
    code = F.row_number().over(Window.partitionBy("column_name").orderBy("value")) - 1
    return distinct.select("column_name", "value", code.cast("int").alias("code"))


def encode(df: DataFrame, cols=CATEGORICAL) -> DataFrame:
    """Replace each categorical column by its integer code (NULL stays NULL).

    The codes are stored first: with their size known, a small table is broadcast and ``df`` isn't shuffled.
    """
    folder = scratch_folder(df.sparkSession, "category-codes")
    category_codes(df, cols).write.parquet(folder)
    codes = df.sparkSession.read.parquet(folder)
    out = df
    for c in cols:
        lookup = codes.where(F.col("column_name") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}"))
        out = out.join(lookup, F.col(c) == F.col(f"_v_{c}"), "left")
        out = out.withColumn(c, F.col(f"_code_{c}")).drop(f"_v_{c}", f"_code_{c}")
    return out


def severity_linear_fits(df: DataFrame) -> DataFrame:
    return T.linear_fits(df, RISK_FACTORS, TARGET)


def severity_by_factor_value(df: DataFrame) -> DataFrame:
    return T.mean_response(df, RISK_FACTORS, TARGET)


def pearson_matrix(df: DataFrame) -> DataFrame:
    return T.pearson_matrix(df, CORRELATED).select("col_a", "col_b", "r")


def spearman_table(df: DataFrame, targets=("Survival_Years", TARGET)) -> DataFrame:
    """Pearson and Spearman of each variable with each target, side by side."""
    pairs = [(v, t) for v in CORRELATED for t in targets]
    pear = T.pearson_pairs(df, pairs)
    spear = T.spearman_pairs(df, pairs)
    joined = pear.join(spear.select("col_a", "col_b", "rho"), ["col_a", "col_b"], "left")
    suffix = {"Survival_Years": "survival", TARGET: "severity"}
    wide = joined.groupBy("col_a").agg(
        *[F.max(F.when(F.col("col_b") == t, F.col("r"))).alias(f"pearson_{suffix[t]}") for t in targets],
        *[F.max(F.when(F.col("col_b") == t, F.col("rho"))).alias(f"spearman_{suffix[t]}") for t in targets],
    )
    return wide.select(F.col("col_a").alias("variable"), "pearson_survival", "pearson_severity",
                       "spearman_survival", "spearman_severity")


def severity_correlates(df: DataFrame) -> DataFrame:
    encoded = encode(df)
    cols = [c for c in df.columns if c != "Patient_ID"]
    corr = T.pearson_pairs(encoded, [(c, TARGET) for c in cols]).select(F.col("col_a").alias("variable"), "r")
    pos = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc_nulls_last("r"), F.asc("variable")))
    return corr.select("variable", "r", pos.cast("int").alias("position"))


def cost_survival_test(df: DataFrame) -> DataFrame:
    x, y = MEASURES["cost"], MEASURES["survival"]
    pear = T.pearson_pairs(df, [(x, y)])
    spear = T.spearman_pairs(df, [(x, y)])
    rows = pear.select(T.correlation_test_row("pearson", F.col("n"), F.col("r")).alias("t")).unionByName(
        spear.select(T.correlation_test_row("spearman", F.col("n"), F.col("rho")).alias("t"))
    )
    return rows.select("t.*")


def cost_survival_band(df: DataFrame, points: int = 50) -> DataFrame:
    return T.regression_band(df, MEASURES["cost"], MEASURES["survival"], points)


def severity_density(df: DataFrame, points: int = 200) -> DataFrame:
    return T.kernel_density(df, TARGET, points)


def stage_normality(df: DataFrame) -> DataFrame:
    sw = T.shapiro_wilk(df, "Cancer_Stage", MEASURES)
    return sw.select(
        "Cancer_Stage", "measure", "n", "w", "p_value",
        (F.col("p_value") < 0.05).alias("rejects_normality"), (F.col("n") > 5000).alias("p_approximate"),
    )


def stage_kruskal(df: DataFrame) -> DataFrame:
    return T.kruskal_wallis(df, "Cancer_Stage", MEASURES)


def survival_curves(df: DataFrame) -> DataFrame:
    """Patients at risk, deaths and the share still alive after each survival time of a cancer type and stage.

    ``Survival_Years`` is each patient's complete survival time; rows without it are left out.
    """
    times = df.select(F.col("Cancer_Type").alias("cancer_type"), F.col("Cancer_Stage").alias("cancer_stage"), F.col("Survival_Years").alias("years"))
    ranked = rank_table(times, "years", ["cancer_type", "cancer_stage"])
    at_risk = F.col("group_rows") - F.col("rows_before")
    return ranked.select(
        "cancer_type", "cancer_stage", "years", at_risk.alias("at_risk"), F.col("n_value").alias("deaths"),
        ((at_risk - F.col("n_value")) / F.col("group_rows")).alias("survival"))
