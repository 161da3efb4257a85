"""Cohort statistics against SQL restatements, NumPy brute force and published values."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from quarry.plans.cohort import jobs as C
from quarry.plans.cohort import sql as SQL
from tests.conftest import assert_same_rows, duck_query

PAIRS = [
    ("cohort_duplicates", SQL.COHORT_DUPLICATES),
    ("cohort_describe", SQL.COHORT_DESCRIBE),
    ("cancer_type_counts", SQL.CANCER_TYPE_COUNTS),
    ("early_stage_rate", SQL.EARLY_STAGE_RATE),
    ("cost_burden", SQL.COST_BURDEN),
    ("stage_outcomes", SQL.STAGE_OUTCOMES),
    ("cost_histogram", SQL.COST_HISTOGRAM),
    ("survival_curves", SQL.SURVIVAL_CURVES),
    ("encode_categories", SQL.ENCODE_CATEGORIES),
    ("cohort_pearson_matrix", SQL.COHORT_PEARSON_MATRIX),
    ("severity_density", SQL.SEVERITY_DENSITY),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    got = getattr(C, name)(spark, data_dir).collect()
    assert_same_rows(got, duck_query(data_dir, sql), places=6)


@pytest.fixture(scope="module")
def cohort_pd(data_root):
    return pd.read_parquet(f"{data_root}/odd/cohort_patients.parquet")


def _avg_rank(a: np.ndarray) -> np.ndarray:
    return pd.Series(a).rank(method="average").to_numpy()


def test_spearman_matches_brute_force(spark, data_root, cohort_pd):
    got = {r["variable"]: r for r in C.cohort_spearman(spark, f"{data_root}/odd").collect()}
    for var in ["Age", "Alcohol_Use", "Smoking", "Survival_Years"]:
        for target, col in [("Survival_Years", "spearman_survival"), ("Target_Severity_Score", "spearman_severity")]:
            if var == target:
                assert got[var][col] == pytest.approx(1.0)
                continue
            sub = cohort_pd[[var, target]].dropna()
            rho = np.corrcoef(_avg_rank(sub[var].to_numpy()), _avg_rank(sub[target].to_numpy()))[0, 1]
            assert got[var][col] == pytest.approx(rho, abs=1e-9), (var, target)


def test_kruskal_matches_brute_force_and_table(spark, data_root, cohort_pd):
    got = {r["measure"]: r for r in C.stage_kruskal(spark, f"{data_root}/odd").collect()}
    for measure, col in [("cost", "Treatment_Cost_USD"), ("survival", "Survival_Years")]:
        sub = cohort_pd[["Cancer_Stage", col]].dropna()
        r = _avg_rank(sub[col].to_numpy())
        n = len(r)
        groups = sub["Cancer_Stage"].to_numpy()
        srn = sum(r[groups == g].sum() ** 2 / (groups == g).sum() for g in np.unique(groups))
        h = 12.0 / (n * (n + 1)) * srn - 3 * (n + 1)
        t = sub[col].value_counts().to_numpy().astype(float)
        h /= 1 - (t ** 3 - t).sum() / (n ** 3 - n)
        assert got[measure]["h"] == pytest.approx(h, rel=1e-9)
        assert got[measure]["df"] == len(np.unique(groups)) - 1


def _shapiro_direct(x: np.ndarray) -> tuple[float, float]:
    """Row-at-a-time Royston (1995) computation, written directly from the published algorithm."""
    from statistics import NormalDist

    x = np.sort(x)
    n = len(x)
    m = np.array([NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    mm = (m ** 2).sum()
    u = 1 / math.sqrt(n)
    c1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
    c2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]

    def poly(c, v):
        return sum(ci * v ** k for k, ci in enumerate(c))

    a = m / math.sqrt(mm)
    an = m[-1] / math.sqrt(mm) + poly(c1, u)
    if n > 5:
        an1 = m[-2] / math.sqrt(mm) + poly(c2, u)
        phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
        a = m / math.sqrt(phi)
        a[-1], a[0], a[-2], a[1] = an, -an, an1, -an1
    else:
        phi = (mm - 2 * m[-1] ** 2) / (1 - 2 * an ** 2)
        a = m / math.sqrt(phi)
        a[-1], a[0] = an, -an
    w = (a * x).sum() ** 2 / ((x - x.mean()) ** 2).sum()
    ln = math.log(n)
    mu = -1.5861 - 0.31082 * ln - 0.083751 * ln ** 2 + 0.0038915 * ln ** 3
    sd = math.exp(-0.4803 - 0.082676 * ln + 0.0030302 * ln ** 2)
    z = (math.log(1 - w) - mu) / sd
    return w, 0.5 * math.erfc(z / math.sqrt(2))


def test_shapiro_wilk_matches_direct_computation(spark, data_root, cohort_pd):
    got = {(r["Cancer_Stage"], r["measure"]): r for r in C.stage_normality(spark, f"{data_root}/odd").collect()}
    for (stage, measure), row in got.items():
        col = {"cost": "Treatment_Cost_USD", "survival": "Survival_Years"}[measure]
        x = cohort_pd.loc[cohort_pd["Cancer_Stage"] == stage, col].dropna().to_numpy()
        w, p = _shapiro_direct(x)
        assert row["n"] == len(x)
        assert row["w"] == pytest.approx(w, abs=1e-9)
        assert row["p_value"] == pytest.approx(p, rel=1e-6, abs=1e-300)
        assert row["rejects_normality"] == (p < 0.05)


def test_linear_fits_match_numpy(spark, data_root, cohort_pd):
    got = {r["factor"]: r for r in C.severity_linear_fits(spark, f"{data_root}/odd").collect()}
    for factor in ["Genetic_Risk", "Alcohol_Use"]:
        sub = cohort_pd[[factor, "Target_Severity_Score"]].dropna()
        x, y = sub[factor].to_numpy(), sub["Target_Severity_Score"].to_numpy()
        slope, intercept = np.polyfit(x, y, 1)
        resid = y - (slope * x + intercept)
        se = math.sqrt((resid ** 2).sum() / (len(x) - 2) / ((x - x.mean()) ** 2).sum())
        assert got[factor]["slope"] == pytest.approx(slope, rel=1e-9)
        assert got[factor]["intercept"] == pytest.approx(intercept, rel=1e-9)
        assert got[factor]["std_err"] == pytest.approx(se, rel=1e-9)
        assert got[factor]["r"] == pytest.approx(np.corrcoef(x, y)[0, 1], rel=1e-9)


def test_interaction_ols_matches_numpy(spark, data_root, cohort_pd):
    got = {r["term"]: r for r in C.severity_interaction_ols(spark, f"{data_root}/odd").collect()}
    sub = cohort_pd[["Target_Severity_Score", "Genetic_Risk", "Smoking"]].dropna()
    g, s, y = sub["Genetic_Risk"].to_numpy(), sub["Smoking"].to_numpy(), sub["Target_Severity_Score"].to_numpy()
    X = np.column_stack([np.ones_like(g), g, s, g * s])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    cov = np.linalg.inv(X.T @ X) * (resid ** 2).sum() / (len(y) - 4)
    for i, term in enumerate(["Intercept", "Genetic_Risk", "Smoking", "Genetic_Risk:Smoking"]):
        assert got[term]["coef"] == pytest.approx(beta[i], rel=1e-6, abs=1e-9)
        assert got[term]["std_err"] == pytest.approx(math.sqrt(cov[i, i]), rel=1e-6)


def test_split_sizes_and_determinism(spark, sf001):
    first = C.split_cohort(spark, sf001)
    rows = first.collect()
    m = len(rows)
    assert sum(r["split"] == "test" for r in rows) == math.ceil(0.2 * m)
    again = sorted(tuple(r) for r in C.split_cohort(spark, sf001).collect())
    assert again == sorted(tuple(r) for r in rows)


def test_approx_quartiles_within_rank_bound(spark, data_root, cohort_pd):
    got = {r["column_name"]: r for r in C.approx_cohort_quartiles(spark, f"{data_root}/sf0.01").collect()}
    full = pd.read_parquet(f"{data_root}/sf0.01/cohort_patients.parquet")
    for col, row in got.items():
        v = np.sort(full[col].dropna().to_numpy())
        n = len(v)
        for q, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            ranks = np.nonzero(v == row[name])[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - q * n)) <= 0.01 * n, (col, name)


def test_number_rows_is_gap_free_under_any_partitioning(spark):
    from quarry.operators.ranking import number_rows

    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id").alias("v")).repartition(13)
    out = number_rows(df, [F.col("k"), F.col("v")], "pos").select("k", "v", "pos").toPandas()
    expected = out.sort_values(["k", "v"])["pos"].to_numpy()
    assert (expected == np.arange(1, 5001)).all()


def test_profile_and_correlates_match_pandas(spark, data_root, cohort_pd):
    data = f"{data_root}/odd"
    profile = {r["column_name"]: r for r in C.cohort_profile(spark, data).collect()}
    assert set(profile) == set(cohort_pd.columns)
    for name, row in profile.items():
        assert list(row.asDict().values())[-2:] == [cohort_pd[name].notna().sum(), cohort_pd[name].isna().sum()]
    ranked = sorted(C.severity_correlates(spark, data).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in ranked] == list(range(1, len(ranked) + 1))
    assert [r["r"] for r in ranked] == sorted((r["r"] for r in ranked), reverse=True)
    found = {r["variable"]: r["r"] for r in ranked}
    codes = cohort_pd["Cancer_Stage"].map({v: i for i, v in enumerate(sorted(cohort_pd["Cancer_Stage"].unique()))})
    assert found["Smoking"] == pytest.approx(cohort_pd["Smoking"].corr(cohort_pd["Target_Severity_Score"]))
    assert found["Cancer_Stage"] == pytest.approx(codes.corr(cohort_pd["Target_Severity_Score"]))
