"""Cohort jobs over a folder of tables, each (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.cohort import analysis as A
from quarry.plans.cohort import models as M
from quarry.session import scratch_folder
from quarry.sources.tables import read_table


def _cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cohort_patients")


def cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.profile(_cohort(spark, data_dir))


def cohort_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.duplicates(_cohort(spark, data_dir))


def cohort_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.describe(_cohort(spark, data_dir))


def approx_cohort_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_quartiles(_cohort(spark, data_dir))


def cancer_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.cancer_type_counts(_cohort(spark, data_dir))


def early_stage_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.early_stage_rate(_cohort(spark, data_dir))


def cost_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.cost_burden(_cohort(spark, data_dir))


def cost_matrix_age_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.cost_matrix(_cohort(spark, data_dir))


def stage_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.stage_outcomes(_cohort(spark, data_dir))


def survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.survival_curves(_cohort(spark, data_dir))


def cost_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.cost_histogram(_cohort(spark, data_dir))


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.category_codes(_cohort(spark, data_dir))


def severity_linear_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.severity_linear_fits(_cohort(spark, data_dir))


def severity_by_factor_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.severity_by_factor_value(_cohort(spark, data_dir))


def cohort_pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.pearson_matrix(_cohort(spark, data_dir))


def cohort_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.spearman_table(_cohort(spark, data_dir))


def severity_correlates(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.severity_correlates(_cohort(spark, data_dir))


def cost_survival_correlation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.cost_survival_test(_cohort(spark, data_dir))


def cost_survival_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.cost_survival_band(_cohort(spark, data_dir))


def severity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.severity_density(_cohort(spark, data_dir))


def stage_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.stage_normality(_cohort(spark, data_dir))


def stage_kruskal(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.stage_kruskal(_cohort(spark, data_dir))


def severity_interaction_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.interaction_ols(_cohort(spark, data_dir))


def split_cohort(spark: SparkSession, data_dir: str, seed: int = M.SPLIT_SEED) -> DataFrame:
    return M.split_rows(_cohort(spark, data_dir), seed).select("Patient_ID", "split")


def _forest(spark: SparkSession, data_dir: str, out: str | None):
    root = out or scratch_folder(spark, "severity-forest")
    return M.severity_forest(_cohort(spark, data_dir), f"{root}/model", f"{root}/test_predictions")


def severity_forest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Trains and saves the forest and the test predictions under ``out`` (a new folder if None)."""
    return _forest(spark, data_dir, out)[0]


def severity_feature_importance(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Trains and saves the forest as ``severity_forest`` does, and reports what its features contribute."""
    return M.ranked_importance(spark, _forest(spark, data_dir, out)[1])


def tune_severity_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.tune_forest(_cohort(spark, data_dir))
