"""Loading the source systems' comma-separated extracts into typed tables, with a report of what arrived."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.inventory.writes import INVENTORY_SCHEMAS
from quarry.plans.warehouse.layers import BRONZE_SCHEMAS
from quarry.sources.files import import_tables, read_csv_quoted

COHORT_SCHEMAS = {
    "cohort_patients": "Patient_ID string, Age bigint, Gender string, Country_Region string, Year bigint, Genetic_Risk double, "
    "Air_Pollution double, Alcohol_Use double, Smoking double, Obesity_Level double, Cancer_Type string, Cancer_Stage string, "
    "Treatment_Cost_USD double, Survival_Years double, Target_Severity_Score double",
}
EXTRACT_SCHEMAS = {**BRONZE_SCHEMAS, **INVENTORY_SCHEMAS, **COHORT_SCHEMAS}


def column_report(name: str, table: DataFrame) -> DataFrame:
    """Rows, filled values and distinct filled values of each column; NULL and empty text aren't filled."""
    held = {f.name: F.nullif(F.col(f.name), F.lit("")) if f.dataType.simpleString() == "string" else F.col(f.name) for f in table.schema}
    counts = [F.struct(F.lit(c).alias("column_name"), F.count("*").alias("rows_loaded"), F.count(v).alias("filled_values"),
                       F.count_distinct(v).alias("distinct_values")).alias(c) for c, v in held.items()]
    return table.agg(*counts).select(F.lit(name).alias("table_name"), F.inline(F.array(*[F.col(c) for c in held])))


def load_extracts(spark: SparkSession, files: Mapping[str, str], target_root: str, schemas: Mapping[str, str] = EXTRACT_SCHEMAS) -> DataFrame:
    """Load each delimited file (or folder of files) into a new typed table under ``target_root``.

    ``files`` maps table names to paths. Quoted text may hold commas, quotes and line breaks. A field
    that does not fit its column's type fails the job, and so does a table that already exists.
    Returns ``column_report`` for every column of the loaded tables.
    """
    manifest = {name: (path, schemas[name]) for name, path in files.items()}
    import_tables(spark, manifest, target_root, partial(read_csv_quoted, multi_line=True))
    reports = [column_report(name, spark.read.parquet(f"{target_root}/{name}")) for name in files]
    return reduce(DataFrame.unionByName, reports)
