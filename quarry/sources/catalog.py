"""Publishing written layers in the session catalog, so that people query them by name.

One database per layer holds its tables and views. With a shared metastore the names outlive the
session; they point at written folders, never at a session's own plans.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def publish_layer(
    spark: SparkSession, layer: str, location: str, tables: Mapping[str, str] | None = None, views: Mapping[str, str] | None = None
) -> None:
    """Make ``layer.<name>`` read the Parquet folder given for each table and view.

    ``location`` is where a new database keeps its own files. A name that is taken, by a table or a
    view, is replaced; the folder it pointed at stays, for readers that still use it.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{location}'")
    for name, path in (tables or {}).items():
        _withdraw(spark, f"{layer}.{name}")
        spark.catalog.createTable(f"{layer}.{name}", path=path, source="parquet")
    for name, path in (views or {}).items():
        _withdraw(spark, f"{layer}.{name}")
        spark.sql(f"CREATE VIEW `{layer}`.`{name}` AS SELECT * FROM parquet.`{path}`")


def _withdraw(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(name):
        kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {name}")


def published_objects(spark: SparkSession, names: Mapping[str, list[str]]) -> DataFrame:
    """Kind, columns and rows of ``layer -> names``, each read by its name."""
    rows = []
    for layer, objects in names.items():
        for name in objects:
            found = spark.table(f"{layer}.{name}")
            kind = "view" if spark.catalog.getTable(f"{layer}.{name}").tableType == "VIEW" else "table"
            rows.append((layer, name, kind, len(found.columns), found.count()))
    return spark.createDataFrame(rows, "layer string, object_name string, object_type string, column_count int, row_count bigint")
