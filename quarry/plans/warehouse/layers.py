"""Layer loads (bronze, silver, gold), the quality audit and the whole-warehouse refresh.

Layout under a warehouse ``root``::

    root/runs/<run_id>/bronze/<table>
    root/runs/<run_id>/silver/<table>
    root/runs/<run_id>/gold/<table>
    root/runs/<run_id>/gold/_audit
    root/published/          one small row per completed run (run_id, finished_at)

A refresh writes every layer into a fresh run folder and only then appends its id to
``published``; readers take the newest published run. A stopped run leaves an unpublished
folder behind and never a mix of old and new tables, and a rerun starts again from the sources.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import quality as Q
from quarry.sources.catalog import publish_layer, published_objects
from quarry.sources.files import full_refresh, read_csv_quoted, run_logged_loads
from quarry.plans.warehouse import gold as G
from quarry.plans.warehouse.silver import DEFAULT_AS_OF, SILVER_BUILDERS

log = logging.getLogger(__name__)

# Source tables in load order, with their declared schemas.
BRONZE_SCHEMAS = {
    "crm_cust_info": "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
    "cst_marital_status string, cst_gndr string, cst_create_date date",
    "crm_prd_info": "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
    "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz",
    "crm_sales_details": "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
    "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int",
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_loc_a101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string",
}


def read_source(spark: SparkSession, path: str, schema: str, fmt: str) -> DataFrame:
    """Read one delivered extract with its declared schema (CSV with header, or Parquet)."""
    return read_csv_quoted(spark, path, schema) if fmt == "csv" else spark.read.schema(schema).format(fmt).load(path)


def load_bronze(spark: SparkSession, sources: Mapping[str, str], bronze_root: str, fmt: str = "csv") -> DataFrame:
    """Replace each bronze table with exactly its source rows, in load order; returns the run log.

    ``sources`` maps source table name -> path. The first table that cannot be read or written
    stops the run (later tables untouched) and the error is raised after being logged.
    """
    steps = [
        (name, (lambda n=name, s=schema: read_source(spark, sources[n], s, fmt)), f"{bronze_root}/{name}")
        for name, schema in BRONZE_SCHEMAS.items()
    ]
    return run_logged_loads(spark, steps, "rows_loaded")


def load_silver(
    spark: SparkSession, bronze: Mapping[str, DataFrame | Callable[[], DataFrame]], silver_root: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rebuild all six silver tables from bronze, stamping ``dwh_create_date``; returns the run log.

    A source given as a function is opened at its own step, so a missing one is logged before it stops the run.
    """
    steps = []
    for name, build in SILVER_BUILDERS.items():
        def stamped(name=name, build=build) -> DataFrame:
            source = bronze[name]
            frame = build(source() if callable(source) else source, as_of)
            if "dwh_create_date" in frame.columns:
                return frame
            return frame.withColumn("dwh_create_date", F.lit(str(as_of)).cast("timestamp_ntz"))

        steps.append((name, stamped, f"{silver_root}/{name}"))
    return run_logged_loads(spark, steps, "rows_written")


def read_layer(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{root}/{name}") for name in names}


def build_gold(spark: SparkSession, silver: Mapping[str, DataFrame], gold_root: str) -> dict[str, int]:
    """Materialise dim_customers, dim_products and fact_sales (each replaced in full)."""
    counts = {}
    dim_c = G.dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    counts["dim_customers"] = full_refresh(dim_c, f"{gold_root}/dim_customers")
    dim_p = G.dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    counts["dim_products"] = full_refresh(dim_p, f"{gold_root}/dim_products")
    dims = read_layer(spark, gold_root, ["dim_customers", "dim_products"])
    fact = G.fact_sales(silver["crm_sales_details"], dims["dim_products"], dims["dim_customers"])
    counts["fact_sales"] = full_refresh(fact, f"{gold_root}/fact_sales")
    return counts


def audit_checks(
    bronze_sales: DataFrame,
    silver: Mapping[str, DataFrame],
    gold: Mapping[str, DataFrame],
    as_of: dt.date = DEFAULT_AS_OF.date(),
) -> list[tuple[str, str, str, bool, DataFrame]]:
    """The nineteen checks as (check, layer, table, must_be_empty, offending rows)."""
    cust, prd, sales = silver["crm_cust_info"], silver["crm_prd_info"], silver["crm_sales_details"]
    demo, loc, cat = silver["erp_cust_az12"], silver["erp_loc_a101"], silver["erp_px_cat_g1v2"]
    return [
        ("customer_id_null_or_repeated", "silver", "crm_cust_info", True, Q.check_key(cust, ["cst_id"])),
        ("customer_key_whitespace", "silver", "crm_cust_info", True, Q.check_whitespace(cust, ["cst_key", "cst_firstname", "cst_lastname"])),
        ("marital_status_domain", "silver", "crm_cust_info", False, cust.select("cst_marital_status").distinct()),
        ("product_id_null_or_repeated", "silver", "crm_prd_info", True, Q.check_key(prd, ["prd_id"])),
        ("product_name_whitespace", "silver", "crm_prd_info", True, Q.check_whitespace(prd, ["prd_nm"])),
        ("product_cost_null_or_negative", "silver", "crm_prd_info", True, Q.check_non_negative(prd, "prd_cost")),
        ("product_line_domain", "silver", "crm_prd_info", False, prd.select("prd_line").distinct()),
        ("product_end_before_start", "silver", "crm_prd_info", True, Q.check_date_order(prd, [("prd_start_dt", "prd_end_dt")])),
        ("raw_due_dates_invalid", "bronze", "crm_sales_details", True, Q.check_int_dates(bronze_sales, "sls_due_dt")),
        ("sales_order_after_ship_or_due", "silver", "crm_sales_details", True,
         Q.check_date_order(sales, [("sls_order_dt", "sls_ship_dt"), ("sls_order_dt", "sls_due_dt")])),
        ("sales_amounts_inconsistent", "silver", "crm_sales_details", True, Q.check_amounts(sales, "sls_sales", "sls_quantity", "sls_price")),
        ("birthdate_out_of_range", "silver", "erp_cust_az12", True, Q.check_date_range(demo, "bdate", dt.date(1924, 1, 1), as_of)),
        ("erp_gender_domain", "silver", "erp_cust_az12", False, demo.select("gen").distinct()),
        ("country_domain", "silver", "erp_loc_a101", False, loc.select("cntry").distinct()),
        ("category_whitespace", "silver", "erp_px_cat_g1v2", True, Q.check_whitespace(cat, ["cat", "subcat", "maintenance"])),
        ("maintenance_domain", "silver", "erp_px_cat_g1v2", False, cat.select("maintenance").distinct()),
        ("customer_key_repeated", "gold", "dim_customers", True, Q.check_key(gold["dim_customers"], ["customer_key"], allow_null=True)),
        ("product_key_repeated", "gold", "dim_products", True, Q.check_key(gold["dim_products"], ["product_key"], allow_null=True)),
        ("fact_orphans", "gold", "fact_sales", True, Q.check_orphans(gold["fact_sales"], ["product_key", "customer_key"])),
    ]


def audit_report(checks: list[tuple[str, str, str, bool, DataFrame]]) -> DataFrame:
    """One row per check: check_name, layer, table_name, kind, offending_rows, passed.

    All counts come from one job: each check contributes a one-row count and the rows are unioned.
    """
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("offending_rows")).select(
            F.lit(i).alias("check_order"),
            F.lit(name).alias("check_name"),
            F.lit(layer).alias("layer"),
            F.lit(table).alias("table_name"),
            F.lit("must_be_empty" if empty else "review").alias("kind"),
            "offending_rows",
        )
        for i, (name, layer, table, empty, df) in enumerate(checks, start=1)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    passed = F.when(F.col("kind") == "must_be_empty", F.col("offending_rows") == 0)
    return out.withColumn("passed", passed)


def warehouse_refresh(
    spark: SparkSession,
    sources: Mapping[str, str],
    root: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    fmt: str = "csv",
) -> DataFrame:
    """Sources -> bronze -> silver -> gold -> audit in a fresh run folder, then publish the run.

    Returns layer, table_name, rows_written per table. Any failure raises before publishing.
    """
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    run_root = f"{root}/runs/{run_id}"
    start = time.monotonic()
    bronze_log = load_bronze(spark, sources, f"{run_root}/bronze", fmt)
    bronze = read_layer(spark, f"{run_root}/bronze", BRONZE_SCHEMAS)
    silver_log = load_silver(spark, bronze, f"{run_root}/silver", as_of)
    silver = read_layer(spark, f"{run_root}/silver", SILVER_BUILDERS)
    gold_counts = build_gold(spark, silver, f"{run_root}/gold")
    gold = read_layer(spark, f"{run_root}/gold", gold_counts)
    audit = audit_report(audit_checks(bronze["crm_sales_details"], silver, gold, as_of.date()))
    full_refresh(audit, f"{run_root}/gold/_audit")
    spark.createDataFrame(
        [(run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], "run_id string, finished_at timestamp_ntz"
    ).write.mode("append").parquet(f"{root}/published")
    log.info("warehouse run %s published after %.1f s", run_id, time.monotonic() - start)
    rows = [("bronze", r["table_name"], r["rows_loaded"]) for r in bronze_log.collect()]
    rows += [("silver", r["table_name"], r["rows_written"]) for r in silver_log.collect()]
    rows += [("gold", name, n) for name, n in gold_counts.items()]
    return spark.createDataFrame(rows, "layer string, table_name string, rows_written bigint")


def published_root(spark: SparkSession, root: str) -> str:
    """Folder of the newest completed run."""
    latest = spark.read.parquet(f"{root}/published").agg(F.max("run_id")).first()[0]
    if latest is None:
        raise FileNotFoundError(f"no published warehouse run under {root}")
    return f"{root}/runs/{latest}"


def publish_warehouse(
    spark: SparkSession,
    sources: Mapping[str, str],
    root: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    fmt: str = "csv",
) -> DataFrame:
    """Refresh the warehouse under ``root`` and publish its newest run as databases ``bronze``, ``silver`` and
    ``gold``: six tables, six tables and the three star-schema views. Names of an earlier run are replaced
    only after all layers are written. Returns one row per object, as found when read by its name."""
    warehouse_refresh(spark, sources, root, as_of, fmt)
    run = published_root(spark, root)
    names = {"bronze": list(BRONZE_SCHEMAS), "silver": list(SILVER_BUILDERS), "gold": ["dim_customers", "dim_products", "fact_sales"]}
    for layer, objects in names.items():
        paths = {name: f"{run}/{layer}/{name}" for name in objects}
        publish_layer(spark, layer, f"{root}/databases/{layer}", **{"views" if layer == "gold" else "tables": paths})
    return published_objects(spark, names)
