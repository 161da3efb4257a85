"""Delimited-file ingestion and table writes (full refresh, append, create-only import)."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

# Delimited files keep every digit of a timestamp.
_TIMESTAMPS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Bulk-load comma-separated rows by position with a declared schema, skipping the header.

    A row that does not fit the schema fails the load instead of becoming NULLs silently.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_quoted(
    spark: SparkSession, path: str, schema: StructType | str, quote: str = '"', multi_line: bool = False
) -> DataFrame:
    """CSV with quoted fields (embedded commas, doubled quotes), as ``write_csv`` makes it.

    A field that does not fit its column's type fails the job. ``multi_line`` is needed only when
    quoted values contain line breaks; it stops Spark from splitting a file across tasks, so such
    tables should arrive in several files.
    """
    reader = (
        spark.read.schema(schema)
        .options(header=True, quote=quote, escape=quote, multiLine=multi_line, mode="FAILFAST", **_TIMESTAMPS)
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    )
    # With a fixed line end, other line breaks inside quotes stay as they are.
    return (reader.option("lineSep", "\n") if multi_line else reader).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with names from the header and types inferred from the data (an extra pass over it)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


# A file with line breaks inside quotes is read by one task, so exported files stay small.
CSV_ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Export with a header row; one folder of part files of at most ``CSV_ROWS_PER_FILE`` rows, written in parallel.

    Leading and trailing spaces are kept (Spark's CSV writer trims them unless told not to),
    so padded raw values survive the round trip.
    """
    (df.write.mode(mode).options(header=True, escape='"', maxRecordsPerFile=CSV_ROWS_PER_FILE, **_TIMESTAMPS)
     .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path))


def counted_write(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> int:
    """Write ``df`` and return its row count, observed during the write (no second pass)."""
    obs = Observation("rows")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).format(fmt).options(compression="zstd").save(path)
    return int(obs.get["rows"])


def full_refresh(df: DataFrame, path: str) -> int:
    """Replace a table's contents in full (truncate + insert). Returns rows written."""
    return counted_write(df, path, mode="overwrite")


def append_rows(df: DataFrame, path: str, defaults: Mapping[str, Column] | None = None) -> int:
    """Insert by column name; columns the batch omits take the given defaults (e.g. load time)."""
    missing = {name: value for name, value in (defaults or {}).items() if name not in df.columns}
    return counted_write(df.withColumns(missing) if missing else df, path, mode="append")


def import_tables(
    spark: SparkSession,
    manifest: Mapping[str, tuple[str, StructType | str]],
    target_root: str,
    reader=read_csv_typed,
) -> DataFrame:
    """Load each file into a new table, refusing to touch a table that already exists.

    ``manifest`` maps table name -> (source path, declared schema). Each table is written with
    save mode ``errorifexists``, so an existing target fails the job before anything is written
    to it. Returns one row per table: ``table_name``, ``rows_loaded``.
    """
    results = []
    for name, (path, schema) in manifest.items():
        rows = counted_write(reader(spark, path, schema), f"{target_root}/{name}", mode="errorifexists")
        results.append((name, rows))
    return spark.createDataFrame(results, "table_name string, rows_loaded bigint")


def run_logged_loads(spark: SparkSession, steps: list[tuple[str, object, str]], count_label: str) -> DataFrame:
    """Run full-refresh writes in order, logging rows and seconds; stop and raise at the first failure.

    ``steps`` holds (table name, frame or a function returning it, target path); a function is
    called only when its turn comes, so a source that cannot be read fails at its own step and
    leaves later targets untouched. Returns the run log with columns ``table_name``,
    ``<count_label>``, ``status``, ``seconds``.
    """
    rows = []
    for name, frame, target in steps:
        start = time.monotonic()
        try:
            written = full_refresh(frame() if callable(frame) else frame, target)
        except Exception:
            log.exception("load of %s failed after %.1f s; later tables untouched", name, time.monotonic() - start)
            raise
        seconds = time.monotonic() - start
        log.info("loaded %s: %d rows in %.2f s", name, written, seconds)
        rows.append((name, written, "ok", float(seconds)))
    return spark.createDataFrame(rows, f"table_name string, {count_label} bigint, status string, seconds double")
