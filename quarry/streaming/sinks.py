"""An idempotent sink for streaming aggregates kept in update mode.

Each micro-batch writes the keys it changed (with their new totals) into its own folder,
``<sink>/batch_id=<n>``, replacing that folder if the batch is replayed after a failure. The
current table is each key's row from the highest batch id. Together with the query's checkpoint
(offsets and aggregation state), a restart neither loses nor double counts input rows, and a
reader never sees a half-written batch because the newest complete version of every key wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import is_folder


def versioned_writer(sink: str):
    """foreachBatch function that writes each batch's updated rows to their own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def read_current(
    spark: SparkSession, sink: str, keys: Sequence[str], values: Sequence[str], schema: str | None = None
) -> DataFrame:
    """Each key's latest version (a key's totals only ever move forward with the batch id).

    A sink that no batch has written yet reads as an empty table of ``schema``.
    """
    if schema is not None and is_folder(spark, sink) is None:
        return spark.createDataFrame([], schema)
    versions = spark.read.parquet(sink)
    latest = versions.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
