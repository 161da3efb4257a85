"""quarry: analytics jobs for messy business tables, written as Spark DataFrame plans.

Sub-packages:

* ``sources``   - reading and writing tables (Parquet, CSV, paged JSON) and layer publishing.
* ``functions`` - column-level cleaning, parsing and statistical helper expressions.
* ``operators`` - generic ``DataFrame -> DataFrame`` building blocks (joins, ranking, quality checks, statistics).
* ``plans``     - end-to-end jobs per business domain (warehouse, inventory, cohort, hospital, listings, indicators).
* ``streaming`` - Structured Streaming versions of the continuously maintained aggregates.
"""

from quarry.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
