"""stowage: migrate, normalize, archive and audit relational data with Spark.

The library reads staged tables (one Parquet table per source table, or a JDBC
schema), normalizes their names, types and text, copies them parents first
with row-count reconciliation, exports self-describing TSV packages and
validates them, keeps fixity manifests of file collections, and runs the
membership analytics that are built on the copied tables.

Every operator takes and returns DataFrames; only per-table metadata (names,
keys, counts) is brought to the Spark driver.
"""

__version__ = "0.1.0"
