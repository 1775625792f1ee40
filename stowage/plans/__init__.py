"""End-to-end jobs over a folder of staged tables.

Each job is a function ``job(spark, source_dir, ...)`` that reads the staged
Parquet tables it needs from ``source_dir``, runs its operators and returns
the result as a DataFrame.  Jobs that must also write something (a table, a
package, a workbook) write under the session's output folder unless a path
is passed.
"""
