"""Readers: staged Parquet tables, JDBC schemas, SQLite files, JSON,
spreadsheets, folders of those, and exported packages."""
