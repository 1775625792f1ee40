"""Writers: TSV exports, workbooks, target tables, packages and LOB files."""
