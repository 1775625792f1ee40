"""Written table definitions: SQLite itself runs its own, keys included."""

import sqlite3

from stowage.operators.definitions import table_statements


def test_sqlite_accepts_its_statements(spark, data_root):
    read = lambda n: spark.read.parquet(f"{data_root}/sf0.001/{n}.parquet")
    rows = table_statements(read("catalog_tables"), read("catalog_columns"), read("catalog_fkeys")).collect()
    created = [r for r in rows if r.target == "sqlite"]
    con = sqlite3.connect(":memory:")
    for r in created:
        con.execute(r.statement)
    assert {n for n, in con.execute("select name from sqlite_master where type = 'table'")} == {r.table_name for r in created}
    keys = sum(len({k[0] for k in con.execute(f'pragma foreign_key_list("{r.table_name}")')}) for r in created)
    added = [r for r in rows if r.phase == "reference" and r.target == "oracle"]
    assert keys == len(added) > 0
