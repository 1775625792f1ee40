"""Lists of duplicate accounts: whole for every account, though many accounts share one list."""

import datetime as dt
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stowage.operators import membership as M
from stowage.plans import membership
from stowage.sources.workbooks import xlsx_rows


def test_lists_are_whole_in_every_block(spark, monkeypatch):
    monkeypatch.setattr(M, "ROWS_PER_BLOCK", 10)
    monkeypatch.setattr(M, "BYTES_PER_BLOCK", 500)
    df = spark.range(1, 201).select("id", F.when(F.col("id") > 150, F.lit("")).otherwise((F.col("id") % 60).cast("string")).alias("a"),
                                    F.when(F.col("id") % 2 == 0, (F.col("id") % 7).cast("string")).alias("b"))
    rows = df.collect()
    ids = lambda field, value: [r.id for r in rows if r[field] is not None and r[field] == value]
    text = lambda found: ",".join(map(str, found)) if len(found) > 1 else "0"
    got = {r.id: (r.a_dupes, r.b_dupes) for r in M.duplicate_groups(df, "id", ["a", "b"]).collect()}
    assert got == {r.id: (text(ids("a", r.a)), text(ids("b", r.b))) for r in rows}


@pytest.mark.parametrize("job", [membership.membership_tenure_report, membership.eligible_members_report])
def test_workbook_holds_a_shared_list_once(spark, scratch, job):
    # All accounts are made up for the test.
    n, day = 1500, dt.datetime(2022, 5, 1)
    tables = {
        "wp_users": spark.range(1, n + 1).select("id", F.lit("all@example.com").alias("user_email"), F.col("id").cast("string").alias("display_name")),
        "wp_usermeta": spark.createDataFrame([(1, 1, "first_name", "Kari")], "umeta_id long, user_id long, meta_key string, meta_value string"),
        "wp_mepr_transactions": spark.range(1, n + 1).select(F.col("id").alias("user_id"), F.lit("complete").alias("status"), F.lit(day).alias("created_at")),
        "interesse": spark.createDataFrame([(1, None, None, "all@example.com", None, "1")], "order_id long, billing_first_name string, "
                                           "billing_last_name string, billing_e_mail string, billing_phone string, customer_id string"),
        "aktive_medlemmer": spark.createDataFrame([("all@example.com",)], "email string"),
        "partoutkort": spark.createDataFrame([("other@example.com",)], "billettkjoeper_e_post string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{scratch}/in/{name}.parquet")
    everyone = ",".join(map(str, range(1, n + 1)))
    table = job(spark, f"{scratch}/in", out=f"{scratch}/out")
    assert table.filter(F.col("user_email_dupes") == everyone).count() == n
    [book] = Path(scratch, "out", "workbook").rglob("*.xlsx")
    with zipfile.ZipFile(book) as z:
        assert sum(i.file_size for i in z.infolist()) < 1_000_000  # the list alone, once for each account, takes ten times that
    cells = [cells for *_, cells, _ in xlsx_rows(book.read_bytes())]
    at = cells[0].index("user_email_dupes")
    assert len(cells) == n + 1 and all(c[at] == everyone and c[at + 1] == "0" for c in cells[1:])
