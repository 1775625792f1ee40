"""Names that differ only in lost characters, reruns over changed data, and texts that must keep their value."""

import pytest
from pyspark.sql import functions as F
from stowage.sinks.xlsx import write_xlsx
from stowage.sources.json_files import read_json
from tests.test_workbooks import _rows


def test_one_workbook_per_result_and_group(spark, scratch):
    df = spark.range(1000).select("id", F.when(F.col("id") % 2 == 0, "blå").otherwise("blø").alias("g"),
                                  F.when(F.col("id") > 0, F.lit(9007199254740993)).alias("n")).repartition(5)
    (whole,) = write_xlsx(df, scratch + "/whole", order_by=["id"]).collect()
    cells = _rows(whole.path)
    assert [int(r[0]) for r in cells[1:]] == list(range(1000)) and str(cells[2][2]) == "9007199254740993"
    groups = write_xlsx(df, scratch + "/groups", by="g", order_by=["id"]).collect()
    assert {(m.group_value, m.rows, len(_rows(m.path))) for m in groups} == {("blå", 500, 501), ("blø", 500, 501)}


def test_json_files_of_one_stem(spark, tmp_path):
    (tmp_path / "a.json").write_bytes(b"\xef\xbb\xbf" + b'[{"x": 1}, {"x": 2}]')
    (tmp_path / "a.jsonl").write_text('{"x": 3}\n')
    got = {name: sorted(r.x for r in df.collect()) for name, df in read_json(spark, str(tmp_path)).items()}
    assert got == {"a.json": [1, 2], "a.jsonl": [3]}
