"""The yearly activity stream: late and repeated rows, and restarts."""

import datetime as dt

from stowage.plans.streams import activity_years_stream
from stowage.streaming import activity

SCHEMA = "id long, user_id long, status string, created_at timestamp_ntz"


def _ts(y, m=1, d=1, h=0):
    return dt.datetime(y, m, d, h)


# Made-up payments, spread over files that arrive one after the other.
FILES = [
    [(1, 1, "complete", _ts(2021, 5)), (2, 2, "complete", _ts(2022, 3)), (3, 1, "Complete", _ts(2020))],
    [(4, 1, "complete", _ts(2021, 2)), (5, 9, "complete", _ts(2021)), (6, 2, "complete ", _ts(2019))],
    # a back-dated row arriving late, a repeat, and a NULL date
    [(7, 2, "complete", _ts(2022, 1, 1)), (2, 2, "complete", _ts(2022, 3)), (8, 1, "complete", None)],
    [(9, 1, "complete", _ts(1970)), (10, 2, "pending", _ts(2018))],
]

EXPECTED = {(1, 2021): _ts(2021, 2), (2, 2022): _ts(2022, 1, 1), (1, 1970): _ts(1970)}


def _write_files(spark, folder, files):
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i}")


def _result(df):
    return {(r.user_id, r.year): r.first_paid for r in df.collect()}


def test_one_run_over_all_files(spark, scratch):
    users = spark.createDataFrame([(1,), (2,)], "id long")
    _write_files(spark, f"{scratch}/in", FILES)
    schema = spark.read.parquet(f"{scratch}/in/part0").schema
    activity.run(spark, f"{scratch}/in/*", schema, users, f"{scratch}/out", max_files_per_trigger=1)
    assert _result(activity.current(spark, f"{scratch}/out")) == EXPECTED


def test_restart_resumes_without_loss_or_double_counting(spark, scratch):
    users = spark.createDataFrame([(1,), (2,)], "id long")
    _write_files(spark, f"{scratch}/in", FILES[:2])
    schema = spark.read.parquet(f"{scratch}/in/part0").schema
    out = f"{scratch}/out"
    activity.run(spark, f"{scratch}/in/*", schema, users, out, max_files_per_trigger=1)
    first = _result(activity.current(spark, out))
    assert first == {(1, 2021): _ts(2021, 2), (2, 2022): _ts(2022, 3)}
    for i, rows in enumerate(FILES[2:], start=2):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/part{i}")
    activity.run(spark, f"{scratch}/in/*", schema, users, out, max_files_per_trigger=1)
    assert _result(activity.current(spark, out)) == EXPECTED
    # A run with nothing new changes nothing.
    activity.run(spark, f"{scratch}/in/*", schema, users, out)
    assert _result(activity.current(spark, out)) == EXPECTED


def test_compaction_keeps_the_result(spark, scratch):
    users = spark.createDataFrame([(1,), (2,)], "id long")
    _write_files(spark, f"{scratch}/in", FILES[:3])
    schema = spark.read.parquet(f"{scratch}/in/part0").schema
    out = f"{scratch}/out"
    activity.run(spark, f"{scratch}/in/*", schema, users, out, max_files_per_trigger=1)
    assert activity.compact(spark, out) == 2
    spark.createDataFrame(FILES[3], SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/part3")
    activity.run(spark, f"{scratch}/in/*", schema, users, out, max_files_per_trigger=1)
    assert _result(activity.current(spark, out)) == EXPECTED
    assert activity.compact(spark, out) == 3
    assert _result(activity.current(spark, out)) == EXPECTED


def test_continuous_trigger_resumes_from_the_same_progress(spark, scratch):
    users = spark.createDataFrame([(1,), (2,)], "id long")
    _write_files(spark, f"{scratch}/in", FILES[:2])
    schema = spark.read.parquet(f"{scratch}/in/part0").schema
    out = f"{scratch}/out"
    query = activity.start(spark, f"{scratch}/in/*", schema, users, out, processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    for i, rows in enumerate(FILES[2:], start=2):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/part{i}")
    activity.run(spark, f"{scratch}/in/*", schema, users, out)
    assert _result(activity.current(spark, out)) == EXPECTED


def test_accounts_are_joined_to_the_result_and_not_to_every_file(spark, scratch):
    payments = f"{scratch}/in/wp_mepr_transactions.parquet"
    for i, rows in enumerate([*FILES, [(11, None, "complete", _ts(2021)), (12, 1, None, _ts(2017))]]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(payments)
    accounts = lambda ids: spark.createDataFrame([(i,) for i in ids], "id long").write.mode("overwrite").parquet(
        f"{scratch}/in/wp_users.parquet")
    accounts([1, 2, 2, None])
    assert _result(activity_years_stream(spark, f"{scratch}/in", f"{scratch}/out")) == EXPECTED
    # The files are not read again, so their payments were kept without looking at the accounts.
    accounts([1, 2, 9])
    assert _result(activity_years_stream(spark, f"{scratch}/in", f"{scratch}/out")) == EXPECTED | {(9, 2021): _ts(2021)}
