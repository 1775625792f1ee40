"""TSV export, large objects and packages on small tables built here."""

import json
import os

import pytest


def test_table_counts_follow_the_chosen_tables(spark):
    from stowage.operators.profile import table_counts

    t = {"a": spark.range(2), "b": spark.range(0), "c": spark.range(1), "d": spark.range(3)}
    got = {r.table_name: (r.row_count, r.include) for r in table_counts(t, listed={"a", "b"}, copied={"d"}).collect()}
    assert got == {"a": (2, True), "b": (0, False), "c": (1, False), "d": (3, True)}
