"""Which lines of an exported package can be loaded into tables that enforce its rules."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, functions as F

from stowage.operators import validate as V
from stowage.operators.skew import lookup_join
from stowage.workspace import checkpoint


def exact_resource(rows: DataFrame, resource: V.Resource) -> V.Resource:
    """``resource`` with fields wide enough for every digit in the cells of ``rows``; one pass over them.

    A whole number of over 18 digits or a number of over 15 makes its field a decimal.  Beyond 38 digits,
    which no decimal holds, the field becomes text.  Numbers with an exponent stay floating-point.
    """
    fields = {i: f for i, f in enumerate(resource.fields) if f.type in ("integer", "number") and not f.precision}
    if not fields:
        return resource
    digits = lambda i, pattern: F.coalesce(F.max(F.char_length(F.regexp_extract(V.cell(i), pattern, 1))), F.lit(0))
    measured = rows.agg(*(F.struct(digits(i, r"^-?0*([0-9]*)").alias("whole"), digits(i, r"\.([0-9]*?)0*\z").alias("fraction"),
                                   F.coalesce(F.bool_or(V.cell(i).rlike("[eE]")), F.lit(False)).alias("exponent")) for i in fields)).first()
    wide = {}
    for (i, f), m in zip(fields.items(), measured):
        total = m.whole + m.fraction
        if m.exponent or total <= (18 if f.type == "integer" else 15):
            continue
        wide[i] = replace(f, type="string") if total > 38 else replace(f, precision=total, scale=m.fraction)
    return replace(resource, fields=tuple(wide.get(i, f) for i, f in enumerate(resource.fields)))


def _with_key(rows: DataFrame, resource: V.Resource, names: tuple[str, ...]) -> DataFrame:
    """``rows`` with the key cells as ``key``; NULL if one of them is empty."""
    at = {f.name: i for i, f in enumerate(resource.fields)}
    cells = F.array(*(V.cell(at[n]) for n in names))
    return rows.withColumn("key", F.when(~F.exists(cells, lambda c: c == ""), cells))


def _with_parents(rows: DataFrame, resource: V.Resource, fk: V.ForeignKey, parents: DataFrame, parent: V.Resource) -> DataFrame:
    """``rows``, where those whose parent is not loaded are no longer either."""
    rows = _with_key(rows, resource, fk.fields)
    known = _with_key(parents.filter("loaded"), parent, fk.ref_fields).select("key").distinct().withColumn("_known", F.lit(True))
    per_key = rows.filter("key is not null").groupBy("key").agg(F.count("*").alias("_n")).join(known, "key", "left")
    found = lookup_join(rows, per_key, ["key"], "_n")
    return found.withColumn("loaded", F.col("loaded") & (F.col("key").isNull() | F.col("_known").isNotNull())).drop("key", "_known", "_n")


def loadable_lines(lines: DataFrame, resources: list[V.Resource], fkeys: list[V.ForeignKey]) -> dict[str, DataFrame]:
    """Per resource, its data lines ``(resource, line_no, line, cells, loaded)``; blank lines are left out.

    ``resources`` come parents first.  A line is loaded if it breaks no rule of its own and every
    parent it names is loaded, so a rejected line takes its children along.  Where a
    resource refers to itself, this is repeated until no more lines fall away.
    """
    framed = V.materialize_framed(lines.filter(F.col("resource").isin(*(r.name for r in resources))))
    wrong = checkpoint(V.all_errors(framed, resources, []).select("resource", "line_no").distinct().withColumn("_wrong", F.lit(True)))
    data = framed.filter(~F.col("is_header") & ~F.col("blank"))
    by_name = {r.name: r for r in resources}
    out: dict[str, DataFrame] = {}
    for r in resources:
        rows = (data.filter(F.col("resource") == r.name).join(wrong.filter(F.col("resource") == r.name).drop("resource"), "line_no", "left")
                .select("resource", "line_no", "line", "cells", F.col("_wrong").isNull().alias("loaded")))
        own = []
        for fk in (k for k in fkeys if k.resource == r.name):
            if (fk.ref_resource or r.name) == r.name:
                own.append(fk)
            else:
                rows = _with_parents(rows, r, fk, out[fk.ref_resource], by_name[fk.ref_resource])
        rows = checkpoint(rows)
        left = rows.filter("loaded").count() if own else 0
        while own:
            for fk in own:
                rows = _with_parents(rows, r, fk, rows, r)
            rows = checkpoint(rows)
            before, left = left, rows.filter("loaded").count()
            if left == before:
                break
        out[r.name] = rows
    return out
