"""Validation of exported tab-separated resources against a package descriptor.

Input is a DataFrame of raw lines ``(resource, line_no, line)``; per resource
the line with the smallest ``line_no`` is the header and the rest are data
lines.  A line is split on tab with trailing empty cells kept; a line whose
cells are all empty (the empty line included) is blank.

The descriptor (fields, keys) is table metadata and is small, so it is read on
the driver and turned into Column expressions: all cell checks of all
resources run in one pass over the lines with no join.  Only the key checks
need a shuffle: primary keys aggregate on the key, foreign keys anti-join the
child keys against the distinct parent keys.

Every check returns ``(resource, line_no, column, error, value)``.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F

from stowage.operators.skew import lookup_join
from stowage.workspace import checkpoint

ERROR_SCHEMA = "resource string, line_no bigint, column string, error string, value string"

_HOUR = "([01][0-9]|2[0-3])"
_MS = "[0-5][0-9]"
_DATE_RE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"
_DATETIME_RE = f"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T]{_HOUR}:{_MS}:{_MS}\\z"
_TIME_RE = f"^{_HOUR}:{_MS}:{_MS}\\z"
_INTEGER_RE = "^-?[0-9]+\\z"
_NUMBER_RE = "^-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][-+]?[0-9]+)?\\z"
# Text accepted as a boolean in an exported package.
BOOLEAN_TRUE = ("true", "True", "TRUE", "1")
BOOLEAN_FALSE = ("false", "False", "FALSE", "0")


@dataclass(frozen=True)
class Field:
    name: str
    type: str = "string"
    max_length: int | None = None
    required: bool = False
    pattern: str | None = None
    enum: tuple[str, ...] | None = None
    precision: int | None = None
    scale: int | None = None


@dataclass(frozen=True)
class Resource:
    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()

    @property
    def header(self) -> str:
        return "\t".join(f.name for f in self.fields)


@dataclass(frozen=True)
class ForeignKey:
    resource: str
    fields: tuple[str, ...]
    ref_resource: str
    ref_fields: tuple[str, ...]
    name: str = field(default="")


def valid_as(cell: Column, type_name: str) -> Column:
    """True when non-empty text parses as the package type."""
    if type_name == "integer":
        return cell.rlike(_INTEGER_RE)
    if type_name == "number":
        return cell.rlike(_NUMBER_RE)
    if type_name == "date":
        return cell.rlike(_DATE_RE) & F.try_to_date(cell, "yyyy-MM-dd").isNotNull()
    if type_name == "datetime":
        return cell.rlike(_DATETIME_RE) & F.try_to_date(F.substring(cell, 1, 10), "yyyy-MM-dd").isNotNull()
    if type_name == "time":
        return cell.rlike(_TIME_RE)
    if type_name == "boolean":
        return cell.isin(*BOOLEAN_TRUE, *BOOLEAN_FALSE)
    return F.lit(True)


def typed_value(cell: Column, field: Field) -> Column:
    """The cell as a value of its field's type; empty or unparsable text gives NULL.

    Numbers of a field with a precision are decimals, so they keep every digit.
    """
    type_name = field.type
    ok = (cell != "") & valid_as(cell, type_name)
    if type_name in ("integer", "number") and field.precision:
        return F.when(ok, cell.try_cast(f"decimal({field.precision},{field.scale or 0})"))
    if type_name == "integer":
        return F.when(ok, cell.try_cast("bigint"))
    if type_name == "number":
        return F.when(ok, cell.try_cast("double"))
    if type_name == "date":
        return F.when(ok, F.try_to_date(cell, "yyyy-MM-dd"))
    if type_name == "datetime":
        return F.when(ok, F.to_timestamp_ntz(F.regexp_replace(cell, "T", " "), F.lit("yyyy-MM-dd HH:mm:ss")))
    if type_name == "boolean":
        return F.when(ok, cell.isin(*BOOLEAN_TRUE))
    return F.when(ok, cell)


#: So many keys at most are copied to every task.
FEW_KEYS = 10_000
FRAMED_COLUMNS = ("is_header", "blank", "cells")


def frame_lines(lines: DataFrame) -> DataFrame:
    """Mark headers and blank lines and split cells.

    Adds ``is_header``, ``blank`` and ``cells``; lines already framed are
    returned as they are.  The per-resource header position is one row per
    resource (as many as there are exported tables, never more), so it is
    broadcast.
    """
    if all(c in lines.columns for c in FRAMED_COLUMNS):
        return lines
    headers = lines.groupBy("resource").agg(F.min("line_no").alias("_header_no"))
    framed = lines.join(F.broadcast(headers), "resource")
    return framed.select(
        "resource", "line_no", "line",
        (F.col("line_no") == F.col("_header_no")).alias("is_header"),
        F.col("line").rlike("^\t*\\z").alias("blank"),
        F.split(F.col("line"), "\t", -1).alias("cells"),
    )


def materialize_framed(lines: DataFrame) -> DataFrame:
    """Framed lines written once, partitioned by resource, and read back.

    Every later check reads only the files of the resources it looks at.
    """
    from stowage.workspace import scratch_dir

    spark = lines.sparkSession
    path = scratch_dir(spark, "framed-lines")
    frame_lines(lines).write.partitionBy("resource").parquet(path)
    return spark.read.parquet(path)


def cell(i: int) -> Column:
    """Cell ``i`` (0-based) of the split line; a missing cell is empty text."""
    return F.when(F.size("cells") > i, F.element_at("cells", i + 1)).otherwise(F.lit(""))


def _err(column: Column | str | None, error: str, value: Column) -> Column:
    col = F.lit(column) if isinstance(column, str) or column is None else column
    return F.struct(col.cast("string").alias("column"), F.lit(error).alias("error"), value.cast("string").alias("value"))


def _explode_errors(framed: DataFrame, errors: list[Column]) -> DataFrame:
    """A row for each of ``errors`` that is not NULL; only lines with one are looked at twice."""
    wrong = framed.filter(F.coalesce(*errors).isNotNull())
    errs = wrong.select("resource", "line_no", F.explode(F.filter(F.array(*errors), lambda x: x.isNotNull())).alias("e"))
    return errs.select("resource", "line_no", F.col("e.column").alias("column"), F.col("e.error").alias("error"),
                       F.col("e.value").alias("value"))


def _union(parts: list[DataFrame], spark) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], ERROR_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _cell_check(framed: DataFrame, resources: list[Resource], make) -> DataFrame:
    """Run ``make(field, cell) -> struct or NULL`` over every field of non-blank data lines.

    Each resource gets its own small projection (filtered on its name), so the
    generated code stays compact however many resources and fields there are.
    """
    data = framed.filter(~F.col("is_header") & ~F.col("blank"))
    parts = []
    for r in resources:
        items = [e for e in (make(f, cell(i)) for i, f in enumerate(r.fields)) if e is not None]
        if items:
            parts.append(_explode_errors(data.filter(F.col("resource") == r.name), items))
    return _union(parts, framed.sparkSession)


def _only(framed: DataFrame, resources: list[Resource]) -> DataFrame:
    return framed.filter(F.col("resource").isin(*[r.name for r in resources]))


def check_structure(lines: DataFrame, resources: list[Resource], include_blank: bool = True) -> DataFrame:
    """Header mismatch, and blank lines or lines with too few or too many cells."""
    framed = _only(frame_lines(lines), resources)
    if not include_blank:
        framed = framed.filter(F.col("is_header") | ~F.col("blank"))

    parts = []
    for r in resources:
        n = len(r.fields)
        header_bad = F.col("is_header") & (F.col("line") != r.header)
        data = ~F.col("is_header")
        kind = (
            F.when(header_bad, F.lit("header"))
            .when(data & F.col("blank"), F.lit("blank-row"))
            .when(data & (F.size("cells") < n), F.lit("missing-cell"))
            .when(data & (F.size("cells") > n), F.lit("extra-cell"))
        )
        mine = framed.filter(F.col("resource") == r.name)
        parts.append(mine.filter(kind.isNotNull()).select(
            "resource", "line_no", F.lit(None).cast("string").alias("column"), kind.alias("error"),
            F.col("line").alias("value")))
    return _union(parts, framed.sparkSession)


def check_types(lines: DataFrame, resources: list[Resource]) -> DataFrame:
    """Non-empty cells that do not parse as their field's type."""
    def make(f: Field, c: Column):
        if f.type == "string":
            return None
        return F.when((c != "") & ~valid_as(c, f.type), _err(f.name, "type", c))

    return _cell_check(_only(frame_lines(lines), resources), resources, make)


def check_required(lines: DataFrame, resources: list[Resource]) -> DataFrame:
    """Empty or missing cells of required fields."""
    def make(f: Field, c: Column):
        if not f.required:
            return None
        return F.when(c == "", _err(f.name, "required", F.lit("")))

    return _cell_check(_only(frame_lines(lines), resources), resources, make)


def check_max_length(lines: DataFrame, resources: list[Resource]) -> DataFrame:
    """Text cells longer, in Unicode code points, than the field's maximum length."""
    def make(f: Field, c: Column):
        if f.type != "string" or f.max_length is None:
            return None
        return F.when(F.char_length(c) > f.max_length, _err(f.name, "max-length", c))

    return _cell_check(_only(frame_lines(lines), resources), resources, make)


def check_domain(lines: DataFrame, resources: list[Resource]) -> DataFrame:
    """Non-empty values failing a field's pattern (whole value) or outside its enumeration."""
    def make(f: Field, c: Column):
        conds = []
        if f.pattern:
            conds.append(F.when((c != "") & ~c.rlike(f"^(?:{f.pattern})\\z"), _err(f.name, "pattern", c)))
        if f.enum is not None:
            conds.append(F.when((c != "") & ~c.isin(*f.enum), _err(f.name, "enum", c)))
        if not conds:
            return None
        return conds[0] if len(conds) == 1 else F.coalesce(*conds)

    return _cell_check(_only(frame_lines(lines), resources), resources, make)


def _key_cells(r: Resource, names: tuple[str, ...]) -> list[Column]:
    pos = {f.name: i for i, f in enumerate(r.fields)}
    return [cell(pos[n]) for n in names]


def _keyed(framed: DataFrame, resources: list[Resource], keys: dict[str, tuple[str, ...]]) -> DataFrame:
    """Non-blank data lines with their key tuple, when every key cell is non-empty."""
    data = framed.filter(~F.col("is_header") & ~F.col("blank"))
    expr = None
    for r in resources:
        names = keys.get(r.name)
        if not names:
            continue
        arr = F.array(*_key_cells(r, names))
        cond = F.col("resource") == r.name
        expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
    if expr is None:
        return data.select("resource", "line_no", F.array().cast("array<string>").alias("key")).limit(0)
    keyed = data.select("resource", "line_no", expr.alias("key")).filter(F.col("key").isNotNull())
    return keyed.filter(~F.array_contains("key", ""))


def _with_listed_keys(lines: DataFrame, listed: DataFrame, keys: list[str]) -> DataFrame:
    """Lines whose key is in ``listed``, joined to it; ``_n`` counts the lines of each key.

    Most packages have few wrong keys or none, and then the lines need not move.
    """
    listed = checkpoint(listed)
    if listed.limit(FEW_KEYS + 1).count() <= FEW_KEYS:
        return lines.join(F.broadcast(listed), keys)
    return lookup_join(lines, listed, keys, "_n").filter(F.col("_n").isNotNull())


def check_unique(lines: DataFrame, resources: list[Resource]) -> DataFrame:
    """Lines repeating a primary-key tuple already used on an earlier line.

    The first line and the number of lines of each key come from one partial
    aggregation; those of repeated keys are attached back to the lines.
    """
    keys = {r.name: r.primary_key for r in resources if r.primary_key}
    keyed = _keyed(_only(frame_lines(lines), resources), resources, keys)
    first = keyed.groupBy("resource", "key").agg(F.min("line_no").alias("_first"), F.count(F.lit(1)).alias("_n"))
    repeats = _with_listed_keys(keyed, first.filter("_n > 1"), ["resource", "key"]).filter(F.col("line_no") > F.col("_first"))
    col = F.lit(None).cast("string")
    for name, names in keys.items():
        col = F.when(F.col("resource") == name, F.lit(",".join(names))).otherwise(col)
    return repeats.select("resource", "line_no", col.alias("column"), F.lit("primary-key").alias("error"),
                          F.array_join("key", ",").alias("value"))


def check_foreign_keys(lines: DataFrame, resources: list[Resource], fkeys: list[ForeignKey]) -> DataFrame:
    """Child key tuples (all cells non-empty) that no non-blank parent data line holds."""
    by_name = {r.name: r for r in resources}
    framed = frame_lines(lines)
    parts = []
    for fk in fkeys:
        ref = fk.ref_resource or fk.resource
        if fk.resource not in by_name or ref not in by_name:
            continue
        child = _keyed(framed.filter(F.col("resource") == fk.resource), [by_name[fk.resource]],
                       {fk.resource: fk.fields})
        parent = _keyed(framed.filter(F.col("resource") == ref), [by_name[ref]], {ref: fk.ref_fields}) \
            .select("key").distinct().withColumn("_found", F.lit(True))
        # Resolve each distinct child key once, then flag the lines of keys without a parent.
        per_key = child.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).join(parent, "key", "left")
        orphans = _with_listed_keys(child, per_key.filter(F.col("_found").isNull()), ["key"])
        parts.append(orphans.select("resource", "line_no", F.lit(",".join(fk.fields)).alias("column"),
                                    F.lit("foreign-key").alias("error"), F.array_join("key", ",").alias("value")))
    if not parts:
        return lines.sparkSession.createDataFrame([], ERROR_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def empty_row_counts(lines: DataFrame) -> DataFrame:
    """Per resource: data lines kept and data lines dropped as empty."""
    framed = frame_lines(lines).filter(~F.col("is_header"))
    return framed.groupBy("resource").agg(
        F.count_if(~F.col("blank")).cast("bigint").alias("kept_rows"),
        F.count_if(F.col("blank")).cast("bigint").alias("empty_rows"),
    )


def _cell_errors(f: Field, c: Column) -> list[Column]:
    """Type, required, length and domain errors of one cell, each a struct or NULL."""
    errs = []
    if f.type != "string":
        errs.append(F.when((c != "") & ~valid_as(c, f.type), _err(f.name, "type", c)))
    if f.required:
        errs.append(F.when(c == "", _err(f.name, "required", F.lit(""))))
    if f.type == "string" and f.max_length is not None:
        errs.append(F.when(F.char_length(c) > f.max_length, _err(f.name, "max-length", c)))
    if f.pattern:
        errs.append(F.when((c != "") & ~c.rlike(f"^(?:{f.pattern})\\z"), _err(f.name, "pattern", c)))
    if f.enum is not None:
        errs.append(F.when((c != "") & ~c.isin(*f.enum), _err(f.name, "enum", c)))
    return errs


def all_errors(lines: DataFrame, resources: list[Resource], fkeys: list[ForeignKey]) -> DataFrame:
    """Every error of every check, with blank lines removed first.

    The lines are framed once and checkpointed; per resource one projection
    yields its structure and cell errors together, then the key checks add a
    grouped pass for primary keys and an anti-join per foreign key.
    """
    framed = _only(frame_lines(lines), resources)
    kept = framed.filter(F.col("is_header") | ~F.col("blank"))
    parts = []
    for r in resources:
        n = len(r.fields)
        header_bad = F.col("is_header") & (F.col("line") != r.header)
        data = ~F.col("is_header")
        kind = (
            F.when(header_bad, F.lit("header"))
            .when(data & (F.size("cells") < n), F.lit("missing-cell"))
            .when(data & (F.size("cells") > n), F.lit("extra-cell"))
        )
        structure = F.when(kind.isNotNull(), F.struct(F.lit(None).cast("string").alias("column"),
                                                      kind.alias("error"), F.col("line").alias("value")))
        cells = [e for i, f in enumerate(r.fields) for e in _cell_errors(f, cell(i))]
        guarded = [F.when(data, e) for e in cells]
        mine = kept.filter(F.col("resource") == r.name)
        parts.append(_explode_errors(mine, [structure, *guarded]))
    parts.append(check_unique(kept, resources))
    parts.append(check_foreign_keys(kept, resources, fkeys))
    return _union(parts, lines.sparkSession)


def validation_summary(lines: DataFrame, resources: list[Resource], fkeys: list[ForeignKey]) -> DataFrame:
    """Pass or fail per resource: data rows kept, error count, valid."""
    names = [r.name for r in resources]
    framed = materialize_framed(lines.filter(F.col("resource").isin(*names)))
    counts = empty_row_counts(framed)
    errors = all_errors(framed, resources, fkeys).groupBy("resource").agg(
        F.count(F.lit(1)).cast("bigint").alias("error_count"))
    spark = lines.sparkSession
    listed = spark.createDataFrame([(n,) for n in names], "resource string")
    out = listed.join(counts, "resource", "left").join(errors, "resource", "left")
    return out.select(
        "resource", F.coalesce("kept_rows", F.lit(0)).cast("bigint").alias("data_rows"),
        F.coalesce("error_count", F.lit(0)).cast("bigint").alias("error_count"),
        (F.coalesce("error_count", F.lit(0)) == 0).alias("valid"))


def parse_resource(lines: DataFrame, resource: Resource) -> DataFrame:
    """Typed rows of one resource: header skipped, blank lines dropped, cell i fills field i.

    Missing cells and empty text are NULL, as are cells that do not parse as
    their field's type; extra cells are ignored.  ``line_no`` identifies the line.
    """
    framed = frame_lines(lines.filter(F.col("resource") == resource.name))
    data = framed.filter(~F.col("is_header") & ~F.col("blank"))
    cols = [typed_value(cell(i), f).alias(f.name) for i, f in enumerate(resource.fields)]
    return data.select("line_no", *cols)


def fingerprints(lines: DataFrame, resources: list[Resource], fkeys: list[ForeignKey]) -> dict[str, str]:
    """Per resource, a text that changes with its lines, its parents' lines or its rules."""
    own = {r.resource: f"{r.n}:{r.h}" for r in lines.groupBy("resource").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).alias("h")).collect()}
    out = {}
    for r in resources:
        keys = [k for k in fkeys if k.resource == r.name]
        parts = [own.get(r.name), *(own.get(k.ref_resource or r.name) for k in keys), r, keys]
        out[r.name] = hashlib.sha256(repr(parts).encode("utf-8")).hexdigest()
    return out
