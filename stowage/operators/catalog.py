"""Operators over a source schema's catalog: table, column and foreign-key
listings as read from JDBC metadata.

Expected columns (the JDBC metadata a copy records):

* tables: ``table_id`` (listing position), ``source_name``, ``table_type``,
  ``source_pk`` (comma-joined key columns), ``listed``, ``source_row_count``;
* columns: ``source_table``, ``source_column``, ``jdbc_data_type``,
  ``source_column_size``, ``source_column_position``;
* foreign keys: ``constraint_name``, ``key_seq``, ``source_table``,
  ``source_column``, ``source_ref_table``, ``source_ref_column``, ``is_enabled``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from stowage.functions import names, types
from stowage.operators import graph

TEXT_WIDTH_LIMIT = 4000


def normalize_in_scope(df: DataFrame, name: str, index: str, scope: list[str], out: str = "norm_name") -> DataFrame:
    """Add the portable name of ``name``; collisions are resolved within ``scope``.

    A name equal to one already given to a smaller index in the same scope
    takes the ``_<index>`` suffix, as does a name over 30 characters.
    """
    keyed = df.withColumn("_base", names.base_name(F.col(name)))
    long = F.char_length("_base") > names.MAX_NAME_LENGTH
    firsts = keyed.filter(~long).groupBy(*scope, "_base").agg(F.min(index).alias("_first"))
    keyed = keyed.join(firsts, [*scope, "_base"], "left")
    forced = long | (F.col(index) > F.col("_first"))
    keyed = keyed.withColumn("_forced", F.coalesce(forced, F.lit(False)))
    keyed = keyed.withColumn(
        "_pass1", F.when(F.col("_forced"), names.suffixed(F.col("_base"), F.col(index))).otherwise(F.col("_base")))
    # A plain name can still equal a suffixed name given to a smaller index.
    taken = keyed.filter("_forced").select(*scope, F.col("_pass1").alias("_taken"), F.col(index).alias("_taken_at"))
    clash = (
        keyed.filter(~F.col("_forced")).alias("k")
        .join(taken.alias("t"), [F.col(f"k.{s}") == F.col(f"t.{s}") for s in scope]
              + [F.col("k._pass1") == F.col("t._taken"), F.col("t._taken_at") < F.col(f"k.{index}")], "left_semi")
        .select(*scope, index).withColumn("_clash", F.lit(True))
    )
    keyed = keyed.join(clash, [*scope, index], "left")
    final = F.when(F.col("_clash"), names.suffixed(F.col("_base"), F.col(index))).otherwise(F.col("_pass1"))
    return keyed.withColumn(out, final).drop("_base", "_first", "_forced", "_pass1", "_clash")


def table_names(tables: DataFrame) -> DataFrame:
    """``(source_name, norm_name)`` of every catalog table; all tables are one scope."""
    t = tables.select("source_name", "table_id").withColumn("_scope", F.lit(0))
    return normalize_in_scope(t, "source_name", "table_id", ["_scope"]).select("source_name", "norm_name")


def column_names(columns: DataFrame) -> DataFrame:
    """``(source_table, source_column, norm_column)``; each table's columns are one scope."""
    c = columns.select("source_table", "source_column", "source_column_position")
    return normalize_in_scope(c, "source_column", "source_column_position", ["source_table"], "norm_column").select(
        "source_table", "source_column", "norm_column")


def normalize_names(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Portable names of every catalog table and column."""
    t = table_names(tables).select(
        F.lit("table").alias("kind"), F.col("source_name").alias("source_table"),
        F.lit(None).cast("string").alias("source_column"), "norm_name")
    c = column_names(columns).select(
        F.lit("column").alias("kind"), "source_table", "source_column", F.col("norm_column").alias("norm_name"))
    return t.unionByName(c)


def conform_types(columns: DataFrame) -> DataFrame:
    """Portable package type of every column; an unknown JDBC code fails the job."""
    code = F.col("jdbc_data_type")
    return columns.select(
        "source_table", "source_column", code.cast("int").alias("jdbc_data_type"),
        types.package_type(code).alias("package_type"),
        types.is_binary(code).alias("is_binary"), types.is_lob(code).alias("is_lob"))


def null_blobs(columns: DataFrame) -> DataFrame:
    """Which columns are emptied when binary data is switched off."""
    return columns.select("source_table", "source_column", types.is_binary(F.col("jdbc_data_type")).alias("blanked"))


def included_tables(tables: DataFrame) -> DataFrame:
    """Base tables chosen by the user that hold rows, with their portable names."""
    inc = tables.filter(
        (F.col("table_type") == "TABLE") & F.col("listed") & (F.col("source_row_count") > 0))
    return inc.join(table_names(tables), "source_name")


def _pk_columns(inc: DataFrame) -> DataFrame:
    """``(source_name, pk_pos, source_column)`` of each included table's primary key."""
    return inc.select("source_name", F.posexplode(F.split("source_pk", ",")).alias("pk_pos", "source_column")) \
        .withColumn("source_column", F.trim("source_column"))


def descriptor_columns(tables: DataFrame, columns: DataFrame, widths: DataFrame | None = None) -> DataFrame:
    """Every column of an included table with its portable name, type, width and key flag.

    ``widths`` (``source_table, source_column, max_chars``) holds measured text
    widths; it replaces declared widths above 4000.  ``declared_size`` is kept
    for checks that fall back on the declaration.
    """
    inc = included_tables(tables)
    cols = columns.join(column_names(columns), ["source_table", "source_column"])
    pk = _pk_columns(inc).select(F.col("source_name").alias("source_table"), "source_column",
                                 F.lit(True).alias("_in_pk")).distinct()
    df = (
        inc.select(F.col("source_name").alias("source_table"), F.col("norm_name").alias("resource"))
        .join(cols, "source_table")
        .join(pk, ["source_table", "source_column"], "left")
    )
    code = F.col("jdbc_data_type")
    size = F.col("source_column_size")
    measured = F.lit(None).cast("int")
    if widths is not None:
        df = df.join(widths.select("source_table", "source_column", F.col("max_chars").alias("_measured")),
                     ["source_table", "source_column"], "left")
        measured = F.when(F.col("_measured") > 0, F.col("_measured"))
    max_length = F.when(types.is_text(code) & (size <= TEXT_WIDTH_LIMIT), size).when(types.is_text(code), measured)
    return df.select(
        "resource", F.col("norm_column").alias("field"),
        F.col("source_column_position").cast("int").alias("position"),
        types.package_type(code).alias("type"), code.cast("string").alias("jdbc_type"),
        F.col("source_column").alias("db_column_name"), max_length.cast("int").alias("max_length"),
        F.coalesce(F.col("_in_pk"), F.lit(False)).alias("required"),
        "source_table", size.cast("int").alias("declared_size"), code.cast("int").alias("jdbc_data_type"),
    )


def descriptor_fields(tables: DataFrame, columns: DataFrame, widths: DataFrame | None = None) -> DataFrame:
    """The field list of the package descriptor."""
    return descriptor_columns(tables, columns, widths).select(
        "resource", "field", "position", "type", "jdbc_type", "db_column_name", "max_length", "required")


def descriptor_foreign_keys(tables: DataFrame, columns: DataFrame, fkeys: DataFrame) -> DataFrame:
    """Foreign keys of the package: whole constraints, all rows enabled, both ends included.

    ``ref_resource`` is empty text for a key to its own table; ``fields`` and
    ``ref_fields`` follow ``key_seq``.
    """
    inc = included_tables(tables).select("source_name", "norm_name")
    cn = column_names(columns)
    child_cols = cn.select("source_table", "source_column", F.col("norm_column").alias("field"))
    ref_cols = cn.select(F.col("source_table").alias("source_ref_table"),
                         F.col("source_column").alias("source_ref_column"), F.col("norm_column").alias("ref_field"))
    rows = (
        fkeys.join(child_cols, ["source_table", "source_column"], "left")
        .join(ref_cols, ["source_ref_table", "source_ref_column"], "left")
        .withColumn("field", F.coalesce("field", names.base_name(F.col("source_column"))))
        .withColumn("ref_field", F.coalesce("ref_field", names.base_name(F.col("source_ref_column"))))
    )
    per_key = rows.groupBy("constraint_name").agg(
        F.bool_and("is_enabled").alias("enabled"),
        F.min("source_table").alias("source_table"), F.min("source_ref_table").alias("source_ref_table"),
        F.sort_array(F.collect_list(F.struct("key_seq", "field", "ref_field"))).alias("cols"),
    )
    return (
        per_key.filter("enabled")
        .join(inc.select(F.col("source_name").alias("source_table"), F.col("norm_name").alias("resource")),
              "source_table")
        .join(inc.select(F.col("source_name").alias("source_ref_table"), F.col("norm_name").alias("_ref")),
              "source_ref_table")
        .select(
            "constraint_name", "resource",
            F.array_join(F.transform("cols", lambda x: x["field"]), ",").alias("fields"),
            F.when(F.col("source_table") == F.col("source_ref_table"), F.lit("")).otherwise(F.col("_ref"))
            .alias("ref_resource"),
            F.array_join(F.transform("cols", lambda x: x["ref_field"]), ",").alias("ref_fields"),
        )
    )


def descriptor_resources(tables: DataFrame, columns: DataFrame, fkeys: DataFrame) -> DataFrame:
    """The resource list of the package: path, primary key and parent tables."""
    inc = included_tables(tables)
    cn = column_names(columns)
    pk = (
        _pk_columns(inc).join(cn.withColumnRenamed("source_table", "source_name"), ["source_name", "source_column"],
                              "left")
        .groupBy("source_name").agg(F.sort_array(F.collect_list(F.struct("pk_pos", "norm_column"))).alias("pk"))
        .select("source_name", F.array_join(F.transform("pk", lambda x: x["norm_column"]), ",").alias("primary_key"))
    )
    fks = descriptor_foreign_keys(tables, columns, fkeys)
    deps = (
        fks.filter(F.col("ref_resource") != "")
        .groupBy(F.col("resource").alias("norm_name"))
        .agg(F.array_join(F.sort_array(F.collect_set("ref_resource")), ",").alias("deps"))
    )
    return inc.join(pk, "source_name", "left").join(deps, "norm_name", "left").select(
        F.col("norm_name").alias("name"),
        F.concat(F.lit("data/"), F.col("norm_name"), F.lit(".tsv")).alias("path"),
        F.col("source_name").alias("db_table_name"),
        F.when(F.col("source_pk").isNotNull(), F.col("primary_key")).alias("primary_key"),
        F.coalesce(F.col("deps"), F.col("norm_name")).alias("db_table_deps"),
    )


def reconcile(source: DataFrame, target_counts: DataFrame) -> DataFrame:
    """Per source table: ``missing``, ``differs`` or ``copied``, by row counts only.

    ``source`` has ``table_name, source_rows``; ``target_counts`` has
    ``table_name, target_rows``.
    """
    joined = source.join(target_counts, "table_name", "left")
    status = (
        F.when(F.col("target_rows").isNull(), F.lit("missing"))
        .when(F.col("target_rows") != F.col("source_rows"), F.lit("differs"))
        .otherwise(F.lit("copied"))
    )
    return joined.select("table_name", F.col("source_rows").cast("bigint"), F.col("target_rows").cast("bigint"),
                         status.alias("status"))


def enabled_constraints(fkeys: DataFrame, dropped: Iterable[str] = ()) -> DataFrame:
    """Table-to-table edges of constraints whose rows are all enabled."""
    per_key = fkeys.groupBy("constraint_name").agg(
        F.bool_and("is_enabled").alias("enabled"), F.min("source_table").alias("child"),
        F.min("source_ref_table").alias("parent"))
    dropped = list(dropped)
    kept = per_key.filter("enabled")
    if dropped:
        kept = kept.filter(~F.col("constraint_name").isin(*dropped))
    return kept.select("constraint_name", "child", "parent")


def load_order(tables: DataFrame, fkeys: DataFrame, dropped: Iterable[str] = ()) -> DataFrame:
    """Level and load position of each included table, parents first.

    ``deps_order`` numbers tables by level, then portable name.  Raises
    ``graph.CycleError`` if a cycle remains after dropping constraints.
    """
    inc = included_tables(tables)
    names_by_source = inc.select("source_name", "norm_name")
    edges = (
        enabled_constraints(fkeys, dropped)
        .join(names_by_source.select(F.col("source_name").alias("child"), F.col("norm_name").alias("c")), "child")
        .join(names_by_source.select(F.col("source_name").alias("parent"), F.col("norm_name").alias("p")), "parent")
        .select(F.col("c").alias("child"), F.col("p").alias("parent"))
    )
    levels = graph.dependency_levels(inc.select(F.col("norm_name").alias("node")), edges)
    from stowage.operators.rows import with_row_id

    ordered = with_row_id(levels, ["level", "node"], name="deps_order")
    return ordered.select(F.col("node").alias("table_name"), F.col("level").cast("int"),
                          F.col("deps_order").cast("int"))


def table_cycles(fkeys: DataFrame) -> DataFrame:
    """Tables on foreign-key cycles (enabled rows, self-references ignored)."""
    edges = fkeys.filter("is_enabled").select(F.col("source_table").alias("child"),
                                              F.col("source_ref_table").alias("parent"))
    return graph.find_cycles(edges).select(F.col("node").alias("table_name"), "cycle_id")


def harmonize_key_widths(columns: DataFrame, fkeys: DataFrame) -> DataFrame:
    """Both ends of every enabled foreign key take the largest declared width of
    the columns linked to them, through chains of keys."""
    en = fkeys.filter("is_enabled")
    a = F.struct(F.col("source_table").alias("t"), F.col("source_column").alias("c"))
    b = F.struct(F.col("source_ref_table").alias("t"), F.col("source_ref_column").alias("c"))
    edges = en.select(a.alias("a"), b.alias("b"))
    values = columns.select(F.struct(F.col("source_table").alias("t"), F.col("source_column").alias("c")).alias("node"),
                            F.col("source_column_size").alias("value"))
    res = graph.component_max(values, edges)
    return res.select(F.col("node.t").alias("source_table"), F.col("node.c").alias("source_column"),
                      F.col("value").cast("int").alias("width"))
