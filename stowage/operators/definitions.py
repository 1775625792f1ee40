"""Table definitions for the databases a copy may go to, from a source schema's catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stowage.operators import catalog

TARGETS = ("sqlite", "postgresql", "oracle")

#: JDBC type codes, and the column type each target has for them; ``{n}`` is the declared size.
COLUMN_TYPES = (
    ((1, 12, -15, -9, -8), ("varchar({n})", "varchar({n})", "varchar2({n})")),
    ((-1, -16, 2005, 2009, 2011), ("clob", "text", "clob")),
    ((-2, -3, -4, 2004), ("blob", "bytea", "blob")),
    ((-7, 16), ("boolean", "boolean", "integer")),
    ((-6, 4, 5), ("integer", "integer", "integer")),
    ((-5,), ("bigint", "bigint", "number")),
    ((2,), ("numeric", "numeric", "numeric")),
    ((3,), ("decimal", "decimal", "decimal")),
    ((7,), ("real", "real", "real")),
    ((6, 8), ("double precision", "double precision", "double precision")),
    ((91,), ("date", "date", "date")),
    ((92,), ("time", "time", "date")),
    ((93,), ("timestamp", "timestamp", "timestamp")),
)
#: Oracle has no text type with a length beyond this.
ORACLE_TEXT_LIMIT = 4000


def column_type(code: Column, size: Column, target: str) -> Column:
    """The type ``target`` gives a column of a JDBC type code; text without a size has no limit."""
    at = TARGETS.index(target)
    long_text = COLUMN_TYPES[1][1][at]
    out = F.when(F.lit(False), F.lit(""))
    for codes, names in COLUMN_TYPES:
        name = F.lit(names[at])
        if "{n}" in names[at]:
            name = F.when(size > 0, F.replace(name, F.lit("{n}"), size.cast("string"))).otherwise(F.lit(long_text))
            if target == "oracle":
                name = F.when(size > ORACLE_TEXT_LIMIT, F.lit(long_text)).otherwise(name)
        out = out.when(code.isin(*codes), name)
    return out


def table_definitions(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """One row per target and column of an included table; only key columns refuse NULL, whatever the source does."""
    fields = catalog.descriptor_columns(tables, columns)
    kind = F.explode(F.array(*(F.struct(F.lit(t).alias("target"), column_type(
        F.col("jdbc_data_type"), F.col("declared_size"), t).alias("column_type")) for t in TARGETS)))
    return fields.select("*", kind.alias("kind")).select(
        "kind.target", F.col("resource").alias("table_name"), F.col("field").alias("column_name"), "position",
        "kind.column_type", (~F.col("required")).alias("nullable"))


def _quoted(names: Column) -> Column:
    """A comma-joined list of names, each in double quotes."""
    return F.concat(F.lit('"'), F.replace(names, F.lit(","), F.lit('", "')), F.lit('"'))


def _references(fkeys: DataFrame) -> DataFrame:
    parent = F.when(F.col("ref_resource") == "", F.col("resource")).otherwise(F.col("ref_resource"))
    clause = F.concat(F.lit('constraint "'), F.col("constraint_name"), F.lit('" foreign key ('), _quoted(F.col("fields")),
                      F.lit(') references "'), parent, F.lit('" ('), _quoted(F.col("ref_fields")), F.lit(")"))
    return fkeys.select(F.col("resource").alias("table_name"), "constraint_name", clause.alias("clause"))


def table_statements(tables: DataFrame, columns: DataFrame, fkeys: DataFrame) -> DataFrame:
    """``(target, phase, table_name, statement)``: ``create`` statements run before the load, ``reference`` ones after it.

    SQLite cannot add a constraint to a table, so there the foreign keys stand
    in the create statement; it checks them only when asked to.
    """
    keys = catalog.descriptor_resources(tables, columns, fkeys).select(
        F.col("name").alias("table_name"), F.concat(F.lit("primary key ("), _quoted(F.col("primary_key")), F.lit(")")).alias("pk"))
    references = _references(catalog.descriptor_foreign_keys(tables, columns, fkeys))
    inline = references.groupBy("table_name").agg(F.sort_array(F.collect_list("clause")).alias("fks"))
    line = F.concat(F.lit('"'), F.col("column_name"), F.lit('" '), F.col("column_type"),
                    F.when(F.col("nullable"), F.lit("")).otherwise(F.lit(" not null")))
    lines = (table_definitions(tables, columns).groupBy("target", "table_name")
             .agg(F.sort_array(F.collect_list(F.struct("position", line.alias("line")))).alias("lines"))
             .join(keys, "table_name", "left").join(inline, "table_name", "left"))
    none = F.array().cast("array<string>")
    parts = F.concat(F.col("lines.line"), F.when(F.col("pk").isNotNull(), F.array("pk")).otherwise(none),
                     F.when(F.col("target") == "sqlite", F.coalesce("fks", none)).otherwise(none))
    create = lines.select("target", F.lit("create").alias("phase"), "table_name", F.concat(
        F.lit('create table "'), F.col("table_name"), F.lit('" ('), F.array_join(parts, ", "), F.lit(")")).alias("statement"))
    later = F.explode(F.array(*(F.lit(t) for t in TARGETS if t != "sqlite")))
    add = references.select(later.alias("target"), F.lit("reference").alias("phase"), "table_name", F.concat(
        F.lit('alter table "'), F.col("table_name"), F.lit('" add '), F.col("clause")).alias("statement"))
    return create.unionByName(add)


#: The marks that open and close a name on each database product.
NAME_QUOTES = {
    "sqlite": ('"', '"'), "h2": ('"', '"'), "postgresql": ('"', '"'), "oracle": ('"', '"'),
    "sqlserver": ("[", "]"), "access": ("[", "]"), "mysql": ("`", "`"),
}


def copy_statements(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Per database product and included table, the statement that reads it at its source and the one that loads its copy.

    Names keep their letters and stand in the product's own quotes, a closing mark inside a name doubled.
    A column whose portable name is another one is read under that name.
    """
    fields = (columns.join(catalog.included_tables(tables).select(F.col("source_name").alias("source_table"), "norm_name"), "source_table")
              .join(catalog.column_names(columns), ["source_table", "source_column"]))
    listed = fields.groupBy("source_table", "norm_name").agg(F.sort_array(F.collect_list(F.struct(
        "source_column_position", "source_column", "norm_column"))).alias("columns"))
    products = F.explode(F.array(*(F.struct(F.lit(p).alias("product"), F.lit(a).alias("opens"), F.lit(b).alias("closes"))
                                   for p, (a, b) in NAME_QUOTES.items())))
    quoted = lambda name: F.concat(F.col("opens"), F.replace(name, F.col("closes"), F.repeat("closes", 2)), F.col("closes"))
    read = lambda c: F.concat(quoted(c.source_column), F.when(
        F.lower(c.source_column) != F.lower(c.norm_column), F.concat(F.lit(" AS "), quoted(c.norm_column))).otherwise(""))
    joined = lambda make: F.array_join(F.transform("columns", make), ", ")
    return listed.select("*", products.alias("p")).select("*", "p.*").select(
        "product", F.col("norm_name").alias("table_name"),
        F.concat(F.lit("SELECT "), joined(read), F.lit(" FROM "), quoted(F.col("source_table"))).alias("select_statement"),
        F.concat(F.lit("INSERT INTO "), quoted(F.col("norm_name")), F.lit(" ("), joined(lambda c: quoted(c.norm_column)),
                 F.lit(") VALUES ("), joined(lambda c: F.lit("?")), F.lit(")")).alias("insert_statement"))
