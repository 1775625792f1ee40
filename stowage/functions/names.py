"""Portable names for tables and columns.

The rule, in order: lowercase; space and '-' become '_', 'æ', 'ø', 'å' become
'ae', 'oe', 'aa' and '$' is deleted; a name that is a reserved word gets a
trailing '_'; a name longer than 30 characters, or one that repeats a name
already given to a smaller index in the same scope, keeps its first 25
characters and gets '_' plus its 1-based index.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Words that get a trailing underscore because target databases reserve them.
RESERVED_WORDS = (
    "column", "date", "function", "interval", "member", "notnull", "over", "percent",
    "public", "range", "schema", "sql", "start", "stored", "system", "transaction", "window",
)

MAX_NAME_LENGTH = 30
KEPT_PREFIX = 25


def base_name(name: Column) -> Column:
    """Steps 1 to 3 of the rule: case, characters and reserved words."""
    s = F.lower(name)
    s = F.replace(s, F.lit(" "), F.lit("_"))
    s = F.replace(s, F.lit("-"), F.lit("_"))
    s = F.replace(s, F.lit("æ"), F.lit("ae"))
    s = F.replace(s, F.lit("ø"), F.lit("oe"))
    s = F.replace(s, F.lit("å"), F.lit("aa"))
    s = F.replace(s, F.lit("$"), F.lit(""))
    return F.when(s.isin(*RESERVED_WORDS), F.concat(s, F.lit("_"))).otherwise(s)


def suffixed(base: Column, index: Column) -> Column:
    return F.concat(F.substring(base, 1, KEPT_PREFIX), F.lit("_"), index.cast("string"))


def portable_name(name: Column, index: Column, force_suffix: Column | None = None) -> Column:
    """The full rule for one name, given whether a collision forces the suffix."""
    b = base_name(name)
    needs = F.char_length(b) > MAX_NAME_LENGTH
    if force_suffix is not None:
        needs = needs | force_suffix
    return F.when(needs, suffixed(b, index)).otherwise(b)


def normalize_name_py(name: str, index: int, force_suffix: bool = False) -> str:
    """The same rule for one name on the driver (table metadata only)."""
    s = name.lower().replace(" ", "_").replace("-", "_")
    s = s.replace("æ", "ae").replace("ø", "oe").replace("å", "aa").replace("$", "")
    if s in RESERVED_WORDS:
        s += "_"
    if len(s) > MAX_NAME_LENGTH or force_suffix:
        s = f"{s[:KEPT_PREFIX]}_{index}"
    return s


def scoped_names(items: list[tuple[str, int]]) -> list[str]:
    """Portable names of ``(name, index)`` pairs of one scope, in index order.

    A name equal to one already given to a smaller index takes the suffix.
    """
    given: set[str] = set()
    out = {}
    for name, index in sorted(items, key=lambda x: x[1]):
        n = normalize_name_py(name, index)
        if n in given:
            n = normalize_name_py(name, index, force_suffix=True)
        given.add(n)
        out[(name, index)] = n
    return [out[i] for i in items]
