"""Coercion of free text to typed values for loading."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Text read as true, compared case-insensitively and untrimmed.
TRUE_WORDS = ("true", "1", "yes", "si", "y", "s")

_HOUR = "([01][0-9]|2[0-3])"
_MIN_SEC = "[0-5][0-9]"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_DATE_OR_DATETIME = (
    f"^({_DATE})([ T]{_HOUR}:{_MIN_SEC}:{_MIN_SEC}(\\.[0-9]+)?(Z|[+-]{_HOUR}:{_MIN_SEC})?)?\\z"
)


def to_boolean(c: Column) -> Column:
    """True for the words in TRUE_WORDS in any letter case, false for other text."""
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(F.lower(c).isin(*TRUE_WORDS))


def real_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a date, NULL unless it names a real calendar day."""
    return F.try_to_date(text, "yyyy-MM-dd")


def to_date_iso(c: Column) -> Column:
    """The calendar date written in ISO 8601 date or date-time text.

    Accepts ``yyyy-MM-dd``, optionally followed by a space or 'T', ``HH:mm:ss``,
    a fraction and 'Z' or an offset.  The date as written is kept and the
    offset ignored; anything else, or a day that does not exist, gives NULL.
    """
    date_text = F.regexp_extract(c, _ISO_DATE_OR_DATETIME, 1)
    return F.when(c.rlike(_ISO_DATE_OR_DATETIME), real_date(date_text)).otherwise(F.lit(None).cast("date"))


# Date and time layouts tried in order when text is coerced to a timestamp.
DATETIME_PATTERNS = ("yyyy-MM-dd HH:mm:ss.SSSSSS", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "HH:mm:ss")
_FRACTION = "^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\\.([0-9]{1,6})\\z"
_ISO_DATETIME = (
    f"^({_DATE})[ T]({_HOUR}:{_MIN_SEC}:{_MIN_SEC})(\\.[0-9]+)?(Z|[+-]{_HOUR}:?{_MIN_SEC})?\\z"
)


def to_timestamp_any(c: Column) -> Column:
    """Text as a timestamp without time zone, by the first layout that fits.

    Tries ``yyyy-MM-dd HH:mm:ss.ffffff``, ``yyyy-MM-dd HH:mm:ss``,
    ``yyyy-MM-dd`` and ``HH:mm:ss`` (on 1900-01-01), then ISO 8601 with 'T'
    or a space, a fraction and an offset; the wall-clock time as written is
    kept and the offset ignored.  Anything else gives NULL.
    """
    padded = F.when(c.rlike(_FRACTION), F.concat(F.regexp_extract(c, _FRACTION, 1), F.lit("."),
                                                 F.rpad(F.regexp_extract(c, _FRACTION, 2), 6, "0")))
    tries = [F.try_to_timestamp(padded, F.lit(DATETIME_PATTERNS[0]))]
    tries += [F.try_to_timestamp(c, F.lit(p)) for p in DATETIME_PATTERNS[1:3]]
    tries.append(F.try_to_timestamp(F.concat(F.lit("1900-01-01 "), c), F.lit("yyyy-MM-dd HH:mm:ss")))
    iso = F.concat(F.regexp_extract(c, _ISO_DATETIME, 1), F.lit(" "), F.regexp_extract(c, _ISO_DATETIME, 2))
    tries.append(F.when(c.rlike(_ISO_DATETIME), F.try_to_timestamp(iso, F.lit("yyyy-MM-dd HH:mm:ss"))))
    return F.coalesce(*[t.cast("timestamp_ntz") for t in tries])


def to_integer(c: Column) -> Column:
    """Whole numbers (also written with a zero fraction, as '3.0') as bigint; other text NULL."""
    d = c.try_cast("decimal(38,10)")
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def coerce(c: Column, kind: str) -> Column:
    """``c`` coerced to ``kind``: str, int, float, bool, date, datetime, or a datetime pattern."""
    if kind == "str":
        return c.cast("string")
    if kind == "int":
        return to_integer(c)
    if kind == "float":
        return c.try_cast("double")
    if kind == "bool":
        return to_boolean(c)
    if kind == "date":
        return F.coalesce(to_date_iso(c), to_timestamp_any(c).cast("date"))
    if kind == "datetime":
        return to_timestamp_any(c)
    return F.try_to_timestamp(c, F.lit(kind)).cast("timestamp_ntz")


def coerce_values(df, types: dict[str, str]):
    """``df`` with the named text columns coerced; NULL stays NULL, unparsable text gives NULL."""
    return df.select(*[
        coerce(F.col(f"`{n}`"), types[n]).alias(n) if n in types else F.col(f"`{n}`") for n in df.columns
    ])
