"""Parsing of delivered values: salary text, posting dates and skill lists.

All parsing is null-safe and never raises, so one bad value nulls only itself
and never fails a task under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.functions.text import strip_unicode

# Decimal numbers as delivered: optional sign, digits with an optional
# fraction, or a bare fraction. "85k", "N/A", "" and exponents are not numbers.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def is_decimal_text(c: Column) -> Column:
    return strip_unicode(c).rlike(DECIMAL_TEXT)


def parse_salary(c: Column) -> Column:
    """Salary text as DECIMAL(18,4), rounded half up; null when not a number."""
    return F.when(is_decimal_text(c), strip_unicode(c).try_cast(schemas.SALARY))


def parse_salary_double(c: Column) -> Column:
    """Salary text as a double; null when not a number."""
    return F.when(is_decimal_text(c), strip_unicode(c).try_cast("double"))


def posting_day_text_valid(c: Column) -> Column:
    """True when the first 10 characters read as a yyyy-mm-dd calendar date."""
    day = F.substring(c, 1, 10)
    return day.rlike(ISO_DAY) & day.try_cast("date").isNotNull()


def posting_date(c: Column) -> Column:
    """The calendar date written in a timestamp's first 10 characters.

    No zone shift is applied, so the result never depends on the session zone;
    invalid or absent values give null."""
    day = F.substring(c, 1, 10)
    return F.when(day.rlike(ISO_DAY), day.try_cast("date"))


def salary_midpoint(lo: Column, hi: Column) -> Column:
    """Unrounded mean of the two bounds, DECIMAL(21,6)."""
    return ((lo + hi) / F.lit(2)).cast(schemas.AVG_SALARY)


# --- VARIANT helpers -------------------------------------------------------


def _vtype(v: Column) -> Column:
    """Type name of a VARIANT value (STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, ARRAY<...>, OBJECT<...>); null for SQL null."""
    return F.schema_of_variant(v)


def whole_json(text: Column) -> Column:
    """A text that is exactly one JSON value, as VARIANT; null otherwise. Steps
    that use it are marked :func:`reads_json`.

    ``try_parse_json`` stops after the first value. The text is therefore read as
    the first of two array elements; the second is its own digest, which no text
    can hold, so anything behind the value shows."""
    mark = F.sha2(text, 256)
    parts = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))), "$", "array<variant>")
    alone = (F.size(parts) == 2) & (F.try_variant_get(F.try_element_at(parts, F.lit(2)), "$", "string") == mark)
    return F.when(alone, F.try_element_at(parts, F.lit(1)))


_REPEATED_MEMBERS = "spark.sql.variant.allowDuplicateKeys"


def reads_json(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Marks a step on a DataFrame that parses JSON texts. An object in them may
    repeat a member name (the last one counts) whatever the session's setting is.
    Spark reads that setting when the step is planned; it is put back afterwards."""
    @wraps(step)
    def planned(rows: DataFrame, *args, **options) -> DataFrame:
        conf = rows.sparkSession.conf
        before = conf.get(_REPEATED_MEMBERS)
        conf.set(_REPEATED_MEMBERS, "true")
        try:
            return step(rows, *args, **options)
        finally:
            conf.set(_REPEATED_MEMBERS, before)
    return planned


def member(v: Column, path: str) -> Column:
    """A member of a VARIANT object as VARIANT, null when absent."""
    return F.try_variant_get(v, path, "variant")


def variant_text(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(_vtype(v) == "STRING", F.try_variant_get(v, "$", "string"))


def is_json_number(v: Column) -> Column:
    t = _vtype(v)
    return (t == "BIGINT") | (t == "INT") | (t == "SMALLINT") | (t == "TINYINT") | \
        (t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL")


def variant_salary_text(v: Column) -> Column:
    """Salary as text from a JSON number or a JSON string; else null. A number
    written with an exponent is spelled out, so it reads like any other."""
    spelled_out = F.try_variant_get(v, "$", "double").try_cast("decimal(38,8)").cast("string")
    return (
        F.when(_vtype(v).isin("DOUBLE", "FLOAT"), spelled_out)
        .when(is_json_number(v), F.try_variant_get(v, "$", "string"))
        .when(_vtype(v) == "STRING", F.try_variant_get(v, "$", "string"))
    )


def is_object(v: Column) -> Column:
    return F.coalesce(_vtype(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(_vtype(v).startswith("ARRAY"), F.lit(False))


def qualifications_from_json_text(highlights: Column) -> Column:
    """The ``Qualifications`` member of a JSON-object text, as VARIANT."""
    return member(whole_json(highlights), "$.Qualifications")


def extract_skills(q: Column) -> Column:
    """Normalized skill list from a ``Qualifications`` VARIANT.

    An array gives its string items and drops every other item; a string is
    split at every hyphen; anything else gives an empty list. Items are
    stripped of Unicode whitespace and lower-cased, blanks are dropped, and
    the list is de-duplicated and sorted by code point."""
    t = _vtype(q)
    items = (
        F.when(
            t.startswith("ARRAY"),
            F.transform(
                F.try_variant_get(q, "$", "array<variant>"),
                lambda x: variant_text(x),
            ),
        )
        .when(t == "STRING", F.split(F.try_variant_get(q, "$", "string"), "-"))
        .otherwise(F.array().cast("array<string>"))
    )
    cleaned = F.transform(items, lambda s: F.lower(strip_unicode(s)))
    kept = F.filter(cleaned, lambda s: s.isNotNull() & (s != F.lit("")))
    return F.coalesce(F.array_sort(F.array_distinct(kept)), F.array().cast("array<string>"))
