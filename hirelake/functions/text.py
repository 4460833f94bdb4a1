"""String column expressions: stripping, scrubbing, keys and keyword matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Every character Python's ``str.isspace`` accepts, so stripping matches
# ``str.strip()`` exactly (Spark's ``trim`` alone removes only the space
# character, and ``\\s`` misses several of them).
WS_CHARS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
# The same characters as a pattern. Naming each of them instead makes matching several times slower.
WS = r"[\p{IsWhite_Space}\x1C-\x1F]"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.trim(c, F.lit(WS_CHARS))


def collapse_spaces(c: Column) -> Column:
    """Squeeze runs of Unicode whitespace to one space and strip the ends."""
    return strip_unicode(F.regexp_replace(c, f"{WS}+", " "))


def split_words(c: Column) -> Column:
    """Split at runs of Unicode whitespace, without empty pieces."""
    return F.array_remove(F.split(c, f"{WS}+"), "")


# Characters a scrubbed skill keeps; everything else becomes a space.
SKILL_ALLOWED = "a-z0-9+#. /-"


def scrub_skill(c: Column) -> Column:
    """Replace each character outside the allowed set with a space, then
    lower-case. Capitals are replaced before lower-casing, as the dashboard
    does; stored skills are already lower case."""
    return F.lower(F.regexp_replace(c, f"[^{SKILL_ALLOWED}]", " "))


def clean_skill(c: Column) -> Column:
    """Scrub, collapse whitespace runs to one space and trim."""
    return F.trim(F.regexp_replace(scrub_skill(c), r"\s+", " "))


# Trailing words dropped from employer names when building a name key.
COMPANY_SUFFIXES = ["inc", "llc", "corp", "ltd", "co"]


def name_key(c: Column) -> Column:
    """Employer name key: lower-case, drop dots and commas, collapse spaces,
    then drop one trailing company suffix when more than one word remains."""
    base = collapse_spaces(F.regexp_replace(F.lower(c), "[.,]", ""))
    suffix = "|".join(COMPANY_SUFFIXES)
    return F.when(
        base.rlike(f" ({suffix})$"),
        F.regexp_replace(base, f" ({suffix})$", ""),
    ).otherwise(base)


def normalize_title(c: Column) -> Column:
    """Trim, collapse whitespace runs and lower-case."""
    return F.lower(collapse_spaces(c))


def like_pattern(keyword: str) -> str:
    """Turn a dashboard keyword into a contains-pattern for ``ilike``.

    ``%`` and ``_`` stay live wildcards. A backslash escapes ``%``, ``_`` or a
    backslash; any other backslash is dropped, as the database reads ``\\b``
    as ``b`` while Spark would reject the pattern."""
    out = []
    i = 0
    while i < len(keyword):
        ch = keyword[i]
        if ch == "\\":
            if i + 1 < len(keyword) and keyword[i + 1] in "%_\\":
                out.append(keyword[i:i + 2])
                i += 2
                continue
            i += 1  # dropped: "\\b" reads as "b"; a trailing one is dropped too
            continue
        out.append(ch)
        i += 1
    cleaned = "".join(out)
    return f"%{cleaned}%"


def matches_keyword(keyword: str, *cols: str) -> Column:
    """True when any of ``cols`` contains ``keyword`` ignoring case; an empty
    keyword matches everything. Null columns never match by themselves."""
    if keyword == "":
        return F.lit(True)
    pattern = like_pattern(keyword)
    cond = None
    for name in cols:
        term = F.coalesce(F.col(name).ilike(pattern), F.lit(False))
        cond = term if cond is None else (cond | term)
    return cond
