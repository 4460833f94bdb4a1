"""Column functions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from hirelake.functions.categories import BREAKDOWN_RULES, OVERVIEW_RULES, classify
from hirelake.functions.parse import (
    extract_skills,
    parse_salary,
    posting_date,
    qualifications_from_json_text,
)
from hirelake.functions.text import (
    clean_skill,
    collapse_spaces,
    like_pattern,
    name_key,
    scrub_skill,
    split_words,
    strip_unicode,
)


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_salary(spark):
    vals = ["85000", "85000.0", "41.5", " 85000 ", "-3836.8", "12.34565", "85k", "N/A", "", "abc", "1e3", None]
    got = one_col(spark, vals, parse_salary)
    assert got == [Decimal("85000.0000"), Decimal("85000.0000"), Decimal("41.5000"), Decimal("85000.0000"),
                   Decimal("-3836.8000"), Decimal("12.3457"), None, None, None, None, None, None]


def test_posting_date_takes_written_day(spark):
    vals = ["2025-01-01T06:01:29.000Z", "2025-01-02 17:14:31", "2025-03-01T23:30:00+05:00",
            "2025-02-30T00:00:00Z", "yesterday", "n/a", "", None]
    got = one_col(spark, vals, posting_date)
    assert got == [dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 3, 1), None, None, None, None, None]


def test_posting_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = one_col(spark, ["2025-07-18T23:30:00.000Z"], posting_date)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.date(2025, 7, 18)]


def skills_of(spark, highlights):
    return one_col(spark, highlights, lambda c: extract_skills(qualifications_from_json_text(c)))


def test_extract_skills_shapes(spark):
    # Made-up qualification payloads covering each shape the field takes.
    got = skills_of(spark, [
        '{"Qualifications": [" Python ", "python", "SQL", "Power BI", "", 7, null]}',
        '{"Qualifications": "- AWS - scikit-learn - PowerBI"}',
        '{"Qualifications": 5}',
        '{"Qualifications": {}}',
        '{"Qualifications": "[\\"z\\"]"}',
        '{"Benefits": ["x"]}',
        None,
        "not json",
        '{"Qualifications": ["\\tTableau\\t", "\\u00a0Excel\\u3000", "Résumé"]}',
    ])
    assert got == [
        ["power bi", "python", "sql"],
        ["aws", "learn", "powerbi", "scikit"],
        [], [], ['["z"]'], [], [], [],
        ["excel", "résumé", "tableau"],
    ]


def test_strip_and_collapse_unicode_space(spark):
    got = one_col(spark, ["  a\t b 　", "\x1c x \x1f"], strip_unicode)
    assert got == ["a\t b", "x"]
    got = one_col(spark, [" Acme   Corp\t"], collapse_spaces)
    assert got == ["Acme Corp"]


def test_words_part_at_every_white_space_character_and_no_other(spark):
    chars = [chr(i) for i in range(0x10000) if not 0xD800 <= i < 0xE000]
    got = one_col(spark, [f"a{c}b{c}" for c in chars], split_words)
    assert [c for c, words in zip(chars, got) if words == ["a", "b"]] == [c for c in chars if c.isspace()]


def test_scrub_replaces_before_lowercasing(spark):
    got = one_col(spark, ["C++", "c++, java", "Résumé review", "power bi"], scrub_skill)
    assert got == [" ++", "c++  java", "  sum  review", "power bi"]
    got = one_col(spark, ["c++, java", "  machine   learning "], clean_skill)
    assert got == ["c++ java", "machine learning"]


def test_classify_first_rule_wins(spark):
    vals = ["python and sql", "excellent", "laws", "powerbi", "power bi", "r", "deep learning"]
    over = one_col(spark, vals, lambda c: classify(c, OVERVIEW_RULES))
    brk = one_col(spark, vals, lambda c: classify(c, BREAKDOWN_RULES))
    assert over == ["Programming", "BI and viz", "Cloud", "Other", "BI and viz", "Other", "ML and AI"]
    assert brk == ["Programming", "BI and viz", "Cloud", "BI and viz", "BI and viz", "Other", "ML and AI"]


def test_like_pattern_keeps_wildcards_and_drops_stray_backslashes():
    assert like_pattern("data") == "%data%"
    assert like_pattern("d_ta") == "%d_ta%"
    assert like_pattern("%") == "%%%"
    assert like_pattern("a\\b") == "%ab%"
    assert like_pattern("50\\%") == "%50\\%%"
    assert like_pattern("end\\") == "%end%"


def test_keyword_filter_matches_like_the_dashboard(spark):
    from hirelake.operators.filters import JobFilter
    rows = [("1", "Data Analyst", None, None), ("2", "Nurse", "DATAWORKS", None),
            ("3", "Nurse", None, "Remote"), ("4", "d-ta", None, None), ("5", "ab", None, None)]
    df = spark.createDataFrame(rows, "job_id string, title string, company string, location string")

    def ids(kw):
        return sorted(r[0] for r in df.where(JobFilter(kw).keyword_condition()).collect())

    assert ids("data") == ["1", "2"]
    assert ids("d_ta") == ["1", "2", "4"]
    assert ids("") == ["1", "2", "3", "4", "5"]
    assert ids("a\\b") == ["5"]


def test_name_key(spark):
    got = one_col(spark, ["Acme, Inc.", "ACME  inc", "Acme", "Inc", "Blue Co. Ltd", None], name_key)
    assert got == ["acme", "acme", "acme", "inc", "blue co", None]


def python_skills(q):
    """The skill rule in plain Python, for comparison."""
    if isinstance(q, list):
        items = [x for x in q if isinstance(x, str)]
    elif isinstance(q, str):
        items = q.split("-")
    else:
        items = []
    return sorted({x.strip().lower() for x in items} - {""})


def test_extract_skills_matches_the_plain_rule_on_random_payloads(spark):
    import json
    import random
    rng = random.Random(29)
    # Made-up payloads: letters, accents, hyphens and the Unicode spaces
    # str.strip() removes, in every shape the field takes.
    alphabet = list("abcXYZ +#./") + ["-", "é", "Ü", "\t", "\n", " ", " ", "　", "\x1c", "​"]

    def word():
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8)))

    def payload():
        kind = rng.random()
        if kind < 0.5:
            return [rng.choice([word(), word(), rng.randint(-5, 5), None, 1.5, True]) for _ in range(rng.randint(0, 6))]
        if kind < 0.8:
            return word()
        return rng.choice([5, None, {}, {"a": "b"}, False])

    cases = [payload() for _ in range(600)]
    texts = [json.dumps({"Qualifications": q}) if rng.random() < 0.95 else json.dumps({"x": q}) for q in cases]
    got = skills_of(spark, texts)
    for text, g in zip(texts, got):
        q = json.loads(text).get("Qualifications")
        assert g == python_skills(q), (text, g)
