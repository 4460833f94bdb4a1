"""Skill categories: the dashboard's rule lists and category descriptions.

Matching is unanchored and by first rule: a skill belongs to the first
category one of whose terms occurs in it, else to ``Other``. The overview and
the breakdown use slightly different rule lists (the breakdown also accepts
``powerbi``); both are kept and neither result is derived from the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OTHER = "Other"

# Overview rules, in priority order: (category, regex alternatives).
OVERVIEW_RULES: list[tuple[str, list[str]]] = [
    ("Programming", ["python", "pandas", "numpy", "sklearn"]),
    ("Databases", ["sql", "postgres", "mysql", "snowflake"]),
    ("BI and viz", ["tableau", "excel", "power bi"]),
    ("Cloud", ["aws", "azure", "gcp"]),
    ("Data platform", ["spark", "airflow", "kubernetes", "docker", "hadoop"]),
    ("ML and AI", ["nlp", "machine learning", "deep learning"]),
]

# Breakdown rules: the same, except that BI also matches "powerbi".
BREAKDOWN_RULES: list[tuple[str, list[str]]] = [
    (name, ["tableau", "excel", "power ?bi"] if name == "BI and viz" else terms)
    for name, terms in OVERVIEW_RULES
]

# Our one-line description of each category, written from its rule terms.
DEFINITIONS: list[tuple[str, str]] = [
    ("Programming", "Python and its data libraries: pandas, NumPy, scikit-learn (sklearn)"),
    ("Databases", "SQL and database systems: PostgreSQL, MySQL, Snowflake"),
    ("BI and viz", "Reporting and visualization tools: Tableau, Excel, Power BI"),
    ("Cloud", "Public cloud platforms: AWS, Azure, GCP"),
    ("Data platform", "Processing and orchestration: Spark, Airflow, Kubernetes, Docker, Hadoop"),
    ("ML and AI", "Machine learning, deep learning and NLP"),
    (OTHER, "Items matching no other category"),
]


def classify(s: Column, rules: Sequence[tuple[str, Sequence[str]]] = OVERVIEW_RULES) -> Column:
    """Category of a scrubbed, lower-case skill: the first matching rule."""
    expr = None
    for name, terms in rules:
        cond = s.rlike("|".join(terms))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(OTHER))


def category_definitions(spark: SparkSession) -> DataFrame:
    """The seven categories and their descriptions, a fixed seven-row table."""
    return spark.createDataFrame(DEFINITIONS, "category string, description string")
