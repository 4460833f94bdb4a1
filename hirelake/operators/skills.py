"""Skill demand by category: the dashboard's overview, breakdown and report,
plus salary and demand views built on the same categories.

Skills are classified on the skills side and reduced to distinct
``(job_id, category)`` pairs before they meet the filtered postings, so the
join carries as few rows as possible. Distinct counts per category are planned
by Spark as a two-level aggregation keyed on ``(category, job_id)`` first,
which keeps the seven hot category keys from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.categories import (
    BREAKDOWN_RULES,
    OVERVIEW_RULES,
    category_definitions,
    classify,
)
from hirelake.functions.text import clean_skill, collapse_spaces, scrub_skill
from hirelake.operators.filters import JobFilter
from hirelake.operators.quality import PLACEHOLDER_SKILL
from hirelake.session import ensure_checkpoint_dir

# Stop terms: a cleaned skill containing any of them is not a skill.
STOP_TERMS = [
    "clearance", "drug", "background", "screen",
    "communication", "writing", "years", "degree",
]


def passing_ids(jobs: DataFrame, flt: JobFilter) -> DataFrame:
    """Distinct ids of postings that pass the filter."""
    return flt.apply(jobs).select("job_id").distinct()


def skills_in_scope(skills: DataFrame, jobs: DataFrame, flt: JobFilter) -> DataFrame:
    """Skill rows, repeats kept, whose posting passes the filter (semi-join)."""
    return skills.join(passing_ids(jobs, flt), "job_id", "left_semi")


def overview_rows(skills: DataFrame) -> DataFrame:
    """Skill rows with an id as ``job_id, cat`` under the overview's rules."""
    return (
        skills.where(F.col("job_id").isNotNull())
        .select("job_id", classify(scrub_skill(F.col("skill")), OVERVIEW_RULES).alias("cat"))
    )


def overview_pairs(skills: DataFrame) -> DataFrame:
    """Distinct ``(job_id, cat)`` pairs under the overview's rules."""
    return overview_rows(skills).distinct()


def overview_counts(in_scope: DataFrame) -> DataFrame:
    """Distinct postings per overview category of in-scope skill rows."""
    return (
        overview_pairs(in_scope)
        .groupBy("cat")
        .agg(F.count(F.lit(1)).alias("c"))
    )


def skill_categories(jobs: DataFrame, skills: DataFrame, flt: JobFilter) -> DataFrame:
    """Distinct passing postings per overview category, most first. The
    semi-join comes first, so the (posting, category) de-duplication reuses
    its partitioning on ``job_id``."""
    return (
        overview_counts(skills_in_scope(skills, jobs, flt))
        .orderBy(F.col("c").desc(), F.col("cat"))
    )


def has_skill_shape(skill: Column) -> Column:
    """Whether a cleaned skill has 1 to 4 words and 2 to 50 characters."""
    return (skill != "") & F.size(F.split(skill, " ")).between(1, 4) & F.length(skill).between(2, 50)


def holds_stop_term(skill: Column) -> Column:
    """Whether a cleaned skill contains any stop term."""
    return skill.rlike("|".join(STOP_TERMS))


def filter_skill_shape(rows: DataFrame) -> DataFrame:
    """Keep rows whose cleaned skill has the shape of one."""
    return rows.where(has_skill_shape(F.col("skill")))


def filter_skill_stop_terms(rows: DataFrame) -> DataFrame:
    """Drop cleaned skills containing any stop term."""
    return rows.where(~holds_stop_term(F.col("skill")))


def breakdown_of(in_scope: DataFrame) -> DataFrame:
    """In-scope skill rows cleaned, shape- and stop-term-filtered and
    classified under the breakdown's rules: ``job_id, skill, cat``."""
    rows = in_scope.select("job_id", clean_skill(F.col("skill")).alias("skill"))
    return (
        filter_skill_stop_terms(filter_skill_shape(rows))
        .withColumn("cat", classify(F.col("skill"), BREAKDOWN_RULES))
    )


def breakdown_rows(jobs: DataFrame, skills: DataFrame, flt: JobFilter) -> DataFrame:
    """Breakdown rows of the skills of passing postings."""
    return breakdown_of(skills_in_scope(skills, jobs, flt))


def category_skill_counts(jobs: DataFrame, skills: DataFrame, flt: JobFilter) -> DataFrame:
    """Rows per (category, cleaned skill): the unbounded skill list."""
    return breakdown_rows(jobs, skills, flt).groupBy("cat", "skill").agg(F.count(F.lit(1)).alias("c"))


def category_measures(in_scope: DataFrame) -> DataFrame:
    """Everything the category tables show, from one pass over in-scope skill
    rows. Per category ``cat``:

    - ``c``: distinct postings under the overview's rules
    - ``postings``, ``occurrences``: distinct postings and skill rows under the
      breakdown's rules, null where the breakdown lacks the category
    - ``included_skills``: its skills as ``skill (count)``, by count descending
      then skill

    Each row counts toward three items: its posting under either rules and its
    skill. Items are counted before they meet by category, so the few
    categories never gather raw rows."""
    cleaned = in_scope.select("job_id", "skill", clean_skill(F.col("skill")).alias("cleaned"))
    listed = has_skill_shape(F.col("cleaned")) & ~holds_stop_term(F.col("cleaned"))
    rows = cleaned.select(
        "job_id", "cleaned", classify(scrub_skill(F.col("skill")), OVERVIEW_RULES).alias("overview"),
        F.when(listed, classify(F.col("cleaned"), BREAKDOWN_RULES)).alias("breakdown"))

    def item(kind: str, cat: str, value: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(cat).alias("cat"), F.col(value).alias("item"))

    counted = (
        rows.select(F.inline(F.array(item("overview", "overview", "job_id"), item("posting", "breakdown", "job_id"),
                                     item("skill", "breakdown", "cleaned"))))
        .where(F.col("cat").isNotNull())
        .groupBy("kind", "cat", "item").agg(F.count(F.lit(1)).alias("n"))
    )
    known = F.col("item").isNotNull()
    occurrences = F.sum(F.when(F.col("kind") == "skill", F.col("n")))
    return counted.groupBy("cat").agg(
        F.count_if((F.col("kind") == "overview") & known).alias("c"),
        F.when(occurrences.isNotNull(), F.count_if((F.col("kind") == "posting") & known)).alias("postings"),
        occurrences.alias("occurrences"),
        F.expr("listagg(CASE WHEN kind = 'skill' THEN concat(item, ' (', n, ')') END, ', ') "
               "WITHIN GROUP (ORDER BY n DESC, item)").alias("included_skills"),
    )


def attach_definitions(rows: DataFrame) -> DataFrame:
    """Each ``cat`` row with its category description (seven fixed rows,
    broadcast)."""
    defs = F.broadcast(category_definitions(rows.sparkSession))
    return rows.join(defs, F.col("cat") == F.col("category"), "left")


def align_breakdown(measures: DataFrame) -> DataFrame:
    """The overview's categories with the breakdown's measures; nothing when
    the breakdown is empty. The window spans the few categories only."""
    any_breakdown = F.count("occurrences").over(Window.partitionBy())
    return measures.withColumn("_any", any_breakdown).where((F.col("_any") > 0) & (F.col("c") > 0)).drop("_any")


def join_job_skills(skills: DataFrame, filtered_jobs: DataFrame) -> DataFrame:
    """Skill rows joined to the filtered postings' distinct ids."""
    return skills.join(filtered_jobs.select("job_id").distinct(), "job_id")


def category_breakdown(jobs: DataFrame, skills: DataFrame, flt: JobFilter) -> DataFrame:
    """Per breakdown category: distinct postings, skill rows and the counted
    skill list ``skill (count)`` ordered by count descending, then skill."""
    return (
        category_measures(skills_in_scope(skills, jobs, flt))
        .where(F.col("occurrences").isNotNull()).drop("c")
        .orderBy(F.col("postings").desc(), F.col("occurrences").desc(), F.col("cat"))
    )


def category_report(jobs: DataFrame, skills: DataFrame, flt: JobFilter) -> DataFrame:
    """Overview categories, in overview order, with the breakdown's measures
    (null where the breakdown lacks the category) and each category's
    description. An empty breakdown gives no rows."""
    return (
        attach_definitions(align_breakdown(category_measures(skills_in_scope(skills, jobs, flt))))
        .orderBy(F.col("c").desc(), F.col("cat"))
        .select(
            F.col("cat").alias("category"),
            "postings", "occurrences",
            F.col("description").alias("category_includes"),
            "included_skills",
        )
    )


def posting_salaries(jobs: DataFrame, flt: JobFilter) -> DataFrame:
    """Least average salary of each passing posting: ``job_id, salary``."""
    return flt.apply(jobs).groupBy("job_id").agg(F.min("avg_salary").alias("salary"))


def category_salary_pairs(jobs: DataFrame, skills: DataFrame, flt: JobFilter) -> DataFrame:
    """One row per passing (posting, overview category) with its salary. The
    filter comes first, so only passing postings' skills are de-duplicated."""
    return overview_rows(skills).join(posting_salaries(jobs, flt), "job_id").distinct()


def salary_by_category(jobs: DataFrame, skills: DataFrame, flt: JobFilter) -> DataFrame:
    """Count, least, greatest and mean salary of (posting, category) pairs."""
    return (
        category_salary_pairs(jobs, skills, flt)
        .groupBy("cat")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.min("salary").alias("min_salary"),
            F.max("salary").alias("max_salary"),
            F.avg("salary").cast("double").alias("mean_salary"),
        )
        .orderBy(F.col("postings").desc(), "cat")
    )


def approx_salary_quantiles_by_category(
    jobs: DataFrame, skills: DataFrame, flt: JobFilter, accuracy: int = 10000
) -> DataFrame:
    """Quartiles of pair salaries per category from mergeable sketches
    (``percentile_approx``), with the exact pair count."""
    q = F.percentile_approx(F.col("salary").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (
        category_salary_pairs(jobs, skills, flt)
        .groupBy("cat")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("cat", "n",
                F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))
    )


def monthly_category_demand(jobs: DataFrame, skills: DataFrame, flt: JobFilter) -> DataFrame:
    """Distinct passing postings per (posting month, overview category)."""
    months = (
        flt.apply(jobs)
        .select("job_id", F.trunc("date_posted", "month").alias("month"))
        .distinct()
    )
    return (
        overview_rows(skills).join(months, "job_id").distinct()
        .groupBy("month", "cat")
        .agg(F.count(F.lit(1)).alias("c"))
        .orderBy("month", "cat")
    )


def company_category_mix(jobs: DataFrame, skills: DataFrame) -> DataFrame:
    """Per company and overview category, the company's distinct postings
    asking for it, next to the company's distinct posting count."""
    companies = jobs.where(F.col("job_id").isNotNull()).select("company", "job_id").distinct()
    totals = companies.groupBy("company").agg(F.count(F.lit(1)).alias("company_postings"))
    mix = (
        companies.join(overview_pairs(skills), "job_id")
        .groupBy("company", "cat")
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    return (
        mix.join(totals.withColumnRenamed("company", "_c"),
                 mix["company"].eqNullSafe(F.col("_c")))
        .select("company", "cat", "postings", "company_postings")
    )


# What a skill is made of besides separators; one must not go on before or after it.
SKILL_LETTER = r"[\p{L}\p{Nd}+#]"


def found_skills(jobs: DataFrame, skills: DataFrame, postings: DataFrame, min_postings: int = 5) -> DataFrame:
    """``job_id, skill``: known skills that the landed descriptions of stored
    postings without skills name.

    Known are the cleaned skills with the shape of one that at least ``min_postings``
    postings have. A skill counts where no letter, digit, + or # touches it; case
    and the kind of white space don't matter. Descriptions meet skills by the skill's
    first word, so only those that hold it are searched for the whole skill."""
    words = lambda c: F.regexp_extract_all(c, F.lit(f"({SKILL_LETTER}+)"), 1)
    cleaned = skills.where(F.col("job_id").isNotNull()).select("job_id", clean_skill(F.col("skill")).alias("skill"))
    known = (
        filter_skill_stop_terms(filter_skill_shape(cleaned)).where(F.col("skill") != PLACEHOLDER_SKILL)
        .groupBy("skill").agg(F.count_distinct("job_id").alias("n")).where(F.col("n") >= min_postings)
        # A skill of separators alone has no word and is looked up under the empty one.
        .select("skill", F.coalesce(F.try_element_at(words(F.col("skill")), F.lit(1)), F.lit("")).alias("word"))
    )
    skilled = skills.where(~F.col("skill").eqNullSafe(PLACEHOLDER_SKILL)).select("job_id")
    ensure_checkpoint_dir(jobs.sparkSession)
    texts = (
        postings.where(F.col("job_description").isNotNull())
        .join(jobs.select("job_id"), "job_id", "left_semi").join(skilled, "job_id", "left_anti")
        .select("job_id", F.lower(collapse_spaces(F.col("job_description"))).alias("text"))
        .withColumn("digest", F.sha2("text", 256)).dropDuplicates(["job_id", "digest"]).checkpoint()
    )
    held = F.array_distinct(F.concat(words(F.col("text")), F.array(F.lit(""))))
    candidates = texts.select("job_id", "digest", F.explode(held).alias("word")).join(known, "word").drop("word")
    whole = F.concat(F.lit(f"(?<!{SKILL_LETTER})\\Q"), "skill", F.lit(f"\\E(?!{SKILL_LETTER})"))
    return candidates.join(texts, ["job_id", "digest"]).where(F.contains("text", "skill") & F.rlike("text", whole)) \
        .select("job_id", "skill").distinct()
