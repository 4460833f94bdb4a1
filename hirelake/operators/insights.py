"""Market and data insights over stored and landed postings: salary by
location, skills by title, emerging skills, spelling groups, employer name
variants, keyword reach, search overlap and skill co-occurrence."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.text import clean_skill, name_key, normalize_title
from hirelake.operators.filters import JobFilter
from hirelake.operators.quality import PLACEHOLDER_SKILL
from hirelake.operators.ranks import medians


def location_salary_stats(jobs: DataFrame, min_postings: int = 10) -> DataFrame:
    """Average-salary statistics per stored location (null is a group),
    one row per id (its least average salary), for groups of at least
    ``min_postings`` ids."""
    per_id = (
        jobs.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(F.min(F.struct("avg_salary", "location")).alias("_r"))
        .select("job_id", F.col("_r.location").alias("location"), F.col("_r.avg_salary").alias("avg_salary"))
    )
    # A null location is its own group; a struct key keeps it joinable.
    keyed = per_id.withColumn("_loc", F.struct("location"))
    stats = keyed.groupBy("_loc").agg(
        F.count(F.lit(1)).alias("postings"),
        F.min("avg_salary").alias("min_salary"),
        F.max("avg_salary").alias("max_salary"),
    ).where(F.col("postings") >= min_postings)
    med = medians(keyed.join(stats.select("_loc"), "_loc", "left_semi"), ["_loc"], "avg_salary", "job_id") \
        .select("_loc", F.col("median").cast("decimal(22,7)").alias("median"))
    return (
        stats.join(med, "_loc")
        .select(F.col("_loc.location").alias("location"), "postings",
                F.col("median").alias("median_salary"), "min_salary", "max_salary")
    )


def top_skills_by_title(jobs: DataFrame, skills: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` skills most postings ask for under each normalized title."""
    titles = (
        jobs.where(F.col("job_id").isNotNull() & F.col("title").isNotNull())
        .select("job_id", normalize_title(F.col("title")).alias("title")).distinct()
    )
    sk = (
        skills.where(F.col("job_id").isNotNull() & (F.col("skill") != PLACEHOLDER_SKILL))
        .select("job_id", "skill").distinct()
    )
    counts = titles.join(sk, "job_id").groupBy("title", "skill").agg(F.count(F.lit(1)).alias("postings"))
    w = Window.partitionBy("title").orderBy(F.col("postings").desc(), F.col("skill"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("title", "rank", "skill", "postings")
    )


def emerging_skills(jobs: DataFrame, skills: DataFrame, since: dt.date = dt.date(2025, 10, 1)) -> DataFrame:
    """Per cleaned skill: first posting date, postings, and postings dated on
    or after ``since``."""
    dates = (
        jobs.where(F.col("job_id").isNotNull() & F.col("date_posted").isNotNull())
        .groupBy("job_id").agg(F.min("date_posted").alias("d"))
    )
    cleaned = (
        skills.where(F.col("job_id").isNotNull())
        .select("job_id", clean_skill(F.col("skill")).alias("skill"))
        .where(F.col("skill") != "")
        .distinct()
    )
    return (
        cleaned.join(dates, "job_id")
        .groupBy("skill")
        .agg(
            F.min("d").alias("first_seen"),
            F.count(F.lit(1)).alias("postings"),
            F.count_if(F.col("d") >= F.lit(since)).alias("recent_postings"),
        )
    )


def skill_spelling_groups(skills: DataFrame) -> DataFrame:
    """Stored skills whose cleaned forms differ only in spaces, hyphens, dots
    or slashes, with each stored spelling's row count."""
    per_skill = skills.groupBy("skill").agg(F.count(F.lit(1)).alias("rows"))
    keyed = (
        per_skill.withColumn("_c", clean_skill(F.col("skill")))
        .where(F.col("_c") != "")
        .withColumn("group_key", F.regexp_replace("_c", "[ ./-]", ""))
        .where(F.col("group_key") != "")
    )
    sizes = keyed.groupBy("group_key").agg(F.count(F.lit(1)).alias("skills")).where(F.col("skills") >= 2)
    return keyed.join(sizes, "group_key").select("group_key", "skill", "rows", "skills")


def employer_name_variants(postings: DataFrame) -> DataFrame:
    """Employer spellings sharing a name key with at least one other spelling."""
    per_spelling = (
        postings.where(F.col("employer_name").isNotNull())
        .groupBy(F.col("employer_name").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("name_key", name_key(F.col("spelling")))
    )
    sizes = per_spelling.groupBy("name_key").agg(F.count(F.lit(1)).alias("spellings")) \
        .where(F.col("spellings") >= 2)
    return per_spelling.join(sizes, "name_key").select("name_key", "spelling", "rows", "spellings")


DEFAULT_KEYWORDS = ["data", "engineer", "remote", "nurse", "analyst"]


def keyword_match_counts(jobs: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS,
                         base: JobFilter | None = None) -> DataFrame:
    """Distinct passing postings matching each keyword, in one scan: each
    row is tagged with the keywords it matches, then counted per keyword."""
    spark = jobs.sparkSession
    base = base or JobFilter("", dt.date(2025, 1, 1), dt.date(2025, 12, 31), 0, 250000)
    words = list(dict.fromkeys(keywords))
    rows = base.apply(jobs)
    tags = F.array(*[
        F.when(JobFilter(w).keyword_condition(), F.lit(i)) for i, w in enumerate(words)
    ])
    hits = (
        rows.select("job_id", F.explode(tags).alias("_i"))
        .where(F.col("_i").isNotNull())
        .groupBy("_i").agg(F.count_distinct("job_id").alias("postings"))
    )
    # The keyword list is a parameter of a few entries: a bounded broadcast.
    names = F.broadcast(spark.createDataFrame(list(enumerate(words)), "_i int, keyword string"))
    return (
        names.join(hits, "_i", "left")
        .select("keyword", F.coalesce("postings", F.lit(0)).cast("long").alias("postings"))
    )


def _pairs_from_sets(sets: DataFrame, col: str, weight: str) -> DataFrame:
    """Explode each sorted, distinct array into its ordered pairs (a < b),
    carrying ``weight``."""
    a = sets.select(weight, F.posexplode(col).alias("_pa", "a"), col)
    return (
        a.select(weight, "a", F.posexplode(col).alias("_pb", "b"), "_pa")
        .where(F.col("_pb") > F.col("_pa"))
        .select("a", "b", weight)
    )


def query_overlap(postings: DataFrame) -> DataFrame:
    """Per pair of search texts: ids landed under both, and under each.

    Each id is reduced to the sorted set of its search texts; ids with the
    same set are counted together first, so pairs are expanded once per
    distinct set rather than once per id."""
    ids = postings.where(F.col("job_id").isNotNull()).select("job_id", "query").distinct()
    per_query = ids.groupBy("query").agg(F.count(F.lit(1)).alias("n"))
    sets = (
        ids.groupBy("job_id").agg(F.array_sort(F.collect_set("query")).alias("qs"))
        .where(F.size("qs") >= 2)
        .groupBy("qs").agg(F.count(F.lit(1)).alias("w"))
    )
    shared = _pairs_from_sets(sets, "qs", "w").groupBy("a", "b").agg(F.sum("w").alias("shared"))
    return (
        shared.join(per_query.select(F.col("query").alias("a"), F.col("n").alias("a_ids")), "a")
        .join(per_query.select(F.col("query").alias("b"), F.col("n").alias("b_ids")), "b")
        .select(F.col("a").alias("query_a"), F.col("b").alias("query_b"),
                F.col("shared").cast("long").alias("shared"), "a_ids", "b_ids")
    )


def skill_pairs(skills: DataFrame, min_postings: int = 1, exclude: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Co-occurrence counts of stored skills: ``(pairs, per_skill)``.

    ``pairs`` has ``a, b, postings`` (a < b) for pairs on at least
    ``min_postings`` ids; ``per_skill`` has ``skill, n``. A pair can only
    reach ``min_postings`` if both skills do, so rarer skills are pruned
    before pairs are formed; postings with the same skill set are counted
    together before their pairs are expanded."""
    sk = skills.where(F.col("job_id").isNotNull() & F.col("skill").isNotNull())
    if exclude:
        sk = sk.where(~F.col("skill").isin(list(exclude)))
    sk = sk.select("job_id", "skill").distinct()
    per_skill = sk.groupBy("skill").agg(F.count(F.lit(1)).alias("n"))
    frequent = per_skill.where(F.col("n") >= min_postings).select("skill")
    kept = sk.join(frequent, "skill", "left_semi") if min_postings > 1 else sk
    sets = (
        kept.groupBy("job_id").agg(F.array_sort(F.collect_list("skill")).alias("ss"))
        .where(F.size("ss") >= 2)
        .groupBy("ss").agg(F.count(F.lit(1)).alias("w"))
    )
    pairs = (
        _pairs_from_sets(sets, "ss", "w").groupBy("a", "b")
        .agg(F.sum("w").cast("long").alias("postings"))
        .where(F.col("postings") >= min_postings)
    )
    return pairs, per_skill


def skill_cooccurrence(skills: DataFrame, min_postings: int = 5) -> DataFrame:
    """Pairs of stored skills shared by at least ``min_postings`` postings."""
    pairs, per_skill = skill_pairs(skills, min_postings)
    return (
        pairs.join(per_skill.select(F.col("skill").alias("a"), F.col("n").alias("a_postings")), "a")
        .join(per_skill.select(F.col("skill").alias("b"), F.col("n").alias("b_postings")), "b")
        .select(F.col("a").alias("skill_a"), F.col("b").alias("skill_b"),
                "postings", "a_postings", "b_postings")
    )
