"""Skills that employers ask for together: closed frequent sets per job title."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.text import normalize_title
from hirelake.operators.quality import PLACEHOLDER_SKILL
from hirelake.session import ensure_checkpoint_dir

LEAST_SKILLS = 3
# Items per long; its sign is not used.
WORD_BITS = 63


def _holds(mask: Column, item: Column) -> Column:
    """Whether a set, kept as the bits of several longs, holds an item's number."""
    word = F.get(mask, (item / WORD_BITS).cast("int"))
    return F.call_function("shiftright", word, item % WORD_BITS).bitwiseAND(F.lit(1)) == 1


def _bits(items: Column, words: int) -> Column:
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i % WORD_BITS)
    return F.array(*(
        F.aggregate(F.filter(items, lambda i: (i / WORD_BITS).cast("int") == w), F.lit(0).cast("long"),
                    lambda all_, i: all_.bitwiseOR(bit(i))) for w in range(words)))


def _same_below(a: Column, b: Column, item: Column, words: int) -> Column:
    """Whether two sets agree on all items numbered below ``item``."""
    same = F.lit(True)
    for w in range(words):
        inside = item - w * WORD_BITS
        below = F.when(inside >= WORD_BITS, F.lit(-1).cast("long")).when(inside <= 0, F.lit(0).cast("long")) \
            .otherwise(F.call_function("shiftleft", F.lit(1).cast("long"), inside) - 1)
        same &= F.get(a, F.lit(w)).bitwiseXOR(F.get(b, F.lit(w))).bitwiseAND(below) == 0
    return same


def closed_sets(rows: DataFrame, words: int) -> DataFrame:
    """``title, mask, postings``: per title, every set of items that at least
    ``needed`` postings hold and that no larger set of the same postings contains.

    ``rows`` has ``title, needed, items`` (numbers below 63 times ``words``) and
    ``n``, the postings with exactly these items. What the postings of a set have
    in common is the bitwise AND of their items, so a set grows straight to the
    largest one of its postings, and skills that always come together cost one step.
    A set is taken over only from the one smaller set whose items below the
    added one it keeps; so each is found once. Each round adds one item to all sets
    of the round before."""
    ensure_checkpoint_dir(rows.sparkSession)
    common = F.array(*(F.bit_and(F.get("mask", F.lit(w))) for w in range(words))).alias("common")
    postings = F.sum("n").alias("postings")
    rows = rows.withColumn("mask", _bits(F.col("items"), words)).checkpoint()
    found = rows.groupBy("title", "needed").agg(common, postings).where("postings >= needed").checkpoint()
    results = [found]
    members = rows.join(found.select("title", F.col("common").alias("held")), "title") \
        .withColumn("items", F.filter("items", lambda i: ~_holds(F.col("held"), i)))
    while True:
        grown = members.select("*", F.explode("items").alias("added"))
        found = grown.groupBy("title", "needed", "held", "added").agg(common, postings) \
            .where((F.col("postings") >= F.col("needed")) & _same_below(F.col("common"), F.col("held"), F.col("added"), words)) \
            .checkpoint()
        if found.isEmpty():
            break
        results.append(found)
        left = F.filter("items", lambda i: (i > F.col("added")) & ~_holds(F.col("common"), i))
        members = grown.join(found.select("title", "held", "added", "common"), ["title", "held", "added"]) \
            .select("title", "needed", "n", "mask", left.alias("items"), F.col("common").alias("held")) \
            .where(F.size("items") > 0).checkpoint()
    sets = results[0].select("title", "common", "postings")
    for more in results[1:]:
        sets = sets.unionByName(more.select("title", "common", "postings"))
    return sets.withColumnRenamed("common", "mask")


def skill_bundles(jobs: DataFrame, skills: DataFrame, min_postings: int = 5, min_share: float = 0.01) -> DataFrame:
    """``title, rank, skills, postings, title_postings``: sets of three or more
    stored skills that at least ``min_postings`` postings of a normalized title ask
    for, and at least ``min_share`` of them. A set is left out if a larger one has
    the same postings.

    Rarer skills are dropped first, so a title keeps at most its mean number of
    skills divided by ``min_share``, and postings with equal skills are counted
    together."""
    titles = jobs.where(F.col("job_id").isNotNull() & F.col("title").isNotNull()) \
        .select("job_id", normalize_title(F.col("title")).alias("title")).distinct()
    asked = titles.join(skills.where(F.col("skill") != PLACEHOLDER_SKILL).select("job_id", "skill").distinct(), "job_id")
    needed = F.greatest(F.lit(min_postings), F.ceil(F.lit(Decimal(str(min_share))) * F.col("title_postings")), F.lit(1))
    sizes = titles.groupBy("title").agg(F.count("*").alias("title_postings")).withColumn("needed", needed.cast("long"))
    ensure_checkpoint_dir(jobs.sparkSession)
    known = asked.groupBy("title", "skill").agg(F.count("*").alias("n")).join(sizes, "title").where("n >= needed") \
        .groupBy("title", "needed", "title_postings").agg(F.array_sort(F.collect_list("skill")).alias("known")).checkpoint()
    most = known.agg(F.max(F.size("known"))).first()[0] or 0
    numbers = known.select("title", "needed", F.posexplode("known").alias("item", "skill"))
    rows = asked.join(numbers, ["title", "skill"]).groupBy("title", "needed", "job_id") \
        .agg(F.array_sort(F.collect_list("item")).alias("items")).where(F.size("items") >= LEAST_SKILLS) \
        .groupBy("title", "needed", "items").agg(F.count("*").alias("n"))
    sets = closed_sets(rows, -(-most // WORD_BITS) or 1).join(known, "title")
    # The skills are in binary order, so the numbers are too.
    held = F.filter("known", lambda skill, i: _holds(F.col("mask"), i))
    best = Window.partitionBy("title").orderBy(F.desc("postings"), "skills")
    return sets.select("title", held.alias("skills"), "postings", "title_postings").where(F.size("skills") >= LEAST_SKILLS) \
        .select("title", F.row_number().over(best).alias("rank"), "skills", "postings", "title_postings")
