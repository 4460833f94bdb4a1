"""Entity resolution over landed postings: employer spelling clusters,
re-issued postings, and the skill graph's central skills."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.text import collapse_spaces, name_key, split_words
from hirelake.operators.graph import connected_components, pagerank
from hirelake.operators.insights import skill_pairs
from hirelake.operators.quality import PLACEHOLDER_SKILL
from hirelake.session import ensure_checkpoint_dir, scratch_path


def employer_clusters(postings: DataFrame) -> DataFrame:
    """Employer spellings linked by a shared posting id or an equal name key,
    resolved into connected components.

    Links are stars, not cliques: every spelling of a posting (or of a key)
    links to that group's least spelling, so edges grow linearly with the
    data even when one posting carries many spellings."""
    named = postings.where(F.col("employer_name").isNotNull())
    rows = named.groupBy(F.col("employer_name").alias("id")).agg(F.count(F.lit(1)).alias("rows"))
    by_id = named.where(F.col("job_id").isNotNull()).select("job_id", F.col("employer_name").alias("s")).distinct()
    id_star = by_id.join(by_id.groupBy("job_id").agg(F.min("s").alias("hub")), "job_id") \
        .select(F.col("s").alias("src"), F.col("hub").alias("dst"))
    keyed = rows.select(F.col("id").alias("s"), name_key(F.col("id")).alias("k"))
    key_star = keyed.join(keyed.groupBy("k").agg(F.min("s").alias("hub")), "k") \
        .select(F.col("s").alias("src"), F.col("hub").alias("dst"))
    comp = connected_components(rows.select("id"), id_star.unionByName(key_star))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        comp.join(sizes, "component").join(rows, "id")
        .select(F.col("id").alias("spelling"), F.col("component").alias("cluster"), "cluster_size", "rows")
    )


JACCARD_NUM, JACCARD_DEN = 9, 10  # similarity threshold 0.9, kept as a fraction


def _norm(c):
    return F.lower(collapse_spaces(c))


# Sizes of one class differ by less than this factor, which exceeds that of similar sets (10/9).
SIZE_CLASS = 1.125


def _marks(sets: DataFrame) -> DataFrame:
    """``sid, n, mark``: hashes of which two word sets of a block share one at least if
    their Jaccard similarity reaches the threshold. ``sets`` has one row per set.

    Similar sets whose smaller one has ``a`` words differ in ``a / 9`` words at most.
    With the words dealt by hash into one part more than that, some part holds the same
    words in both. The number of parts follows from the smaller set's size class, so each
    set has marks for its own class and for the one below. A part may be empty; the nulls
    behind the words give every part a row."""
    own = F.floor(F.log("n") / F.log(F.lit(SIZE_CLASS)))
    parts = F.floor(F.pow(F.lit(SIZE_CLASS), F.col("level") + 1) * (JACCARD_DEN - JACCARD_NUM) / JACCARD_NUM) + 1
    levels = sets.where("n > 0").withColumn("level", F.explode(F.array(own - 1, own))).withColumn("parts", parts)
    hashed = F.xxhash64("word")
    return levels.select("sid", "n", "block", "level", "parts", F.posexplode(
        F.concat("words", F.array_repeat(F.lit(None).cast("string"), F.col("parts").cast("int")))).alias("at", "word")) \
        .withColumn("part", F.when(F.col("word").isNull(), F.col("at") - F.col("n")).otherwise(F.pmod(hashed, "parts"))) \
        .groupBy("sid", "n", "block", "level", "part").agg(F.bit_xor(F.when(F.col("word").isNull(), 0).otherwise(hashed)).alias("held")) \
        .select("sid", "n", F.xxhash64("block", "level", "part", "held").alias("mark"))


def _written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the work folder and read back. Spark then knows how small they
    are before it plans a join with them, and leaves the other side where it is."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def near_duplicate_links(postings: DataFrame) -> DataFrame:
    """Pairs of different ids with equal normalized title, employer and
    location whose description word sets have Jaccard similarity >= 0.9.

    Equal descriptions in a (title, employer, location) block are linked to the
    least id among them, so copies cost one link each. Different word sets are
    candidates if they share a mark (see :func:`_marks`), which stands for about a
    tenth of their words, so unlike descriptions of a block hardly ever meet, however many
    it has. Candidates are verified on the full word sets; only theirs are moved.

    Each set is first compared only with the least set under each of its marks.
    Sets found similar to the same one are in one group already, so descriptions that
    differ in a reference number cost one link each; only sets of different groups
    are compared after that. Returns ``a, b`` (a < b), whose
    connected components are the groups; not every similar pair is listed."""
    spark = postings.sparkSession
    ensure_checkpoint_dir(spark)
    base = (
        postings.where(F.col("job_id").isNotNull() & F.col("job_description").isNotNull())
        .select(
            "job_id",
            F.struct(_norm(F.col("job_title")).alias("t"), _norm(F.col("employer_name")).alias("c"),
                     _norm(F.col("job_location")).alias("l")).alias("block"),
            F.sort_array(F.array_distinct(split_words(F.lower("job_description")))).alias("words"),
        )
        .where(F.col("block.t").isNotNull() & F.col("block.c").isNotNull() & F.col("block.l").isNotNull())
    )
    # Written once; each use below reads only the columns that it needs.
    rows = _written(base.select("job_id", F.unhex(F.md5(F.to_json(F.struct("block", "words")))).alias("sid"),
                                F.xxhash64("block").alias("block"), "words", F.size("words").alias("n")), "descriptions")
    # Postings with the same words form a star around the least id; only the
    # different word sets of a block are compared.
    ids = rows.select("sid", "job_id").distinct()
    firsts = ids.groupBy("sid").agg(F.min("job_id").alias("first"))
    equal = ids.join(firsts, "sid").select(F.col("first").alias("a"), F.col("job_id").alias("b"))
    # Dealt by set alone, so that its words need not move again to be put into parts.
    marked = _marks(rows.select("sid", "block", "words", "n").groupBy("sid").agg(*(F.any_value(c).alias(c) for c in ("block", "words", "n"))))
    repeated = _written(marked.groupBy("mark").agg(F.count("*").alias("_sets")).where("_sets > 1").select("mark"), "shared-marks")
    marked = _written(marked.join(repeated, "mark", "left_semi"), "marked-sets")
    least = marked.groupBy("mark").agg(F.min(F.struct("sid", "n")).alias("least"))
    alike = _written(marked.select("sid").distinct(), "alike-sets")
    sets = rows.select("sid", "words", "n").join(alike, "sid", "left_semi").distinct() \
        .join(firsts, "sid").checkpoint()
    similar_size = lambda x, y: (F.col(x) * JACCARD_NUM <= F.col(y) * JACCARD_DEN) & (F.col(y) * JACCARD_NUM <= F.col(x) * JACCARD_DEN)
    side = lambda x: sets.select(*(F.col(c).alias(c + x) for c in ("first", "words", "n")), F.col("sid").alias("s" + x))

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs ``sa, sb`` that reach the threshold, with their least ids."""
        return (
            pairs.distinct().join(side("a"), "sa").join(side("b"), "sb").withColumn("_i", F.size(F.array_intersect("wordsa", "wordsb")))
            .where(F.col("_i") * JACCARD_DEN >= (F.col("na") + F.col("nb") - F.col("_i")) * JACCARD_NUM)
            .select("sa", "sb", F.least("firsta", "firstb").alias("a"), F.greatest("firsta", "firstb").alias("b"))
        )

    to_least = verified(marked.join(least, "mark").where((F.col("least.sid") < F.col("sid")) & similar_size("least.n", "n"))
                        .select(F.col("least.sid").alias("sa"), F.col("sid").alias("sb"))).checkpoint()
    groups = to_least.groupBy(F.col("sb").alias("sid")).agg(F.min("sa").alias("group"))
    grouped = marked.join(groups, "sid", "left").withColumn("group", F.coalesce("group", "sid"))
    mixed = grouped.groupBy("mark").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x != y").select("mark")
    grouped = grouped.join(mixed, "mark", "left_semi")
    others = grouped.alias("a").join(grouped.alias("b"), "mark").where(
        (F.col("a.sid") < F.col("b.sid")) & (F.col("a.group") != F.col("b.group")) & similar_size("a.n", "b.n"))
    similar = to_least.unionByName(verified(others.select(F.col("a.sid").alias("sa"), F.col("b.sid").alias("sb")))).select("a", "b")
    return equal.unionByName(similar).where(F.col("a") != F.col("b")).distinct()


def near_duplicate_postings(postings: DataFrame) -> DataFrame:
    """Ids grouped with their re-issued copies: ``job_id, group_id, size``
    for every group of two or more ids."""
    links = near_duplicate_links(postings).checkpoint()
    nodes = links.select(F.col("a").alias("id")).unionByName(links.select(F.col("b").alias("id")))
    comp = connected_components(nodes, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("job_id"), F.col("component").alias("group_id"), "size")


def skill_rank(skills: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of stored skills on the co-occurrence graph weighted by
    shared postings, with each skill's number of neighbours."""
    sk = skills.where(F.col("job_id").isNotNull() & (F.col("skill") != PLACEHOLDER_SKILL))
    nodes = sk.select(F.col("skill").alias("id")).distinct()
    pairs, _ = skill_pairs(sk, 1)
    both = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.col("postings").alias("w")) \
        .unionByName(pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"), F.col("postings").alias("w")))
    ranks = pagerank(nodes, both, damping)
    degree = both.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    return ranks.join(degree, "id", "left").select(
        F.col("id").alias("skill"), "rank", F.coalesce("degree", F.lit(0)).cast("long").alias("degree"))
