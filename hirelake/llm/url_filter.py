"""Allow and block rules for web addresses that also hold for their aliases.

A blocked page is often reachable under other addresses, which redirect to it
or name it as their canonical address. Redirects and canonical links are edges
between addresses; all addresses of a connected component are one page. A block
rule that fits one of them blocks all that no rule names. An address that a rule
allows stays allowed, whatever its aliases are.

Components come from the links alone, by repeated joins: every address points to
the least one known to be its alias, pointers are shortened, and links carry the
least ones across, until nothing changes.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.session import ensure_checkpoint_dir

ALLOW, BLOCK = "allow", "block"


def _after_scheme(url: Column) -> Column:
    return F.when(F.contains(url, F.lit("://")), F.substr(url, F.instr(url, "://") + 3))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty for null and where there is no ``://``."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """The address a server sees: scheme and host in small letters, without the
    fragment. Null where there is no ``://``."""
    scheme = F.lower(F.substring_index(url, "://", 1))
    rest = F.regexp_extract(_after_scheme(url), "^[^/?#]*([^#]*)", 1)
    return F.when(F.contains(url, F.lit("://")), F.concat(scheme, F.lit("://"), host_of(url), rest))


def page_links(pages: DataFrame) -> DataFrame:
    """``url, target`` of each page's canonical link and refresh redirect, read
    from its html. Targets relative to the site or the page's folder are
    completed."""
    tags = F.regexp_extract_all("html", F.lit(r"(?is)<(?:link|meta)\b[^>]*>"), F.lit(0))
    marked = F.filter(tags, lambda t: t.rlike(r"(?is)\brel\s*=\s*[\"']?canonical\b|\bhttp-equiv\s*=\s*[\"']?refresh\b"))
    found = pages.where(F.col("url").contains("://")).select("url", F.explode(marked).alias("tag"))
    target = F.replace(F.trim(F.regexp_extract(
        "tag", r"(?is)(?:\bhref\s*=\s*[\"']?|;\s*url\s*=\s*[\"']?)([^\"'>\s]+)", 1)), F.lit("&amp;"), F.lit("&"))
    scheme = F.substring_index("url", "://", 1)
    site = F.concat(scheme, F.lit("://"), host_of(F.col("url")))
    folder = F.concat(site, F.regexp_extract(path_of(F.col("url")), "^(.*/)?", 0))
    whole = F.when(F.contains("target", F.lit("://")), F.col("target")) \
        .when(F.startswith("target", F.lit("//")), F.concat(scheme, F.lit(":"), "target")) \
        .when(F.startswith("target", F.lit("/")), F.concat(site, "target")) \
        .otherwise(F.concat(F.when(folder.endswith("/"), folder).otherwise(F.concat(folder, F.lit("/"))), "target"))
    return found.withColumn("target", target).where(F.col("target") != "").select("url", whole.alias("target"))


def aliases(links: DataFrame) -> DataFrame:
    """``address, page``: every address of ``links`` (``a, b``) with the least
    address of its component."""
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where(F.col("a") != F.col("b")).select(F.explode(F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*").distinct().checkpoint()
    known = edges.groupBy(F.col("a").alias("address")).agg(F.least("a", F.min("b")).alias("page")).checkpoint()
    changed = not known.isEmpty()
    while changed:
        further = known.select(F.col("address").alias("page"), F.col("page").alias("root"))
        short = known.join(further, "page").select("address", "page", "root")
        across = edges.join(short.select(F.col("address").alias("b"), "root"), "b").groupBy("a").agg(F.min("root").alias("root"))
        # What a neighbour has found holds for the address and for the one it points to.
        told = across.join(known.withColumnRenamed("address", "a"), "a") \
            .select(F.explode(F.array("a", "page")).alias("address"), "root").unionByName(short.select("address", "root"))
        least = told.groupBy("address").agg(F.min("root").alias("root"))
        now = known.join(least, "address").select(
            "address", F.least("page", "root").alias("page"), (F.col("root") < F.col("page")).alias("moved")).checkpoint()
        changed = not now.where("moved").isEmpty()
        known = now.drop("moved")
    return known


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, rule, verdict`` for each different url that a rule fits: the
    longest one, of equally long ones an allowing one.

    ``rules`` has ``host, path, verdict``. A rule fits its host and all its
    subdomains where the url's path starts with the rule's. Each url meets the
    rules of its host and parent domains only."""
    by_host = rules.groupBy("host").agg(F.collect_set(F.struct("path", "verdict")).alias("rules"))
    levels = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    parents = F.array_distinct(F.array(*(F.substring_index("h", ".", -i) for i in range(1, levels + 1))))
    met = urls.where(F.col("url").isNotNull()).select("url").distinct() \
        .select("url", host_of(F.col("url")).alias("h"), path_of(F.col("url")).alias("p")) \
        .select("url", "p", F.explode(parents).alias("host")).join(by_host, "host")
    fits = F.transform(F.filter("rules", lambda r: F.startswith("p", r["path"])), lambda r: F.struct(
        F.length(F.concat("host", r["path"])).alias("length"), (r["verdict"] == ALLOW).alias("allows"),
        F.concat("host", r["path"]).alias("rule"), r["verdict"].alias("verdict")))
    return met.select("url", F.array_max(fits).alias("best")).where(F.col("best").isNotNull()) \
        .groupBy("url").agg(F.max("best").alias("best")).select("url", "best.rule", "best.verdict")


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame, id_col: str = "page_id") -> DataFrame:
    """``<id>, host, path, rule, verdict, blocked_alias`` for every page.

    The verdict is that of the page's rule; without one a page is blocked if a
    block rule fits one of its aliases (``blocked_alias`` names the least) and
    allowed otherwise. ``links`` has ``url, target``: redirects and canonical
    links, also by way of addresses that are no pages. Addresses that are null
    or have no ``://`` have an empty host and path, fit no rule, have no aliases
    and are allowed. Repeated pages and links change nothing for others; other
    columns are ignored."""
    ends = links.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b"))
    members = aliases(ends.where(F.col("a").isNotNull() & F.col("b").isNotNull()))
    blocked = fitting_rules(members.select(F.col("address").alias("url")), rules).where(F.col("verdict") == BLOCK) \
        .select(F.col("url").alias("address"))
    groups = members.join(blocked, "address").groupBy("page").agg(F.min("address").alias("blocked_alias"))
    spread = members.join(groups, "page").select("address", "blocked_alias")
    own = fitting_rules(pages, rules)
    rows = pages.select(id_col, "url").join(own, "url", "left").withColumn("address", address(F.col("url"))) \
        .join(spread, "address", "left")
    by_alias = F.when(F.col("rule").isNull(), F.col("blocked_alias"))
    return rows.select(
        id_col, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
        F.coalesce("verdict", F.when(by_alias.isNotNull(), F.lit(BLOCK)), F.lit(ALLOW)).alias("verdict"),
        by_alias.alias("blocked_alias"))
