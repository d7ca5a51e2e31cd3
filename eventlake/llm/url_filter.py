"""URL verdicts: fixed host and path rules first, then the purity of path templates.

The paths of each host form a tree of segments. At each level, a segment with
several URLs whose labels differ significantly from those of its siblings keeps a
branch of its own; the other siblings become one wildcard. A
template is then a way down this tree; it is rejected if the smoothed share of
good pages among its labelled ones is too low. The tree is built level by level
with grouped counts, so a host of any size is spread over all tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.tables import staged

#: A segment can have a branch of its own from this many URLs on.
URLS_PER_VALUE = 3
#: Branches are alike if their shares of good pages differ by less than this many standard errors.
STANDARD_ERRORS = 2.0
#: Labelled pages that a host's and a template's prior each weigh.
PRIOR_PAGES = 5.0
#: (host suffix, path prefix, verdict); the longest rule that fits a URL wins.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def rule_of(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest fitting rule, as host and path in one text, and its verdict; null if none fits."""
    rule = verdict = F.lit(None).cast("string")
    for suffix, prefix, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == suffix) | host.endswith("." + suffix)) & path.startswith(prefix)
        rule = F.when(fits, suffix + prefix).otherwise(rule)
        verdict = F.when(fits, says).otherwise(verdict)
    return rule, verdict


def path_templates(urls: DataFrame) -> DataFrame:
    """Add ``template`` to a table with host, path, good (labelled good pages) and labelled."""
    urls = urls.withColumn("segments", F.split(F.regexp_replace("path", r"^/|/$", ""), "/")).withColumn("template", F.lit(""))
    columns, whole, level = [c for c in urls.columns if c != "segments"], [], 0
    while True:
        urls = urls.withColumn("value", F.try_element_at("segments", F.lit(level + 1)))
        whole.append(urls.where("value IS NULL").select(columns))
        urls = urls.where("value IS NOT NULL")
        branches = urls.groupBy("host", "template", "value")
        branches = branches.agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.sum("labelled").alias("labelled"))
        branches = staged(branches, "branches")
        parents = branches.groupBy("host", "template").agg(F.sum("n").alias("urls"), F.sum("good").alias("all_good"), F.sum("labelled").alias("all_labelled"))
        # Deeper branches only get smaller, so none of the others can split any more.
        parents = staged(parents.where(F.col("urls") >= URLS_PER_VALUE), "parents")
        if parents.isEmpty():
            break
        share = (F.col("all_good") + 1) / (F.col("all_labelled") + 2)
        error = F.sqrt(share * (1 - share) / F.greatest("labelled", F.lit(1)))
        apart = F.abs(F.col("good") / F.greatest("labelled", F.lit(1)) - share) > STANDARD_ERRORS * error
        own = (F.col("labelled") > 0) & apart & (F.col("n") >= URLS_PER_VALUE)
        # Values that stand apart keep a branch of their own; there are few of them, as each needs several URLs.
        special = branches.join(parents, ["host", "template"]).where(own)
        special = staged(special.select("host", "template", "value", F.col("value").alias("own")), "special")
        urls = urls.join(special, ["host", "template", "value"], "left")
        urls = urls.withColumn("template", F.concat("template", F.lit("/"), F.coalesce("own", F.lit("*"))))
        urls = staged(urls.select(*columns, "segments"), "paths")
        level += 1
    rest = F.concat("template", F.repeat(F.lit("/*"), F.size("segments") - level))
    whole.append(urls.withColumn("template", rest).select(columns))
    return reduce(DataFrame.union, whole)


def judge_urls(pages: DataFrame, labelled: DataFrame, rules=RULES, least_purity: float = 0.5) -> DataFrame:
    """Give every page's URL a verdict: ``allow`` or ``block``.

    ``labelled`` (page_id, good) says of some pages whether they are good. A template's
    purity is its share of good pages, drawn to its host's, which is drawn to
    the share of all labelled pages. URLs whose template has a purity below ``least_purity``
    are blocked, unless a rule says otherwise.

    Returns page_id, host, path, rule, verdict, template and purity for every row. A
    null URL, or one without ``://``, has an empty host and path and is judged
    with the others like it. Without labels everything is allowed that no rule blocks.
    """
    host, path = host_and_path(F.col("url"))
    labels = labelled.groupBy("page_id").agg(F.min(F.col("good").cast("int")).alias("good"))
    named = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = named.join(labels, "page_id", "left").groupBy("host", "path")
    urls = urls.agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.count("good").alias("labelled"))
    urls = staged(path_templates(staged(urls, "urls")), "templates")

    templates = urls.groupBy("host", "template").agg(F.sum("good").alias("good"), F.sum("labelled").alias("labelled"))
    hosts = templates.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("labelled").alias("host_labelled"))
    total = hosts.agg(F.sum("host_good"), F.sum("host_labelled")).first()
    overall = (total[0] or 0) / total[1] if total[1] else 1.0
    prior = (F.col("host_good") + PRIOR_PAGES * overall) / (F.col("host_labelled") + PRIOR_PAGES)
    purity = (F.col("good") + PRIOR_PAGES * prior) / (F.col("labelled") + PRIOR_PAGES)
    templates = staged(templates.join(hosts, "host").select("host", "template", purity.alias("purity")), "purities")

    judged = staged(urls.join(templates, ["host", "template"]).select("host", "path", "template", "purity"), "judged")
    rule, verdict = rule_of(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(verdict, F.when(F.col("purity") < least_purity, "block").otherwise("allow"))
    return named.join(judged, ["host", "path"]).select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "template", "purity")
