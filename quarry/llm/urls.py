"""Accepts or rejects URLs by host rules and, where no rule fits, by two character models.

The models are learned from the URLs that the rules accept and reject. Each
gives a character its probability after up to three characters before it,
smoothed with that after fewer. A URL is judged by the mean difference of the
two log-likelihoods per character.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import free_name, stored
from quarry.session import read_table

#: A rule is a host, for itself and its subdomains, with the beginning of a path.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Characters of the models; digits count as 0 and all others as an asterisk. With the start sign there are 36.
KNOWN = "abcdefghijklmnopqrstuvwxyz0./-_?="
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ORDER = 4


def parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    scheme = F.when(url.contains("://"), F.length(F.substring_index(url, "://", 1)))
    after = F.coalesce(F.substring(url, scheme + 4, F.length(url)), F.lit(""))
    return F.translate(F.regexp_extract(after, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        found = F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), rule).otherwise(found)
    return found


def _grams(urls: DataFrame) -> DataFrame:
    """Every character of ``seen`` with the three before it."""
    plain = F.regexp_replace(F.translate(F.col("seen"), UPPER + "123456789", LOWER + "0" * 9), f"[^{KNOWN.replace('-', '')}-]", "*")
    padded = urls.withColumn("padded", F.concat(F.lit("^" * (ORDER - 1)), plain))
    return padded.select("seen", "verdict", "fixed", "apart", F.explode(F.regexp_extract_all("padded", F.lit(f"(?s)(?=(.{{{ORDER}}}))"), F.lit(1))).alias("gram"))


def ratios(grams: DataFrame, weight: float = 10.0) -> DataFrame:
    """For each distinct ``gram``: the log of its last character's probability among accepted URLs, less that among rejected ones.

    ``weight`` is how many observations the shorter context counts for, in both
    models together; each has its share, so that what neither has seen speaks
    for neither.
    """
    counts = grams.groupBy("gram").agg(*(F.count(F.when(F.col("verdict") == v, 1)).alias(v) for v in ("allow", "block")))
    table = counts = stored(counts, "grams")
    totals = counts.agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")).first().asDict()
    shares = {v: weight * max(n or 0, 1) / max(sum(x or 0 for x in totals.values()), 1) for v, n in totals.items()}
    logs = dict.fromkeys(("allow", "block"), F.lit(1 / (len(KNOWN) + 2)))
    for k in range(1, ORDER + 1):  # the last k characters: k - 1 of context
        tail = F.substring("gram", ORDER - k + 1, k)
        for kind, columns in (("seen", tail), ("all", F.substring("gram", ORDER - k + 1, k - 1))):
            sums = counts.groupBy(columns.alias(f"{kind}{k}")).agg(*(F.sum(v).alias(f"{v}_{kind}{k}") for v in logs))
            table = table.withColumn(f"{kind}{k}", columns).join(F.broadcast(sums), f"{kind}{k}")
        logs = {v: (F.col(f"{v}_seen{k}") + shares[v] * p) / (F.col(f"{v}_all{k}") + shares[v]) for v, p in logs.items()}
    return table.select("gram", (F.log(logs["allow"]) - F.log(logs["block"])).alias("ratio"))


def judge(pages: DataFrame, url: str = "url", rules: dict[str, str] = RULES) -> DataFrame:
    """Add host, path, rule, verdict and ``ratio``, replacing earlier columns of these names.

    Where no rule fits, the verdict is ``block`` if the URL's mean log ratio is
    below the middle between accepted and rejected URLs. That limit comes from
    a fifth of the hosts, which the models don't learn from. Null and empty
    URLs have ratio 0. The models read the whole URL, the rules only host and path. Every distinct URL is scored once. The table of
    four-character sequences is broadcast: it has at most 36 ** 4 rows.
    """
    added = ("host", "path", "rule", "verdict", "ratio")
    pages = pages.drop(*(c for c in added if c != url))
    seen, score = free_name(pages, "seen"), free_name(pages, "ratio")
    host, path = parts(F.col(url))
    ruled = pages.withColumns({"host": host, "path": path, seen: F.col(url)}).withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    fixed = reduce(lambda found, r: F.when(F.col("rule") == r[0], r[1]).otherwise(found), rules.items(), F.lit(None).cast("string"))
    apart = F.crc32(F.col("host").cast("binary")) % 5 == 0
    distinct = ruled.select(F.col(seen).alias("seen"), fixed.alias("fixed"), apart.alias("apart")).distinct()
    grams = _grams(distinct.withColumn("verdict", F.when(~F.col("apart"), F.col("fixed"))))
    scores = stored(grams.join(F.broadcast(stored(ratios(grams), "ratios")), "gram").groupBy("seen", "fixed", "apart").agg(F.avg("ratio").alias(score)), "scores")
    middle = scores.filter("apart").agg(*(F.avg(F.when(F.col("fixed") == v, F.col(score))) for v in ("allow", "block"))).first()
    limit = sum(middle) / 2 if None not in tuple(middle) else 0.0
    judged = ruled.join(scores.select(F.col("seen").alias(seen), score), seen, "left").withColumn(score, F.coalesce(score, F.lit(0.0)))
    learned = F.when(F.col(score) < F.lit(limit), "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce(fixed, learned)).select(*pages.columns, *added)


def urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge(read_table(spark, tables_dir, "pages").select("page_id", "url")).drop("url")
