"""Judge urls by rules, and where no rule fits by the links between hosts.

Rules name a host and a path, as in ``example.net/en/``. They make seeds: a host is trusted or
blocked to the share of its pages that rules allow or block. From there opinions spread over the links.
Trust is a personalised PageRank: the part of a host's rank that comes from trusted hosts. Distrust goes
against the links: it is the chance that a reader who starts at the host and follows links ends at a blocked page.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sudsflow.session import new_work_dir

ALLOW, BLOCK = "allow", "block"
#: Hosts named in a page, by the url of a link or the domain of an address.
NAMED_HOST = r"(?://|@)([A-Za-z0-9][A-Za-z0-9-]*(?:\.[A-Za-z0-9-]+)+)"
#: Chance to follow another link rather than to stay.
DAMPING = 0.85
#: Rounds end when no host changes by more than this.
LEAST_CHANGE = 0.01
MOST_ROUNDS = 20
#: Hosts are blocked from this distrust on, if it exceeds their trust.
THRESHOLD = 0.5


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both are empty for NULL and for text without ``://``."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return _lower_ascii(host), path


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """Struct of ``verdict`` and ``rule``, the longest that fits; NULL if none does.

    A rule fits its host and all hosts below it, if the path starts with the rule's.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, rest = rule.partition("/")
        same = (host == domain) | host.endswith(f".{domain}")
        fits.append(F.when(same & path.startswith(slash + rest), F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<verdict: string, rule: string>"))


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``share``: the part of a host's links that lead to another or stay.

    ``pages`` has ``host`` and ``html``. A page counts once for its own host and once for each other host that it names.
    """
    named = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(NAMED_HOST), F.lit(1)), _lower_ascii))
    targets = F.array_union(F.array("host"), F.coalesce(named, F.array().cast("array<string>")))
    links = pages.select(F.col("host").alias("source"), F.explode(targets).alias("target")).groupBy("source", "target").agg(F.count("*").alias("n"))
    total = links.groupBy("source").agg(F.sum("n").alias("total"))
    return links.join(total, "source").select("source", "target", (F.col("n") / F.col("total")).alias("share"))


def host_opinions(pages: DataFrame, damping: float = DAMPING, most_rounds: int = MOST_ROUNDS) -> DataFrame:
    """``host``, ``trust`` and ``distrust``, both 0 to 1, of all hosts that have pages or are named in one.

    ``pages`` has ``host``, ``html`` and the rules' ``verdict``. Hosts that are named but have no page count as trusted by none.
    """
    spark = pages.sparkSession
    folder = new_work_dir(spark, "hosts")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    links = stored(host_links(pages), "links")
    share = lambda verdict: F.avg(F.coalesce(F.col("verdict") == verdict, F.lit(False)).cast("double"))
    seeds = pages.groupBy("host").agg(share(ALLOW).alias("trusted"), share(BLOCK).alias("blocked"))
    # a host without pages has no links either: its reader stays
    unseen = links.select(F.col("target").alias("host")).distinct().join(seeds, "host", "left_anti")
    stays = unseen.select(F.col("host").alias("source"), F.col("host").alias("target"), F.lit(1.0).alias("share"))
    none = F.lit(0.0)
    both = [
        F.struct(F.col("source").alias("host"), F.col("target").alias("taker"), F.col("share").alias("forwards"), none.alias("backwards")),
        F.struct(F.col("target").alias("host"), F.col("source").alias("taker"), none.alias("forwards"), F.col("share").alias("backwards")),
    ]
    ways = stored(links.unionByName(stays).select(F.inline(F.array(*both))), "ways")
    hosts = seeds.unionByName(unseen.select("host", none.alias("trusted"), none.alias("blocked")))
    own = {"rank": F.lit(1.0), "trust": F.col("trusted"), "distrust": F.col("blocked")}
    state = stored(hosts.select("*", *(seed.alias(name) for name, seed in own.items())), "start")
    for number in range(most_rounds):
        flow = {"rank": "forwards", "trust": "forwards", "distrust": "backwards"}
        given = ways.join(state, "host").select(F.col("taker").alias("host"), *((F.col(name) * F.col(way)).alias(f"new_{name}") for name, way in flow.items()))
        totals = given.unionByName(state.drop("change"), allowMissingColumns=True).groupBy("host").agg(*(F.sum(c).alias(c) for c in ("trusted", "blocked", *own, *(f"new_{name}" for name in own))))
        after = {name: (1 - damping) * seed + damping * F.coalesce(f"new_{name}", none) for name, seed in own.items()}
        change = F.greatest(*(F.abs(value - F.col(name)) for name, value in after.items()))
        state = stored(totals.select("host", "trusted", "blocked", *(value.alias(name) for name, value in after.items()), change.alias("change")), f"round-{number}")
        if (state.agg(F.max("change")).first()[0] or 0) <= LEAST_CHANGE:
            break
    # sums of doubles differ in their last digits from run to run
    return state.select("host", F.round(F.col("trust") / F.col("rank"), 6).alias("trust"), F.round("distrust", 6).alias("distrust"))


def judged_urls(pages: DataFrame, rules: list[tuple[str, str]], page_id: str = "page_id", url: str = "url", html: str = "html", threshold: float = THRESHOLD) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) of each row.

    ``rules`` are pairs of a verdict and a rule. Where none fits, ``rule`` is NULL and the links decide. Urls without a
    host are allowed, as nothing speaks against them; their pages link nothing. Repeated rows are judged alike and count
    as several pages. Pages without html have no links. Other columns are ignored.
    """
    host, path = url_parts(F.col(url))
    parts = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"), F.col(html).alias("html"))
    judged = parts.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    opinions = host_opinions(judged.where("host <> ''").select("host", "html", "found.verdict"))
    blocked = opinions.where((F.col("distrust") >= threshold) & (F.col("distrust") > F.col("trust"))).select("host", F.lit(BLOCK).alias("by_links"))
    verdict = F.coalesce("found.verdict", "by_links", F.lit(ALLOW))
    return judged.drop("html").join(blocked, "host", "left").select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))
