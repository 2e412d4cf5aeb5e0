"""Which web addresses to read, by hand-written rules and by their hosts' reputation.

A host is judged by the share of its labelled pages that turned out bad. Most hosts
have few labelled pages, so their counts are shrunk: the share of bad pages of a
host is drawn from a beta distribution around that of its registered domain
(``example.co.uk``), which is drawn from one around its suffix (``co.uk``), which is
drawn from one around that of all pages. How closely children follow their parent is
estimated from the counts themselves. A host is blocked once its share of bad pages
is above a limit with high probability.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.hot_keys import spread_join
from tillflow.llm.staging import read_table, staged


class Rule(NamedTuple):
    """Judges the addresses of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


#: The first level below these country suffixes is a suffix too (``co.uk``, ``com.au``).
SECOND_LEVELS = ["ac", "co", "com", "edu", "gov", "net", "org"]
DEFAULT_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]
#: A host is blocked if more than this share of its pages is bad ...
MAX_BAD = 0.5
#: ... with a probability of 95 %, in standard deviations.
CONFIDENCE = 1.645
#: Bounds for how many pages a parent's share counts for.
LEAST_PRIOR, MOST_PRIOR = 1.0, 1000.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with ASCII letters lower-cased, and path; both empty without a ``://``."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.regexp_extract(
        rest, r"^([^/?#]*)([^?#]*)", 2
    )


def suffix_and_domain(host: Column) -> tuple[Column, Column]:
    """The suffix below which domains are registered, and the registered domain.

    A host that is no more than a suffix is its own domain."""
    suffix = F.regexp_extract(host, rf"((?:(?:^|\.)(?:{'|'.join(SECOND_LEVELS)})\.[a-z]{{2}}|(?:^|\.)[^.]*))$", 1)
    domain = F.regexp_extract(F.substring(host, F.lit(1), F.length(host) - F.length(suffix)), r"([^.]*)$", 1)
    return F.ltrim(suffix, F.lit(".")), F.concat(domain, suffix)


def first_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, host and path taken together; else NULL."""
    longest = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    fits = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in longest
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def prior_strength(children: DataFrame) -> float:
    """How many pages the parent's share counts for, by the method of moments.

    ``children`` has the counts ``n`` and ``bad`` of each child and the share
    ``prior`` of its parent. The more the children's shares vary beyond chance, the
    less the parent counts."""
    chance = F.col("prior") * (1 - F.col("prior"))
    spread, expected, room = children.where("n > 0").agg(
        F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("prior"), 2)),
        F.sum(chance), F.sum(chance * (F.col("n") - 1)),
    ).first()
    if not room or spread <= expected:
        return MOST_PRIOR
    return min(max(room / (spread - expected) - 1, LEAST_PRIOR), MOST_PRIOR)


def shrunk(children: DataFrame) -> DataFrame:
    """``children`` with the parameters ``a`` and ``b`` of the beta distribution that
    each child's share of bad pages has after its own pages are counted."""
    weight = F.lit(prior_strength(children))
    return children.withColumn("a", weight * F.col("prior") + F.col("bad")).withColumn(
        "b", weight * (1 - F.col("prior")) + F.col("n") - F.col("bad")
    )


def lower_bound(a: Column, b: Column, deviations: float) -> Column:
    """A value that a beta-distributed share exceeds with high probability: its mean
    less some standard deviations."""
    n = a + b
    return F.greatest(a / n - deviations * F.sqrt(a * b / (n + 1)) / n, F.lit(0.0))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``(host, n_labelled, bad_rate, bad_bound)`` for every host of ``outcomes``.

    ``outcomes`` has counts ``n`` and ``bad`` of labelled and of bad pages per host,
    in any number of rows; hosts may have none."""
    suffix, domain = suffix_and_domain(F.col("host"))
    hosts = staged(
        outcomes.groupBy("host").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        .withColumn("suffix", suffix).withColumn("domain", domain), "host-outcomes"
    )
    counts = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    n, bad = hosts.agg(*counts).first()
    # One page of each kind more keeps the share off 0 and 1.
    parents = hosts.groupBy("suffix").agg(*counts).withColumn("prior", F.lit(((bad or 0) + 1) / ((n or 0) + 2)))
    for level, children in (("suffix", hosts.groupBy("domain", "suffix").agg(*counts)), ("domain", hosts)):
        above = shrunk(staged(parents, level)).select(level, (F.col("a") / (F.col("a") + F.col("b"))).alias("prior"))
        parents = spread_join(staged(children, f"below-{level}"), above, level)
    judged = shrunk(staged(parents, "hosts"))
    return judged.select(
        "host", F.col("n").alias("n_labelled"), (F.col("a") / (F.col("a") + F.col("b"))).alias("bad_rate"),
        lower_bound(F.col("a"), F.col("b"), CONFIDENCE).alias("bad_bound"),
    )


def judge_urls(pages: DataFrame, labels: DataFrame, rules: list[Rule] = DEFAULT_RULES, max_bad: float = MAX_BAD) -> DataFrame:
    """Per row of ``pages``: ``page_id, host, path, rule, verdict, n_labelled,
    bad_rate, bad_bound``.

    A page's text is the document whose number its path ends with
    (``/en/825.html``); the page is bad if ``labels`` calls that document toxic or of
    low quality in any row. Pages without such a number or label count as unlabelled.
    The longest rule that fits decides; else the host's reputation does. A NULL url, or
    one without ``://``, has an empty host, judged like any other. Repeated rows are
    pages of their own; without labels every host is allowed."""
    host, path = host_and_path(F.col("url"))
    addresses = staged(
        pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
            "doc_id", F.regexp_extract("path", r"/(\d{1,18})(?:\.\w+)?/?$", 1).try_cast("long")
        ), "addresses"
    )
    known = labels.groupBy("doc_id").agg(
        F.max(F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).when(F.coalesce("quality", "toxic").isNotNull(), 0)).alias("is_bad")
    )
    listed = staged(addresses.groupBy("host", "doc_id").agg(F.count("*").alias("pages")), "listed-pages")
    outcomes = spread_join(listed, known, "doc_id").select(
        "host", F.when(F.col("is_bad").isNotNull(), F.col("pages")).otherwise(0).alias("n"),
        F.coalesce(F.col("pages") * F.col("is_bad"), F.lit(0)).alias("bad"),
    )
    reputation = staged(host_reputation(outcomes), "reputation")
    ruled = first_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("bad_bound") > max_bad, "block").otherwise("allow")
    return spread_join(addresses, reputation, "host").withColumn("ruled", ruled).select(
        "page_id", "host", "path", F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", by_host).alias("verdict"), "n_labelled", "bad_rate", "bad_bound",
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdicts on the addresses of the whole ``pages`` table."""
    return judge_urls(read_table(spark, base_dir, "pages"), read_table(spark, base_dir, "labels"))
