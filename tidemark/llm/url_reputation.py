"""URL filtering by explicit rules and, elsewhere, by the host's reputation.

Labelled pages tell how often a host's pages were bad. Few labels say little,
so a host's rate is drawn towards that of its registered domain, the domain's
towards that of its suffix, and the suffix's towards the corpus: each level is
the beta prior of the next one. How strong a prior is follows from how much the
rates below it differ (empirical Bayes). A host is blocked when even
the lower bound of its posterior rate is too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
# (host and path, verdict): the longest rule that fits decides.
RULES = [
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
]
# Suffixes of several labels under which names are registered; ``read_suffixes``
# takes them from a public list.
SUFFIXES = ["co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "com.br", "co.in"]

# How many pages a prior counts for, where the labels cannot tell, and its limits.
PRIOR_PAGES, FEWEST_PAGES, MOST_PAGES = 10.0, 1.0, 1000.0
MAX_BAD_RATE = 0.5
DEVIATIONS = 1.64

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The part between the first ``://`` and the path, with A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def read_suffixes(path: str) -> list[str]:
    """Suffixes of several labels from a public suffix list, one to a line.
    Comments, single labels, and rules with a wildcard or an exception are left out."""
    with open(path, encoding="utf-8") as lines:
        names = [line.split()[0].encode("idna").decode() for line in lines if line.strip() and line[0] not in "/*!"]
    return [name for name in names if "." in name]


def host_tail(host: Column, more: int, suffixes: list[str]) -> Column:
    """The host's suffix, the longest known one or else its last label, with
    ``more`` labels before it."""
    tail = F.substring_index(host, ".", -1 - more)
    for labels in sorted({name.count(".") + 1 for name in suffixes}):
        known = [name for name in suffixes if name.count(".") + 1 == labels]
        tail = F.when(F.substring_index(host, ".", -labels).isin(known), F.substring_index(host, ".", -labels - more)).otherwise(tail)
    return tail


def fitted_prior(groups: DataFrame, parent: Column) -> float:
    """How many pages the prior of ``groups`` (pages, bad_pages) counts for.

    It compares how much the groups' rates differ within a ``parent`` with what
    chance alone gives: the moment estimate of a beta-binomial distribution.
    """
    n, bad = F.col("pages"), F.col("bad_pages")
    within = groups.where(n > 0).groupBy(parent.alias("parent")).agg(
        F.sum(n).alias("n"), (F.sum(bad) / F.sum(n)).alias("rate"), F.count("*").alias("groups"),
        (F.sum(bad * bad / n) - F.sum(bad) * F.sum(bad) / F.sum(n)).alias("spread"), (F.sum(n * n) / F.sum(n)).alias("mean_size"),
    )
    variance = F.col("rate") * (1 - F.col("rate"))
    spread, chance, most = within.agg(
        F.sum("spread"), F.sum(variance * (F.col("groups") - 1)), F.sum(variance * (F.col("n") - F.col("mean_size")))
    ).first()
    if not most or most <= chance:
        return PRIOR_PAGES
    alike = (spread - chance) / (most - chance)
    return MOST_PAGES if alike <= 0 else min(MOST_PAGES, max(FEWEST_PAGES, 1 / alike - 1))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule for the host or a domain above it whose path starts the
    page's path, as struct (rule, verdict); null if none fits."""
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_reputation(outcomes: DataFrame, suffixes: list[str] = SUFFIXES) -> DataFrame:
    """Posterior bad rate of every host in ``outcomes`` (host, bad 0 or 1).

    Returns ``host``, its labelled ``pages``, ``rate`` and ``lower``, the rate
    less ``DEVIATIONS`` standard deviations of its beta posterior. A null
    ``bad`` is a page without a label: a host with no others has the rate of its
    domain or suffix. Rows without a host are left out.
    """
    host = F.col("host")
    hosts = outcomes.where("host <> ''").groupBy("host").agg(
        F.count("bad").alias("pages"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad_pages")
    ).withColumns({"domain": host_tail(host, 1, suffixes), "suffix": host_tail(host, 0, suffixes)})

    def totals(*by: str) -> DataFrame:
        return hosts.groupBy(*by).agg(F.sum("pages").alias("pages"), F.sum("bad_pages").alias("bad_pages"))

    def shrunk(prior: Column, strength: float) -> Column:
        return (F.col("bad_pages") + prior * strength) / (F.col("pages") + strength)

    domains, tops = totals("suffix", "domain"), totals("suffix")
    total = hosts.agg(F.try_divide(F.sum("bad_pages"), F.sum("pages"))).first()[0] or 0.0
    by_host, by_domain = fitted_prior(hosts, F.struct("suffix", "domain")), fitted_prior(domains, F.col("suffix"))
    tops = tops.select("suffix", shrunk(F.lit(total), fitted_prior(tops, F.lit(0))).alias("prior"))
    domains = domains.join(tops, "suffix").select("suffix", "domain", shrunk(F.col("prior"), by_domain).alias("prior"))
    rated = hosts.join(domains, ["suffix", "domain"]).select("host", "pages", shrunk(F.col("prior"), by_host).alias("rate"))
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("pages") + by_host + 1))
    return rated.withColumn("lower", F.col("rate") - DEVIATIONS * deviation)


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str]] = RULES, max_bad_rate: float = MAX_BAD_RATE,
    suffixes: list[str] = SUFFIXES,
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``outcomes`` (page_id, bad) are the labelled pages. Hosts without labelled
    pages are judged by their domain or suffix; urls without a host are allowed.
    A repeated row's label counts once.
    """
    located = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labelled = located.select("page_id", "host").distinct().join(outcomes.select("page_id", "bad").distinct(), "page_id", "left")
    blocked = host_reputation(labelled, suffixes).where(F.col("lower") > max_bad_rate).select("host", F.lit(BLOCK).alias("by_host"))
    judged = located.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    return judged.join(blocked, "host", "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", "by_host", F.lit(ALLOW)).alias("verdict"),
    )


def shown_document(url: Column) -> Column:
    """The doc_id of the document that a page shows: the number that ends its
    path, as in ``/en/12``, ``/en/12/`` and ``/en/12.html``; null without one."""
    return F.regexp_extract(url_path(url), r"/(\d+)(?:/|\.html)?$", 1).try_cast("long")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's url. A page counts as bad when the document it
    shows is labelled toxic or of low quality."""
    pages = read_table(spark, data_dir, "pages", "page_id", "url")
    labels = read_table(spark, data_dir, "labels")
    bad = ((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int")
    shown = pages.select("page_id", shown_document(F.col("url")).alias("doc_id"))
    return judge_urls(pages, shown.join(labels.select("doc_id", bad.alias("bad")), "doc_id"))
