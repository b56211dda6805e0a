"""Filter URLs by host, path and pattern rules found through their rarest token."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TOKEN = r"[^a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for URLs whose lower-cased host followed by their path matches ``pattern``.

    ``tokens`` are runs of letters and digits that every such URL has, lower-cased.
    Named rules come before nameless ones, then longer names before shorter.
    """

    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    name: str | None = None


def prefix_rule(verdict: str, name: str) -> Rule:
    """``host/path``: fits the host and its subdomains, where the path begins like that."""
    host, _, path = name.partition("/")
    quoted = "".join(c if c.isalnum() or c in "/_" or ord(c) > 127 else "\\" + c for c in host + "/" + path)
    whole = path.lower().rpartition("/")[0]  # the last part may go on in the URL
    tokens = [t for t in "".join(c if c in _LOWER + "0123456789" else " " for c in f"{host.lower()} {whole}").split()]
    return Rule(verdict, rf"^([^/]*\.)?{quoted}", tuple(tokens), name)


RULES = (
    prefix_rule("block", "net/"),
    prefix_rule("allow", "example.net/en/"),
    prefix_rule("block", "example.com/de/"),
    prefix_rule("allow", "org/fr/"),
)
#: Hosts and folders that carry no text worth keeping.
PATTERNS = (
    Rule("block", r"^([^/]*[.-])?spam[.-]", ("spam",)),
    Rule("block", r"^([^/]*\.)?ad[.-]", ("ad",)),
    Rule("block", r"^([^/]*\.)?ads[.-]", ("ads",)),
    Rule("block", r"^([^/]*\.)?adserver[.-]", ("adserver",)),
    Rule("block", r"^([^/]*\.)?doubleclick[.-]", ("doubleclick",)),
    Rule("block", r"^([^/]*[.-])?casino[.-]", ("casino",)),
    Rule("block", r"^([^/]*[.-])?porn[.-]", ("porn",)),
    Rule("block", r"/wp-login\.php$", ("wp", "login", "php")),
    Rule("block", r"/cgi-bin/", ("cgi", "bin")),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z lower-cased, and the path up to ``?`` or ``#``; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES + PATTERNS, default: str = "allow") -> DataFrame:
    """(``page_id``, ``host``, ``path``, ``rule``, ``verdict``) for every page.

    Each rule is filed under the token that the fewest of these URLs have. A
    URL's tokens fetch the rules filed under them, and only those match their
    patterns. ``rule`` is the name of the deciding one, null if that has none or
    no rule fits; then ``default`` decides. Each URL is judged once, however
    many pages have it. ``pages`` needs ``page_id`` and ``url``; other columns
    are ignored. A null URL has no host and gets the default.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url").cast("string"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    places = rows.select("host", "path").distinct()
    tokens = F.array_distinct(F.split(F.translate(F.concat_ws("/", "host", "path"), _UPPER, _LOWER), _TOKEN))
    places = places.select("host", "path", F.explode(tokens).alias("token"))
    filed = _filed(spark, rules, places)
    fits = places.join(filed, "token").filter(F.regexp_like(F.concat("host", "path"), F.col("pattern")))
    order = F.struct(F.col("rule").isNotNull(), F.coalesce(F.length("rule"), F.lit(0)), -F.col("number"))
    best = fits.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), order).alias("best"))
    out = rows.join(best, ["host", "path"], "left")
    return out.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def _filed(spark: SparkSession, rules: tuple[Rule, ...], places: DataFrame) -> DataFrame:
    """The rules, each under its rarest token."""
    table = [(i, r.name, r.verdict, r.pattern, list(r.tokens)) for i, r in enumerate(rules)]
    listed = spark.createDataFrame(table, "number int, rule string, verdict string, pattern string, tokens array<string>")
    listed = listed.withColumn("token", F.explode("tokens"))
    counts = places.join(listed.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    listed = listed.join(counts, "token", "left")
    rarest = F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")
    return listed.groupBy("number", "rule", "verdict", "pattern").agg(rarest)
