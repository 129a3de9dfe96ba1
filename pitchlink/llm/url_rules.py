"""Allow or block urls by pattern rules.

Each rule is indexed under the rarest of the literal tokens that its pattern requires, counted over
the urls themselves. A url's own tokens fetch the rules to try, so a url runs regular expressions
only for rules that share a rare token with it. Everything is a column expression over the scan:
the table of urls is not shuffled. Only a very long list of rules is a table of its own, joined by token.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Up to this number of rules, the index is part of the query plan. Longer ones are joined.
PLANNED_RULES = 2_000
RULE = "tier int, shortness int, rule string, verdict string, regex string"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` in filter-list syntax, matched against the url's host and path.

    ``||`` at the start anchors the rest at the host or one of its parent domains, ``*`` stands for
    any characters and ``^`` for one that is no ASCII letter or digit, or for either end.
    """

    pattern: str
    action: str
    name: str | None = None

    @property
    def regex(self) -> str:
        anchored = self.pattern.startswith("||")
        body = self.pattern[2:] if anchored else self.pattern
        parts = {"*": ".*", "^": r"(?:[^A-Za-z0-9]|\A|\z)"}
        return r"(?s)" + r"\A(?:[^/]*\.)?" * anchored + "".join(parts.get(c) or re.escape(c) for c in body)

    @property
    def tokens(self) -> list[str]:
        """Literal tokens that every match holds whole: not cut off by a wildcard or a loose end."""
        anchored = self.pattern.startswith("||")
        body = "\0" * anchored + self.pattern[2 * anchored :]
        return [m[0].lower() for m in re.finditer(r"(?<=[^A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])", body)]


def host_rule(place: str, action: str) -> UrlRule:
    """The rule for a host, its subdomains and the paths below one, written like ``example.net/en/``."""
    return UrlRule(f"||{place}", action, place)


#: Words that name sites unfit for a training corpus when they stand alone in a host or path.
UNWANTED_WORDS = (
    "adult", "betting", "bingo", "casino", "escort", "gambling", "malware", "phishing",
    "poker", "porn", "roulette", "slots", "viagra", "warez", "xxx",
)
UNWANTED = tuple(UrlRule(f"^{word}^", "block") for word in UNWANTED_WORDS)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or a url without ``://``."""
    split = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, split, 1), UPPER, LOWER), F.regexp_extract(text, split, 2)


def _tokens(place: Column) -> Column:
    return F.array_distinct(F.split(F.translate(place, UPPER, LOWER), "[^a-z0-9]+"))


def _rarest_tokens(place: Column, urls: DataFrame, rules: Sequence[UrlRule]) -> dict[UrlRule, str]:
    """The rule's literal token that fewest urls hold, and "" for a rule without one."""
    wanted = sorted({token for rule in rules for token in rule.tokens})
    if not wanted:
        return dict.fromkeys(rules, "")
    if len(rules) > PLANNED_RULES:
        listed = _table(urls.sparkSession, [{"token": token} for token in wanted], "token string")
        held = urls.select(F.explode(_tokens(place)).alias("token")).join(listed, "token", "left_semi")
    else:
        known = F.array_intersect(_tokens(place), F.array(*map(F.lit, wanted)))
        held = urls.select(F.explode(known).alias("token"))
    counts = dict(held.groupBy("token").count().collect())
    return {rule: min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="") for rule in rules}


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def _match_by_join(urls: DataFrame, parts: Column, ranked: Sequence[tuple[int, UrlRule]], default: str) -> DataFrame:
    """The work of :func:`match_urls` for any number of rules: each different host and path is matched once."""
    place = F.concat("parts.host", "parts.path")
    rows = urls.select(F.struct(*(urls[c] for c in urls.columns if c != "match")).alias("row"), parts.alias("parts"))
    rarest = _rarest_tokens(place, rows, [rule for _, rule in ranked])
    index = [
        {
            "token": rarest[rule], "tier": tier, "shortness": -len(rule.pattern),
            "rule": rule.name or rule.pattern, "verdict": rule.action, "regex": rule.regex,
        }
        for tier, rule in ranked
    ]
    rules = _table(urls.sparkSession, index, f"token string, {RULE}")
    held = rows.select(place.alias("place")).distinct()
    held = held.select("place", F.explode(F.array_union(F.array(F.lit("")), _tokens(F.col("place")))).alias("token"))
    fitting = held.join(rules, "token").where(F.regexp_like("place", F.col("regex")))
    best = fitting.groupBy("place").agg(F.min(F.struct("tier", "shortness", "rule", "verdict")).alias("best"))
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    match = F.struct("parts.host", "parts.path", "best.rule", "best.tier", verdict)
    return rows.join(best, place == F.col("place"), "left").select("row.*", match.alias("match"))


def match_urls(urls: DataFrame, url: str, tiers: Sequence[Sequence[UrlRule]], default: str = "allow") -> DataFrame:
    """Add a struct column ``match`` with ``host``, ``path``, ``rule``, ``tier`` and ``verdict``.

    The first tier that has a fitting rule decides, and in it the longest pattern, then the first by
    text. A url that no rule fits gets ``default`` with a null ``rule`` and ``tier``; null urls and
    urls without ``://`` have an empty host and path and fit no host rule. Every row is kept, and a
    column already called ``match`` is replaced.
    """
    ranked = [(tier, rule) for tier, rules in enumerate(tiers) for rule in dict.fromkeys(rules)]
    host, path = url_parts(F.col(url))
    parts = F.struct(host.alias("host"), path.alias("path"))
    if len(ranked) > PLANNED_RULES:
        return _match_by_join(urls, parts, ranked, default)
    if not ranked:
        none = {"rule": F.lit(None).cast("string"), "tier": F.lit(None).cast("int"), "verdict": F.lit(default)}
        return urls.withColumn(
            "match", F.struct(host.alias("host"), path.alias("path"), *(c.alias(name) for name, c in none.items()))
        )
    rarest = _rarest_tokens(F.concat(host, path), urls, [rule for _, rule in ranked])
    index: dict[str, list[Column]] = {}
    for tier, rule in ranked:
        entry = F.struct(
            F.lit(tier).alias("tier"),
            F.lit(-len(rule.pattern)).alias("shortness"),
            F.lit(rule.name or rule.pattern).alias("rule"),
            F.lit(rule.action).alias("verdict"),
            F.lit(rule.regex).alias("regex"),
        )
        index.setdefault(rarest[rule], []).append(entry)
    everywhere = index.pop("", [])

    place = F.concat(F.col("match.host"), F.col("match.path"))
    tried = []
    if index:
        posted = F.create_map(*(x for token, rules in index.items() for x in (F.lit(token), F.array(*rules))))
        known = F.array_intersect(_tokens(place), F.array(*map(F.lit, index)))
        tried.append(F.flatten(F.transform(known, lambda token: F.element_at(posted, token))))
    if everywhere:
        tried.append(F.array(*everywhere))
    fitting = F.filter(F.concat(*tried), lambda rule: F.regexp_like(place, rule["regex"]))
    best = F.array_min(fitting)
    with_parts = urls.withColumn("match", parts)
    return with_parts.withColumn("match", F.struct("match.host", "match.path", best.alias("best"))).withColumn(
        "match",
        F.struct(
            "match.host",
            "match.path",
            F.col("match.best.rule").alias("rule"),
            F.col("match.best.tier").alias("tier"),
            F.coalesce(F.col("match.best.verdict"), F.lit(default)).alias("verdict"),
        ),
    )
