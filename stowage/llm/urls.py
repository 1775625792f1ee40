"""Judging page addresses by a weighted vocabulary, with site rules that override it."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

#: One of these in an address is enough to reject it.
STRICT_TERMS = ("porn", "porno", "xxx", "casino", "viagra", "cialis", "escort", "hentai", "adult", "warez", "spam")
#: Two different ones of these are needed.
SOFT_TERMS = ("sex", "nude", "teen", "cam", "cams", "dating", "bet", "bets", "betting", "poker", "slots", "win", "bonus",
              "free", "cheap", "pill", "pills", "pharmacy", "loan", "loans", "payday", "crack", "keygen", "torrent",
              "ads", "track", "tracker", "click", "popup", "farm")


@dataclass(frozen=True)
class UrlRule:
    """Addresses on ``host`` or its subdomains whose path starts with ``path`` are allowed or blocked."""

    host: str
    path: str
    allow: bool


@dataclass(frozen=True)
class UrlPolicy:
    """Terms, the number of distinct soft terms that rejects, and the rules that go before the terms."""

    strict: tuple[str, ...] = STRICT_TERMS
    soft: tuple[str, ...] = SOFT_TERMS
    soft_limit: int = 2
    rules: tuple[UrlRule, ...] = ()


class UrlJudge:
    """Finds all terms in one pass over an address; a term counts only if no letter or digit touches it."""

    def __init__(self, policy: UrlPolicy) -> None:
        import ahocorasick

        self.limit = policy.soft_limit
        self.terms = ahocorasick.Automaton()
        for weight, terms in ((1, policy.soft), (policy.soft_limit, policy.strict)):
            for term in filter(None, map(str.lower, terms)):
                self.terms.add_word(term, (term, weight))
        if len(self.terms):
            self.terms.make_automaton()
        self.rules: dict[str, list[UrlRule]] = {}
        for rule in policy.rules:
            self.rules.setdefault(rule.host.lower(), []).append(rule)

    def found(self, url: str) -> dict[str, int]:
        """Weight by distinct term."""
        url = url.lower()
        if not len(self.terms):
            return {}
        return {term: weight for end, (term, weight) in self.terms.iter(url)
                if not url[end + 1:end + 2].isalnum() and not (end >= len(term) and url[end - len(term)].isalnum())}

    def rule(self, host: str, path: str) -> UrlRule | None:
        """The longest rule that fits; of equally long ones, that of the longer host."""
        labels = host.split(".")
        fits = [r for i in range(len(labels)) for r in self.rules.get(".".join(labels[i:]), ())
                if path.startswith(r.path)]
        return max(fits, key=lambda r: (len(r.host) + len(r.path), len(r.host)), default=None)


@lru_cache(maxsize=4)
def _judge(policy: UrlPolicy) -> UrlJudge:
    return UrlJudge(policy)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null address or one without ``://``."""
    parts = "(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def judge_urls(pages: DataFrame, policy: UrlPolicy, url: str = "url") -> DataFrame:
    """``pages`` with a struct column ``url_verdict``: host, path, rule, verdict, weight and terms.

    The verdict is that of the longest fitting rule; without one, an address
    is blocked when its distinct terms weigh ``soft_limit`` or more (a strict term
    weighs that much by itself).  A null or empty address has no terms and is
    allowed.  Rows are judged on their own, so repeated rows get equal
    verdicts and an empty table gives an empty one.  An earlier column named
    ``url_verdict`` is replaced.
    """

    @F.pandas_udf("host string, path string, rule string, verdict string, weight int, terms array<string>")
    def judge(urls: pd.Series, hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        j = _judge(policy)
        rows = []
        for u, host, path in zip(urls, hosts, paths):
            found = j.found(u) if isinstance(u, str) else {}
            weight, rule = sum(found.values()), j.rule(host, path)
            allow = rule.allow if rule else weight < j.limit
            rows.append((host, path, rule and rule.host + rule.path, "allow" if allow else "block", weight, sorted(found)))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict", "weight", "terms"])

    return pages.withColumn("url_verdict", judge(F.col(url), *host_and_path(F.col(url))))
