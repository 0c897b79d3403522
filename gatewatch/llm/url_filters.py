"""Allow and block rules for URLs, found by their rarest word.

A rule names a host and the beginning of a path. It is filed under one of its words: the one that the fewest URLs
hold. The words of a URL fetch the rules filed under them, and the regular expressions of those alone are run,
so the cost of a URL does not grow with the number of rules. Everything is one projection of built-in functions.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_WORD = "[A-Za-z0-9]+"
_ENTRY = "array<array<struct<size:int,name:string,verdict:string,word:string,pattern:string>>>"


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains (every host, if empty) where the path starts with ``path``.

    Hosts are compared in lower case, paths as they are; a ``*`` in a path stands for any characters.
    """

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        """The rule as a regular expression over host and path together."""
        host = r"(?:[^/]*\.)?" + re.escape(self.host) if self.host else "[^/]*"
        return rf"(?s)^{host}(?=/|\z)" + ".*".join(re.escape(part) for part in self.path.split("*"))

    def words(self) -> set[str]:
        """Words that every URL the rule fits must hold whole: those that the rule delimits on both sides."""
        inner = re.findall(rf"(?<![A-Za-z0-9*]){_WORD}(?![A-Za-z0-9*]|\Z)", self.path)
        return {*re.findall(_WORD, self.host), *inner}


#: Which sites of the crawl to read.
CRAWL_RULES = [
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
]


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """The host of a URL, with A-Z in lower case, and its path; both empty without a ``://``."""
    parts = [F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(parts[0], ascii_uppercase, ascii_lowercase), parts[1]


def _words(site: Column) -> Column:
    """The words of a host and path; the empty one, under which rules without a word are filed, is always among them."""
    return F.array_distinct(F.concat(F.split(site, "[^A-Za-z0-9]+"), F.array(F.lit(""))))


def _index(urls: DataFrame, site: Column, rules: list[Rule]) -> list[list[dict]]:
    """Rules by the checksum of the word they are filed under."""
    needed = sorted(set().union(*(r.words() for r in rules)))
    seen = {}
    if needed:
        held = urls.select(F.explode(_words(site)).alias("word")).where(F.col("word").isin(needed))
        seen = dict(held.groupBy("word").count().collect())
    index: list[list[dict]] = [[] for _ in range(2 * len(rules) + 1)]
    for rule in rules:
        word = min(rule.words(), key=lambda w: (seen.get(w, 0), w), default="")
        index[zlib.crc32(word.encode()) % len(index)].append(
            {"size": len(rule.name), "name": rule.name, "verdict": rule.verdict, "word": word, "pattern": rule.pattern})
    return index


def judge(urls: DataFrame, rules: Iterable[Rule] = CRAWL_RULES, otherwise: str = "allow", url: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest rule that fits decides, of equally long ones the last by name and verdict; where none fits, ``rule`` is
    null and the verdict is ``otherwise``. That includes null and empty URLs and those without ``://``, whose host and
    path are empty. Every row is kept, repeated ones too. Columns of those four names in ``urls`` are replaced.
    The rules travel with the plan: they are a list that people keep, not a table that grows with the URLs.
    """
    rules = [Rule(r.host.lower(), r.path, r.verdict) for r in dict.fromkeys(rules)]
    host, path = host_and_path(url)
    index = _index(urls, F.concat(host, path), rules)
    filed = F.from_json(F.lit(json.dumps(index)), _ENTRY)  # constant: Spark parses it once, when it plans
    site = F.concat("_host", "_path")
    fetched = F.flatten(F.transform(_words(site), lambda w: F.filter(
        F.get(filed, (F.crc32(w) % len(index)).cast("int")), lambda r: r["word"] == w)))
    best = F.array_max(F.filter(fetched, lambda r: F.regexp_like(site, r["pattern"])))
    kept = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    found = urls.select(*kept, host.alias("_host"), path.alias("_path")).withColumn("_best", best)
    return found.select(*kept, F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_best.name").alias("rule"),
                        F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to read each crawled page, by the rules of the crawl."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet").select("page_id", "url")
    return judge(pages).select("page_id", "host", "path", "rule", "verdict")


PAGE_VERDICTS_SQL = r"""
WITH rules(host, path, verdict) AS (VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
                                           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
p AS (SELECT row_number() OVER () AS n, page_id,
             translate(coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)([^?#]*)', 1), ''),
                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
             coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)([^?#]*)', 2), '') AS path FROM pages)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM p LEFT JOIN rules r ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(r.host || r.path) DESC NULLS LAST) = 1
"""
