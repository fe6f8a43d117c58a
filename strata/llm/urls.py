"""URL filters: pattern rules, each found through its rarest literal word.

A URL is cut into words (runs of a-z and 0-9, letter case aside).  Every rule
lies in a hash table under the one of its literal words that the URLs hold
least often, so a URL's words fetch the few rules that could fit it, and only
those run their regular expressions.  The table is a constant of one Spark
column: judging URLs takes neither a join nor a shuffle.

Rules are written as filter lists are: ``*`` stands for any characters, ``^``
for the end of a word, and a leading ``||`` for the beginning of the host or
of one of its parent domains.  Everything else stands for itself.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import column, packed, unpacked

TOKEN = "[a-z0-9]+"
ENTRY = "struct<token:string,regex:string,site:boolean,length:int,pattern:string,verdict:string>"


@dataclass(frozen=True)
class UrlRule:
    """A pattern and what to do with the URLs that it fits: "block" or "allow"."""

    pattern: str
    verdict: str = "block"

    @property
    def site(self) -> bool:
        """Whether the rule names a host, and so goes before those that don't."""
        return self.pattern.startswith("||")

    @property
    def text(self) -> str:
        return self.pattern.removeprefix("||")

    def regex(self) -> str:
        """The Java regular expression of the pattern, to be found in host, path and what follows."""
        parts = {"*": ".*", "^": "(?:(?<![a-zA-Z0-9])|(?![a-zA-Z0-9]))"}
        body = "".join(parts.get(c) or re.sub(r"([^\w\s])", r"\\\1", c) for c in self.text)
        return (r"(?s)^(?:[^/?#]*\.)?" if self.site else "(?is)") + body

    def tokens(self) -> set[str]:
        """The words that every URL which the rule fits must hold.

        A literal run at an open end of the pattern or beside ``*`` may be
        part of a longer word, so it is none.
        """
        lowered = self.text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
        marked = ("^" if self.site else "*") + lowered + "*"
        return set(re.findall(f"(?<![*a-z0-9]){TOKEN}(?![*a-z0-9])", marked))


#: Words in host or path that mark pages of no use as training text.
UNWANTED_WORDS = (
    "adult", "bets", "betting", "casino", "casinos", "escort", "escorts", "gambling", "hentai", "jackpot", "keygen", "lottery",
    "pills", "poker", "porn", "porno", "sex", "slots", "spam", "torrent", "torrents", "viagra", "warez", "xxx",
)
#: Pages that hold forms or lists instead of text.
FORM_PAGES = ("/cart^", "/checkout^", "/login^", "/signin^", "/signup^", "/wp-login.php^", "/wp-admin^")
DEFAULT_RULES = tuple(UrlRule(p) for p in (*(f"^{w}^" for w in UNWANTED_WORDS), *FORM_PAGES))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_parts(url: str = "url") -> Column:
    """``host`` (A-Z lower-cased), ``path`` and ``rest`` (query and fragment)
    of a URL; all empty for NULL and for text without ``://``."""
    cut = r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)$"
    host, path, rest = (F.coalesce(F.regexp_extract(column(url), cut, i), F.lit("")) for i in (1, 2, 3))
    return F.struct(_ascii_lower(host).alias("host"), path.alias("path"), rest.alias("rest"))


def _tokens(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(_ascii_lower(text), F.lit(TOKEN), F.lit(0)))


def token_frequencies(pages: DataFrame, rules: Iterable[UrlRule], url: str = "url") -> dict[str, int]:
    """In how many URLs each literal word of the rules occurs; no more rows
    come to the driver than the rules have words."""
    words = sorted(set().union(*(r.tokens() for r in rules)))
    if not words:
        return {}
    wanted = pages.sparkSession.createDataFrame([(w,) for w in words], "token string")
    parts = pages.select(url_parts(url).alias("u")).select(F.explode(_tokens(F.concat("u.host", "u.path", "u.rest"))).alias("token"))
    return {r["token"]: r["count"] for r in parts.join(F.broadcast(wanted), "token").groupBy("token").count().collect()}


def rule_index(rules: Iterable[UrlRule], frequencies: Mapping[str, int]) -> list[list[dict]]:
    """A hash table of the rules by their rarest word; rules without a word
    lie under the empty one, which every URL looks up."""
    rules = list(dict.fromkeys(rules))
    table: list[list[dict]] = [[] for _ in range(2 * len(rules) + 1)]
    for r in rules:
        token = min(r.tokens(), key=lambda t: (frequencies.get(t, 0), t), default="")
        table[zlib.crc32(token.encode()) % len(table)].append({
            "token": token, "regex": r.regex(), "site": r.site, "length": len(r.text), "pattern": r.text, "verdict": r.verdict})
    return table


def judged(pages: DataFrame, rules: Iterable[UrlRule] = DEFAULT_RULES, url: str = "url", default: str = "allow") -> DataFrame:
    """Judge every URL by the rules.

    Adds ``host``, ``path``, ``rule`` (the host rule that decided, without
    ``||``), ``pattern`` (any rule that decided) and ``verdict``, which
    replace input columns of those names.  Of the rules that fit, those that
    name a host go first, then the longest, then the last by code point; where
    none fits, the verdict is ``default`` and the rule NULL.  The host of a
    rule fits its subdomains too, and its path all paths that begin with it,
    letter case observed; rules without a host ignore it.  NULL, and text without ``://``, has an empty host
    and path that no host rule fits.  Rows are judged one by one, so repeated
    URLs and rows stay as they are.  The rule list is held whole by every
    task: some 100,000 rules are a few megabytes.
    """
    rules = list(rules)
    table = rule_index(rules, token_frequencies(pages, rules, url))
    index = F.from_json(F.lit(json.dumps(table)), f"array<array<{ENTRY}>>")
    parts = packed(pages, u=url_parts(url)).select("row", "u", F.concat("u.host", "u.path", "u.rest").alias("whole"))
    parts = parts.withColumn("tokens", F.array_append(_tokens(F.col("whole")), F.lit("")))

    def fetched(token: Column) -> Column:
        return F.filter(F.get(index, (F.crc32(token) % len(table)).cast("int")), lambda r: r["token"] == token)

    fits = F.filter(F.flatten(F.transform("tokens", fetched)), lambda r: F.rlike(F.col("whole"), r["regex"]))
    best = F.array_max(F.transform(fits, lambda r: F.struct(r["site"], r["length"], r["pattern"], r["verdict"])))
    found = parts.select("row", "u", best.alias("best"))
    return unpacked(found, pages.columns, {
        "host": F.col("u.host"), "path": F.col("u.path"), "rule": F.when(F.col("best.site"), F.col("best.pattern")),
        "pattern": F.col("best.pattern"), "verdict": F.coalesce("best.verdict", F.lit(default))})
