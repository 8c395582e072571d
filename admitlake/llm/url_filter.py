"""Allow and block rules for urls, looked up in a trie.

A rule is a host and a path made of whole segments, such as ``example.com/en/``.
It fits that host and its subdomains where the url's path starts with the rule's.
The trie holds host labels from the right, then path segments, so one walk over a
url meets every rule that fits it, and the longest one decides.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

# The rules go to every executor; a longer list belongs in a table and a join.
MAX_RULES = 1_000_000

_PATHS, _RULE = object, tuple  # keys that no label or segment can equal


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def build_trie(allow: Iterable[str], block: Iterable[str]) -> dict:
    """Nested dictionaries of the rules; a rule given in both lists blocks."""
    root: dict = {}
    count = 0
    for verdict, rules in (("allow", allow), ("block", block)):
        for rule in rules:
            host, slash, path = rule.partition("/")
            if not host or not rule.endswith("/"):
                raise ValueError(f"a rule is a host and whole path segments, ending in '/': {rule!r}")
            node = root
            for label in reversed(host.split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault(_PATHS, {})
            for segment in path.split("/")[:-1]:
                node = node.setdefault(segment, {})
            node[_RULE] = (rule, verdict)
            count += 1
    if count > MAX_RULES:
        raise ValueError(f"{count} rules; at most {MAX_RULES} are broadcast")
    return root


def find_rule(trie: dict, host: str, path: str) -> tuple[str | None, str | None]:
    """The longest rule that fits, with its verdict, or two nulls."""
    best: tuple[str | None, str | None] = (None, None)
    if not path.startswith("/"):
        return best
    segments = path.split("/")[1:-1]
    node = trie
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        below = node.get(_PATHS)
        for segment in [*segments, None]:
            if below is None:
                break
            found = below.get(_RULE)
            if found and len(found[0]) > len(best[0] or ""):
                best = found
            below = below.get(segment)
    return best


def judge_urls(pages: DataFrame, allow: Iterable[str], block: Iterable[str], default: str = "allow",
               url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict of each row's url to ``pages``.

    A url that no rule fits gets a null rule and the ``default`` verdict; a null url
    and one without ``://`` have an empty host and path, which no rule fits.
    Existing columns with the added names are replaced.
    """
    ship_package(pages.sparkSession)
    trie = pages.sparkSession.sparkContext.broadcast((list(allow), list(block)))
    built: dict = {}

    @F.arrow_udf("rule string, verdict string")
    def look_up(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        if not built:
            built["trie"] = build_trie(*trie.value)
        found = [find_rule(built["trie"], h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([r for r, _ in found], pa.string()),
                                           pa.array([v for _, v in found], pa.string())], ["rule", "verdict"])

    build_trie(*trie.value)  # reports a malformed rule before any task runs
    parts = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    return (parts.withColumn("rule", look_up("host", "path"))
            .withColumn("verdict", F.coalesce("rule.verdict", F.lit(default)))
            .withColumn("rule", F.col("rule.rule")))
