"""Allow and block rules for web pages, matched in a broadcast trie.

A rule names a host and a path beginning, like ``example.org/es/``. It fits the host and its
subdomains. The trie is keyed by reversed host labels (org, example), then by whole path
segments; a rule's unfinished last segment is kept at the node it hangs from. All rules on the
way down fit the url, and the longest decides; of equally long ones, a block.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    verdict: str
    text: str


class Node:
    """Labels and segments below, and the rules that end here: (rest of the last segment, rule)."""

    __slots__ = ("labels", "segments", "ends")

    def __init__(self):
        self.labels: dict[str, Node] = {}
        self.segments: dict[str, Node] = {}
        self.ends: list[tuple[str, Rule]] = []


def build_trie(rules: Iterable[tuple[str, str]]) -> Node:
    root = Node()
    for verdict, text in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule allows or blocks, not {verdict!r}")
        host, _, path = text.partition("/")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.labels.setdefault(label, Node())
        *whole, rest = path.split("/")
        for segment in whole:
            node = node.segments.setdefault(segment, Node())
        node.ends.append((rest, Rule(verdict, text)))
    return root


def longest_rule(trie: Node, host: str, path: str) -> Rule | None:
    """The rule that decides for a url, or None."""
    found: list[Rule] = []
    segments = path[1:].split("/") if path.startswith("/") else []
    node = trie
    for label in reversed(host.split(".")):
        node = node.labels.get(label)
        if node is None:
            break
        below = node
        for i, segment in enumerate(segments):
            found += [rule for rest, rule in below.ends if segment.startswith(rest)]
            below = below.segments.get(segment) if i + 1 < len(segments) else None
            if below is None:
                break
    return max(found, key=lambda r: (len(r.text), r.verdict == BLOCK), default=None)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url_col: str = "url", otherwise: str = ALLOW) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row; columns of these names
    are replaced.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case; the path from there to ``?`` or ``#``. Both are empty for a null url or one
    without ``://``. Where no rule fits, ``rule`` is null and the verdict is ``otherwise``.
    The rules come from the caller as a list, so what is broadcast doesn't grow with the pages.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        best = [longest_rule(trie.value, h, p) for h, p in zip(hosts, paths, strict=True)]
        return pd.DataFrame({"rule": [r and r.text for r in best], "verdict": [r.verdict if r else otherwise for r in best]}, dtype=object)

    after = F.regexp_extract(F.coalesce(url_col, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    host = F.translate(after, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(F.coalesce(url_col, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*(F.col(f"`{c}`") for c in kept), host.alias("host"), path.alias("path")).withColumn("_judged", judge("host", "path"))
    return judged.select(*(F.col(f"`{c}`") for c in kept), "host", "path", "_judged.rule", "_judged.verdict")
