"""Verdicts on URLs: by site rules, and elsewhere by token combinations mined from the URLs these judge."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedbank.storage import materialize


class SiteRule(NamedTuple):
    """``verdict`` on all URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str  # allow or block
    host: str
    path: str = "/"


class TokenRule(NamedTuple):
    """URLs with all ``tokens`` get the ``verdict``, as the share ``confidence`` of ``support`` known ones with them did."""

    tokens: frozenset[str]
    verdict: str
    confidence: float
    support: int


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://``, A-Z in lower case, and the path up to ``?`` or ``#``; both empty without ``://``."""
    text, parts = F.coalesce(url.cast("string"), F.lit("")), r"(?s)^.*?://([^/?#]*+)([^?#]*+)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(text, parts, 1), upper, upper.lower()), F.regexp_extract(text, parts, 2)


def url_tokens(host: str, path: str) -> frozenset[str]:
    """The words of a host and a path, each marked with where it stands; numbers are one token."""
    words = [f"host:{w}" for w in re.split(r"[.:_-]+", host) if w]
    words += [f"path:{w}" for w in re.findall(r"[^\W\d_]+", path.lower())]
    return frozenset(words + ["path:#"] * bool(re.search(r"\d", path)))


def _longest_rule(rules: dict[str, list[SiteRule]], host: str, path: str) -> SiteRule | None:
    fits, at = [], 0
    while host and at >= 0:
        fits += [r for r in rules.get(host[at:], ()) if path.startswith(r.path)]
        at = host.find(".", at) + 1 or -1
    return max(fits, key=lambda r: (len(r.host) + len(r.path), r.host), default=None)


def _larger_sets(held: list[tuple[int, ...]], open_sets: set[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """The sets with one token more than those in ``held``, all of whose parts one token smaller are in ``open_sets``."""
    found = []
    for _, alike in groupby(sorted(open_sets.intersection(held)), key=lambda s: s[:-1]):
        for one, other in combinations(alike, 2):
            larger = (*one, other[-1])
            if all(larger[:k] + larger[k + 1 :] in open_sets for k in range(len(larger))):
                found.append(larger)
    return found


def mine_token_rules(judged: DataFrame, least_support: float = 0.005, least_confidence: float = 0.9) -> list[TokenRule]:
    """All token combinations that tell the verdict of the URLs in ``judged`` (``tokens``, ``verdict``).

    A rule's tokens and verdict occur together in a share of ``least_support`` of the URLs or more. Rules below
    ``least_confidence`` go, and so do those with a token too many: a part of them has the same verdict
    with as much confidence. Without rows there are no rules.

    Combinations grow by a token a round, and each URL carries those it has. One is left alone when all URLs with it
    have one verdict, or when a token of it could go without another URL joining: whatever contains it
    has a token too many. So long URLs that repeat cost no more rounds than short ones, and no token is left out.
    """
    total = judged.count()
    least = max(1, math.ceil(least_support * total))
    blocked = F.count_if(F.col("verdict") == "block").alias("blocked")
    # At most the mean number of tokens, divided by the least support, can be in so many URLs.
    frequent = judged.select("verdict", F.explode(F.array_distinct("tokens")).alias("token")).groupBy("token").agg(F.count("*").alias("n"), blocked)
    rows = sorted(frequent.where(F.col("n") >= least).collect(), key=lambda r: r.token)
    names, counts = [r.token for r in rows], {(k,): (r.n, r.blocked) for k, r in enumerate(rows)}
    number = {name: k for k, name in enumerate(names)}

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [[[number[t]] for t in sorted(number.keys() & set(tokens))] for tokens in batch.column(0).to_pylist()]
            yield pa.record_batch([pa.array(sets, pa.list_(pa.list_(pa.int32()))), batch.column(1)], ["sets", "verdict"])

    schema = "sets array<array<int>>, verdict string"
    # URLs with equal tokens and verdicts count together.
    alike = judged.select("tokens", "verdict").mapInArrow(numbered, schema).groupBy("sets", "verdict").agg(F.count("*").alias("n"))
    urls, smaller, kept = alike, {}, {}
    while counts:
        open_sets = set()
        for tokens, (n, block) in sorted(counts.items()):
            if any(smaller.get(tokens[:k] + tokens[k + 1 :], (0,))[0] == n for k in range(len(tokens))):
                continue
            for verdict, sure in (("allow", n - block), ("block", block)):
                if sure >= least and sure / n >= least_confidence:
                    rule = TokenRule(frozenset(names[t] for t in tokens), verdict, sure / n, sure)
                    parts = (frozenset(p) for k in range(1, len(tokens)) for p in combinations(rule.tokens, k))
                    if not any(p in kept and kept[p].verdict == verdict and kept[p].confidence >= rule.confidence for p in parts):
                        kept[rule.tokens] = rule
            if 0 < block < n and max(block, n - block) >= least:
                open_sets.add(tokens)
        if len(open_sets) <= len(next(iter(counts))):  # a larger set has more parts than that
            break

        def grown(batches: Iterator[pa.RecordBatch], open_sets: set[tuple[int, ...]] = open_sets) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sets = [_larger_sets([tuple(s) for s in held], open_sets) for held in batch.column(0).to_pylist()]
                yield pa.record_batch([pa.array(sets, pa.list_(pa.list_(pa.int32()))), *batch.columns[1:]], ["sets", "verdict", "n"])

        urls = materialize(urls.mapInArrow(grown, f"{schema}, n long").where(F.size("sets") > 0), "url_tokens")
        sums = urls.select(F.explode("sets").alias("tokens"), "verdict", "n").groupBy("tokens").agg(
            F.sum("n").alias("n"), F.sum(F.when(F.col("verdict") == "block", F.col("n")).otherwise(0)).alias("blocked")
        )
        smaller, counts = counts, {tuple(r.tokens): (r.n, r.blocked) for r in sums.where(F.col("n") >= least).collect()}
    return list(kept.values())


def _index(rules: list[TokenRule]) -> dict[str, list[TokenRule]]:
    """The rules by the token that the fewest of them hold."""
    held: dict[str, int] = defaultdict(int)
    for rule in rules:
        for token in rule.tokens:
            held[token] += 1
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=lambda t: (held[t], t))].append(rule)
    return dict(index)


def judge_urls(pages: DataFrame, site_rules: list[SiteRule], otherwise: str = "allow", **mining: float) -> DataFrame:
    """Every row of ``pages`` (``page_id``, ``url``) with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest site rule that fits decides, and ``rule`` names it. The URLs so decided are the known
    ones from which ``mine_token_rules`` learns (with the parameters in ``mining``). Elsewhere ``rule`` is NULL and the
    verdict is that of the surest token rule whose tokens the URL has, the better supported on a tie;
    ``otherwise`` where none fits. NULL urls and those without ``://`` have an empty host and path.
    Repeated rows stay, an empty table gives no rows, and other columns are ignored.
    """
    by_host: dict[str, list[SiteRule]] = defaultdict(list)
    for rule in site_rules:
        by_host[rule.host].append(rule)
    by_host = dict(by_host)
    host, path = host_and_path(F.col("url"))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = list(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True))
            rules = [_longest_rule(by_host, *u) for u in urls]
            columns = [
                pa.array([r and r.host + r.path for r in rules], pa.string()),
                pa.array([r and r.verdict for r in rules], pa.string()),
                pa.array([sorted(url_tokens(*u)) for u in urls], pa.list_(pa.string())),
            ]
            yield pa.record_batch([*batch.columns, *columns], ["page_id", "host", "path", "rule", "verdict", "tokens"])

    page_id = pages.select("page_id").schema
    decided = page_id.add("host", "string").add("path", "string").add("rule", "string").add("verdict", "string")
    rows = pages.select("page_id", host.alias("host"), path.alias("path")).mapInArrow(decide, f"{_ddl(decided)}, tokens array<string>")
    rows = materialize(rows, "judged_urls")
    index = _index(mine_token_rules(rows.where("verdict is not null"), **mining))

    def verdict(tokens: list[str]) -> str:
        have = set(tokens)
        fits = [r for t in tokens for r in index.get(t, ()) if r.tokens <= have]
        return max(fits, key=lambda r: (r.confidence, r.support, len(r.tokens), sorted(r.tokens))).verdict if fits else otherwise

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, tokens = batch.column(4).to_pylist(), batch.column(5).to_pylist()
            verdicts = [v or verdict(t) for v, t in zip(known, tokens, strict=True)]
            yield pa.record_batch([*batch.columns[:4], pa.array(verdicts, pa.string())], ["page_id", "host", "path", "rule", "verdict"])

    return rows.mapInArrow(complete, decided)


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
