"""Near-duplicate documents by the distance of their SimHash fingerprints."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedbank.llm.components import connected_components
from seedbank.storage import materialize

BITS = 64


def _fingerprint(text: str | None, shingle: int) -> int:
    """Bitwise majority of the XXH64 hashes (seed 42) of all runs of ``shingle`` words."""
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle - 1 :].tolist() or [len(joined)]
    first = [0, *(ends + 1).tolist()][: len(last)]
    hashed = xxhash.xxh64_intdigest
    values = np.array([hashed(joined[a:b], 42) for a, b in zip(first, last, strict=True)], ">u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(values), 65_536):
        ones += np.unpackbits(values[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(values)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and 64-bit ``fingerprint`` of every row's whole text; zero for a text without words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [_fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(hashed, "doc_id long, fingerprint long")


def group_bits(together: np.ndarray, parts: int) -> list[list[int]]:
    """Deals the bits into parts of like size, correlated bits together.

    ``together[i, j]`` is the share of fingerprints with both bits set. Correlated bits carry
    little information jointly, so they should not be spread over all parts.
    """
    ones = np.diag(together)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    related = np.abs(together - np.outer(ones, ones)) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for part in range(parts):
        size = len(free) // (parts - part)
        group = [max(free, key=lambda k: related[k, free].sum())]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda k: related[k, group].sum()))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate_thresholds(groups: list[list[int]], ones: np.ndarray, distance: int, rows: int) -> tuple[float, list[int]]:
    """The cheapest distances to probe each part with, and their cost in rows handled.

    By the pigeonhole principle two fingerprints within ``distance`` are within t[k] in some
    part k, if the t[k] sum to ``distance`` - parts + 1; -1 leaves a part out. Costs are the
    probes sent plus the candidates expected from the bits' frequencies; a dynamic programme
    over the parts finds the least sum.
    """
    budget = distance + 1  # each part uses up t + 1
    best: list[tuple[float, list[int]]] = [(0.0, [])] + [(math.inf, [])] * budget
    for group in groups:
        differ = np.array([1.0])  # chance that two fingerprints differ in 0, 1, 2, ... bits of the part
        for bit in group:
            p = 2 * ones[bit] * (1 - ones[bit])
            differ = np.convolve(differ, [1 - p, p])
        cost = [0.0]
        for t in range(budget):
            probes = sum(math.comb(len(group), k) for k in range(t + 1))
            cost.append(rows * (1 + probes) + rows * rows * float(differ[: t + 1].sum()))
        best = [
            min(((best[used - t][0] + cost[t], [*best[used - t][1], t - 1]) for t in range(used + 1)), key=lambda x: x[0])
            for used in range(budget + 1)
        ]
    return best[budget]


def _plan(prints: DataFrame, distance: int) -> list[tuple[int, list[int]]]:
    """For each part probed: the mask of its bits and the changes of them to try."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy().astype(">i8").view(np.uint8).reshape(-1, 8)
            for at in range(0, len(values), 65_536):
                bits = np.unpackbits(values[at : at + 65_536], axis=1).astype(np.float32)
                both += bits.T @ bits
                rows += len(bits)
        yield pa.record_batch([pa.array(range(BITS * BITS + 1)), pa.array([*both.ravel().astype(np.int64).tolist(), rows])], ["cell", "n"])

    sums = prints.mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()  # 4,097 rows
    cells = {r.cell: r.n for r in sums}
    rows = cells.pop(BITS * BITS, 0)
    if rows < 2:
        return []
    together = np.array([cells[k] for k in range(BITS * BITS)]).reshape(BITS, BITS) / rows
    choices = []
    for parts in range(1, distance + 2):
        groups = group_bits(together, parts)
        choices.append((*allocate_thresholds(groups, np.diag(together), distance, rows), groups))
    _, thresholds, groups = min(choices, key=lambda x: x[0])
    signed = lambda bits: int.from_bytes(sum(1 << (BITS - 1 - k) for k in bits).to_bytes(8, "big"), "big", signed=True)
    return [
        (signed(group), [signed(c) for k in range(t + 1) for c in itertools.combinations(group, k)])
        for group, t in zip(groups, thresholds, strict=True)
        if t >= 0
    ]


def close_pairs(prints: DataFrame, distance: int = 4) -> DataFrame:
    """All pairs (``a``, ``b``), a < b, of the distinct numbers in ``fingerprint`` that differ in at most ``distance`` bits.

    Every fingerprint is filed under the value of each part of its bits and looked up under all
    values within that part's distance; the join keeps only pairs whose whole distance holds.
    Both sides hold many rows for each fingerprint, more than their files let Spark expect, so they
    are merged rather than sent through the driver.
    """
    plan = _plan(prints, distance)
    if not plan:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).where("false")
    filed = F.array(*(F.struct(F.lit(k).alias("part"), F.lit(mask).alias("mask")) for k, (mask, _) in enumerate(plan)))
    looked_up = F.map_from_arrays(
        F.array(*(F.lit(k) for k in range(len(plan)))), F.array(*(F.array(*map(F.lit, flips)) for _, flips in plan))
    )
    index = prints.select(F.col("fingerprint").alias("b"), F.explode(filed).alias("p")).select(
        "b", F.col("p.part").alias("part"), F.col("b").bitwiseAND(F.col("p.mask")).alias("key")
    )
    probes = prints.select(F.col("fingerprint").alias("a"), F.explode(filed).alias("p")).select(
        "a", F.col("p.part").alias("part"), F.col("a").bitwiseAND(F.col("p.mask")).alias("own"), F.explode(looked_up[F.col("p.part")]).alias("flip")
    ).select("a", "part", F.col("own").bitwiseXOR(F.col("flip")).alias("key"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    same = (probes.part == index.part) & (probes.key == index.key)
    return probes.join(index.hint("merge"), same & near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The near-duplicate group of every document: ``doc_id``, ``fingerprint``, ``component_id``.

    Documents are linked when their fingerprints differ in at most ``distance`` bits; a group is
    named by the smallest ``doc_id`` that links reach. Equal fingerprints are one node of the
    graph, however many documents hold them. Texts without words share fingerprint zero.
    One row comes back for each row; rows without a ``doc_id`` get a group only when a row with
    one shares their fingerprint. An empty table gives no rows; other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null"), "fingerprint_nodes")
    pairs = close_pairs(nodes.select("fingerprint"), distance)
    links = pairs.join(nodes.select(F.col("fingerprint").alias("a"), F.col("node").alias("node_a")).hint("merge"), "a").join(
        nodes.select(F.col("fingerprint").alias("b"), F.col("node").alias("node_b")).hint("merge"), "b"
    )
    groups = connected_components(links.select("node_a", "node_b"))
    named = nodes.join(groups.hint("merge"), "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``.

    All columns are returned as they are. Of repeated rows with one ``doc_id`` one stays; rows
    without a ``doc_id`` cannot be told apart by it and stay.
    """
    groups = near_duplicates(docs, shingle, distance).where("doc_id is not null")
    # Whole documents only meet the few ids that are dropped or stand in several rows.
    ids = groups.groupBy(F.col("doc_id").alias("own_id")).agg(F.count("*").alias("n"), F.min(F.col("doc_id") == F.col("component_id")).alias("first"))
    odd = materialize(ids.where("n > 1 or not first"), "dropped_ids")
    own = docs["doc_id"].cast("long")
    single = docs.join(odd, own == odd.own_id, "left_anti")
    repeated = odd.where("first")
    return single.unionByName(docs.join(repeated, own == repeated.own_id, "left_semi").dropDuplicates(["doc_id"]))
