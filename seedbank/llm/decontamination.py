"""Finds passages of benchmark items in documents, by a hash set of the items' word windows."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedbank.storage import materialize

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FOUND = "struct<n_words:int,spans:array<int>,items:array<string>>"


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return _WORD.findall((text or "").encode("utf-8", "replace").lower())


class ItemWindows:
    """All windows of some benchmark items: a hash set to scan with, and the words to verify hits."""

    def __init__(self, items: list[tuple[str, str | None]], window: int) -> None:
        self.ids: dict[bytes, int] = {}
        self.exact: dict[int, dict[bytes, set[str]]] = {}
        for item, text in items:
            own = np.array([self.ids.setdefault(w, len(self.ids)) for w in words_of(text)], np.int64)
            size = min(window, len(own))
            for at in range(len(own) - size + 1 if size else 0):
                self.exact.setdefault(size, {}).setdefault(own[at : at + size].tobytes(), set()).add(item)
        self.hashes = {
            size: np.unique(self._hash(np.frombuffer(b"".join(found), np.int64).reshape(-1, size)))
            for size, found in self.exact.items()
        }

    @staticmethod
    def _hash(windows: np.ndarray) -> np.ndarray:
        out = np.zeros(len(windows), np.uint64)
        for column in windows.T:
            out = (out ^ column.astype(np.uint64)) * _MIX
            out ^= out >> np.uint64(29)
        return out

    def scan(self, words: list[bytes]) -> tuple[list[int], set[str]]:
        """Word spans covered by windows, as start, end, start, end, ...; and the items they are from."""
        ids = np.fromiter(map(self.ids.get, words, itertools.repeat(-1)), np.int64, len(words))
        known = np.concatenate([[0], np.cumsum(ids >= 0)])
        edges = np.zeros(len(words) + 1, np.int64)
        items: set[str] = set()
        for size, hashes in self.hashes.items():
            starts = np.flatnonzero(known[size:] - known[:-size] == size) if len(words) >= size else []
            for at in range(0, len(starts), 100_000):
                some = starts[at : at + 100_000]
                windows = ids[some[:, None] + np.arange(size)]
                for k in np.flatnonzero(np.isin(self._hash(windows), hashes)).tolist():
                    if found := self.exact[size].get(windows[k].tobytes()):
                        items |= found
                        edges[some[k]] += 1
                        edges[some[k] + size] -= 1
        covered = np.cumsum(edges[:-1]) > 0
        return np.flatnonzero(np.diff(covered, prepend=False, append=False)).tolist(), items


def _free_name(df: DataFrame, name: str) -> str:
    while name.lower() in {c.lower() for c in df.columns}:
        name += "_"
    return name


def _scanned(docs: DataFrame, benchmark: DataFrame, window: int, most_words: int) -> tuple[DataFrame, str]:
    """``docs`` with one more column that says what was found, and that column's name."""
    spark, name = docs.sparkSession, _free_name(docs, "found")
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text")).where("item is not null").distinct()
    # The hash set is broadcast, so its size is measured first; a large benchmark is scanned for in several passes.
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, -(-characters // (2 * most_words)))
    text = docs.columns.index("text")
    out = docs.withColumn(name, F.lit(None).cast(_FOUND))
    kind = pa.struct([("n_words", pa.int32()), ("spans", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])
    for turn in range(passes):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == turn).collect()
        shared = spark.sparkContext.broadcast([(r.item, r.text) for r in part])

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            windows = ItemWindows(shared.value, window)
            for batch in batches:
                found = []
                for value, before in zip(batch.column(text), batch.column(batch.num_columns - 1).to_pylist(), strict=True):
                    words = words_of(value.as_py())
                    spans, names = windows.scan(words)
                    if before:
                        spans, names = _joined(before["spans"], spans), names.union(before["items"])
                    found.append({"n_words": len(words), "spans": spans, "items": sorted(names)})
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, kind)], names=batch.schema.names)

        out = out.mapInArrow(scan, out.schema)
        if passes > 1:
            out = materialize(out, "benchmark_hits")
    return out, name


def _joined(a: list[int], b: list[int]) -> list[int]:
    """The union of two lists of spans."""
    out: list[int] = []
    for start, end in sorted([*zip(a[::2], a[1::2], strict=True), *zip(b[::2], b[1::2], strict=True)]):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def _hits(found: str) -> Column:
    """Words covered: the sum of the spans' ends less that of their starts."""
    signed = F.transform(f"{found}.spans", lambda x, k: F.when(k % 2 == 1, x).otherwise(-x).cast("long"))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda a, x: a + x)


def _contaminated(found: str, least_share: float) -> Column:
    return (_hits(found) > 0) & (_hits(found) >= F.lit(least_share) * F.col(f"{found}.n_words"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, least_share: float = 0.05, most_words: int = 5_000_000
) -> DataFrame:
    """What each document shares with the items of a benchmark (``item_id``, ``text``).

    A document word is hit when it lies in an occurrence of ``window`` consecutive words of an
    item, or of a shorter item's whole text. Returns ``doc_id``, ``n_words``, ``n_hit``,
    ``items`` (ids of the items found, as sorted text) and ``contaminated`` (at least
    ``least_share`` of its words are hit). One row comes back for each row, repeated or not;
    null and empty texts have no words and are clean, as is everything when the benchmark is
    empty or its texts are null. Items without an id are left out, and other columns ignored. A benchmark of more than about
    ``most_words`` words is searched for in several passes.
    """
    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found, name = _scanned(columns, benchmark, window, most_words)
    return found.select(
        "doc_id",
        F.col(f"{name}.n_words").cast("long").alias("n_words"),
        _hits(name).alias("n_hit"),
        F.col(f"{name}.items").alias("items"),
        _contaminated(name, least_share).alias("contaminated"),
    )


def _cut_passages(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """The texts without the words in ``spans``, and what lies between them."""

    def cut(text: str | None, found: np.ndarray) -> str | None:
        if not text or not len(found):
            return text
        raw = text.encode("utf-8", "replace")
        at = [m.span() for m in _WORD.finditer(raw.lower())]
        keep, end = [], 0
        for start, stop in zip(found[::2], found[1::2], strict=True):
            keep.append(raw[end : at[start][0]])
            end = at[stop - 1][1]
        return b"".join([*keep, raw[end:]]).decode("utf-8", "replace")

    return texts.combine(spans, cut)


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    least_share: float = 0.05,
    remove: str = "documents",
    most_words: int = 5_000_000,
) -> DataFrame:
    """``docs`` without its contaminated documents, or without their hit passages.

    ``remove`` is "documents" or "spans". Documents that hold less than ``least_share`` of
    benchmark words stay as they are. All columns of ``docs`` are returned, whatever their names;
    rows with nulls and repeated rows are judged by their text alone.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    found, name = _scanned(docs, benchmark, window, most_words)
    bad = _contaminated(name, least_share)
    if remove == "documents":
        return found.where(~bad).drop(name)
    cut = F.pandas_udf(_cut_passages, "string")
    return found.withColumn("text", F.when(bad, cut("text", f"{name}.spans")).otherwise(F.col("text"))).drop(name)
