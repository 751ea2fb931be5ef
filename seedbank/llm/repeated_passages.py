"""Removes passages that an earlier document already holds, by windows of doubling length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedbank.storage import materialize

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Text:
    """A text's words and hashes of any span of them, equal for equal words."""

    def __init__(self, text: str | None) -> None:
        import xxhash

        self.words = (text or "").encode("utf-8", "replace").split()
        n = len(self.words)
        hashed = np.fromiter(map(xxhash.xxh64_intdigest, self.words), np.uint64, n)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashed * _powers(_BASE, n)[:n], dtype=np.uint64)])
        self.back = _powers(pow(_BASE, -1, 1 << 64), n)

    def spans(self, first: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        mixed = (self.sums[first + length] - self.sums[first]) * self.back[first] + np.asarray(length, np.uint64)
        mixed = (mixed ^ mixed >> np.uint64(32)) * _MIX
        return (mixed ^ mixed >> np.uint64(32)).view(np.int64)

    def runs(self, window: int) -> tuple[np.ndarray, ...]:
        """The windows in runs that share a core: first and last window, hash of the core, hash of the run.

        A window's core is the half window inside it with the least hash. Equal windows have
        equal cores wherever they stand, and neighbouring windows mostly share theirs, so one
        core stands for many windows.
        """
        half = window // 2
        if len(self.words) < window:
            return (np.zeros(0, np.int64),) * 4
        halves = self.spans(np.arange(len(self.words) - half + 1), half)
        core = np.lib.stride_tricks.sliding_window_view(halves, window - half + 1).argmin(1)
        core += np.arange(len(core))
        first = np.flatnonzero(np.diff(core, prepend=-1))
        last = np.append(first[1:], len(core)) - 1
        return first, last, halves[core[first]], self.spans(first, last - first + window)


def _rows(ids: list, columns: list[list[np.ndarray]], names: list[str]) -> pa.RecordBatch:
    counts = [len(x) for x in columns[0]]
    doc_ids = np.repeat(np.array(ids, np.int64), counts)
    return pa.record_batch([pa.array(doc_ids), *(pa.array(np.concatenate(c)) for c in columns)], ["doc_id", *names])


def _repeated_elsewhere(rows: DataFrame, *keys: str) -> DataFrame:
    """The keys that two documents or more hold, with the first of them."""
    seen = rows.groupBy(*keys).agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    return seen.where("first_id < last_id").drop("last_id")


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Every document without the passages that a document with a smaller ``doc_id`` also holds.

    A word goes when it lies in ``window`` consecutive words that also stand in an earlier
    document; all documents are judged as they came, not by what is left of them. Windows are
    compared at half their length first, and only those repeated there at the full length:

    1. Of each window the half with the least hash is looked up in all documents. Cores that only
       one document holds, by far the most, end here.
    2. Runs of windows around a repeated core are compared whole, which settles copied passages.
    3. Where runs around one core differ, at the ends of copied passages, each of their windows is
       compared.

    Longer windows need no level of their own: they cannot cover a word that these do not.

    Returns ``doc_id``, ``text`` (the kept words, joined by one space), ``n_words`` and
    ``n_removed``. One row comes back for each row. Null and empty texts have no words; rows with
    the same ``doc_id`` do not remove each other's words, rows without one keep all of theirs.
    Other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def to_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                pairs = [np.unique(np.stack(_Text(t.as_py()).runs(window)[2:]), axis=1) for t in part.column(1)]
                yield _rows(part.column(0).to_pylist(), [[p[0] for p in pairs], [p[1] for p in pairs]], ["core", "run"])

    runs = texts.where("doc_id is not null").mapInArrow(to_runs, "doc_id long, core long, run long")
    cores = materialize(_repeated_elsewhere(runs, "core").select("core"), "repeated_cores")
    alive = materialize(runs.join(cores, "core"), "repeated_runs")
    kinds = materialize(alive.groupBy("core", "run").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")), "run_kinds")
    copied = alive.join(kinds.where("first_id < last_id"), ["core", "run"]).where("doc_id > first_id")

    # The first document of each run stands for all that hold it.
    differing = kinds.groupBy("core").count().where("count > 1").select("core")
    open_runs = kinds.join(differing, "core").groupBy(F.col("first_id").alias("doc_id")).agg(F.collect_set("run").alias("runs"))

    def to_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                cores, windows = [], []
                for value, wanted in zip(part.column(1), part.column(2), strict=True):
                    text = _Text(value.as_py())
                    first, last, core, run = text.runs(window)
                    chosen = np.isin(run, np.array(wanted.values))
                    counts = (last - first + 1) * chosen
                    starts = np.flatnonzero(np.repeat(chosen, last - first + 1))
                    pairs = np.unique(np.stack([np.repeat(core, counts), text.spans(starts, window)]), axis=1)
                    cores.append(pairs[0])
                    windows.append(pairs[1])
                yield _rows(part.column(0).to_pylist(), [cores, windows], ["core", "window"])

    windows = materialize(texts.join(open_runs, "doc_id").mapInArrow(to_windows, "doc_id long, core long, window long"), "open_windows")
    found = windows.join(_repeated_elsewhere(windows, "core", "window"), ["core", "window"]).where("doc_id > first_id")

    gone = copied.select("doc_id", "run", F.lit(None).cast("long").alias("window")).unionByName(
        found.select("doc_id", F.lit(None).cast("long").alias("run"), "window")
    )
    gone = gone.groupBy("doc_id").agg(F.collect_set("run").alias("runs"), F.collect_set("window").alias("windows"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                kept, n_words, n_removed = [], [], []
                for value, runs_gone, windows_gone in zip(*part.columns[1:], strict=True):
                    if runs_gone.values is None:
                        words = (value.as_py() or "").encode("utf-8", "replace").split()
                        left = words
                    else:
                        text = _Text(value.as_py())
                        words = text.words
                        first, last, _, run = text.runs(window)
                        starts = np.repeat(np.isin(run, np.array(runs_gone.values)), last - first + 1)
                        if len(windows_gone.values):
                            starts |= np.isin(text.spans(np.arange(len(starts)), window), np.array(windows_gone.values))
                        edges = np.zeros(len(words) + 1, np.int64)
                        edges[: len(starts)] += starts
                        edges[window : window + len(starts)] -= starts
                        left = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                    kept.append(b" ".join(left).decode("utf-8", "replace"))
                    n_words.append(len(words))
                    n_removed.append(len(words) - len(left))
                yield pa.record_batch(
                    [part.column(0), pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                    ["doc_id", "text", "n_words", "n_removed"],
                )

    return texts.join(gone, "doc_id", "left").mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")
