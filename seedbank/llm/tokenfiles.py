"""Token files: the ids of a corpus in document order, written with a canonical Huffman code.

A folder of token files holds two Parquet tables:

* ``codebook``: the code length of every id that occurs. Codes are canonical, so the lengths
  define them: shorter codes first, ids in ascending order within a length.
* ``blocks``: runs of documents in ascending order. ``part`` and ``block`` order the blocks,
  ``first`` counts the ids before the block in its part, ``doc_ids`` and ``tokens`` name its
  documents and their lengths, ``bits`` holds their codes (every document starts on a whole
  byte), and ``checkpoints`` the bit offsets of every document's first id and of each
  256th id after it. Blocks are decoded on their own, from all their checkpoints at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seedbank.llm.tokens import text_encoder
from seedbank.storage import remove_at_exit, scratch_path

LONGEST_CODE = 20
CHECKPOINT = 256
BLOCK_TOKENS = 65_536


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits for symbols with these counts.

    Package-merge: on each level neighbours of the sorted list below are paired and merged with
    the symbols; a symbol's length is the number of levels whose chosen prefix holds it.
    """
    n = len(counts)
    if n < 3:
        return np.ones(n, np.int64)
    if n > 1 << longest:
        raise ValueError(f"{n} symbols need codes of more than {longest} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    levels, merged = [], leaves
    is_leaf = np.ones(n, bool)
    for _ in range(longest):
        levels.append(is_leaf)
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([leaves, packages])
        by_weight = np.argsort(both, kind="stable")
        merged, is_leaf = both[by_weight], by_weight < n
    lengths = np.zeros(n, np.int64)
    chosen = 2 * n - 2
    for is_leaf in reversed(levels):
        symbols = int(is_leaf[:chosen].sum())
        lengths[:symbols] += 1
        chosen = 2 * (chosen - symbols)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Codebook:
    """Canonical codes of ``ids`` with these ``lengths``."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort((ids, lengths))
        self.ids, bits = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.longest = int(bits.max(initial=1))
        # Each code is the first number, on the longest length, after the span of the codes before it.
        spans = 1 << (self.longest - bits)
        starts = np.cumsum(spans) - spans
        size = int(self.ids.max(initial=0)) + 1
        self.code, self.length = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.code[self.ids], self.length[self.ids] = (starts >> (self.longest - bits)).astype(np.uint64), bits
        self.table = np.zeros(1 << self.longest, np.uint32)  # by the next bits: id and length of the code
        filled = np.repeat((self.ids << 5 | bits).astype(np.uint32), spans)
        self.table[: len(filled)] = filled

    def encode(self, ids: np.ndarray, tokens: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The codes of documents with so many ``tokens`` each, side by side.

        Returns the bytes, where each document's bytes end, and the bit offset of every checkpoint
        from its document's start.
        """
        bits = self.length[ids]
        ends = np.cumsum(bits)
        last = np.cumsum(tokens) - 1
        sizes = (np.diff(ends[last], prepend=0) + 7) // 8
        stops = np.cumsum(sizes)
        own = ends - bits - np.repeat(np.concatenate([[0], ends[last[:-1]]]), tokens)  # from the document's start
        at = own + np.repeat(8 * (stops - sizes), tokens)
        # Every code lies in the 64 bits from its first 32-bit word on.
        words = at >> 5
        shifted = self.code[ids] << (64 - (at & 31) - bits).astype(np.uint64)
        first = np.flatnonzero(np.diff(words, prepend=-1))
        sums = np.add.reduceat(shifted, first)
        out = np.zeros(int(words[-1]) + 2, np.uint64)
        out[words[first]] += sums >> np.uint64(32)
        out[words[first] + 1] += sums & np.uint64(0xFFFFFFFF)
        return out.astype(">u4").tobytes(), stops, own[np.cumsum(_runs(tokens)) - _runs(tokens)]

    def decode(self, bits: bytes, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """``counts[k]`` ids from bit ``starts[k]`` on, for all k side by side, joined in order."""
        raw = np.frombuffer(bits + bytes(8), np.uint8).astype(np.uint32)
        window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        order = np.argsort(-counts, kind="stable")
        at, left = starts[order].astype(np.int64), counts[order]
        out = np.empty((int(counts.max(initial=0)), len(counts)), np.uint32)
        drop = np.uint32(32 - self.longest)
        for k in range(len(out)):
            live = int(np.searchsorted(-left, -k, side="left"))  # runs of more than k ids
            here = at[:live]
            found = self.table[(window[here >> 3] << (here & 7).astype(np.uint32)) >> drop]
            out[k, :live] = found >> 5
            here += found & 31
        back = np.argsort(order, kind="stable")
        by_run = out.T[back]
        return by_run[np.arange(len(out)) < counts[:, None]]


def _runs(tokens: np.ndarray) -> np.ndarray:
    """How many ids follow each checkpoint of documents with so many ids."""
    runs = -(-tokens // CHECKPOINT)
    counts = np.full(int(runs.sum()), CHECKPOINT)
    counts[np.cumsum(runs) - 1] = tokens - (runs - 1) * CHECKPOINT
    return counts


def _joined_ids(rows: pa.RecordBatch) -> np.ndarray:
    """The ids of all rows (``doc_id``, ``width``, ``ids``), which one encoder wrote in one width."""
    width = rows.column(1)[0].as_py()
    return np.frombuffer(b"".join(rows.column(2).to_pylist()), f"<u{width}").astype(np.int64)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encodes every document of ``docs`` (``doc_id``, ``text``) and writes token files to ``path``.

    Each document's ids end with ``end_id``; a null or empty text is that id alone. Documents
    are written in ascending ``doc_id`` order, those without one first; repeated rows stay.
    An empty table gives readable files without documents. Other columns are ignored.

    The texts are encoded once, into a scratch table where each task adds a row (``width`` 0) with
    its counts of all ids. The code is built from their sums.
    """
    spark = docs.sparkSession
    end = np.array([end_id], "<u4").tobytes()
    scratch = scratch_path(spark, "token_ids")

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        size = max(encoder.size, end_id + 1)
        narrow = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        total = np.zeros(size, "<i8")

        def rows(doc_ids: pa.Array, width: int, values: list[bytes]) -> pa.RecordBatch:
            columns = [doc_ids, pa.array([width] * len(values), pa.int32()), pa.array(values, pa.binary())]
            return pa.record_batch(columns, ["doc_id", "width", "ids"])

        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                ids = [np.frombuffer(x + end, "<u4").astype(narrow) for x in encoder.encode(part.column(1).to_pylist())]
                total += np.bincount(np.concatenate(ids), minlength=size)
                yield rows(part.column(0), narrow.itemsize, [x.tobytes() for x in ids])
        yield rows(pa.nulls(1, pa.int64()), 0, [total.tobytes()])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    columns.mapInArrow(to_ids, "doc_id long, width int, ids binary").write.option("compression", "zstd").parquet(scratch)
    remove_at_exit(spark, scratch)
    written = spark.read.parquet(scratch)
    ids = written.where("width > 0")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                total = np.frombuffer(value.as_py(), "<i8")
                seen = np.flatnonzero(total)
                yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    # One row for each id that occurs: at most the tokenizer's vocabulary.
    counts = written.where("width = 0").select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    known = np.array([r.id for r in counts], np.int64)
    lengths = code_lengths(np.array([r.n for r in counts], np.int64))
    book = spark.createDataFrame(list(zip(known.tolist(), lengths.tolist(), strict=True)), "id long, length long")
    book.coalesce(1).write.parquet(f"{path}/codebook")

    def to_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codebook(known, lengths)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                tokens = np.array([len(x.as_buffer()) // w for w, x in zip(part.column(1).to_pylist(), part.column(2), strict=True)])
                raw, stops, checkpoints = codes.encode(_joined_ids(part), tokens)
                own = np.split(checkpoints, np.cumsum(-(-tokens // CHECKPOINT))[:-1])
                bits = [raw[a:b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist(), strict=True)]
                yield pa.record_batch(
                    [part.column(0), pa.array(tokens), pa.array(bits, pa.binary()), pa.array([x.tobytes() for x in own], pa.binary())],
                    ["doc_id", "tokens", "bits", "checkpoints"],
                )

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, first = TaskContext.get().partitionId(), 0, 0
        rows: list[tuple] = []

        def closed() -> pa.RecordBatch:
            doc_ids, tokens, bits, checkpoints = zip(*rows, strict=True)
            base = 8 * (np.cumsum([len(x) for x in bits]) - [len(x) for x in bits])
            offsets = np.concatenate([np.frombuffer(c, "<i8") + b for c, b in zip(checkpoints, base, strict=True)])
            values = ([part], [block], [first], [doc_ids], [tokens], [b"".join(bits)], [offsets])
            longs = pa.list_(pa.int64())
            kinds = (pa.int32(), pa.int64(), pa.int64(), longs, longs, pa.binary(), longs)
            names = ["part", "block", "first", "doc_ids", "tokens", "bits", "checkpoints"]
            return pa.record_batch([pa.array(v, t) for v, t in zip(values, kinds, strict=True)], names)

        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows.append(row)
                size += row[1]
                if size >= BLOCK_TOKENS:
                    yield closed()
                    block, first, size, rows = block + 1, first + size, 0, []
        if rows:
            yield closed()

    (
        # Sorted before coding: finding the ranges reads the rows an extra time.
        ids.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "ids")
        .mapInArrow(to_codes, "doc_id long, tokens long, bits binary, checkpoints binary")
        .mapInArrow(
            to_blocks,
            "part int, block long, first long, doc_ids array<long>, tokens array<long>, bits binary, checkpoints array<long>",
        )
        .write.option("compression", "none")
        .parquet(f"{path}/blocks")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the token files at ``path``.

    Returns ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian
    unsigned 32-bit integers), one row for each document written.
    """
    book = spark.read.parquet(f"{path}/codebook").collect()  # at most the tokenizer's vocabulary
    known, lengths = (np.array([r[k] for r in book], np.int64) for k in ("id", "length"))
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row for each part, that is for each task that wrote blocks.
    parts = blocks.groupBy("part").agg(F.max(F.col("first") + F.aggregate("tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = parts.select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codebook(known, lengths)
        for batch in batches:
            for at in range(0, batch.num_rows, 16):
                group = batch.slice(at, 16)
                bits = group.column("bits").to_pylist()
                base = 8 * np.cumsum([0, *map(len, bits)])
                starts = np.concatenate([np.array(c.values) + b for c, b in zip(group.column("checkpoints"), base)])
                tokens = [np.array(t.values) for t in group.column("tokens")]
                flat = np.concatenate(tokens)
                raw = codes.decode(b"".join(bits), starts, _runs(flat)).astype("<u4").tobytes()
                ends = np.cumsum(flat)
                own = [np.cumsum(t) - t + f for t, f in zip(tokens, group.column("start").to_pylist(), strict=True)]
                yield pa.record_batch(
                    [
                        pa.concat_arrays([d.values for d in group.column("doc_ids")]),
                        pa.array(np.concatenate(own)),
                        pa.array([raw[4 * a : 4 * b] for a, b in zip((ends - flat).tolist(), ends.tolist(), strict=True)], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    return (
        blocks.join(F.broadcast(before), "part")
        .select((F.col("first") + F.col("before")).alias("start"), "doc_ids", "tokens", "bits", "checkpoints")
        .mapInArrow(decode, "doc_id long, start long, ids binary")
    )
