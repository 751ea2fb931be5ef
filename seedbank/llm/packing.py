"""Packs documents into training sequences of one length, balancing their attention cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedbank.llm.tokens import text_encoder

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def attention_cost(tokens: int, width: int) -> int:
    """Cost of a piece: the layers' work grows with its length, attention with its square."""
    return 6 * width * tokens + tokens * tokens


def assign(lengths: list[int], sequences: int, capacity: int, width: int) -> Iterator[tuple[int, int, int, int]]:
    """Deals pieces, longest first, to the cheapest sequence that has room.

    Yields (piece, tokens of it used before, tokens taken, sequence). A piece that fits no
    sequence whole is cut and goes on in the next cheapest one; what no sequence can hold
    is not yielded.
    """
    room = np.full(sequences, capacity)
    cost = np.zeros(sequences)
    for piece in sorted(range(len(lengths)), key=lambda k: (-lengths[k], k)):
        used = 0
        while used < lengths[piece]:
            left = lengths[piece] - used
            open_to = room >= left
            if not open_to.any():
                open_to = room > 0
                if not open_to.any():
                    return
            chosen = int(np.where(open_to, cost, np.inf).argmin())
            taken = min(left, int(room[chosen]))
            yield piece, used, taken, chosen
            room[chosen] -= taken
            cost[chosen] += attention_cost(taken, width)
            used += taken


class _Packer:
    """Packs the documents of one task, a block of about ``block`` tokens at a time."""

    def __init__(self, task: int, capacity: int, width: int, block: int) -> None:
        self.capacity, self.width, self.block = capacity, width, block
        self.next_sequence = task << 36
        self.waiting: list[tuple[int | None, int, int, bytes]] = []  # doc_id, start, doc_tokens, ids
        self.tokens = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, full = len(ids) // 4, 4 * self.capacity
        whole = len(ids) // full * full
        for at in range(0, whole, full):
            self.rows.append((doc_id, at // 4, self.capacity, total, self.next_sequence, 0, ids[at : at + full]))
            self.next_sequence += 1
        if whole < len(ids):
            self.waiting.append((doc_id, whole // 4, total, ids[whole:]))
            self.tokens += total - whole // 4
        if self.tokens >= self.block:
            self.pack(self.tokens // self.capacity)

    def pack(self, sequences: int) -> None:
        filled = [0] * sequences
        done = [0] * len(self.waiting)
        for k, used, taken, chosen in assign(
            [len(x[3]) // 4 for x in self.waiting], sequences, self.capacity, self.width
        ):
            doc_id, start, total, ids = self.waiting[k]
            part = ids[4 * used : 4 * (used + taken)]
            self.rows.append((doc_id, start + used, taken, total, self.next_sequence + chosen, filled[chosen], part))
            filled[chosen] += taken
            done[k] = used + taken
        self.next_sequence += sequences
        self.waiting = [
            (doc_id, start + n, total, ids[4 * n :])
            for (doc_id, start, total, ids), n in zip(self.waiting, done, strict=True)
            if 4 * n < len(ids)
        ]
        self.tokens = sum(len(x[3]) for x in self.waiting) // 4

    def take_rows(self, schema: pa.Schema, least: int) -> Iterator[pa.RecordBatch]:
        if len(self.rows) >= least:
            rows, self.rows = self.rows, []
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    length: int = 2048,
    end_id: int = 1,
    width: int = 1024,
    block_tokens: int = 1_000_000,
) -> DataFrame:
    """Pieces of all documents' token ids, packed into sequences of at most ``length`` ids.

    Every document is encoded with the tokenizer file and closed with ``end_id``. Parts of
    ``length`` ids are sequences of their own. The rest of each document goes, longest first,
    to the sequence with the lowest attention cost so far that has room (``width`` is the
    model's hidden size, which sets the share of the cost that grows linearly). Each task packs
    its own documents in blocks, so nothing is shuffled; all its sequences but the last are full.

    Returns a row for each piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the sequence) and ``ids``
    (little-endian unsigned 32-bit). A null or empty text is packed as its end id; repeated
    rows and rows without a ``doc_id`` are packed like any other; an empty table gives no rows.
    Other columns are ignored.
    """
    schema = pa.schema([(n, pa.binary() if t == "binary" else pa.int64()) for n, t in map(str.split, PIECES.split(", "))])
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        packer = _Packer(TaskContext.get().partitionId(), length, width, block_tokens)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                doc_ids, texts = (c.to_pylist() for c in batch.slice(at, 200).columns)
                for doc_id, ids in zip(doc_ids, encoder.encode(texts), strict=True):
                    packer.add(doc_id, ids + end)
                yield from packer.take_rows(schema, 1000)
        packer.pack(packer.tokens // length)
        packer.pack(int(packer.tokens > 0))
        yield from packer.take_rows(schema, 1)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)
