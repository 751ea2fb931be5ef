"""The tree of conversation beginnings: conversations that start with the same turns share its nodes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seedbank.llm.tree_contraction import subtree_totals
from seedbank.storage import materialize

_RUN = 1000  # turns whose digests are combined in one window


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Every turn's place in its conversation, from 1 by rising ``turn`` (NULL first), then role and text.

    Returns ``conv_id``, ``place``, ``a`` and ``b`` (two 64-bit digests of role and text) and ``bytes`` (of the text
    in UTF-8). NULL roles and texts are empty; rows without a ``conv_id`` are left out. Turns are
    sorted over all tasks, so that one conversation can spread over many.
    """
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    )
    order = ["conv_id", "turn", "role", "text"]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, done = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            if not len(ids):
                continue
            starts = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
            place = np.arange(len(ids)) - np.repeat(starts, np.diff(starts, append=len(ids))) + 1
            if ids[0] == last:
                place[: starts[1] if len(starts) > 1 else len(ids)] += done
            last, done = ids[-1], int(place[-1])
            yield pa.record_batch([*batch.columns, pa.array(place), pa.array(np.full(len(ids), part))], [*batch.schema.names, "place", "part"])

    numbered = materialize(
        turns.repartitionByRange(*order).sortWithinPartitions(*order).select(
            "conv_id", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b"),
            F.octet_length("text").cast("long").alias("bytes"),
        ).mapInArrow(number, "conv_id long, a long, b long, bytes long, place long, part long"),
        "turns",
    )
    # Only conversations cut by a task's end have turns in earlier tasks.
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = numbered.groupBy("conv_id", "part").agg(F.count("*").alias("n")).select("conv_id", "part", F.sum("n").over(earlier).alias("before"))
    return numbered.join(before.where("before > 0"), ["conv_id", "part"], "left").select(
        "conv_id", (F.col("place") + F.coalesce("before", F.lit(0))).alias("place"), "a", "b", "bytes"
    )


def prefix_keys(turns: DataFrame) -> DataFrame:
    """``turns`` with ``key``: a 128-bit digest of all turns of the conversation up to this one, and ``up``, without it.

    Digests of turns and their places are combined by exclusive or, so a long conversation's are
    combined in runs and the runs with each other.
    """
    own = {"k": F.xxhash64("place", "a", "b"), "l": F.xxhash64("b", "place", "a")}
    rows = turns.withColumns({**own, "run": F.floor((F.col("place") - 1) / _RUN)})
    so_far = Window.partitionBy("conv_id", "run").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    runs = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("conv_id", "run").agg(*(F.bit_xor(c).alias(c) for c in own)).select(
        "conv_id", "run", *(F.bit_xor(c).over(runs).alias(f"{c}_before") for c in own)
    ).where("run > 0")
    keyed = rows.withColumns({f"{c}_here": F.bit_xor(c).over(so_far) for c in own}).join(before, ["conv_id", "run"], "left")
    key = [F.col(f"{c}_here").bitwiseXOR(F.coalesce(f"{c}_before", F.lit(0))) for c in own]
    up = [k.bitwiseXOR(F.col(c)) for k, c in zip(key, own, strict=True)]
    return keyed.select(*turns.columns, F.struct(*(k.alias(c) for k, c in zip(key, own))).alias("key"), F.struct(*(u.alias(c) for u, c in zip(up, own))).alias("up"))


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` of each ``depth`` and ``key``.

    Ids are sorted and joined over all tasks first; then one task for each key only digests the pieces.
    """
    order = ["depth", "key", "conv_id"]

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            depth, (k, l), ids = batch.column(0).to_numpy(), (c.to_numpy() for c in batch.column(1).flatten()), batch.column(2).to_numpy()
            starts = np.flatnonzero((np.diff(depth, prepend=-1) != 0) | (np.diff(k, prepend=0) != 0) | (np.diff(l, prepend=0) != 0) | (np.arange(len(k)) == 0))
            pieces = [",".join(map(str, x.tolist())) for x in np.split(ids, starts[1:])] if len(ids) else []
            yield pa.record_batch([batch.column(0).take(starts), batch.column(1).take(starts), batch.column(2).take(starts), pa.array(pieces, pa.string())], [*order, "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, sha = None, None
        for batch in batches:
            rows = []
            for depth, key, ids in zip(*(batch.column(k).to_pylist() for k in (0, 1, 3)), strict=True):
                if (depth, key) == last:
                    sha.update(b"," + ids.encode())
                    continue
                if last:
                    rows.append((*last, sha.hexdigest()))
                last, sha = (depth, key), hashlib.sha256(ids.encode())
            yield made(rows)
        if last:
            yield made([(*last, sha.hexdigest())])

    key = ends.schema["key"].dataType.simpleString()
    arrow_key = pa.struct([("k", pa.int64()), ("l", pa.int64())])

    def made(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), arrow_key, pa.string()))], ["depth", "key", "ends_sha256"])

    pieces = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(joined, f"depth long, key {key}, conv_id long, ids string")
    return pieces.repartition("depth", "key").sortWithinPartitions(*order).mapInArrow(digest, f"depth long, key {key}, ends_sha256 string")


def conversation_tree(turns: DataFrame, lengths: DataFrame) -> DataFrame:
    """The tree of all distinct beginnings of conversations.

    ``turns`` has ``conv_id``, ``place`` (from 1 without gaps), ``a``, ``b`` and ``bytes`` as ``ordered_turns`` gives them;
    ``lengths`` has every conversation once, with its number of turns as ``length``, which may be 0.

    Returns one row for each node: the first ``depth`` turns that ``n_convs`` conversations share.
    ``conv_id`` is the smallest of these and ``parent_conv_id`` that of the node above, NULL for the root,
    which has depth 0. ``n_children`` counts the nodes right below, ``n_leaves`` the childless ones in
    the subtree, and ``saved_tokens`` sums the bytes of the nodes' last texts that need no second copy.
    ``ends_sha256`` digests the ids of the conversations that end there. No conversations, no rows.
    """
    members = materialize(prefix_keys(turns).join(lengths, "conv_id").withColumnRenamed("place", "depth"), "beginnings")
    root = F.struct(F.lit(0).cast("long").alias("k"), F.lit(0).cast("long").alias("l")).alias("key")
    zero = F.lit(0).cast("long")
    top = lengths.groupBy().agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nodes = materialize(
        members.groupBy("depth", "key").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("up").alias("up"), F.min("bytes").alias("bytes")
        ).unionByName(top.select(zero.alias("depth"), root, "conv_id", "n_convs", F.lit(None).cast("struct<k:long,l:long>").alias("up"), zero.alias("bytes"))),
        "nodes",
    )
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    named = materialize(nodes.join(above, ["depth", "up"], "left"), "named_nodes")
    children = named.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id")).agg(F.count("*").alias("n_children"))
    # A conversation has one beginning of each length, so its id and the depth name a node.
    counted = materialize(named.join(children, ["depth", "conv_id"], "left").withColumn("n_children", F.coalesce("n_children", zero)), "counted_nodes")
    node = F.struct("conv_id", "depth").alias("node")
    parent = F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))).alias("up")
    totals = subtree_totals(
        counted.select(
            node, parent, F.col("n_children").alias("kids"), (F.col("n_children") == 0).cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"),
        ),
        ["n_leaves", "saved_tokens"],
    ).select("node.conv_id", "node.depth", "n_leaves", "saved_tokens")
    ends = members.where("depth = length").select("depth", "key", "conv_id").unionByName(lengths.where("length = 0").select(zero.alias("depth"), root, "conv_id"))
    return counted.join(totals, ["conv_id", "depth"]).join(_id_digests(ends), ["depth", "key"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )


def share_beginnings(turns: DataFrame, most: int = 8) -> tuple[DataFrame, DataFrame]:
    """Conversations whose first turns are those of another, as when answers are sampled again from a stored one.

    Of each five ids in a row, the first is the stored conversation c. Conversation n takes h =
    crc32(n) % (``most`` + 1) turns from c, all of them if c has fewer and none if there is no c, and
    goes on with its own turns after its first h. Returns the new turns and the ``lengths``.
    """
    sizes = turns.groupBy("conv_id").agg(F.max("place").alias("n"))
    h = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (most + 1)
    stored = sizes.select(F.col("conv_id").alias("stored"), F.col("n").alias("stored_n"))
    plan = materialize(
        sizes.withColumns({"h": h, "stored": F.col("conv_id") - F.col("conv_id") % 5}).join(stored, "stored", "left")
        .withColumn("taken", F.least("h", F.coalesce("stored_n", F.lit(0)))),
        "shared_beginnings",
    )
    content = ["a", "b", "bytes"]
    own = turns.join(plan.select("conv_id", "h", "taken"), "conv_id").where("place > h").select(
        "conv_id", (F.col("place") - F.col("h") + F.col("taken")).alias("place"), *content
    )
    first = turns.where(F.col("place") <= most).withColumnRenamed("conv_id", "stored")
    taken = plan.where("taken > 0").select("conv_id", "stored", "taken").join(first, "stored").where("place <= taken").select("conv_id", "place", *content)
    lengths = plan.select("conv_id", (F.col("taken") + F.greatest(F.col("n") - F.col("h"), F.lit(0))).alias("length"))
    return own.unionByName(taken), lengths
