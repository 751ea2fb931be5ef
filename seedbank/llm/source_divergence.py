"""How the word use of a corpus's sources differs: between sources, and term by term from their language.

Every source of a language gives each of the language's terms a smoothed rate (in billionths).
Rates depend only on how often the source holds the term, its count level. So the divergence
between two sources needs no term by term sum: it is the number of terms at each pair of levels,
priced once a pair. These joint tables are products of indicator matrices, with one row a term
and one column for each level of each source.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seedbank.storage import materialize

# Letters in lower case and all bytes of other characters than ASCII stay; the rest parts words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
_HELD_TERMS = 500_000  # distinct terms that a task counts before it hands them on
_BLOCK_CELLS = 250_000  # counts in one block of terms
_SOURCES = 64  # sources multiplied at once


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` (documents with it), summed over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        held = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs) in found.items():
                columns = [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string())]
                columns += [pa.array(list(n), pa.binary()), pa.array(list(n.values()), pa.int64()), pa.array([docs[t] for t in n], pa.int64())]
                yield pa.record_batch(columns, ["lang", "source", "term", "n", "docs"])
            found.clear()

        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                terms = text.as_py().translate(_WORD_BYTES).split()
                n, docs = found[lang, source]
                held -= len(n)
                n.update(terms)
                docs.update(set(terms))
                held += len(n)
                if held > _HELD_TERMS:
                    yield from counted()
                    held = 0
        yield from counted()

    rows = docs.select("lang", "source", F.col("text").cast("binary"))
    parts = rows.mapInArrow(count, "lang string, source string, term binary, n long, docs long")
    return parts.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _rates(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 (n + 1) / total), in three steps so that nothing overflows."""
    rate, rest = np.zeros_like(n), n + 1
    for _ in range(3):
        rate, rest = rate * 1000 + rest * 1000 // total, rest * 1000 % total
    return rate + 1


def _rate(n: str, total: str) -> Column:
    """The same on columns."""
    rate, rest = "0L", f"({n} + 1)"
    for _ in range(3):
        rate, rest = f"({rate} * 1000 + {rest} * 1000 div {total})", f"({rest} * 1000 % {total})"
    return F.expr(f"{rate} + 1")


def level_products(counts: np.ndarray, totals: np.ndarray, first: int) -> np.ndarray:
    """The divergence of every pair of sources over a block of terms.

    ``counts`` has a row for each term and a column for each source, of which the first ``first``
    are compared with the others, or all with all if that is every one. Entry [a, b] of the
    result sums (p - q)^2 / q, rounded down for each term, p being the rate in a and q that in b.
    Terms are ordered by frequency and halved until few levels are left in a block.
    """
    sources = counts.shape[1]
    out = np.zeros((sources, sources), np.int64)
    blocks = [counts[np.argsort(counts.sum(1), kind="stable")]] if len(counts) else []
    while blocks:
        block = blocks.pop()
        levels = [np.unique(c, return_inverse=True) for c in block.T]
        sizes = np.array([len(x) for x, _ in levels])
        if sizes.sum() > 16 * sources and len(block) > 1 or len(block) > 8192:
            blocks += [block[: len(block) // 2], block[len(block) // 2 :]]
            continue
        starts = np.cumsum(sizes) - sizes
        ones = np.zeros((len(block), int(sizes.sum())), np.float32)  # sums of up to 8,192 ones are exact
        ones[np.arange(len(block))[:, None], np.stack([at for _, at in levels], 1) + starts] = 1
        source = np.repeat(np.arange(sources), sizes)
        rates = _rates(np.concatenate([x for x, _ in levels]), totals[source])
        cut = int(sizes[:first].sum())
        joint = ones[:, :cut].T @ ones[:, cut if first < sources else 0 :]
        a, b = joint.nonzero()
        terms = joint[a, b].astype(np.int64)
        b += cut if first < sources else 0
        for p, q in ((a, b), (b, a)) if first < sources else ((a, b),):
            apart = rates[p] - rates[q]
            np.add.at(out, (source[p], source[q]), terms * (apart * apart // rates[q]))
    return out


def _divergences(blocks: DataFrame) -> DataFrame:
    """``lang``, ``a``, ``b`` and ``value`` for each block of terms and pair of its language's sources."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                lang, totals = batch.column(0)[k].as_py(), np.array(batch.column(1)[k].values, np.int64)
                terms = batch.column(2)[k].values  # a list of (source, n) for each term
                rows = np.repeat(np.arange(len(terms)), np.array(terms.value_lengths(), np.int64))
                cells = terms.flatten()
                at, n = (np.array(c, np.int64) for c in cells.flatten())
                for i in range(0, len(totals), _SOURCES):
                    for j in range(i, len(totals), _SOURCES):
                        own = [np.arange(s, min(s + _SOURCES, len(totals))) for s in dict.fromkeys((i, j))]
                        both = np.concatenate(own)
                        place = np.full(len(totals), -1)
                        place[both] = np.arange(len(both))
                        here = place[at] >= 0
                        counts = np.zeros((len(terms), len(both)), np.int64)
                        counts[rows[here], place[at[here]]] = n[here]
                        values = level_products(counts, totals[both], len(own[0]))
                        a, b = np.nonzero(both[:, None] != both)
                        if j > i:  # pairs within one group of sources belong to that group's own product
                            across = (a < len(own[0])) != (b < len(own[0]))
                            a, b = a[across], b[across]
                        yield pa.record_batch(
                            [pa.array([lang] * len(a), pa.string()), pa.array(both[a]), pa.array(both[b]), pa.array(values[a, b])],
                            ["lang", "a", "b", "value"],
                        )

    return blocks.select("lang", "totals", "terms").mapInArrow(multiply, "lang string, a long, b long, value long")


def source_divergence(docs: DataFrame, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """How every source's word use differs from each other source of its language and from the language.

    ``docs`` has ``text``, ``lang`` and ``source``; NULLs count as empty. Terms are runs of letters
    and of characters outside ASCII, with A-Z in lower case; a language keeps those that at least
    ``least_docs`` of its documents hold. The rate of a term is 1 + floor(10^9 (n + 1) / (N + V)), for
    n of N kept occurrences and V kept terms, and p is worth floor((p - q)^2 / q) against q.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, by falling
    value, then item):

    * part ``pair``: for each other source of the language the sum over all kept terms, 0 without any;
    * part ``term``: the ``most_terms`` terms that the source uses most above the language's rate.

    Repeated rows count as often as they stand there. An empty table gives no rows, and other
    columns are ignored. The result has a row for each pair of a language's sources, so a list of
    one language's sources is taken to fit into a row.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    place = (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("at")
    groups = materialize(rows.select("lang", "source").distinct().select("lang", "source", place), "sources")
    counts = term_counts(rows).join(groups, ["lang", "source"]).groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct(F.col("at").cast("long").alias("at"), "n")).alias("held")
    )
    terms = materialize(counts.where(F.col("docs") >= least_docs), "terms")
    cells = terms.select("lang", "term", F.col("n").alias("lang_n"), F.explode("held").alias("own")).select("lang", "term", "lang_n", "own.*")

    none = F.lit(0).cast("long")
    of_lang = terms.groupBy("lang").agg(F.count("*").alias("v"), F.sum("n").alias("lang_total"))
    of_group = cells.groupBy("lang", "at").agg(F.sum("n").alias("total"))
    groups = materialize(
        groups.join(of_group, ["lang", "at"], "left").join(of_lang, "lang", "left").select(
            "lang", "source", "at",
            (F.coalesce("total", none) + F.coalesce("v", none)).alias("total"),
            (F.coalesce("lang_total", none) + F.coalesce("v", none)).alias("lang_total"),
        ),
        "source_totals",
    )

    blocks = 1 + (terms.agg(F.sum(F.size("held"))).first()[0] or 0) // _BLOCK_CELLS
    totals = groups.groupBy("lang").agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "total"))), lambda x: x.total).alias("totals"))
    by_block = terms.groupBy("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block")).agg(F.collect_list("held").alias("terms"))
    # A block without terms gives every pair of sources a row, also where no term is kept.
    nothing = F.array().cast(by_block.schema["terms"].dataType).alias("terms")
    held = by_block.select("lang", "terms").unionByName(totals.select("lang", nothing))
    pairs = _divergences(held.join(totals, "lang")).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    named = pairs.join(groups.select("lang", F.col("at").alias("a"), "source"), ["lang", "a"]).join(
        groups.select("lang", F.col("at").alias("b"), F.col("source").alias("item")), ["lang", "b"]
    )

    rates = cells.join(groups, ["lang", "at"]).select(
        "lang", "source", F.col("term").alias("item"),
        _rate("n", "total").alias("p"), _rate("lang_n", "lang_total").alias("q"),
    )
    above = rates.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        named.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank)
        .unionByName(above.select("lang", "source", F.lit("term").alias("part"), "item", "value", rank).where(F.col("rank") <= most_terms))
        .select(*columns)
    )
