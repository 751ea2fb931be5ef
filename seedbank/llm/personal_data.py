"""Personal data in documents: fixed patterns, and a skip-chain CRF that finds their repeats in other forms."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# What else may be a mention: groups of digits, and names that end in digits.
_NUMBER = re.compile(r"[+(]?[0-9][0-9()\x20.-]++")
_HANDLE = re.compile(r"(?<![\w.@])[A-Za-z]++(?:[._-][A-Za-z]++)*+[._-]?+[0-9]++(?![\w@])")
# Words that may be the name in an address.
_TOKEN = re.compile(r"(?<![\w.%+-])[A-Za-z0-9._%+-]++(?![\w@])")
# Names of addresses that belong to no person; alone they are ordinary words.
_ROLES = frozenset(
    "abuse admin billing contact enquiries feedback hello help info jobs mail marketing news newsletter noreply office "
    "orders postmaster press privacy sales security service support team webmaster".split()
)


class Span(NamedTuple):
    start: int
    end: int
    kind: int  # place in KINDS


def _luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Each address ends its search at an @, so long runs of letters are read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            done = host.end()
            yield Span(start, done, 0)
        at = text.find("@", max(done, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """E-mail and IP addresses, card and phone numbers, by their start and then their kind."""
    found = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(p) < 4 and int(p or 0) < 256 for p in re.split(r"\.0*+", f".{m[0]}")[1:]):
            found.append(Span(*m.span(), 1))
    for m in _DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append(Span(*m.span(), 2))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(Span(*m.span(), 3))
    return sorted(found, key=lambda s: (s.start, s.kind))


class Mention(NamedTuple):
    """A node of the graph. ``label`` is 1 + its kind for a pattern's span, else 0."""

    start: int
    end: int
    text: str
    label: int


def _repeats(text: str, keys: set[str]) -> Iterator[tuple[int, int]]:
    """Where names and numbers with one of these keys stand, also inside longer rows of numbers."""
    if any(any(map(str.isalpha, k)) for k in keys):
        for m in _TOKEN.finditer(text):
            own = m[0]
            if own.lower() not in keys:
                own = own.strip("._%+-")
            if own.lower() in keys and any(map(str.isalpha, own)):
                start = m.start() + m[0].index(own)
                yield start, start + len(own)
    for m in _NUMBER.finditer(text):
        if _key(m[0]) in keys:
            yield m.start(), m.start() + len(m[0].rstrip(" ().-"))
            continue
        groups = [(g.start(), g.end()) for g in re.finditer("[0-9]++", m[0])]
        done = 0
        for k, (start, _) in enumerate(groups):
            digits = ""
            for a, end in groups[k : k + 20] if k >= done else ():
                digits += m[0][a:end]
                if digits[-7:] in keys:
                    yield m.start() + start, m.start() + end
                    done = next((j for j in range(k, len(groups)) if groups[j][0] >= end), len(groups))
                    break
                if len(digits) > 19:
                    break


def mentions(text: str, spans: list[Span]) -> list[Mention]:
    """The spans, and what lies outside them and might be a repeat of one, in text order."""
    nodes = [Mention(s.start, s.end, text[s.start : s.end], 1 + s.kind) for s in spans]
    covered = np.zeros(len(text) + 1, bool)
    for s in spans:
        covered[s.start : s.end] = True
    for start, end in _repeats(text, {_key(x.text) for x in nodes}):
        if not covered[start:end].any():
            covered[start:end] = True
            nodes.append(Mention(start, end, text[start:end], 0))
    patterns = [_NUMBER] + [_HANDLE] * any(s.kind == 0 for s in spans)
    for pattern in patterns:
        for m in pattern.finditer(text):
            own = m[0].rstrip(" ().-")
            end = m.start() + len(own)
            if sum(map(str.isdigit, own)) >= (7 if pattern is _NUMBER else 1) and not covered[m.start() : end].any():
                covered[m.start() : end] = True
                nodes.append(Mention(m.start(), end, own, 0))
    return sorted(nodes)


def _key(mention: str) -> str:
    """Equal for repeated and similar mentions: the last digits of a number, the name in an address."""
    name = mention.partition("@")[0].lower()
    return name if any(map(str.isalpha, name)) else re.sub("[^0-9]", "", name)[-7:]


def _shape(mention: str) -> list[float]:
    digits = re.sub("[^0-9]", "", mention)
    n = len(digits)
    sizes = [n < 7, 7 <= n <= 8, 9 <= n <= 11, 12 <= n <= 15, n == 16, n > 16]
    signs = ["@" in mention, mention.startswith("+"), "(" in mention, mention.count(".") == 3, " " in mention or "-" in mention]
    return [1.0, *map(float, [*sizes, *signs, any(map(str.isalpha, mention)), 12 <= n <= 19 and _luhn(digits), mention.lower() in _ROLES])]


def _links(nodes: list[Mention]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Neighbours in the text, and each mention with a pattern's span of the same key, however far.

    Mentions whose key no span has are tied to the next one of the same key.
    """
    keys = [_key(x.text) for x in nodes]
    known: dict[str, int] = {}
    for k, node in sorted(enumerate(nodes), key=lambda x: x[1].start):
        if node.label:
            known.setdefault(keys[k], k)
    last: dict[str, int] = {}
    skips = []
    for k, key in enumerate(keys):
        other = known.get(key, last.get(key, k))
        if other != k:
            skips.append((other, k))
        last[key] = k
    return [(k, k + 1) for k in range(len(nodes) - 1)], skips


class SkipChainModel(NamedTuple):
    """Log potentials: of shapes, of neighbouring labels, and of labels of repeated mentions."""

    shape: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def beliefs(self, nodes: list[Mention], rounds: int = 8) -> np.ndarray:
        """Each mention's label probabilities, by loopy message passing; patterns' spans are certain."""
        chain, skips = _links(nodes)
        known = np.array([x.label for x in nodes])
        own = np.array([_shape(x.text) for x in nodes]) @ self.shape
        own = np.where(known[:, None] > 0, np.where(np.arange(own.shape[1]) == known[:, None], 0.0, -1e9), own)
        ends = np.array([*chain, *skips], np.int64).reshape(-1, 2)
        ties = np.concatenate([np.repeat(self.chain[None], len(chain), 0), np.repeat(self.skip[None], len(skips), 0)])
        source = np.concatenate([ends[:, 0], ends[:, 1]])
        target = np.concatenate([ends[:, 1], ends[:, 0]])
        ties = np.exp(np.concatenate([ties, ties.transpose(0, 2, 1)]))
        back = np.roll(np.arange(len(source)), len(ends))  # the message the other way
        messages = np.zeros((len(source), own.shape[1]))
        for _ in range(rounds):
            total = own.copy()
            np.add.at(total, target, messages)
            before = total[source] - messages[back]
            sent = np.einsum("ea,eab->eb", np.exp(before - before.max(1, keepdims=True)), ties)
            messages = 0.5 * messages + 0.5 * np.log(sent / sent.sum(1, keepdims=True) + 1e-30)
        total = own.copy()
        np.add.at(total, target, messages)
        total = np.exp(total - total.max(1, keepdims=True))
        return total / total.sum(1, keepdims=True)


def _weaker(mention: Mention) -> str:
    """How the same thing is often written elsewhere, in a form that no pattern accepts."""
    if mention.label == 1:
        return mention.text.partition("@")[0]
    if mention.label == 4:
        return re.sub(r"^\+[0-9]+[ .(-]+", "", mention.text).replace(")", "")
    return mention.text.replace(".", " ") if mention.label == 2 else mention.text[:4] + "." + mention.text[4:]


def fit_skip_chain(docs: DataFrame, most_docs: int = 2000, steps: int = 2000) -> SkipChainModel:
    """Learns the potentials from the patterns' spans in at most ``most_docs`` different texts.

    Those with the least hashes that hold a digit and an @ or + are used; only hashes are sorted, and
    only spans leave the tasks, so long texts and copies are no load. Every span gets a
    repeat in a weaker form with the same label, and two mentions that mean nothing: a number, and
    one written like the repeat. So the model learns that it takes a repeat, not a shape. Names that belong
    to no person, and the digits of an IP address run together, repeat nothing. The potentials maximise the
    pseudo-likelihood: each label given its mention's shape and its neighbours' labels.
    """
    text = F.col("text").cast("string")
    usable = docs.select(text.alias("text"), F.xxhash64(text).alias("hash")).where(text.rlike("[@+]") & text.rlike("[0-9]"))
    last = usable.select("hash").distinct().orderBy("hash").limit(most_docs).agg(F.max("hash")).first()[0]
    sample = usable.where(F.col("hash") <= F.lit(last).cast("long"))

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[(s.kind + 1, t[s.start : s.end]) for s in pattern_spans(t)] for t in batch.column(0).to_pylist()]
            labels, texts = [[x[0] for x in r] for r in rows], [[x[1] for x in r] for r in rows]
            yield pa.record_batch(
                [batch.column(1), pa.array(labels, pa.list_(pa.int32())), pa.array(texts, pa.list_(pa.string()))], ["hash", "labels", "texts"]
            )

    found = sample.mapInArrow(spans, "hash long, labels array<int>, texts array<string>").dropDuplicates(["hash"]).collect()
    found.sort(key=lambda r: r.hash)
    # Shapes to start from when the documents hold few or none.
    usual = [(1, "a.name@mail.example.com"), (2, "192.0.2.17"), (3, "4111111111111111"), (4, "+1 (212) 555-0142")]
    usual += [(1, "info@mail.example.com"), (1, "jane@mail.example.com"), (2, "10.0.0.1")]
    documents = [usual] * 100 + [list(zip(r.labels, r.texts, strict=True)) for r in found if r.labels]
    rng = np.random.default_rng(7)
    shapes, beside, repeated, labels = [], [], [], []
    classes = len(KINDS) + 1
    for document in documents:
        nodes: list[Mention] = []
        for label, own in document:
            entity = Mention(-1, -1, own, label)
            nodes.append(entity)
            number = "".join(map(str, rng.integers(1, 10, int(rng.integers(7, 18)))))
            alike = re.sub("[0-9]", lambda m: str(rng.integers(1, 10)), _weaker(entity)[::-1])
            nodes += [Mention(0, 0, number, 0), Mention(0, 0, alike, 0)]
        weaker = [Mention(0, 0, _weaker(x), x.label) for x in nodes if x.label]
        nodes += [x._replace(label=0) if x.text.lower() in _ROLES else x for x in weaker]
        nodes += [Mention(0, 0, own.replace(".", ""), 0) for label, own in document if label == 2]
        nodes = [nodes[k] for k in rng.permutation(len(nodes))]  # a repeat can stand beside anything
        chain, skips = _links(nodes)
        near, same = np.zeros((2, len(nodes), classes))
        for table, links in ((near, chain), (same, skips)):
            for a, b in links:
                table[b, nodes[a].label] += 1
                if links is chain:
                    table[a, nodes[b].label] += 1
        # What the patterns find is certain, so only the others are learned from.
        learned = [k for k, x in enumerate(nodes) if x.start == 0]
        shapes += [_shape(nodes[k].text) for k in learned]
        beside.append(near[learned])
        repeated.append(same[learned])
        labels += [nodes[k].label for k in learned]
    inputs = np.concatenate([np.array(shapes), np.concatenate(beside), np.concatenate(repeated)], axis=1)
    wanted = np.eye(classes)[labels]
    weights = np.zeros((inputs.shape[1], classes))
    rate = 2 / max(np.linalg.norm(inputs, 2) ** 2 / len(inputs), 1e-9)
    for _ in range(steps):
        z = inputs @ weights
        p = np.exp(z - z.max(1, keepdims=True))
        weights -= rate * (inputs.T @ (p / p.sum(1, keepdims=True) - wanted) / len(inputs) + 1e-4 * weights)
    first = len(shapes[0])
    chain = weights[first : first + classes]
    return SkipChainModel(weights[:first], (chain + chain.T) / 2, weights[first + classes :])  # neighbours have no direction


def find_spans(text: str | None, model: SkipChainModel, least: float = 0.9) -> tuple[list[Span], list[Span]]:
    """The patterns' spans in a text, and those that the model adds."""
    if not text or not re.search("[0-9@]", text):
        return [], []
    spans = pattern_spans(text)
    if not spans:
        return [], []  # nothing that a mention could repeat
    nodes = mentions(text, spans)
    if all(x.label for x in nodes):
        return spans, []
    beliefs = model.beliefs(nodes)
    best = beliefs.argmax(1)
    return spans, [Span(x.start, x.end, int(k) - 1) for x, k, p in zip(nodes, best, beliefs.max(1)) if not x.label and k and p >= least]


def find_personal_data(docs: DataFrame, model: SkipChainModel) -> DataFrame:
    """The personal data in every document's whole text.

    E-mail addresses, IP addresses, card numbers and phone numbers are found by their patterns.
    Other numbers and names, among them all with the digits or name of one found, become mentions of
    a conditional random field, tied to their neighbours and to what has the same digits or name
    anywhere in the document; those that repeat an entity take its kind. So a text in which no pattern
    finds anything has no spans.

    Returns ``doc_id`` and ``spans``: an array of ``kind``, ``start``, ``end`` (code points, end
    exclusive) and ``by_pattern``, by start and then kind in the order above. One row comes back
    for each row; null and empty texts have no spans. Other columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                own, added = find_spans(text.as_py(), model)
                both = sorted([(s.start, s.kind, s.end, True) for s in own] + [(s.start, s.kind, s.end, False) for s in added])
                rows.append([{"kind": KINDS[k], "start": a, "end": b, "by_pattern": p} for a, k, b, p in both])
            yield pa.record_batch([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(find, "doc_id long, spans array<struct<kind:string,start:int,end:int,by_pattern:boolean>>")


def mask_personal_data(docs: DataFrame, model: SkipChainModel) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets; all columns and rows stay."""
    at = docs.columns.index("text")

    def mask(text: str | None) -> str | None:
        own, added = find_spans(text, model)
        parts, done = [], 0
        for span in sorted([*own, *added]):
            if span.start >= done:
                parts += [text[done : span.start], f"[{KINDS[span.kind]}]"]
            done = max(done, span.end)
        return "".join([*parts, text[done:]]) if parts else text

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([mask(t.as_py()) for t in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(masked, docs.schema)
