"""A text quality classifier learned from good examples and unlabelled text."""

from __future__ import annotations

import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SYMBOLS = np.frombuffer(b"#*$%&|<>=+~^_\\/{}[]@", np.uint8)


def text_features(text: str | None) -> np.ndarray:
    """Shares and rates over a whole text, on scales where zero is common and one is much."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    n, size = max(len(words), 1), max(len(raw), 1)
    by_byte = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, lower = by_byte[65:91].sum(), by_byte[97:123].sum()
    marks = by_byte[list(b".,;:?!'\"-()")].sum()
    distinct = len(set(words))
    shares = [
        upper / max(upper + lower, 1),
        by_byte[_SYMBOLS].sum() / n,
        by_byte[ord("!")] / n,
        by_byte[ord("|")] / n,
        marks / n,
        by_byte[48:58].sum() / size,
        by_byte[128:].sum() / size,
        by_byte[ord("\n")] / n,
        sum(map(operator.eq, words, words[1:])) / n,
        1 - distinct / n,
        (len(raw) - len(words)) / n / 10,
    ]
    length = np.log1p(len(words)) / 8
    return np.array([*np.sqrt(np.minimum(shares, 4.0)), length, length * (1 - distinct / n), float(not words)])


class PositiveUnlabelledModel:
    """Logistic regression for good examples and unlabelled ones.

    The share of good texts among the unlabelled ones is estimated first: a model that tells the
    two sets apart is fitted on one half of the examples; on the other half, the unlabelled
    texts above any score hold at least the good ones, so the least ratio of the two sets' shares
    above a score bounds the class prior. The final model then minimises the non-negative unbiased
    risk: the loss on good texts as good, plus the loss on unlabelled texts as bad less what
    the good ones among them contribute, which is never taken below zero.
    """

    def __init__(self, good: np.ndarray, unlabelled: np.ndarray, steps: int = 1500, decay: float = 1e-4) -> None:
        both = np.concatenate([good, unlabelled])
        self.centre, self.scale = both.mean(0), both.std(0) + 1e-3
        good, unlabelled = self._inputs(good), self._inputs(unlabelled)
        halves = self._fit(good[::2], unlabelled[::2], None, steps, decay)
        self.prior = self._class_prior(good[1::2] @ halves, unlabelled[1::2] @ halves)
        self.weights = self._fit(good, unlabelled, self.prior, steps, decay)

    def _inputs(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.centre) / self.scale, -8, 8)
        return np.concatenate([x, np.maximum(x - 1, 0), np.maximum(-1 - x, 0), np.ones((len(x), 1))], axis=1)

    @staticmethod
    def _class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
        if not len(good) or not len(unlabelled):
            return 0.5
        cuts = np.quantile(good, np.linspace(0.0, 0.9, 91))
        above = lambda scores: (scores[None, :] >= cuts[:, None]).mean(1)
        slack = np.sqrt(np.log(40) / 2) * (len(good) ** -0.5 + len(unlabelled) ** -0.5)
        share_good, share_all = above(good), above(unlabelled)
        best = np.argmin((share_all + slack) / share_good)
        return float(np.clip(share_all[best] / share_good[best], 0.05, 0.98))

    @staticmethod
    def _fit(good: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int, decay: float) -> np.ndarray:
        """Adam on the whole sample. Without a prior, unlabelled texts count as bad."""
        weights = np.zeros(good.shape[1])
        first, second = np.zeros_like(weights), np.zeros_like(weights)
        share = prior or 0.5
        for step in range(1, steps + 1):
            p_good = 1 / (1 + np.exp(-good @ weights))
            p_rest = 1 / (1 + np.exp(-unlabelled @ weights))
            as_good = share * good.T @ (p_good - 1) / len(good)
            as_bad = unlabelled.T @ p_rest / len(unlabelled)
            if prior is None:
                gradient = as_good + (1 - share) * as_bad
            else:
                bad_loss = -np.log(1 - p_rest + 1e-12).mean() + prior * np.log(1 - p_good + 1e-12).mean()
                as_bad = as_bad - prior * good.T @ p_good / len(good)
                gradient = as_good + as_bad if bad_loss >= 0 else -as_bad
            gradient = gradient + decay * weights
            first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
            rate = 0.05 * (1 - step / (steps + 1))
            weights = weights - rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        return weights

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self._inputs(features) @ self.weights))


class NoModel:
    """Scores every text one half."""

    def score(self, features: np.ndarray) -> np.ndarray:
        return np.full(len(features), 0.5)


def held_out(doc_id: Column) -> Column:
    """One document in five, by the checksum of its id as text: never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_quality_model(docs: DataFrame, labels: DataFrame, most_rows: int = 10_000) -> PositiveUnlabelledModel | NoModel:
    """Fits a model on documents labelled good (``quality`` = 1) and on documents without a label.

    At most ``most_rows`` of each are used, those with the least hash of their ``doc_id``.
    Held-out documents are not among them. Without documents of both kinds nothing can be learned, and
    every text scores one half.
    """
    number = F.col("doc_id").cast("long").alias("id")
    known = labels.select(number, F.col("quality").cast("int").alias("good")).where("id is not null")
    some = lambda ids: ids.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(most_rows)
    good = some(known.where((F.col("good") == 1) & ~held_out(F.col("id"))))
    rest = some(docs.select(number).where(~held_out(F.col("id"))).join(known, "id", "left_anti"))
    chosen = good.withColumn("good", F.lit(True)).unionByName(rest.withColumn("good", F.lit(False)))
    texts = docs.select(number, F.col("text").cast("string").alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").select("id", "good", "text")  # 2 * most_rows ids at most

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_features(t.as_py()) for t in batch.column(2)]
            yield pa.record_batch([*batch.columns[:2], pa.array(values, pa.list_(pa.float64()))], ["id", "good", "x"])

    rows = sorted(sample.mapInArrow(features, "id long, good boolean, x array<double>").collect(), key=lambda r: (r.id, r.x))
    width = len(text_features(""))
    good_x, rest_x = (np.array([r.x for r in rows if r.good is g]).reshape(-1, width) for g in (True, False))
    if not len(good_x) or not len(rest_x):
        return NoModel()
    return PositiveUnlabelledModel(good_x, rest_x)


def score_quality(docs: DataFrame, model: PositiveUnlabelledModel | NoModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better texts) of every row's whole text.

    Null and empty texts are scored as empty ones; other columns are ignored.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.score(np.stack([text_features(t.as_py()) for t in batch.column(1)]))
                yield pa.record_batch([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(scored, "doc_id long, score double")
