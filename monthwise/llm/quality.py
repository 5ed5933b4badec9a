"""Scoring the quality of texts line by line with a linear-chain random field.

Every line is described by the shares of upper-case letters, symbols, digits,
repeated words and so on in it and in the lines before and after it.  A linear-chain
conditional random field with the labels good and bad reads the lines in order:
neighbouring lines tend to share a label.  A text's score is the mean marginal
probability of good over its lines, weighted by their length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.batches import joined_bytes, text_pieces, word_hashes
from monthwise.sources.tables import read_table

#: Most labelled texts of either kind that the model is fitted to.
SAMPLE_PER_LABEL = 2000
#: Lines in a chain while fitting; longer texts are cut into several chains.
CHAIN_LINES = 32
FIT_STEPS = 300
GOOD_FROM = 0.3

_PUNCTUATION = b".,;:'\"-()?"
#: Character classes by byte: upper case, lower case, digits, blanks, punctuation, other ASCII (symbols).
CLASSES = np.array([
    [65 <= b <= 90 for b in range(256)], [97 <= b <= 122 for b in range(256)], [48 <= b <= 57 for b in range(256)],
    [b <= 32 for b in range(256)], [b in _PUNCTUATION for b in range(256)],
    [32 < b < 127 and not chr(b).isalnum() and b not in _PUNCTUATION for b in range(256)],
], np.uint8)


def line_features(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, the lines' lengths, and the lines per text.

    ``raw`` holds the texts' UTF-8 bytes, ``offsets`` where each begins and the
    last ends.  An empty text has one empty line.
    """
    padded = np.append(raw, np.uint8(10))  # so that the last start is a position too
    is_start = np.zeros(len(padded) + 1, bool)
    is_start[1:][padded == 10] = True
    is_start[-2:] = False
    filled = np.diff(offsets) > 0
    is_start[offsets[:-1][filled]] = True
    starts = np.flatnonzero(is_start)
    owner = np.searchsorted(offsets[1:], starts, "right")
    per_text = np.maximum(np.bincount(owner, minlength=len(filled)), 1)
    counts = np.zeros((per_text.sum(), len(CLASSES)))
    repeated = np.zeros(per_text.sum())
    lengths = np.zeros(per_text.sum())
    row = np.repeat(filled, per_text)
    if len(starts):
        lengths[row] = np.diff(np.append(starts, len(raw)))
        for k, table in enumerate(CLASSES):
            counts[row, k] = np.add.reduceat(table[raw], starts, dtype=np.int64)
        at, words = word_hashes(raw, offsets)
        again = at[1:][words[1:] == words[:-1]]  # words that repeat the one before
        line = np.searchsorted(starts, at, "right") - 1
        share = np.bincount(np.searchsorted(starts, again, "right") - 1, minlength=len(starts))
        repeated[row] = share / np.maximum(np.bincount(line, minlength=len(starts)), 1)
    upper, lower, digits, blanks, punctuation, symbols = counts.T
    n = np.maximum(lengths, 1)
    own = np.stack([
        upper / np.maximum(upper + lower, 1), symbols / n, digits / n, blanks / n, punctuation / n, repeated,
        np.minimum((lengths - blanks) / (blanks + 1), 30) / 10, np.log1p(lengths) / 5,
    ], axis=1)
    first = np.cumsum(per_text) - per_text
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first], after[first + per_text - 1] = own[first], own[first + per_text - 1]
    return np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1), lengths, per_text


@dataclass
class LineModel:
    """Weights of the features for good against bad, and of the four pairs of neighbouring labels.

    ``scale`` and ``shift`` turn the log odds of a text's mean marginal into those of its label.
    """

    weights: np.ndarray
    pairs: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def marginals(self, features: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of good for every line, and the expected number of each pair of neighbouring labels.

        Runs forward and backward over all texts at once: step t handles the
        t-th line of every text that has one.
        """
        x = np.clip(features @ self.weights, -30, 30)
        local = np.stack([1 / (1 + np.exp(x)), 1 / (1 + np.exp(-x))], axis=1)
        step = np.exp(self.pairs)
        order = np.argsort(-per_text, kind="stable")
        first = (np.cumsum(per_text) - per_text)[order]
        active = np.searchsorted(-per_text[order], -np.arange(per_text.max(initial=0)), "left")
        forward, backward = local.copy(), np.ones_like(local)
        for t in range(1, len(active)):
            at = first[: active[t]] + t
            f = (forward[at - 1] @ step) * local[at]
            forward[at] = f / f.sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for t in range(len(active) - 1, 0, -1):
            at = first[: active[t]] + t
            later = local[at] * backward[at]
            b = later @ step.T
            joint = forward[at - 1][:, :, None] * step * later[:, None, :]
            expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            backward[at - 1] = b / b.sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1), expected

    def scores(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        features, lengths, per_text = line_features(raw, offsets)
        return 1 / (1 + np.exp(-self.scale * self.log_odds(features, lengths, per_text) - self.shift))

    def log_odds(self, features: np.ndarray, lengths: np.ndarray, per_text: np.ndarray) -> np.ndarray:
        """Log odds of every text's mean marginal, weighted by the lines' lengths."""
        good, _ = self.marginals(features, per_text)
        first = np.cumsum(per_text) - per_text
        weights = lengths + 1
        mean = np.add.reduceat(good * weights, first) / np.add.reduceat(weights, first)
        mean = np.clip(mean, 1e-4, 1 - 1e-4)
        return np.log(mean / (1 - mean))


def calibrate(model: LineModel, log_odds: np.ndarray, labels: np.ndarray) -> LineModel:
    """Fits ``scale`` and ``shift`` to the texts' labels by Newton's method, both labels weighing the same."""
    x = np.stack([log_odds, np.ones_like(log_odds)], axis=1)
    weights = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    theta = np.array([1.0, 0.0])
    ridge = np.array([1.0, 1.0])
    for _ in range(20):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        slope = x.T @ (weights * (labels - p)) - ridge * (theta - [1.0, 0.0])
        theta = theta + np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
    return LineModel(model.weights, model.pairs, *theta.tolist())


def fit(features: np.ndarray, lengths: np.ndarray, per_text: np.ndarray, labels: np.ndarray) -> LineModel:
    """Fits the field to texts whose lines all carry the text's label (0 or 1), by Adam on the likelihood.

    Both labels weigh the same.  With texts of one label only, the model knows
    nothing and gives every line one half.
    """
    model = LineModel(np.zeros(features.shape[1]), np.zeros((2, 2)))
    if len(set(labels.tolist())) < 2:
        return model
    chains = [min(CHAIN_LINES, n - k) for n in per_text for k in range(0, n, CHAIN_LINES)]
    chain_labels = np.repeat(labels, -(-per_text // CHAIN_LINES))
    groups = []
    for label in (0, 1):
        lines = np.repeat(labels, per_text) == label
        own = np.array(chains)[chain_labels == label]
        seen = np.zeros((2, 2))
        seen[label, label] = (own - 1).sum()
        groups.append((features[lines], own, label, seen))
    theta = np.zeros(features.shape[1] + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, FIT_STEPS + 1):
        slope = -1e-3 * theta
        for x, own, label, seen in groups:
            good, expected = model.marginals(x, own)
            slope += np.concatenate([(label - good) @ x, (seen - expected).ravel()]) / len(x)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
        model = LineModel(theta[:-4], theta[-4:].reshape(2, 2))
    return calibrate(model, model.log_odds(features, lengths, per_text), labels)


def fit_quality(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> LineModel:
    """A model fitted to at most ``per_label`` labelled texts of either kind.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with another or no
    quality are left out.  The sample takes the smallest hashes of ``doc_id``,
    so it is the same at every run.  Only the lines' features come to the driver.
    """
    ranked = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
    samples = [ranked.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
               for q in (0, 1)]
    chosen = samples[0].unionAll(samples[1]).dropDuplicates(["doc_id"])
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def features_of(batches):
        for batch in batches:
            for piece in text_pieces([batch]):
                features, lengths, per_text = line_features(*joined_bytes(piece))
                features = np.concatenate([features, lengths[:, None]], axis=1)
                ends = np.cumsum(per_text)
                rows = [features[a:b].astype(np.float32).tobytes() for a, b in zip(ends - per_text, ends)]
                yield pa.record_batch({"quality": piece.column("quality"), "features": pa.array(rows, pa.binary())})

    # At most 2 * per_label rows of two integers are broadcast.
    rows = texts.join(F.broadcast(chosen), "doc_id").mapInArrow(features_of, "quality int, features binary").collect()
    width = line_features(np.empty(0, np.uint8), np.zeros(2, np.int64))[0].shape[1]
    tables = [np.frombuffer(r.features, np.float32).reshape(-1, width + 1) for r in rows]
    if not tables:
        return LineModel(np.zeros(width), np.zeros((2, 2)))
    lines = np.concatenate(tables).astype(float)
    return fit(lines[:, :-1], lines[:, -1], np.array([len(t) for t in tables]), np.array([r.quality for r in rows]))


def quality_score(model: LineModel, text: Column | str = "text") -> Column:
    """A column with the score (0 to 1, higher is better) of every text; a null text is an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts})
        return pa.array(np.concatenate([model.scores(*joined_bytes(p)) for p in text_pieces([batch])] or [np.empty(0)]))

    return score(F.col(text).cast("string") if isinstance(text, str) else text)


def good_documents(documents: DataFrame, labels: DataFrame, good_from: float = GOOD_FROM) -> DataFrame:
    """The rows of ``documents`` whose text scores at least ``good_from``, with all their columns.

    Null and empty texts are judged like an empty line; equal texts fare alike;
    without labels of both kinds every text scores one half and stays.
    """
    return documents.where(quality_score(fit_quality(documents, labels)) >= good_from)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the labels of the held-out fifth."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(documents, read_table(spark, data_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
