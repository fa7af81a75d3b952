"""Document quality from a linear-chain conditional random field over lines.

Each line is described by its characters and words and by those of the lines
beside it, and the field labels every line good or bad at once, so that a doubtful
line follows its neighbours. The documents' labels are all there is to learn
from: lines of good documents are good, and in bad documents the lines that a
first model finds worst are bad. A document's quality is the marginal
probability of "good" averaged over its lines by length.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qa_analytics.llm.common import bounded_sample, fit_logistic, fold, sigmoid
from qa_analytics.sources.tables import load

#: Labelled documents of each class that the field is fitted on.
SAMPLE_PER_CLASS = 1500
#: Training documents are cut into runs of at most this many lines, which are fitted side by side.
RUN_LINES = 64
THRESHOLD = 0.3
STEPS = 150


def _kinds() -> np.ndarray:
    """Kind of each character of the basic plane: 0 other, 1 lower, 2 upper, 3 digit, 4 space, 5 sentence mark, 6 symbol."""
    by_category = {"Ll": 1, "Lu": 2, "Nd": 3, "Zs": 4, "Cc": 4}
    out = np.zeros(1 << 16, dtype=np.uint8)
    for i in range(min(1 << 16, sys.maxunicode)):
        category = unicodedata.category(chr(i))
        out[i] = by_category.get(category, 6 if category[0] in "PS" else 0)
    out[[ord(c) for c in ".,;:?'\"()-"]] = 5
    return out


KINDS = _kinds()


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(lines x features, characters of each line) of a text's lines, blank ones included."""
    lines = text.split("\n")
    size = np.array([len(x) for x in lines])
    points = np.frombuffer((text + "\n").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kind = KINDS[np.minimum(points, 0xFFFF)]
    starts = np.concatenate([[0], np.cumsum(size + 1)[:-1]])
    share = np.stack([np.add.reduceat(kind == k, starts, dtype=np.int64) for k in (1, 2, 3, 5, 6)], axis=1)
    words = [x.split() for x in lines]
    count = np.array([len(w) for w in words])
    fresh = np.array([len(set(w)) for w in words])
    own = np.column_stack([
        share / np.maximum(size, 1)[:, None],
        fresh / np.maximum(count, 1),
        np.log1p(count) / 5,
        np.minimum(size / np.maximum(count, 1), 30) / 10,
        size == 0,
    ])
    edge = np.zeros((1, own.shape[1]))
    return np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])]), size


def marginals(good: np.ndarray, transition: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over a padded batch.

    ``good`` (documents x lines) scores "good" against "bad" for each line. Returns
    P(good) of each line and the expected number of each transition.
    """
    docs, steps = good.shape
    emit = np.exp(np.clip(np.stack([-good / 2, good / 2], axis=2), -15, 15))
    move = np.exp(transition)
    live = np.arange(steps)[None, :] < lengths[:, None]
    forward, backward = np.empty((docs, steps, 2)), np.ones((docs, steps, 2))
    forward[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        f = (forward[:, t - 1] @ move) * emit[:, t]
        forward[:, t] = f / f.sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        b = (backward[:, t + 1] * emit[:, t + 1]) @ move.T
        backward[:, t] = np.where(live[:, t + 1, None], b / b.sum(axis=1, keepdims=True), 1.0)
    p = forward * backward
    p /= p.sum(axis=2, keepdims=True)
    pair = forward[:, :-1, :, None] * move * (backward[:, 1:] * emit[:, 1:])[:, :, None, :]
    pair /= pair.sum(axis=(2, 3), keepdims=True)
    return p[:, :, 1], (pair * live[:, 1:, None, None]).sum(axis=(0, 1))


def fit_field(x: np.ndarray, y: np.ndarray, lengths: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Emission weights (intercept last) and transition scores, by gradient ascent on the likelihood."""
    live = (np.arange(x.shape[1])[None, :] < lengths[:, None]).astype(float)
    w, transition = start.copy(), np.zeros((2, 2))
    both = live[:, 1:]
    seen = np.array([
        [(both * (y[:, :-1] == a) * (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)
    ])
    total = live.sum()
    speed_w, speed_t = np.full(len(w), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(STEPS):
        p, moves = marginals(x @ w[:-1] + w[-1], transition, lengths)
        miss = (y - p) * live
        grad = np.append(np.einsum("dt,dtf->f", miss, x), miss.sum()) / total - 1e-4 * w
        grad_t = (seen - moves) / total - 1e-3 * transition
        speed_w += grad**2
        speed_t += grad_t**2
        w += 0.3 * grad / np.sqrt(speed_w)
        transition += 0.1 * grad_t / np.sqrt(speed_t)
    return w, transition


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Callable[[str | None], float]:
    """Learns from ``labels(doc_id, quality)``; returns text -> probability of good quality.

    At most ``per_class`` documents of each class are used. If one class is
    missing, every text gets the probability of the other.
    """

    @F.pandas_udf("struct<x:array<double>,size:array<long>>")
    def described(texts: pd.Series) -> pd.DataFrame:
        found = [line_features(t or "") for t in texts]
        return pd.DataFrame({
            "x": [x.ravel() for x, _ in found], "size": [size for _, size in found]
        })

    sample = bounded_sample(labels, docs, "quality", per_class)
    seen = sample.select("label", described("text").alias("d")).select("label", "d.x", "d.size").toPandas()
    label = seen["label"].to_numpy(dtype=float)
    if len(set(label)) < 2:
        known = float(label[0]) if len(label) else 1.0
        return lambda text: known
    lengths = np.array([len(s) for s in seen["size"]])
    x = np.concatenate(seen["x"].to_list()).reshape(lengths.sum(), -1)
    first = np.cumsum(lengths) - lengths
    bad = np.repeat(label == 0, lengths)
    y = np.where(bad, 0.0, 1.0)
    start = fit_logistic(x, y)
    for _ in range(3):
        # Of a bad document, lines that look good are taken as such, but never all.
        p = sigmoid(x @ start[:-1] + start[-1])
        worst = np.repeat(np.minimum.reduceat(p, first), lengths)
        y = np.where(bad & (p <= np.maximum(worst, 0.5)), 0.0, 1.0)
        start = fit_logistic(x, y)
    runs = [slice(a, min(a + RUN_LINES, end)) for end, n in zip(first + lengths, lengths) for a in range(end - n, end, RUN_LINES)]
    run_lengths = np.array([r.stop - r.start for r in runs])
    padded_x, padded_y = np.zeros((len(runs), run_lengths.max(), x.shape[1])), np.zeros((len(runs), run_lengths.max()))
    for i, run in enumerate(runs):
        padded_x[i, : run_lengths[i]], padded_y[i, : run_lengths[i]] = x[run], y[run]
    w, transition = fit_field(padded_x, padded_y, run_lengths, start)

    def summary(x: np.ndarray, size: np.ndarray) -> float:
        """Length-weighted mean of P(good) over the lines of one document."""
        p, _ = marginals((x @ w[:-1] + w[-1])[None], transition, np.array([len(x)]))
        return 4 * np.average(p[0], weights=size + 1.0)

    means = [summary(x[a : a + n], np.asarray(size)) for a, n, size in zip(first, lengths, seen["size"])]
    curve = fit_logistic(np.array(means)[:, None], label)

    def score(text: str | None) -> float:
        return float(sigmoid(summary(*line_features(text or "")) * curve[0] + curve[1]))

    return score


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; the field never sees the held-out fifth of the labels.

    Null and empty texts are scored as a single blank line.
    """
    docs = load(spark, sf_dir, "documents")
    labels = load(spark, sf_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
    score = fit_quality(docs, labels)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([score(t) for t in texts], dtype="float64")

    out = docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), scored("text").alias("score"))
    return out.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
