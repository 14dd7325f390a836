"""Tell good texts from junk with trusted good examples and unlabelled text only.

Positive-unlabelled learning (Kiryo et al., 2017): a linear model over the
shape of a text minimises ``p * loss(good as good) + max(0, loss(unlabelled as
bad) - p * loss(good as bad))``, where ``p`` is the share of good texts. The
share is estimated first, from a plain good-against-unlabelled model on held
out examples: above any score, the unlabelled texts can't hold more good ones
than there are texts (Garg et al., 2021). No text has to be labelled as bad.

Both fits use every unlabelled text. Their shapes are written once, and each
Newton step sums slope and curvature over that table. Where the second term would
fall below 0, it gets just the weight in the sum that keeps it there. The share
starts at the most that the held out examples allow, and falls if that isn't enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstream.llm.batches import append_columns, tidy
from spendstream.llm.samples import fixed_sample, sampled_texts
from spendstream.llm.word_arrays import NOT_SPACE, words_of
from spendstream.session import cut_lineage, discard

# Most trusted texts that training reads; of the unlabelled ones it reads all.
TRUSTED_TEXTS = 8000
# Most steps of each fit; it takes about ten.
STEPS = 20
DECAY = 1e-3
LONGEST_STEP = 1.0
LEAST_WORTH = 0.05
# Tasks that add up what all others found, before the driver does.
MERGING_TASKS = 4

#: Groups of bytes whose pairs describe a text's shape; all other ASCII is group 0, other bytes group 1.
GROUPS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:", "!?", "'\"()-", "|/\\<>=_{}[]"]
KINDS = len(GROUPS) + 2
_KIND = np.zeros(256, dtype=np.int64)
_KIND[128:] = 1
for _number, _members in enumerate(GROUPS, start=2):
    _KIND[list(_members.encode())] = _number
FEATURES = KINDS * KINDS + 3


@dataclass
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray | None
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """The chance that a text is good, 0 to 1; 1 for all if there was nothing to learn from."""
        if self.weights is None:
            return np.ones(len(features))
        return _sigmoid(_scaled(features, self.centre, self.spread) @ self.weights)


def text_shape(texts: pa.Array) -> np.ndarray:
    """How often each pair of byte groups follows another, the length, and how much repeats."""
    out = np.zeros((len(texts), FEATURES))
    for words in words_of(texts, NOT_SPACE, lower=False):
        kind = _KIND[words.data]
        pairs = kind[:-1] * KINDS + kind[1:]
        again = np.concatenate([[False], words.hashes[1:] == words.hashes[:-1]])
        for i in range(len(words.offsets) - 1):
            start, end = int(words.row_starts[i]), int(words.row_starts[i + 1])
            own = slice(words.offsets[i], words.offsets[i + 1])
            row, n = out[words.first_row + i], own.stop - own.start
            if end - start > 1:
                row[: KINDS * KINDS] = np.sqrt(np.bincount(pairs[start : end - 1], minlength=KINDS * KINDS) / (end - start))
            row[-3] = np.log1p(end - start) / 10
            if n > 1:
                row[-2] = again[own][1:].mean()
                row[-1] = 1 - len(np.unique(words.hashes[own])) / n
    return out


def train_quality(documents: DataFrame, good: DataFrame, labelled: DataFrame, trusted_texts: int = TRUSTED_TEXTS) -> QualityModel:
    """Learn from documents.

    ``good`` holds the ``doc_id`` of trusted texts, of which at most
    ``trusted_texts`` are read, chosen by a hash of their id. ``labelled`` holds
    those of all texts with any label; every other document is unlabelled, and
    all of them count. Fewer than four texts of either kind teach nothing: then
    every text scores 1. Repeated rows count repeatedly; null is an empty text.
    """

    def shape(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([x.tobytes() for x in text_shape(batch.column("text")).astype(np.float32)], pa.binary())]

    known = append_columns(sampled_texts(documents, fixed_sample(good, trusted_texts, 1)), "shape binary", shape, drop=("text",))
    trusted = _unpack([r.shape for r in known.collect()])
    # Shapes are smaller than texts, so these are what the join with the labels moves.
    shapes = append_columns(documents.select("doc_id", "text"), "shape binary", shape, drop=("text",))
    others = shapes.join(labelled.select("doc_id"), "doc_id", "left_anti")
    unlabelled = cut_lineage(others.select("shape", (F.xxhash64("doc_id", "shape") % 2 == 0).alias("fits_prior")))
    # Rows arrive in no fixed order.
    model = fit_quality(trusted[np.lexsort(trusted.T)], unlabelled)
    discard(unlabelled)
    return model


def fit_quality(good: np.ndarray, unlabelled: DataFrame) -> QualityModel:
    """Fit the model to the shapes of good texts and a table of unlabelled ones, ``shape, fits_prior``."""
    sums = _total(unlabelled, lambda x: np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)]), 1 + 2 * FEATURES)
    n = sums[0]
    if min(len(good), n) < 4:
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), None, 1.0)
    centre = sums[1 : 1 + FEATURES] / n
    spread = np.sqrt(np.maximum(sums[1 + FEATURES :] / n - centre**2, 0)) + 1e-3
    good = _scaled(good, centre, spread)
    prior = _estimate_prior(good, unlabelled, centre, spread)
    worth = 1.0  # how much the bad texts' risk counts; less where it would fall below 0

    def step(weights: np.ndarray, loss: float, slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
        nonlocal worth, prior
        score = good @ weights
        hit = _sigmoid(score)
        if worth == LEAST_WORTH:  # the share was set too high: good texts can't cost more than all unlabelled ones
            prior = min(prior, loss / np.logaddexp(0, score).mean())
        bad_risk = loss - prior * np.logaddexp(0, score).mean()
        bad_slope = slope - prior * good.T @ hit / len(good)
        whole_slope = worth * bad_slope - prior * good.T @ (1 - hit) / len(good) + DECAY * weights
        bend = worth * curve + prior * (1 - worth) * (good.T * (hit * (1 - hit))) @ good / len(good) + DECAY * np.eye(len(weights))
        along, across = np.linalg.solve(bend, np.column_stack([whole_slope, bad_slope])).T
        change = np.clip(worth + (bad_risk - bad_slope @ along) / (bad_slope @ across), LEAST_WORTH, 1) - worth
        part = _part_of(move := -along - change * across)
        worth = max(LEAST_WORTH, worth + part * change)
        return part * move

    return QualityModel(centre, spread, _descend(unlabelled, centre, spread, step), prior)


def _estimate_prior(good: np.ndarray, unlabelled: DataFrame, centre: np.ndarray, spread: np.ndarray) -> float:
    """The largest share of good texts that the scores of held-out texts allow."""
    fit, hold = good[::2], good[1::2]

    def step(weights: np.ndarray, loss: float, slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
        miss = _sigmoid(-(fit @ weights))
        bend = curve + (fit.T * (miss * (1 - miss))) @ fit / len(fit) + DECAY * np.eye(len(weights))
        move = -np.linalg.solve(bend, slope - fit.T @ miss / len(fit) + DECAY * weights)
        return _part_of(move) * move

    weights = _descend(unlabelled.where("fits_prior"), centre, spread, step)
    ours = np.sort(hold @ weights)
    levels = np.quantile(ours, np.linspace(0, 0.98, 99))

    def reached(x: np.ndarray) -> np.ndarray:
        return np.bincount(np.searchsorted(levels, _scaled(x, centre, spread) @ weights, side="right"), minlength=100).astype(float)

    counts = _total(unlabelled.where("not fits_prior"), reached, 100)
    if not counts.sum():
        return 0.5
    good_above = 1 - np.searchsorted(ours, levels) / len(ours)
    all_above = 1 - np.cumsum(counts)[:-1] / counts.sum()
    doubt = np.sqrt(np.log(40) / 2 / len(ours)) + np.sqrt(np.log(40) / 2 / counts.sum())
    return float(np.clip(((all_above + doubt) / good_above).min(), 0.05, 0.95))


def _part_of(move: np.ndarray) -> float:
    """How much of a step to take: a long one leaves the region where the curvature holds."""
    return min(1.0, LONGEST_STEP / (np.abs(move).max() + 1e-9))


def _descend(unlabelled: DataFrame, centre: np.ndarray, spread: np.ndarray, step: Callable) -> np.ndarray:
    """Newton's method; each step reads all unlabelled texts once.

    ``step`` gets the weights and the loss, slope and curvature of calling the
    unlabelled texts bad, and returns the change of the weights.
    """
    size = FEATURES + 1

    def as_bad(weights: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        def add(x: np.ndarray) -> np.ndarray:
            x = _scaled(x, centre, spread)
            score = x @ weights
            hit = _sigmoid(score)
            return np.concatenate([[len(x), np.logaddexp(0, score).sum()], x.T @ hit, ((x.T * (hit * (1 - hit))) @ x).ravel()])

        return add

    weights = np.zeros(size)
    for _ in range(STEPS):
        sums = _total(unlabelled, as_bad(weights), 2 + size + size * size)
        if not sums[0]:
            break
        loss, slope, curve = (x / sums[0] for x in np.split(sums[1:], [1, 1 + size]))
        change = step(weights, loss[0], slope, curve.reshape(size, size))
        weights = weights + change
        if np.abs(change).max() < 1e-3:
            break
    return weights


def _total(table: DataFrame, add: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all shapes of a table of what ``add`` makes of a block of them: ``size`` numbers, however many rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _row(sum((add(_unpack(b.column(0).to_pylist())) for b in batches if len(b)), np.zeros(size)))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _row(sum((np.frombuffer(x) for b in batches for x in b.column(0).to_pylist()), np.zeros(size)))

    parts = table.select("shape").mapInArrow(tidy(run), "part binary").repartition(MERGING_TASKS).mapInArrow(tidy(merge), "part binary")
    return sum((np.frombuffer(r.part) for r in parts.collect()), np.zeros(size))


def _row(numbers: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([numbers.tobytes()], pa.binary())], names=["part"])


def _unpack(shapes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(shapes), dtype=np.float32).reshape(-1, FEATURES).astype(np.float64)


def _scaled(features: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    return np.column_stack([np.clip((features - centre) / spread, -8, 8), np.ones(len(features))])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def score_quality(documents: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """Add column ``name``, the chance that ``text`` is good. Null counts as an empty text, which gets a score too."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(shared.value.score(text_shape(batch.column("text"))))]

    return append_columns(documents, f"`{name}` double", score)
