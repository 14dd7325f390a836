"""Score texts for toxicity with a linear model over character n-grams.

Following Wang and Manning (2012): whether an n-gram occurs in a text counts,
not how often, and each n-gram's column is scaled by the logarithm of how much
likelier it is in toxic texts. A logistic regression on the scaled columns then
weighs n-grams against each other. N-grams fold A-Z to lower case and are
hashed to a fixed number of columns; those whose ratio may be chance are left out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstream.llm.batches import append_columns
from spendstream.llm.samples import fixed_sample, sampled_texts
from spendstream.llm.word_arrays import fold_case, text_bytes

NGRAM_BYTES = 5
COLUMN_BITS = 20
# Most toxic texts, and most other texts, that training reads.
TRAINING_TEXTS = 3000
# An n-gram counts if it is in this many training texts, and its ratio is this many standard errors from even.
LEAST_TEXTS = 5
LEAST_ERRORS = 4.0
STEPS = 600
DECAY = 1e-4


@dataclass
class ToxicityModel:
    """A weight for every column, and what a text without any n-gram scores, before the logistic function."""

    weights: np.ndarray
    bias: float

    def score(self, columns: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[columns].sum() + self.bias, -40, 40))))


def ngram_columns(texts: pa.Array) -> list[np.ndarray]:
    """The distinct n-gram columns of each text; a blank at either end marks where it starts and stops."""
    at, data = text_bytes(texts)
    found = []
    for start, end in zip(at[:-1].tolist(), at[1:].tolist()):
        padded = np.zeros(end - start + 10, dtype=np.uint8)
        padded[0] = padded[end - start + 1] = 0x20
        padded[1 : end - start + 1] = fold_case(data[start:end])
        grams = np.ndarray((max(0, end - start + 3 - NGRAM_BYTES),), dtype="<u8", buffer=padded, strides=(1,))
        grams = (grams & np.uint64((1 << 8 * NGRAM_BYTES) - 1)) * np.uint64(0x9E3779B97F4A7C15)
        found.append(np.unique((grams >> np.uint64(64 - COLUMN_BITS)).astype(np.int32)))
    return found


def train_toxicity(documents: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Learn from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; null is no label). At most
    ``training_texts`` of each kind are read, chosen by a hash of their id.
    """
    kinds = [fixed_sample(labels.where(F.col("toxic") == kind), training_texts, kind) for kind in (1, 0)]

    def grams(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([c.tobytes() for c in ngram_columns(batch.column("text"))], pa.binary())]

    rows = append_columns(sampled_texts(documents, *kinds), "grams binary", grams, drop=("text",)).collect()
    rows.sort(key=lambda r: (r.role, bytes(r.grams)))
    return fit_toxicity([np.frombuffer(r.grams, dtype=np.int32) for r in rows], np.array([r.role for r in rows]))


def fit_toxicity(texts: list[np.ndarray], toxic: np.ndarray) -> ToxicityModel:
    """Fit the model. With one kind of text only, every text scores as that kind; with none, as not toxic."""
    size = 1 << COLUMN_BITS
    n_toxic, n_other = int((toxic == 1).sum()), int((toxic == 0).sum())
    if not n_toxic or not n_other:
        return ToxicityModel(np.zeros(size, dtype=np.float32), 8.0 if n_toxic else -8.0)
    in_toxic, in_other = np.zeros(size), np.zeros(size)
    for columns, kind in zip(texts, toxic):
        (in_toxic if kind else in_other)[columns] += 1
    ratio = np.log((in_toxic + 1) / (n_toxic + 2)) - np.log((in_other + 1) / (n_other + 2))
    error = np.sqrt(1 / (in_toxic + 1) + 1 / (in_other + 1))
    ratio[(in_toxic + in_other < LEAST_TEXTS) | (np.abs(ratio) < LEAST_ERRORS * error)] = 0
    used = [columns[ratio[columns] != 0] for columns in texts]
    text = np.repeat(np.arange(len(used)), [len(u) for u in used])
    column = np.concatenate(used)
    value = ratio[column]
    share = 1 / len(toxic)
    kept, column = np.unique(column, return_inverse=True)
    # Adam; the last weight is the bias.
    weights, mean, square = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for step in range(1, STEPS + 1):
        reach = np.bincount(text, weights[column] * value, len(used)) + weights[-1]
        miss = (1 / (1 + np.exp(-np.clip(reach, -40, 40))) - toxic) * share
        slope = np.append(np.bincount(column, miss[text] * value, len(kept)) + DECAY * weights[:-1], miss.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope * slope
        weights = weights - 0.02 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    scaled = np.zeros(size, dtype=np.float32)
    scaled[kept] = weights[:-1] * ratio[kept]
    return ToxicityModel(scaled, float(weights[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the chance that ``text`` is toxic. Null counts as an empty text, which gets a score too."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([shared.value.score(c) for c in ngram_columns(batch.column("text"))], pa.float64())]

    return append_columns(documents, "score double", score)
