"""Toxicity scores from a classifier trained on confirmed toxic texts and unlabelled ones.

The unlabelled texts hold toxic ones too, so the loss on them is corrected by the share of toxic texts
(the class prior), and that corrected part is kept from falling below zero (non-negative
positive-unlabelled learning). Features are the words of a text and their beginnings, which catch
inflected forms; those that tell confirmed toxic texts best from unlabelled ones are used.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

PREFIXES = (4, 5, 6)
EDGES = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CACHED_WORDS = 500_000
# Standard errors by which a feature must be more frequent in toxic texts than in unlabelled ones.
MIN_GAIN = 2.0


def word_features(word: str) -> tuple[str, ...]:
    """The lower-case word without punctuation at its ends, and its beginnings (marked by a dash)."""
    word = word.strip(EDGES)
    return (word, *(f"{word[:n]}-" for n in PREFIXES if len(word) >= n)) if word else ()


class _KnownFeatures(dict):
    """The features of each word that carry a weight; recent words are kept."""

    def __init__(self, weights):
        super().__init__()
        self._weights = weights

    def __missing__(self, word: str) -> tuple[str, ...]:
        found = tuple(f for f in word_features(word) if f in self._weights)
        if len(self) < CACHED_WORDS:
            self[word] = found
        return found


def text_features(text: str, known: _KnownFeatures) -> set[str]:
    return set().union(*filter(None, map(known.__getitem__, set(text.lower().split()))))


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over the features that occur in a text; an unknown text gets the bias alone."""

    weights: dict[str, float]
    bias: float

    def scorer(self):
        """A function from text to the probability that it is toxic; it remembers recent words."""
        weights, known = self.weights, _KnownFeatures(self.weights)

        def score(text: str) -> float:
            total = self.bias + sum(weights[f] for f in sorted(text_features(text, known)))
            return float(1 / (1 + np.exp(-np.clip(total, -40, 40))))

        return score


def _presence(texts: list[str], index: dict[str, int]) -> np.ndarray:
    out, known = np.zeros((len(texts), len(index)), np.float32), _KnownFeatures(index)
    for row, text in zip(out, texts):
        row[[index[f] for f in text_features(text, known)]] = 1
    return out


class _AnyFeature:
    """Stands for a table of weights that has every feature."""

    def __contains__(self, feature: str) -> bool:
        return True


def _document_counts(texts: list[str], among) -> Counter:
    known, counts = _KnownFeatures(among), Counter()
    for text in texts:
        counts.update(text_features(text, known))
    return counts


def fit(positive: list[str], unlabelled: list[str], prior: float, features: int = 800,
        rounds: int = 400, rate: float = 0.05, decay: float = 1e-4) -> ToxicityModel:
    """Minimises ``prior * E_p[l(f)] + max(0, E_u[l(-f)] - prior * E_p[l(-f)])`` with logistic loss l.

    Where the corrected part falls below zero, the step undoes it instead of fitting further.
    """
    if not positive or not unlabelled:
        return ToxicityModel({}, float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))))
    p = {f: n for f, n in _document_counts(positive, _AnyFeature()).items() if n >= 3}
    u = _document_counts(unlabelled, p)
    share = {f: (n / len(positive), u[f] / len(unlabelled)) for f, n in p.items()}
    gain = {f: (a - b) / np.sqrt(b * (1 - b) / len(unlabelled) + a * (1 - a) / len(positive) + 1e-9 + (
        a + b) / len(positive)) for f, (a, b) in share.items()}
    chosen = sorted((f for f in gain if gain[f] >= MIN_GAIN), key=lambda f: (-gain[f], f))[:features]
    index = {f: i for i, f in enumerate(chosen)}
    xp, xu = _presence(positive, index), _presence(unlabelled, index)
    w, b = np.zeros(len(index), np.float32), float(np.log(prior / (1 - prior)))
    first, second = np.zeros(len(w) + 1), np.zeros(len(w) + 1)

    def sigmoid(z):
        return 1 / (1 + np.exp(-np.clip(z, -40, 40)))

    for step in range(1, rounds + 1):
        fp, fu = xp @ w + b, xu @ w + b
        corrected = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        toward_p = -prior * sigmoid(-fp) / len(fp)
        off_p, off_u = -prior * sigmoid(fp) / len(fp), sigmoid(fu) / len(fu)
        gp, gu = (toward_p + off_p, off_u) if corrected >= 0 else (-off_p, -off_u)
        grad = np.append(gp @ xp + gu @ xu + decay * w, gp.sum() + gu.sum())
        first = 0.9 * first + 0.1 * grad
        second = 0.999 * second + 0.001 * grad * grad
        move = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        w -= move[:-1].astype(np.float32)
        b -= float(move[-1])
    return ToxicityModel({f: float(w[i]) for f, i in index.items() if abs(w[i]) > 1e-3}, b)


def calibrate(model: ToxicityModel, texts: list[str], toxic: list[int], pull: float = 1.0) -> ToxicityModel:
    """Stretches and shifts the scores so that they fit labelled texts as probabilities.

    Newton steps on the logistic loss; ``pull`` holds the stretch near 1 where few texts are labelled.
    """
    score, y = model.scorer(), np.array(toxic, float)
    if not 0 < y.sum() < len(y):
        return model
    p = np.clip([score(t) for t in texts], 1e-12, 1 - 1e-12)
    z = np.column_stack([np.log(p / (1 - p)), np.ones(len(p))])
    scale, start = np.array([1.0, 0.0]), np.array([1.0, 0.0])
    hold = np.diag([pull, 0.01 * pull])
    for _ in range(30):
        q = 1 / (1 + np.exp(-np.clip(z @ scale, -40, 40)))
        step = np.linalg.solve((z * (q * (1 - q))[:, None]).T @ z + hold, z.T @ (q - y) + hold @ (scale - start))
        scale -= step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-12))
    stretch, shift = max(float(scale[0]), 0.1), float(scale[1])
    return ToxicityModel({f: w * stretch for f, w in model.weights.items()}, model.bias * stretch + shift)


def train(docs: DataFrame, labels: DataFrame, max_positive: int = 2000, max_unlabelled: int = 6000,
          id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fits on a bounded sample: confirmed toxic texts, and texts taken without regard to labels, whose
    labels then only calibrate the scores.

    ``labels`` are the rows to learn from; the class prior is the share of toxic ones among them.
    Samples are the rows with the smallest id hashes, so they do not depend on the layout. Rows with
    a null id or label are not used; a null text is empty. Without toxic rows every score is the prior.
    """
    marks = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("toxic")).where(
        "doc_id is not null and toxic is not null").distinct()
    count, toxic = marks.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    prior = min(max((toxic or 0) / max(count, 1), 1e-4), 0.9)
    order = [F.xxhash64("doc_id"), "doc_id"]
    marks = marks.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    positive = marks.where("toxic = 1").orderBy(*order).limit(max_positive)
    unlabelled = marks.orderBy(*order).limit(max_unlabelled)
    wanted = positive.withColumn("kind", F.lit(1)).unionByName(unlabelled.withColumn("kind", F.lit(0)))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(wanted), "doc_id").orderBy("doc_id", "kind", "text").select(
        "kind", "text", "toxic").toArrow()
    rows = list(zip(*(rows.column(c).to_pylist() for c in ("kind", "text", "toxic"))))
    taken = [(text, mark) for kind, text, mark in rows if kind == 0]
    model = fit([text for kind, text, _ in rows if kind == 1], [text for text, _ in taken], prior)
    return calibrate(model, [text for text, _ in taken], [mark for _, mark in taken])


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a probability column; it replaces one of the same name. A null text is empty."""
    docs = docs.drop(score_col)

    def run(batches):
        rate = model.scorer()
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            values = [rate(t.as_py() or "") for t in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.float64())],
                                             [*batch.schema.names, score_col])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(score_col, DoubleType())]))
