"""Toxicity scores from a classifier that is trained not to react to identity terms.

The model is a logistic regression over the words of a text and their first letters, which
also cover inflected forms.  In training, every labelled text that names a group of people is
paired with copies that name other groups, and the difference between their scores is
penalised, so that neutral mentions of a group don't count as toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textweave.llm.tables import texts
from textweave.llm.words import ALPHANUMERIC, Words, column_words

#: Words that name groups of people; each line holds terms that can replace each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"), ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "heterosexual"),
    ("deaf", "blind", "disabled", "old", "young"), ("immigrants", "refugees", "foreigners", "natives"),
)
#: Features are a whole word and its first 4, 5 and 6 bytes.
PREFIXES = (4, 5, 6)


def word_features(words: Words) -> np.ndarray:
    """One line of feature hashes per word: the word itself and its beginnings."""
    whole = words.hashes()
    lines = [whole]
    for n in PREFIXES:
        short = Words(words.data, words.starts, np.minimum(words.ends, words.starts + n), words.first)
        start = short.hashes() ^ np.uint64(n)
        lines.append(np.where(words.ends - words.starts >= n, start, whole))
    return np.stack(lines, axis=1)


def text_features(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, distinct feature hashes) of each text."""
    for row, _, words in column_words(column, ALPHANUMERIC, lower=True):
        features = word_features(words)
        for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
            yield row + i, np.unique(features[a:b])


def term_features(terms: tuple[str, ...]) -> list[np.ndarray]:
    return [f for _, f in text_features(pa.array(terms))]


@dataclass
class ToxicityModel:
    """Sorted feature hashes with their weights; a text's score needs no other text."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, words: Words) -> np.ndarray:
        """The score of each text."""
        total = np.full(len(words.first) - 1, self.bias)
        if len(self.features) and len(words.starts):
            found = word_features(words)
            at = np.searchsorted(self.features, found)
            at[at == len(self.features)] = 0
            word, _ = hit = np.nonzero(self.features[at] == found)
            doc = np.searchsorted(words.first, word, side="right") - 1
            once = np.unique(doc * len(self.features) + at[hit])
            total += np.bincount(once // len(self.features), weights=self.weights[once % len(self.features)], minlength=len(total))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def informative(rows: list[np.ndarray], labels: np.ndarray, most: int, least: int = 5) -> np.ndarray:
    """The features whose presence tells most about the label, by the G statistic."""
    values, inverse = np.unique(np.concatenate(rows), return_inverse=True)
    own = np.repeat(labels, [len(r) for r in rows])
    n, positive = np.bincount(inverse, minlength=len(values)), np.bincount(inverse, weights=own, minlength=len(values))
    share = labels.mean()
    part = lambda seen, expected: seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))
    gain = part(positive, n * share) + part(n - positive, n * (1 - share))
    kept = np.flatnonzero((n >= least) & (gain > 12))
    return np.sort(values[kept[np.argsort(-gain[kept])[:most]]])


def design(rows: list[np.ndarray], features: np.ndarray) -> np.ndarray:
    """One line per text: 1 for each feature that it has."""
    out = np.zeros((len(rows), len(features)), dtype=np.float32)
    for i, r in enumerate(rows):
        out[i] = np.isin(features, r, assume_unique=True)
    return out


def counterfactuals(rows: list[np.ndarray]) -> list[tuple[int, np.ndarray]]:
    """(row, features after one identity term took another's place)."""
    out = []
    for terms in IDENTITY_TERMS:
        known = term_features(terms)
        for i, r in enumerate(rows):
            for k, own in enumerate(known):
                if np.isin(own, r, assume_unique=True).all():
                    other = known[(k + 1 + i % (len(known) - 1)) % len(known)]
                    out.append((i, np.union1d(np.setdiff1d(r, own), other)))
    return out


def fit(rows: list[np.ndarray], labels: np.ndarray, most_features: int = 1000, penalty: float = 1.0,
        ridge: float = 1e-4, steps: int = 800) -> ToxicityModel:
    """Logistic regression by gradient steps with momentum. penalty weighs the squared score
    differences between texts and their counterfactuals."""
    if not len(rows) or labels.min() == labels.max():
        return ToxicityModel(np.zeros(0, dtype=np.uint64), np.zeros(0), -3.0)
    terms = np.unique(np.concatenate([f for group in IDENTITY_TERMS for f in term_features(group)]))
    features = np.union1d(informative(rows, labels, most_features), terms)
    x, swapped = design(rows, features), counterfactuals(rows)
    change = design([r for _, r in swapped], features) - x[[i for i, _ in swapped]] if swapped else np.zeros((0, len(features)), np.float32)
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    labels, balance = labels.astype(np.float32), balance.astype(np.float32)
    weights, bias = np.zeros(len(features), dtype=np.float32), np.float32(0)
    speed, bias_speed, rate = np.zeros_like(weights), np.float32(0), np.float32(0.2)
    for _ in range(steps):
        # All operands stay 32 bits wide, or every step would copy the whole design.
        error = (1 / (1 + np.exp(-np.clip(x @ weights + bias, -30, 30))) - labels) * balance
        slope = x.T @ error / np.float32(len(rows)) + np.float32(ridge) * weights
        if len(change):
            slope += np.float32(penalty / len(change)) * (change.T @ (change @ weights))
        speed, bias_speed = np.float32(0.9) * speed - rate * slope, np.float32(0.9) * bias_speed - rate * error.mean()
        weights, bias = weights + speed, bias + bias_speed
    return ToxicityModel(features, weights, float(bias))


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_rows: int = 6000) -> ToxicityModel:
    """Fit the model on at most ``max_rows`` labelled texts, half of each label: those with the
    smallest hashes of their ids.

    Rows without an id or label are left out.  Without both labels every text gets the same
    low score.
    """
    known = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label")).where(
        "doc_id is not null and label in (0, 1)").distinct()
    chosen = [known.where(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows // 2) for v in (0, 1)]

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f.tobytes() for _, f in text_features(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.binary())], names=["doc_id", "label", "features"])

    sample = (texts(docs, id_col, text_col).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
              .mapInArrow(collect, "doc_id long, label int, features binary").toArrow().sort_by("doc_id"))
    rows = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in sample["features"]]
    return fit(rows, sample["label"].to_numpy().astype(np.float64))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) of every whole text, from 0 to 1. A null text counts as empty; rows
    without an id are left out; repeated ids stay."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, words in column_words(batch.column(1), ALPHANUMERIC, lower=True):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(model.score(words))], names=["doc_id", "score"])

    return texts(docs, id_col, text_col).mapInArrow(score, "doc_id long, score double")
