"""Quality classifier: a factorisation machine over hashed words and how a text is built."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayforge.llm.words import WordHashes, words_of

WORD_BINS = 1 << 14
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = bytes(range(48, 58))
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_SPLIT_MARKS = bytes.maketrans(_MARKS, b" " * len(_MARKS))
STRUCTURE = (
    "log_words", "word_length", "distinct_words", "upper", "digits", "marks", "other_marks", "lines_a_word", "repeated_lines", "repeated_pairs", "sentences", "top_word"
)


def text_structure(text: str | None, words: list[bytes]) -> np.ndarray:
    """Figures of a whole text in the order of ``STRUCTURE``; all zero without words."""
    if not words:
        return np.zeros(len(STRUCTURE), np.float32)
    data = b" ".join(words)
    n, size = len(words), len(data)
    share = lambda kind: (size - len(data.translate(None, kind))) / size
    lines = [x for x in text.split("\n") if x.strip()]
    counts = pd.Series(words).value_counts(sort=False).to_numpy() if n > 1 else np.ones(1)
    marks = share(_MARKS)
    plain = share(b".,;:'\"!?-")
    return np.array(
        [
            np.log1p(n), size / n, len(counts) / n, share(_UPPER), share(_DIGITS), marks, marks - plain, len(lines) / n,
            1 - len(set(lines)) / len(lines), 1 - len(set(zip(words, words[1:]))) / max(n - 1, 1), share(b".!?") * size / n, counts.max() / n,
        ],
        np.float32,
    )


def text_features(text: str | None, known: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bins of the words that occur, their weights (of unit length together), and the text's structure."""
    words = words_of(text)
    plain = (text or "").lower().encode("utf-8", "surrogatepass").translate(_SPLIT_MARKS).split()
    bins, counts = np.unique(known.of(plain) % np.uint64(WORD_BINS), return_counts=True)
    weights = np.log1p(counts)
    return bins.astype(np.int32), (weights / max(np.sqrt((weights**2).sum()), 1e-9)).astype(np.float32), text_structure(text, words)


@dataclass
class FactorisationMachine:
    """A bias, a weight and ``rank`` factors for every feature, with the structure's scale."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def row(self, bins: np.ndarray, values: np.ndarray, structure: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Features of one text: its words, then its structure in units of the usual spread."""
        scaled = np.clip((np.asarray(structure) - self.centre) / self.spread, -5, 5) / 2
        return np.concatenate([np.asarray(bins, np.int64), np.arange(WORD_BINS, WORD_BINS + len(STRUCTURE))]), np.concatenate([values, scaled])

    def score(self, features: np.ndarray, values: np.ndarray) -> float:
        """Probability of good quality, in time linear in the number of features.

        The weighted sum of all pairs is half of (squared sum - sum of squares), factor by factor.
        """
        parts = self.factors[features] * values[:, None]
        pairs = ((parts.sum(axis=0) ** 2) - (parts**2).sum(axis=0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[features] @ values + pairs, -30, 30))))


def fit(sample: pd.DataFrame, rank: int = 8, epochs: int = 12, rate: float = 0.05, penalty: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Fit by AdaGrad on the logistic loss; ``sample`` has ``bins``, ``weights``, ``structure`` and ``label`` (0 or 1).

    Both labels weigh the same in total, and the bias is set afterwards so that scores are
    probabilities at the sample's own shares. Without rows of both labels every score is their share.
    """
    draw = np.random.default_rng(seed)
    size = WORD_BINS + len(STRUCTURE)
    structure = np.array(sample["structure"].to_list(), float).reshape(-1, len(STRUCTURE))
    centre, spread = (structure.mean(axis=0), structure.std(axis=0) + 1e-6) if len(sample) else (np.zeros(len(STRUCTURE)), np.ones(len(STRUCTURE)))
    machine = FactorisationMachine(0.0, np.zeros(size), draw.normal(0, 0.01, (size, rank)), centre, spread)
    labels = sample["label"].to_numpy(float)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    if len(set(labels)) < 2:
        machine.factors[:] = 0
        machine.bias = float(np.log(share / (1 - share)))
        return machine
    rows = [machine.row(*r) for r in zip(sample["bins"], sample["weights"], structure)]
    pull = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    past_w, past_v, past_b = np.full(size, 1e-3), np.full((size, rank), 1e-3), 1e-3
    for _ in range(epochs):
        for i in draw.permutation(len(rows)):
            features, x = rows[i]
            v = machine.factors[features]
            total = x @ v
            margin = machine.bias + machine.weights[features] @ x + (total @ total - ((v * x[:, None]) ** 2).sum()) / 2
            slope = pull[i] * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[i])
            by_w = slope * x + penalty * machine.weights[features]
            by_v = slope * x[:, None] * (total - v * x[:, None]) + penalty * v
            past_w[features] += by_w**2
            past_v[features] += by_v**2
            past_b += slope**2
            machine.weights[features] -= rate * by_w / np.sqrt(past_w[features])
            machine.factors[features] -= rate * by_v / np.sqrt(past_v[features])
            machine.bias -= rate * slope / np.sqrt(past_b)
    machine.bias += float(np.log(share / (1 - share)))
    return machine


def score_quality(docs: DataFrame, labels: DataFrame, may_learn: Column, most_rows: int = 4000) -> DataFrame:
    """Score every text's quality from 0 to 1, as ``labels`` (``doc_id``, ``quality`` 0 or 1) marks it.

    The machine is fitted on at most ``most_rows`` labelled documents for which ``may_learn`` (over
    ``doc_id``) holds, drawn by a hash of the id; this bounded sample is all that is gathered. Only the
    text itself counts: its words and its structure. Returns ``doc_id`` and ``score`` for every row,
    with null and empty texts scored as texts without words. Labels that are null or neither 0 nor 1 are
    not learned from, and of repeated labels for one id the smaller counts.
    """

    @F.pandas_udf("bins array<int>, weights array<float>, structure array<float>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for texts in batches:
            yield pd.DataFrame([text_features(t, known) for t in texts], columns=["bins", "weights", "structure"])

    drawn = (
        labels.where(may_learn & F.col("quality").isin(0, 1))
        .groupBy("doc_id").agg(F.min("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    )
    learned = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "label", features("text").alias("f"))
    sample = learned.select("doc_id", "label", "f.*").toPandas().sort_values("doc_id", kind="stable")
    machine = docs.sparkSession.sparkContext.broadcast(fit(sample))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordHashes()
        for texts in batches:
            yield pd.Series([machine.value.score(*machine.value.row(*text_features(t, known))) for t in texts], dtype=float)

    return docs.select("doc_id", score("text").alias("score"))
