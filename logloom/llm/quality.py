"""A weakly supervised quality classifier that requires no labelled documents.

Overlapping heuristic labelling functions vote on every document. A label model estimates their accuracies from their
agreement and converts the votes into a probability that the document is good. These probabilities are used as soft
labels to train a linear classifier on hashed features, which can also score texts on which the heuristics abstain.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.arrays import (
    Ragged,
    iter_chunk_slices,
    from_blobs,
    make_struct_array,
    to_blobs,
)
from logloom.llm.frames import utf8, with_arrow_columns
from logloom.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from logloom.llm.optimize import minimise
from logloom.llm.text_signals import NUM_FEATURES, TextSignals

Labeller = Callable[[TextSignals], np.ndarray]

_MAX_LABELLERS = 12
_WEIGHT_PENALTY = 0.3
# Bias the untrained classifier towards keeping documents, so a model trained on an empty corpus rejects nothing.
_INITIAL_BIAS = 1.0


def vote(good: np.ndarray | bool = False, bad: np.ndarray | bool = False) -> np.ndarray:
    return np.where(bad, BAD, np.where(good, GOOD, ABSTAIN))


LABELLERS: Mapping[str, Labeller] = {
    "symbols": lambda s: vote(
        good=s.shares["symbol"] + s.shares["outcry"] < 0.02,
        bad=s.shares["symbol"] > 0.06,
    ),
    "outcries": lambda s: vote(bad=s.shares["outcry"] > 0.06),
    "capitals": lambda s: vote(bad=s.shares["upper"] > 0.3),
    "non_letters": lambda s: vote(
        good=_punctuation_ratio(s) + s.shares["digit"] < 0.07,
        bad=(_punctuation_ratio(s) > 0.2) | (s.shares["digit"] > 0.45),
    ),
    "function_words": lambda s: vote(
        good=(s.shares["function_word"] > 0.1) & (s.shares["repeated_phrase"] < 0.3),
        bad=(s.shares["function_word"] < 0.03) & (s.n_words >= 30),
    ),
    "echoes": lambda s: vote(bad=s.shares["echoed_word"] > 0.3),
    "repetition": lambda s: vote(bad=s.shares["repeated_phrase"] > 0.5),
    "prose": lambda s: vote(
        good=(s.shares["stop"] > 0) & (s.shares["lower"] > s.shares["upper"]),
        bad=(s.shares["symbol"] + s.shares["outcry"] > 0.05)
        | (s.shares["repeated_phrase"] > 0.6),
    ),
}


@dataclass(frozen=True)
class QualityModel:
    """The linear classifier's parameters and the estimated accuracy of each labeller."""

    accuracies: Mapping[str, float]
    weights: np.ndarray
    bias: float


def train_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    max_training_docs: int = 8_000,
) -> QualityModel:
    """Fit the label model on the votes for all documents, and the classifier on at most ``max_training_docs``.

    The driver collects only the vote pattern counts (at most 3 ** len(labellers) rows) and 4 KB per training
    document. The training sample is the distinct texts with the smallest hashes, so the model does not depend on
    row order or partitioning.
    """
    if not 0 < len(labellers) <= _MAX_LABELLERS:
        raise ValueError(f"there must be 1 to {_MAX_LABELLERS} labellers")

    def apply_labellers(signals: TextSignals) -> np.ndarray:
        return np.column_stack(
            [labeller(signals) for labeller in labellers.values()]
        ).astype(np.int8)

    def compute_votes(texts: pa.Array) -> pa.StructArray:
        return make_struct_array(
            votes=_matrix_rows_to_blobs(
                list(map(apply_labellers, _iter_signals(texts)))
            )
        )

    def featurize(texts: pa.Array) -> pa.StructArray:
        votes, features = zip(
            *(
                (apply_labellers(s), s.features().astype(np.float16))
                for s in _iter_signals(texts)
            )
        )
        return make_struct_array(
            votes=_matrix_rows_to_blobs(votes), features=_matrix_rows_to_blobs(features)
        )

    def decode_votes(table: pa.Table) -> np.ndarray:
        return from_blobs(table["votes"], np.int8).values.reshape(-1, len(labellers))

    texts_df = docs.select(utf8().alias("text")).withColumn("lot", F.xxhash64("text"))
    votes_df = with_arrow_columns(
        texts_df, compute_votes, "votes BINARY", F.col("text")
    )
    vote_patterns = votes_df.groupBy("votes").count().toArrow().sort_by("votes")
    counts = vote_patterns["count"].to_numpy()
    label_model = LabelModel.fit(decode_votes(vote_patterns), counts)

    # Sample by hash to avoid sorting the whole corpus. Oversample by 2x so enough rows remain after deduplication.
    sampled_df = texts_df.where(
        F.col("lot") / 2.0**64 + 0.5
        <= 2 * max_training_docs / max(int(counts.sum()), 1)
    )
    features_df = with_arrow_columns(
        sampled_df, featurize, "votes BINARY, features BINARY", F.col("text")
    ).drop("text")
    sample = features_df.distinct().orderBy("lot").limit(max_training_docs).toArrow()
    features = (
        from_blobs(sample["features"], np.float16)
        .values.reshape(-1, NUM_FEATURES)
        .astype(np.float32)
    )
    weights, bias = _fit_logistic_regression(
        features, label_model.posterior(decode_votes(sample))
    )
    return QualityModel(
        dict(zip(labellers, label_model.accuracies().tolist())), weights, bias
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score``, the probability that the whole text is good, and ``keep`` (score >= ``threshold``).

    Texts with no words, including null and empty ones, score 0. Rows are scored independently, so ids, duplicates
    and other columns are preserved and do not affect the score. Empty input returns an empty DataFrame.
    """

    def score_texts(texts: pa.Array) -> pa.StructArray:
        scores = (
            _sigmoid(s.features() @ model.weights + model.bias) * (s.n_words > 0)
            for s in _iter_signals(texts)
        )
        return make_struct_array(quality_score=np.concatenate(list(scores)).round(6))

    scored_df = with_arrow_columns(docs, score_texts, "quality_score DOUBLE", utf8())
    return scored_df.withColumn("keep", F.col("quality_score") >= threshold)


def _fit_logistic_regression(
    features: np.ndarray, good: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on the soft labels ``good`` and return its weights and bias."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = (
            _sigmoid(
                features @ weights[1:].astype(np.float32) + weights[0] + _INITIAL_BIAS
            )
            - good
        )
        return (
            np.append(errors.sum(), errors.astype(np.float32) @ features)
            + _WEIGHT_PENALTY * weights
        )

    weights = minimise(compute_gradient, NUM_FEATURES + 1, steps=150, rate=0.1)
    return weights[1:], float(weights[0]) + _INITIAL_BIAS


def _punctuation_ratio(signals: TextSignals) -> np.ndarray:
    return sum(
        signals.shares[kind] for kind in ("stop", "outcry", "punctuation", "symbol")
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _iter_signals(texts: pa.Array) -> Iterator[TextSignals]:
    return (TextSignals(texts[chunk].to_pylist()) for chunk in iter_chunk_slices(texts))


def _matrix_rows_to_blobs(matrices: list[np.ndarray]) -> pa.Array:
    matrix = np.concatenate(matrices)
    return to_blobs(
        Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
    )
