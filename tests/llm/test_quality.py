"""Test the label model on votes of known accuracy and the classifier on held-out texts. All junk text is synthetic."""

import numpy as np

from logloom.llm.label_model import LabelModel
from logloom.llm.quality import score_quality, train_quality_model
from tests.llm.corpora import TextGenerator, collect_by_id, frame

JUNK_GENERATORS = [
    lambda words: " ".join(f"{word}@@~" for word in words),
    lambda words: " ".join(f"{word.upper()}?!" for word in words),
    lambda words: " > ".join(word for word in words if len(word) > 4),
    lambda words: " ".join(words[:4] * 30),
    lambda words: f"{words[0]} " * 60,
]


def generate_labelled_corpus(seed, n_docs):
    generator, docs = TextGenerator(seed), {}
    for doc_id in range(n_docs):
        is_junk = doc_id % 5 == 0
        n_words = generator.choice([40, 150, 600] if is_junk else [2, 8, 40, 150, 600])
        docs[doc_id] = (
            generator.choice(JUNK_GENERATORS)(generator.words(n_words))
            if is_junk
            else generator.prose(n_words)
        )
    return docs, {doc_id: doc_id % 5 != 0 for doc_id in docs}


def test_label_model_recovers_accuracies_without_labels_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.6, 0.55, 0.55])
    true_labels = np.where(rng.random(40_000) < 0.7, 1, -1)
    is_correct = rng.random((len(true_labels), 5)) < accuracies
    has_vote = rng.random((len(true_labels), 5)) < 0.7
    votes = true_labels[:, None] * np.where(is_correct, 1, -1) * has_vote

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert (
        np.allclose(model.accuracies(), accuracies, atol=0.02)
        and abs(model.shares[1] - 0.7) < 0.02
    )
    model_predictions = model.posterior(votes) >= 0.5
    majority_predictions = votes.sum(axis=1) >= 0
    assert (
        np.mean(model_predictions == (true_labels > 0))
        > np.mean(majority_predictions == (true_labels > 0)) + 0.05
    )


def test_model_trained_on_bounded_sample_is_accurate_on_held_out_docs(spark):
    train_df = frame(spark, generate_labelled_corpus(1, 900)[0])
    model = train_quality_model(train_df, max_training_docs=400)
    held_out_docs, labels = generate_labelled_corpus(2, 500)
    predictions = collect_by_id(
        score_quality(frame(spark, held_out_docs), model), "keep"
    )
    assert sum(predictions[doc_id] != labels[doc_id] for doc_id in held_out_docs) <= 5
    assert np.array_equal(
        train_quality_model(train_df.repartition(3), max_training_docs=400).weights,
        model.weights,
    )


def test_keeps_all_docs_in_clean_corpus(spark):
    generator = TextGenerator(3)
    docs_df = frame(
        spark,
        {
            doc_id: generator.prose(generator.choice([1, 3, 8, 40, 300]))
            for doc_id in range(600)
        },
    )
    assert all(
        collect_by_id(
            score_quality(docs_df, train_quality_model(docs_df)), "keep"
        ).values()
    )
