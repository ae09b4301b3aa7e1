"""These tests use nonsense words as placeholders for toxic terms."""

import random

import numpy as np
import pyarrow as pa
import pytest

from bagframe.llm import convolution, jobs, toxicity
from bagframe.llm.convolution import NetworkSettings, hash_words, train_network
from bagframe.llm.thresholds import calibrate_thresholds
from bagframe.llm.toxicity import ToxicitySettings, drop_toxic, classify_toxicity
from bagframe.sources.tables import create_local_dataframe
from tests.helpers import read_input
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    collect_and_check_rows,
    make_documents_with_edge_cases,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_texts_with_phrases(phrases):
    rng = random.Random(11)
    return [
        f"{generate_text(rng, 15, 200)} {phrase} {generate_text(rng, 15, 200)}"
        for phrase in phrases
    ]


def train_on_texts(texts, labels, **settings):
    return train_network(
        *hash_words(pa.array(texts)),
        labels,
        np.ones(len(labels)),
        NetworkSettings(**settings),
    )


def test_multi_word_filters_learn_word_order():
    texts = generate_texts_with_phrases(["grob snarf", "snarf grob"] * 400)
    labels = np.array([1, 0] * 400)
    network = train_on_texts(texts[:600], labels[:600], min_steps=1500, vector_rate=1.0)
    predicted = network.probabilities(*hash_words(pa.array(texts[600:]))) >= 0.5
    assert np.mean(predicted == labels[600:]) > 0.95


def test_scores_are_independent_of_batching_and_chunk_size(monkeypatch):
    texts = generate_texts_with_phrases(["grob", ""] * 40)
    network = train_on_texts(texts, np.array([1, 0] * 40))
    test_texts = ["w1 w2", "grob", None, "", "w3 GROB!", *texts[:3]]
    unbatched_scores = [
        network.probabilities(*hash_words(pa.array([text], pa.string())))[0]
        for text in test_texts
    ]
    monkeypatch.setattr(convolution, "WINDOWS_AT_ONCE", 7)
    assert network.probabilities(*hash_words(pa.array(test_texts))) == pytest.approx(
        unbatched_scores, abs=1e-6
    )


def test_calibrates_threshold_per_language(spark):
    scores = {"low": (0.105, 0.205), "high": (0.805, 0.9), "wide": (0.0, 1.0)}
    rows = [
        (lang, pair[label], label) for lang, pair in scores.items() for label in (0, 1)
    ] * 20 + [("rare", 0.9, 1)]
    thresholds_df = calibrate_thresholds(
        create_local_dataframe(spark, rows, "lang string, score double, label int"),
        "lang",
    )
    assert dict(thresholds_df.collect()) == {"low": 0.2, "high": 0.81, "wide": 0.5}


def test_classifies_full_text_on_edge_cases(spark, in_many_pieces):
    long_text = generate_text(random.Random(0), 200_000, 200)
    documents = make_documents_with_edge_cases(
        [
            *generate_texts_with_phrases(["grob", "", "", "snarf", ""] * 60),
            long_text,
            f"{long_text} grob",
        ]
    )

    def is_toxic(text):
        return "grob" in (text or "") or "snarf" in (text or "")

    labels = [(doc_id, int(is_toxic(text))) for doc_id, text in documents[10:250]]
    labels += [
        *labels[:9],
        (labels[0][0], 0),
        (None, 1),
        (documents[251][0], None),
        (123456, 1),
    ]
    for row in collect_and_check_rows(
        classify_toxicity(
            make_documents_df(spark, documents),
            create_local_dataframe(spark, labels, LABELS_SCHEMA),
        ),
        len(documents),
    ):
        assert 0 <= row["score"] <= 1
        assert (
            row["rejected"]
            == (row["score"] >= row["threshold"])
            == is_toxic(row["text"])
        )


@pytest.mark.parametrize("bounds", [{"sample_documents": 60}, {"sample_bytes": 8000}])
def test_training_sample_is_bounded_and_all_documents_are_classified(
    spark, monkeypatch, bounds
):
    sample_sizes = []

    def train_network_spy(buckets, word_bounds, labels, *args):
        sample_sizes.append(len(labels))
        return train_network(buckets, word_bounds, labels, *args)

    monkeypatch.setattr(toxicity, "train_network", train_network_spy)
    documents_df = make_documents_df(
        spark, enumerate(generate_texts_with_phrases(["", "grob"] * 150))
    )
    labels_df = create_local_dataframe(
        spark, [(doc_id, doc_id % 2) for doc_id in range(300)], LABELS_SCHEMA
    )
    clean_df = drop_toxic(documents_df, labels_df, ToxicitySettings(**bounds))
    assert clean_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == list(range(0, 300, 2))
    assert 50 <= sample_sizes[0] <= 60


@pytest.mark.parametrize("documents", [[], [(1, "grob")]])
def test_keeps_all_documents_when_labels_are_empty(spark, documents):
    assert drop_toxic(
        make_documents_df(spark, documents),
        create_local_dataframe(spark, [], LABELS_SCHEMA),
    ).count() == len(documents)


def test_job_meets_f1_threshold_on_held_out_labels(spark, text_dir):
    data_dir = text_dir.replace("sf0.01", "sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_input(data_dir, "labels")
    }
    held_out = [
        row
        for row in jobs.toxicity(spark, data_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    training_ids = {
        row.doc_id for row in jobs.training_labels(spark, data_dir).collect()
    }
    assert training_ids.isdisjoint(row.doc_id for row in held_out)
    true_positives = sum(row.predicted & true_labels[row.doc_id] for row in held_out)
    assert (
        2
        * true_positives
        / sum(row.predicted + true_labels[row.doc_id] for row in held_out)
        > 0.85
    )
