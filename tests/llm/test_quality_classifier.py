from collections import defaultdict
from math import exp, log1p
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tenderline.llm import quality_classifier
from tenderline.llm.arrays import hash_words
from tenderline.llm.network import TrainingConfig, fit_network, fit_temperature
from tenderline.llm.quality_classifier import QualityModel, fit_quality_model
from tenderline.llm.queries import quality_scores, read_table
from tenderline.llm.word_vectors import (
    WORD_BYTE_TABLE,
    VectorShape,
    fit_word_vectors,
    pool_word_vectors,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    splitmix64,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_records

SHORT_TRAINING = TrainingConfig(steps=300)


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def reference_features(texts: list[str], shape: VectorShape) -> list[list[float]]:
    """Compute the expected features by random indexing and pooling, one word at a time."""
    hashes = [
        hash_words(pa.array(split_words(text)), WORD_BYTE_TABLE).values.tolist()
        for text in texts
    ]
    buckets = [
        [(word_hash >> 32) * shape.rows >> 32 for word_hash in doc_hashes]
        for doc_hashes in hashes
    ]
    context_sums = defaultdict(lambda: np.zeros(shape.dimensions))
    for doc_hashes, doc_buckets in zip(hashes, buckets):
        for position, bucket in enumerate(doc_buckets):
            window = range(len(doc_hashes))[
                max(0, position - shape.window) : position + shape.window + 1
            ]
            for neighbour in {*window} - {position}:
                hash_bits = splitmix64(doc_hashes[neighbour]) >> (
                    0 if neighbour > position else 32
                )
                context_sums[bucket][hash_bits % 2**16 * shape.dimensions >> 16] += 1
                context_sums[bucket][
                    (hash_bits >> 16) % 2**16 * shape.dimensions >> 16
                ] -= 1
    unit_vectors = {
        bucket: total / np.linalg.norm(total)
        for bucket, total in context_sums.items()
        if total.any()
    }
    centroid = sum(unit_vectors.values()) / len(unit_vectors)
    vectors = {
        bucket: (vec - centroid) / np.linalg.norm(vec - centroid)
        for bucket, vec in unit_vectors.items()
    }

    def pool_document(doc_buckets: list[int]) -> list[float]:
        vecs = np.array([vectors.get(bucket, 0 * centroid) for bucket in doc_buckets])
        adjacent_similarity = sum(
            left @ right for left, right in zip(vecs, vecs[1:])
        ) / len(vecs)
        return [
            *vecs.mean(0),
            *vecs.std(0),
            np.linalg.norm(vecs.mean(0)),
            adjacent_similarity,
            log1p(len(vecs)),
        ]

    return list(map(pool_document, buckets))


def test_features_and_scores_match_python_reference(spark):
    texts = [
        generate_text(Random(n_words), n_words) for n_words in (*range(5, 45), 9000)
    ]
    shape = VectorShape(512, 16)
    docs = documents(spark, texts).repartition(3)
    model = fit_quality_model(
        docs,
        make_labels(spark, [(i, i // 20) for i in range(40)]),
        shape,
        SHORT_TRAINING,
    )
    features = reference_features(texts, shape)
    network = model.network
    assert pool_word_vectors(pa.array(texts), model.vectors) == pytest.approx(
        np.array(features), abs=1e-4
    )

    def reference_score(inputs: list[float]) -> float:
        scaled = (inputs - network.centre) / network.scale
        hidden_units = zip(
            network.hidden_weights.T, network.hidden_bias, network.output_weights
        )
        logit = sum(
            output_weight * max(0, weights @ scaled + bias)
            for weights, bias, output_weight in hidden_units
        )
        return 1 / (
            1 + exp(-(logit + network.output_bias.item()) / network.temperature)
        )

    scores = [score for _, score in sorted(model.score(docs).collect())]
    assert scores == pytest.approx(list(map(reference_score, features)), abs=1e-3)


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    texts = [generate_text(Random(seed), 50) for seed in range(30)]
    docs = documents(
        spark,
        [*texts, "my old cat eats fish", "my old dog eats fish", *EDGE_CASE_TEXTS],
    )
    vectors, repartitioned = (
        fit_word_vectors(docs.repartition(n_partitions)) for n_partitions in (1, 5)
    )
    assert np.array_equal(vectors, repartitioned)
    cat, dog, fish = pool_word_vectors(pa.array(["cat", "dog", "fish"]), vectors)[
        :, :64
    ]
    assert cat @ dog == pytest.approx(1)
    assert cat @ fish < 0.5


def test_pooling_does_not_truncate_long_texts():
    vectors = np.random.default_rng(0).normal(size=(1000, 4)).astype(np.float32)
    a_only, b_only, both, empty = pool_word_vectors(
        pa.array(["a", "b", "a " * 10_000 + "b " * 10_000, None]), vectors
    )
    assert both[:8] == pytest.approx(
        [*(a_only[:4] + b_only[:4]) / 2, *abs(a_only[:4] - b_only[:4]) / 2], abs=1e-3
    )
    assert not empty.any()


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(12_000, 2))
    labels = (
        (features[:, 0] * features[:, 1] > 0) ^ (rng.random(12_000) < 0.1)
    ).astype(float)
    probabilities = fit_network(features[:6000], labels[:6000]).probabilities(
        features[6000:]
    )
    accuracy = ((probabilities >= 0.5) == labels[6000:]).mean()
    assert accuracy > 0.86
    assert np.maximum(probabilities, 1 - probabilities).mean() == pytest.approx(
        accuracy, abs=0.05
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_scores_edge_case_rows_and_reloaded_model_gives_same_scores(spark, tmp_path):
    good_texts = [generate_text(Random(seed), 80) for seed in range(40)]
    # Uppercase texts represent low-quality documents in this synthetic corpus.
    texts = [
        *good_texts,
        *map(str.upper, good_texts),
        *EDGE_CASE_TEXTS,
        good_texts[0],
        good_texts[0],
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[*range(90), 0, None])
    )
    label_rows = [(doc_id, int(doc_id < 40)) for doc_id in range(0, 80, 2)]
    label_rows += [(0, 1), (1, None), (3, 7), (None, 1), (999, 0)]
    model = fit_quality_model(
        docs, make_labels(spark, label_rows), training=SHORT_TRAINING
    )
    model.save(spark, str(tmp_path))
    scores = [row["score"] for row in collect_records(model.score(docs))]
    assert [round(score) for score in scores[:80]] == [1] * 40 + [0] * 40
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)
    assert scores[-2:] == pytest.approx([scores[0]] * 2)
    assert [
        row["score"]
        for row in collect_records(QualityModel.load(spark, str(tmp_path)).score(docs))
    ] == scores


def test_training_set_is_capped_at_max_examples(spark, monkeypatch):
    monkeypatch.setattr(
        quality_classifier, "fit_network", lambda features, *_: len(features)
    )
    labels_df = make_labels(spark, [(doc_id, doc_id % 2) for doc_id in range(500)])
    assert (
        fit_quality_model(
            documents(spark, ["text"] * 50), labels_df, max_examples=20
        ).network
        == 20
    )


def test_model_fit_on_empty_input_scores_one_half(spark):
    model = fit_quality_model(documents(spark, []), make_labels(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert model.score(documents(spark, ["anything"])).collect() == [(0, 0.5)]


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    sample_dir = str(data_dir / "sf0.1")
    held_out_df = quality_scores(spark, sample_dir).where("held_out")
    rows = collect_records(
        held_out_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    )
    assert np.mean([row["predicted"] == row["quality"] for row in rows]) > 0.98
    assert np.mean([(row["score"] - row["quality"]) ** 2 for row in rows]) < 0.02
