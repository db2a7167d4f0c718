"""Tests for the quality and toxicity models. The junk text and insults are synthetic."""

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from seatledger.llm.chain_crf import (
    WeaklyLabeledBatch,
    TaggedBatch,
    any_positive_probability,
    forward_backward,
)
from seatledger.llm.labels import held_out, training_labels
from seatledger.llm.quality import (
    FourierFeatures,
    fit_quality,
    fit_isotonic_curve,
    filter_by_quality,
)
from seatledger.llm.spans import SPANS_TYPE
from seatledger.llm.text_statistics import STATISTICS, text_statistics
from seatledger.llm.texts import Texts
from seatledger.llm.toxicity import fit_toxicity
from seatledger.sources.tables import local_table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, prose

EDGE_CASE_ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, prose(0, 100_000)], 10_000),
    (None, "a"),
    (None, "a"),
]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_labels(spark, rows):
    return training_labels(local_table(spark, rows, "doc_id long, mark int"), "mark")


def junk(seed: int) -> str:
    words = prose(seed, 60).split()
    return ["$$$ ".join(words), " ".join(words[:2] * 30), "!! ".join(words).upper()][
        seed % 3
    ]


def with_insults(seed: int, insults: list[str]) -> str:
    rng = random.Random(seed)
    words = prose(seed, 80).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def test_training_labels_exclude_held_out_documents(spark):
    rows = [*((n, 0) for n in range(-20, 60)), (1, 1), (None, 1), (70, None), (71, 5)]
    expected = {n: int(n == 1) for n in range(-20, 60) if not is_held_out(n)}
    assert collect_by_id(make_labels(spark, rows), "label") == expected


def test_quality_model_generalizes_to_held_out_documents(spark, no_broadcasts):
    texts = {n: prose(n, 20 + n) if n % 4 else junk(n) for n in range(400)}
    docs_df = documents(spark, [*texts.items(), *EDGE_CASE_ROWS])
    model = fit_quality(
        docs_df, make_labels(spark, [(n, int(n % 4 > 0)) for n in texts])
    )
    filtered_df = filter_by_quality(
        docs_df.filter(held_out() & (docs_df.doc_id < 400)), model
    )
    assert filtered_df.columns == docs_df.columns
    assert set(collect_by_id(filtered_df)) == {
        n for n in texts if n % 4 and is_held_out(n)
    }
    assert all(0 <= row[0] <= 1 for row in docs_df.select(model.score()).collect())


def test_aggregated_normal_equations_match_dense_ridge_fit(spark):
    texts = {n: prose(n, 20 + n) if n % 4 else junk(n) for n in range(120)}
    targets = np.array([n % 4 > 0 for n in texts], int)
    labels_df = local_table(
        spark, zip(texts, targets.tolist()), "doc_id long, label int"
    )
    model = fit_quality(documents(spark, texts), labels_df, n_features=32, ridge=0.5)
    features = model.features(text_statistics(Texts.of(pa.array(texts.values()))))
    augmented_features = np.vstack([features, np.sqrt(0.5) * np.eye(32)])
    weights = np.linalg.lstsq(
        augmented_features, np.r_[targets - targets.mean(), np.zeros(32)]
    )[0]
    assert (model.prior, model.weights) == (targets.mean(), pytest.approx(weights))


def test_scores_default_to_one_half_without_labels(spark):
    for docs_df in (documents(spark, EDGE_CASE_ROWS), documents(spark, [])):
        quality, toxicity = (
            fit(docs_df, make_labels(spark, [])) for fit in (fit_quality, fit_toxicity)
        )
        scores = docs_df.select(quality.score(), toxicity.assess()["score"]).collect()
        assert scores == [(0.5, 0.5)] * docs_df.count()


def test_fits_single_class_on_edge_case_texts(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS * 2)
    labels_df = make_labels(spark, [(n, 1) for n, _ in EDGE_CASE_ROWS])
    quality = fit_quality(docs_df, labels_df)
    toxicity = fit_toxicity(docs_df, labels_df)
    scores = docs_df.select(quality.score(), toxicity.assess()["score"]).collect()
    assert all(0.5 <= score <= 1 for row in scores for score in row)


def test_text_statistics_for_short_and_null_text():
    stats, null_stats = text_statistics(
        Texts.of(pa.array(["Aa aa b!\nAa aa b!", None]))
    )
    ratios = dict(zip(STATISTICS, stats**2))
    expected = {"capitals": 2 / 17, "doubled_words": 2 / 6, "repeated_words": 4 / 6}
    expected |= {
        "commonest_word": 3 / 6,
        "repeated_triples": 1 / 4,
        "repeated_lines": 1 / 2,
    }
    assert {name: ratios[name] for name in expected} == pytest.approx(expected)
    assert not null_stats.any()


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 4))
    features = FourierFeatures.draw(
        np.zeros(4), np.ones(4), 20_000, bandwidth=2, seed=0
    )(points)
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_isotonic_regression_pools_adjacent_violators():
    counts = np.array([2, 2, 0, 6, 1])
    scores = np.array([0.1, 0.2, 0.3, 0.4, 0.9])
    knots, values = fit_isotonic_curve(
        counts, counts * scores, np.array([0, 2, 0, 2, 1])
    )
    assert (knots.tolist(), values.tolist()) == (
        pytest.approx([0.1, 0.35, 0.9]),
        [0, 0.5, 1],
    )


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 6.0])
def test_crf_marginals_match_brute_force(coupling):
    scores = np.random.default_rng(1).normal(-coupling / 2, 2, 11)
    linked = np.array([0, 1, 1, 1, 1, 1, 0, 0, 1, 1, 1], bool)
    tags = np.array(list(product((0, 1), repeat=11)))
    pairs = tags[:, :-1] * tags[:, 1:] * linked[1:]
    weights = np.exp(tags @ scores + coupling * pairs.sum(axis=1))
    unary_marginals, pairwise_marginals = forward_backward(scores, linked, coupling)
    assert unary_marginals == pytest.approx(weights @ tags / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ pairs / weights.sum())


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 4.0])
def test_crf_gradients_and_probabilities_match_brute_force(coupling):
    doc_indices = np.array([0, 0, 0, 0, 1, 2, 2, 2, 3, 3])
    linked = np.diff(doc_indices, prepend=-1) == 0
    doc_labels = np.array([True, True, False, True])
    tags = np.array(list(product((False, True), repeat=len(doc_indices))))
    feature_counts = np.column_stack(
        [tags, (tags[:, :-1] & tags[:, 1:] & linked[1:]).sum(axis=1)]
    )
    has_positive = tags @ (doc_indices[:, None] == np.arange(4))
    params = np.r_[np.random.default_rng(2).normal(-2, 2, len(doc_indices)), coupling]

    def probability(mask: np.ndarray, theta: np.ndarray) -> float:
        weights = np.exp(feature_counts @ theta)
        return weights @ mask / weights.sum()

    assert any_positive_probability(params[:-1], linked, coupling) == pytest.approx(
        probability(has_positive, params)
    )
    for batch, mask in (
        (TaggedBatch(None, linked, tags[803]), np.arange(len(tags)) == 803),
        (
            WeaklyLabeledBatch(None, linked, doc_labels[doc_indices]),
            (has_positive == doc_labels).all(axis=1),
        ),
    ):
        steps = 1e-5 * np.eye(len(params))
        ratios = [
            probability(mask, params + step) / probability(mask, params - step)
            for step in steps
        ]
        gradients = np.hstack(batch.slopes(params[:-1], coupling))
        assert gradients == pytest.approx(np.log(ratios) / 2e-5, abs=1e-6)


def test_detects_toxic_spans_from_document_labels_only(spark):
    insults = ["zorblat", "Zorblatter", "gnuxhead"]
    texts = {n: prose(n, 80) if n % 4 else with_insults(n, insults) for n in range(400)}
    texts[-1] = prose(1, 100_000) + " Gnuxhead!"
    docs_df = documents(spark, [*texts.items(), *EDGE_CASE_ROWS[:-1]])
    model = fit_toxicity(
        docs_df, make_labels(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    )
    predictions = collect_by_id(docs_df.withColumn("found", model.assess()), "found")
    assert {n for n in range(400) if predictions[n].score >= 0.5} == set(
        range(0, 400, 4)
    )
    assert all(
        predictions[n].score < 0.5 and not predictions[n].spans
        for n, _ in EDGE_CASE_ROWS
    )
    for n in [*filter(is_held_out, texts), -1]:
        flagged_words = [
            word
            for start, end in predictions[n].spans
            for word in texts[n][start:end].split()
        ]
        assert flagged_words == [w for w in texts[n].split() if w in insults] + [
            "Gnuxhead"
        ] * (n == -1)


def test_falls_back_to_latent_tags_for_rare_insult(spark, caplog):
    texts = {
        n: prose(n, 80) if n % 20 else with_insults(n, ["zorblat"]) for n in range(40)
    }
    labels_df = local_table(
        spark, [(n, int(n % 20 == 0)) for n in texts], "doc_id long, label int"
    )
    model = fit_toxicity(documents(spark, texts), labels_df)
    assert "no word stands out in 2 toxic documents" in caplog.text
    unseen_texts = [with_insults(100, ["zorblat"]), prose(101, 80)]
    scores, _ = model.predict(Texts.of(pa.array([*texts.values(), *unseen_texts])))
    assert np.flatnonzero(scores >= 0.5).tolist() == [0, 20, 40]


def test_learns_toxic_phrase_of_benign_words_from_annotated_spans(spark):
    texts, labels = {}, []
    for n in range(200):
        prefix = prose(n, 20) + " "
        phrase = "soggy mop" if n % 2 else "soggy bread and a mop"
        texts[n] = f"{prefix}{phrase} {prose(500 + n, 20)}"
        labels.append((n, n % 2, [(len(prefix), len(prefix) + 9)] if n % 2 else None))
    labels = local_table(spark, labels, f"doc_id long, label int, marked {SPANS_TYPE}")
    model = fit_toxicity(documents(spark, texts), labels, spans="marked")
    unseen_texts = pa.array(["雪 soggy mop lo", "ka soggy bread and a mop"])
    scores, spans = model.predict(Texts.of(unseen_texts))
    assert list(zip(*spans)) == [(0, 2, 11)]
    assert scores[0] > 0.5 > scores[1] and model.tagger.coupling > 0
