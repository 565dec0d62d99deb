import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from feedloom.llm.jobs import language_model_scores
from feedloom.llm.language_model import train_language_model
from feedloom.llm.log_bilinear import SYMBOLS_PER_CLASS, LogBilinear
from tests.llm.support import documents, prose, words_in


def compute_unigram_scores(
    training_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    counts = Counter(
        token
        for text in training_texts
        for token in [*words_in(text, lower=True), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    frequencies_by_text = [
        [counts[token] for token in [*words_in(text, lower=True), None]]
        for text in texts
    ]
    return [
        (
            len(frequencies),
            sum(map(bool, frequencies)),
            math.fsum(math.log10((n + 1) / smoothed_total) for n in frequencies),
        )
        for frequencies in frequencies_by_text
    ]


def test_job_counts_tokens_exactly_and_beats_unigram_baseline_on_held_out_text(
    spark, samples
):
    sample_docs = pd.read_parquet(samples / "sf0.01" / "documents.parquet")
    scores = sample_docs.merge(
        language_model_scores(spark, str(samples / "sf0.01")).toPandas()
    )
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in sample_docs.doc_id
    ]
    expected = compute_unigram_scores(
        scores.text[~scores.held_out].tolist(), scores.text.tolist()
    )
    np.testing.assert_allclose(
        scores[["n_tokens", "n_known", "base_score"]], expected, rtol=1e-11
    )
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (
        scores.score[scores.held_out].sum()
        > 0.98 * scores.base_score[scores.held_out].sum()
    )


def test_edge_case_rows_and_rare_word_lookup_join(spark):
    training_texts = [
        prose(1, 3000),
        prose(1, 3000),
        prose(2, 120_000),
        None,
        "",
        " \n",
        "Mixed CASE É",
    ]
    texts = [*training_texts, "mixed case é never-seen", prose(3, 500)]
    model = train_language_model(
        documents(spark, [(None, text) for text in training_texts]),
        max_frequent_words=200,
    )
    assert 0 < len(model.vocabulary.words) <= 200 < model.vocabulary.distinct_words
    scores = model.score(documents(spark, [(7, text) for text in texts])).collect()
    actual = sorted((row.n_tokens, row.n_known, row.base_score) for row in scores)
    np.testing.assert_allclose(
        actual, sorted(compute_unigram_scores(training_texts, texts)), rtol=1e-11
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_learns_word_order(spark):
    cycle = [f"w{n}" for n in range(30)]
    model = train_language_model(
        documents(spark, [(n, " ".join(cycle * 100)) for n in range(200)])
    )
    shuffled = random.Random(0).sample(cycle, len(cycle))
    ordered_row, shuffled_row = sorted(
        model.score(
            documents(spark, [(1, " ".join(cycle)), (2, " ".join(shuffled))])
        ).collect()
    )
    assert ordered_row.base_score == pytest.approx(shuffled_row.base_score)
    assert ordered_row.score > ordered_row.base_score / 4 > shuffled_row.score


def make_random_network(symbol_count: int) -> LogBilinear:
    network = LogBilinear.untrained(
        np.random.default_rng(1).dirichlet(np.ones(symbol_count)), np.ones(20), 8
    )
    return replace(
        network, state=np.random.default_rng(2).normal(0, 0.4, network.state.shape)
    )


def predict_vector(network: LogBilinear, context) -> np.ndarray:
    *_, context_vectors, position_weights = network.parts(
        network.state[0].astype(float)
    )
    vector = sum(
        context_vectors[context_id] @ matrix
        for context_id, matrix in zip(
            context, np.split(position_weights, 3), strict=True
        )
    )
    return np.append(vector[:-1], 1)


def reference_probability(network: LogBilinear, context, symbol: int) -> float:
    class_vectors, symbol_vectors, *_ = network.parts(network.state[0])
    vector, (class_id, offset) = predict_vector(network, context), divmod(
        symbol, SYMBOLS_PER_CLASS
    )
    class_weights = network.shares.sum(axis=1) * np.exp(class_vectors @ vector)
    symbol_weights = network.shares[class_id] * np.exp(
        symbol_vectors[class_id * SYMBOLS_PER_CLASS :][:SYMBOLS_PER_CLASS] @ vector
    )
    return (
        class_weights[class_id]
        / class_weights.sum()
        * symbol_weights[offset]
        / symbol_weights.sum()
    )


def test_probabilities_sum_to_one_for_each_context():
    network = make_random_network(2500)
    for context in ([0, 0, 0], [3, 19, 5], [19, 3, 5]):
        log_probs = network.log_chances(np.tile(context, (2500, 1)), np.arange(2500))
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences_of_contrastive_objective():
    network = make_random_network(300)
    rng = np.random.default_rng(3)
    contexts = rng.integers(20, size=(8, 3))
    symbols = rng.integers(300, size=8)
    sample_mask = np.arange(8) != 5
    noise = np.stack([rng.integers(3, size=(2, 4)), rng.integers(300, size=(2, 4))])

    def compute_objective(state: np.ndarray) -> float:
        model, total = replace(network, state=state), 0
        for n in np.flatnonzero(sample_mask):
            for level, target in enumerate(
                (symbols[n] // SYMBOLS_PER_CLASS, symbols[n])
            ):
                odds = (
                    np.exp(
                        model.parts(state[0])[level]
                        @ predict_vector(model, contexts[n])
                    )
                    / 4
                )
                total += (
                    np.log(odds[target] / (1 + odds[target]))
                    - np.log1p(odds[noise[level, n // 4]]).sum()
                )
        return total

    gradient = network.gradient(contexts, symbols, noise, sample_mask)
    for perturbation in rng.normal(0, 1e-6, (5, *network.state.shape)):
        delta = compute_objective(network.state + perturbation) - compute_objective(
            network.state - perturbation
        )
        assert delta / 2 == pytest.approx((gradient * perturbation[0]).sum(), rel=1e-5)


def test_scores_match_reference_loop_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr("feedloom.llm.language_model._TOKENS_PER_REPLICA", 1000)
    texts = [prose(n, 100) for n in range(100)]
    df = documents(spark, enumerate(texts))
    vocab_limits = {"own_symbols": 150, "max_frequent_words": 3000}
    model, repartitioned_model = (
        train_language_model(df.repartition(partition_count), **vocab_limits)
        for partition_count in (1, 32)
    )
    assert (model.network.state == repartitioned_model.network.state).all()

    word_counts = Counter(word for text in texts for word in words_in(text))
    smoothed_symbol_counts = Counter()
    for word, symbol in zip(
        word_counts,
        model.vocabulary.tokenize([" ".join(word_counts).encode()]).symbols,
        strict=False,
    ):
        smoothed_symbol_counts[symbol] += word_counts[word] + 1
    assert len(smoothed_symbol_counts) > 500

    text = prose(500, 60)
    tokens = model.vocabulary.tokenize([text.encode()])
    expected = 0
    for word, context, symbol in zip(
        [*words_in(text), None], tokens.contexts, tokens.symbols, strict=True
    ):
        prob_given_symbol = (
            (word_counts[word] + 1) / (smoothed_symbol_counts[symbol] + 1)
            if symbol > 150
            else 1
        )
        expected += math.log10(
            reference_probability(model.network, context, symbol) * prob_given_symbol
        )
    assert model.score(documents(spark, [(1, text)])).first().score == pytest.approx(
        expected, rel=1e-6
    )


def test_empty_input(spark):
    model = train_language_model(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert tuple(model.score(documents(spark, [(1, "a b")])).first()) == pytest.approx(
        (1, 3, 0, 0, math.log10(1 / 8))
    )
