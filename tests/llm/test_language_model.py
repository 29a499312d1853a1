from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from comeback.llm import language_model, queries, shared_counts
from comeback.llm.language_model import score_documents
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    split_lowercase_words,
    generate_text,
    add_conflicting_columns,
)


class ReferenceNgramModel:
    """Reference language model using in-memory n-gram counts and the recursive smoothing formula."""

    def __init__(self, texts: list[str | None], strengths: tuple[float, ...]):
        self.strengths, self.order = strengths, (order := len(strengths) + 1)
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(order)
        )
        self.histories = Counter(ngram[:-1] for ngram in self.counts.elements())
        self.n_distinct = sum(len(ngram) == 1 for ngram in self.counts)

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [" start"] * (self.order - 1) + split_lowercase_words(text) + [" end"]
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.histories[()] + self.n_distinct + 1)
        strength = self.strengths[len(ngram) - 2]
        return (self.counts[ngram] + strength * self.probability(ngram[1:])) / (
            self.histories[ngram[:-1]] + strength
        )

    def figures(self, text: str | None) -> tuple:
        ngrams = self.grams(text)
        base_score, score = (
            sum(math.log10(self.probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        )
        return (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            self.histories[()],
            base_score,
            score,
        )


@pytest.mark.parametrize(
    ("strengths", "fan_in"),
    [
        ((), 1024),
        (language_model.CONCENTRATIONS, 1024),
        ((30, 2, 0.5), 1024),
        ((30,), 6),
    ],
)
def test_automaton_scores_match_reference_model(spark, monkeypatch, strengths, fan_in):
    monkeypatch.setattr(shared_counts, "FAN_IN", fan_in)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed % 40) for seed in range(100)),
        generate_text(20_000, 0),
    ]
    rows = sorted([*enumerate(texts), (50, texts[50])], key=lambda row: row[0])
    model = ReferenceNgramModel(
        [text for doc_id, text in rows if doc_id % 3], strengths
    )
    scored = score_documents(
        add_conflicting_columns(make_documents(spark, rows)),
        F.expr("doc_id % 3 = 0"),
        strengths,
    )
    actual = collect_sorted_rows(
        scored,
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
    expected = [
        (doc_id, doc_id % 3 == 0, *model.figures(text)) for doc_id, text in rows
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-10)


def test_probabilities_sum_to_one_for_any_history():
    model = ReferenceNgramModel(
        [generate_text(60, seed) for seed in range(30)], (30, 2)
    )
    vocabulary = [ngram[0] for ngram in model.counts if len(ngram) == 1] + ["unknown"]
    for history in [
        (" start", " start"),
        model.grams(generate_text(60, 0))[5][:2],
        ("never", "seen"),
    ]:
        assert sum(
            model.probability((*history, word)) for word in vocabulary
        ) == pytest.approx(1)


def test_model_learns_word_order(spark):
    rng = random.Random(0)
    sentences = [generate_text(8, seed) for seed in range(30)]
    texts = [" ".join(rng.choices(sentences, k=10)) for _ in range(100)]
    shuffled_text = " ".join(rng.sample(texts[0].split(), 80))
    docs = make_documents(spark, enumerate([shuffled_text, *texts]))
    shuffled_row, original_row = sorted(
        score_documents(docs, F.expr("doc_id < 2")).where("held_out").collect()
    )
    assert original_row.base_score == pytest.approx(shuffled_row.base_score)
    assert shuffled_row.score < original_row.base_score < 3 * original_row.score


def test_handles_empty_training_set_and_empty_input(spark):
    scored = score_documents(
        make_documents(spark, [(1, "a b"), (None, None)]), F.lit(True)
    )
    assert collect_sorted_rows(scored) == [
        (1, True, 3, 0, 0, 0.0, 0.0, 1.0),
        (None, True, 1, 0, 0, 0.0, 0.0, 1.0),
    ]
    assert score_documents(make_documents(spark, [])).count() == 0


def test_query_splits_by_crc32_and_beats_unigram_baseline_on_holdout(spark, data_dir):
    scores = queries.text_likelihoods(spark, data_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in scores.doc_id
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (
        scores.score[scores.held_out].sum() > scores.base_score[scores.held_out].sum()
    )
