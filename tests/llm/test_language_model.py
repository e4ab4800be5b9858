from __future__ import annotations

from collections import Counter, defaultdict
from math import log10
from random import Random
from zlib import crc32

import pytest

from tests.llm.brute_force import ascii_lower, split_words
from tests.llm.made_up import edge_case_rows, random_paragraph, with_conflicting_columns
from tests.support.tables import read_rows
from tillroll.llm.language_model import (
    FALLBACK_DISCOUNTS,
    LanguageModel,
    estimate_discounts,
    fit_language_model,
)
from tillroll.llm.queries import language_scores

BEGIN, END = " begin", " end"


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts, order: int):
        self.order = order
        self.tokens = Counter(
            ngram[-1] for text in texts for ngram in self.ngrams(text)
        )
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {}
        self.totals = Counter()
        self.spare = defaultdict(float)
        for length, counts in self.counts.items():
            count_of_counts = Counter(counts.values())
            self.discounts[length] = 0, *estimate_discounts(
                *(count_of_counts[count] for count in (1, 2, 3, 4))
            )
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.spare[ngram[:-1]] += self.discounts[length][min(count, 3)]

    def ngrams(self, text) -> list[tuple[str, ...]]:
        tokens = [BEGIN] * (self.order - 1) + split_words(ascii_lower(text)) + [END]
        return list(zip(*(tokens[start:] for start in range(self.order))))

    def probability(self, ngram) -> float:
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        lower_order_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        count = self.counts[len(ngram)][ngram]
        if not self.totals[context]:
            return lower_order_prob
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.spare[context] * lower_order_prob
        ) / self.totals[context]

    def scores(self, text) -> tuple:
        ngrams = self.ngrams(text)
        smoothed_total = self.tokens.total() + len(self.tokens) + 1
        counts = [self.tokens[ngram[-1]] for ngram in ngrams]
        score = sum(log10(self.probability(ngram)) for ngram in ngrams)
        base_score = sum(log10((count + 1) / smoothed_total) for count in counts)
        return (
            len(ngrams),
            sum(map(bool, counts)),
            base_score,
            score,
            10 ** (-score / len(ngrams)),
        )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel(
        [random_paragraph(Random(seed), 300) for seed in range(20)], 3
    )
    for context in [
        (BEGIN, BEGIN),
        ("of", "the"),
        ("unseen", "the"),
        ("unseen", "too"),
    ]:
        assert sum(
            model.probability((*context, token)) for token in [*model.tokens, "unknown"]
        ) == pytest.approx(1)


def test_estimate_discounts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts(5, 0, 1, 1)
        == estimate_discounts(100, 1, 50, 1)
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, docs, tiny_chunks, tmp_path, order):
    rng = Random(4)
    train_rows = [
        (doc_id, random_paragraph(rng, rng.randint(1, 200))) for doc_id in range(40)
    ] + edge_case_rows()
    eval_rows = train_rows + [
        (100, random_paragraph(rng, 300)),
        (101, "never seen words"),
        (102, "THE of"),
    ]
    fit_language_model(
        with_conflicting_columns(docs(train_rows), "content"),
        order,
        target=str(tmp_path / "a model"),
    )
    model = LanguageModel.load(spark, str(tmp_path / "a model"))
    reference_model = ReferenceKneserNeyModel([text for _, text in train_rows], order)
    result = docs(eval_rows).select("text", model.score("text")).collect()
    assert len(result) == len(eval_rows)
    for text, scores in result:
        assert tuple(scores) == pytest.approx(reference_model.scores(text), rel=1e-9)


def test_counts_do_not_overflow_small_integer_types(docs, tiny_chunks):
    texts = [f"w{count} " * count for count in (127, 128, 129, 130, 32_767, 32_770)] + [
        "a b " * 20_000
    ] * 4
    docs_df = docs(enumerate(texts))
    reference_model = ReferenceKneserNeyModel(texts, 3)
    result = docs_df.select("text", fit_language_model(docs_df).score()).collect()
    assert len(result) == len(texts)
    for text, scores in result:
        assert tuple(scores) == pytest.approx(reference_model.scores(text), rel=1e-9)


def test_handles_empty_training_corpus(docs):
    model = fit_language_model(docs([]))
    assert tuple(docs([(1, "two words")]).select(model.score()).first()[0]) == (
        3,
        0,
        0,
        0,
        1,
    )
    assert docs([]).select(model.score()).collect() == []


def test_language_scores_beats_baseline_on_held_out_texts_without_leakage(
    spark, shared_data
):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_rows(shared_data / "sf0.001", "documents")
    }
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if crc32(str(doc_id).encode()) % 7 != 2
    }
    reference_model = ReferenceKneserNeyModel(train_texts.values(), 3)
    result = language_scores(spark, str(shared_data / "sf0.001")).collect()
    assert len(result) == len(texts)
    for row in result:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id not in train_texts,
            reference_model.tokens.total(),
        )
        metrics = row.n_tokens, row.n_known, row.base_score, row.score, row.perplexity
        assert metrics == pytest.approx(
            reference_model.scores(texts[row.doc_id]), rel=1e-9
        )
    assert sum(row.score - row.base_score for row in result if row.held_out) > 0
