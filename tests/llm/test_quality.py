import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hemline.llm import queries
from hemline.llm.kneser_ney import END, START, train_kneser_ney
from hemline.llm.quality import QualitySettings, drop_low_quality, score_quality
from tests.compare import assert_same_rows
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    make_documents,
    make_random_text,
    make_markov_text,
    table,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


class ReferenceKneserNeyModel:
    """Recursive reference implementation of an interpolated modified Kneser-Ney trigram model."""

    def __init__(self, texts: list[str]):
        counts = Counter(ngram for text in texts for ngram in extract_trigrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            count_of_counts = Counter(counts.values())
            base_discount = count_of_counts[1] / (
                count_of_counts[1] + 2 * count_of_counts[2]
            )
            estimates = [
                k
                - (k + 1) * base_discount * count_of_counts[k + 1] / count_of_counts[k]
                for k in (1, 2, 3)
            ]
            self.discounts[order] = (
                [0, *estimates] if min(estimates) > 0 else [0, 0.5, 1, 1.5]
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.mass = {
            context: (
                sum(word_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(n, 3)]
                    for n in word_counts.values()
                ),
            )
            for context, word_counts in self.followers.items()
        }

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        if ngram[:-1] not in self.mass:
            return self.probability(ngram[1:])
        count, (total, backoff_mass) = (
            self.followers[ngram[:-1]].get(ngram[-1], 0),
            self.mass[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + backoff_mass * self.probability(ngram[1:])
        ) / total


def extract_trigrams(text: str | None) -> list[tuple]:
    words = [
        START,
        START,
        *(word.decode() for word in (text or "").encode().lower().split()),
        END,
    ]
    return list(zip(words, words[1:], words[2:]))


def test_scores_match_reference_model_regardless_of_broadcast_size(spark, usual_corpus):
    texts = [
        row.text
        for row in queries.read_table(spark, usual_corpus, "documents")
        .filter("doc_id < 400")
        .collect()
    ]
    reference = ReferenceKneserNeyModel(texts[:300])
    model = train_kneser_ney(make_documents(spark, texts[:300]))
    assert sum(
        reference.probability(("of", "the", word))
        for word in [*reference.followers[()], "?"]
    ) == pytest.approx(1)
    eval_texts = [*texts[280:], None, "", "never seen before"]
    expected = [
        sum(
            math.log10(reference.probability(ngram)) for ngram in extract_trigrams(text)
        )
        for text in eval_texts
    ]
    for max_broadcast_keys in (0, 5000, 10**6):
        results_by_id = collect_by_id(
            model.score(
                make_documents(spark, eval_texts), ["doc_id"], max_broadcast_keys
            )
        )
        assert [
            results_by_id[id_].log10_probability for id_ in range(len(eval_texts))
        ] == pytest.approx(expected, rel=1e-9)


def test_filter_separates_high_and_low_quality_on_held_out_labels(spark, usual_corpus):
    docs_df, labels_df = (
        queries.read_table(spark, usual_corpus, name)
        for name in ("documents", "labels")
    )
    scored_df = score_quality(docs_df, labels_df.filter("doc_id % 2 = 0")).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    retention_rates = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.93 and retention_rates[0] < 0.35


def test_applies_per_language_cutoffs_and_handles_edge_case_rows(spark):
    def make_foreign_text(seed):
        return make_random_text(80, seed).replace(" ", "z ")

    trusted_rows = [(seed, make_markov_text(80, seed), "en") for seed in range(60)]
    trusted_rows += [(seed, make_foreign_text(seed), None) for seed in range(60, 120)]
    retained_rows = [
        trusted_rows[0],
        (200, make_markov_text(200_000, 1), "en"),
        (None, make_markov_text(80, 2), "en"),
        (201, "no labels here", "xx"),
    ]
    dropped_rows = [
        (300, make_random_text(80, 1), "en"),
        (301, make_foreign_text(500), "en"),
        (302, None, "en"),
    ]
    dropped_rows += [(303, " ", "xx"), (0, "a b c", "en")]
    docs_df = add_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, trusted_rows + retained_rows + dropped_rows),
        "keep",
        "text_hash",
        "perplexity",
    )
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [
            *((id_, 1) for id_ in range(1, 120)),
            (300, 1),
            (300, 0),
            (None, 1),
            (5, None),
        ],
    )
    filtered_df = drop_low_quality(
        docs_df, labels_df, QualitySettings(trusted_quantile=1.0)
    )
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text", "lang").collect(),
        trusted_rows + retained_rows,
    )


@pytest.mark.parametrize("texts", [[], ["some words"]])
def test_keeps_all_non_blank_texts_when_labels_are_empty(spark, texts):
    scored_df = score_quality(
        make_documents(spark, texts), table(spark, LABELS_SCHEMA, [])
    )
    assert [(row.keep, row.cutoff) for row in scored_df.collect()] == [
        (True, None)
    ] * len(texts)
