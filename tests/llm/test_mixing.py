import random

import numpy as np
import pytest

from hemline.llm.mixing import (
    MixSettings,
    mix_sources,
    get_mixed_documents,
    compute_source_weights,
)
from tests.compare import assert_same_rows
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    make_documents,
    table,
    add_conflicting_columns,
)

TOKEN_COUNTS = {"web": 900_000, "books": 90_000, "code": 9_000, None: 1_000}


def weights(spark, **settings):
    totals_df = table(spark, "source string, tokens bigint", TOKEN_COUNTS.items())
    return compute_source_weights(totals_df, MixSettings(**settings)).toPandas()


def test_exponent_meets_target_entropy(spark):
    weights_pdf = weights(spark, target_entropy=0.8, max_epochs=1000)
    raw_weights = weights_pdf.tokens**weights_pdf.exponent
    assert list(weights_pdf.weight) == pytest.approx(
        list(raw_weights / raw_weights.sum())
    )
    assert (
        0.8
        <= -(weights_pdf.weight * np.log(weights_pdf.weight)).sum() / np.log(4)
        < 0.8001
    )


def test_max_epochs_caps_upsampling(spark):
    weights_pdf = weights(spark, target_entropy=1.0, max_epochs=4)
    assert 3.99 < (weights_pdf.quota / weights_pdf.tokens).max() <= 4
    assert weights_pdf.quota.sum() == pytest.approx(10**6, abs=4)


def test_preserves_source_proportions_when_entropy_is_met_or_epochs_are_exhausted(
    spark,
):
    for settings in (
        {"target_entropy": 0.1},
        {"max_epochs": 2, "budget_tokens": 10**9},
    ):
        weights_pdf = weights(spark, **settings)
        assert list(weights_pdf.quota) == list(
            weights_pdf.tokens * settings.get("max_epochs", 1)
        )


def test_fills_quotas_by_epoch_and_interleaves_sources_regardless_of_partitioning(
    spark, as_if_large
):
    rng = random.Random(3)
    sources = rng.choices(["web", "books", None], [90, 8, 2], k=3000)
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (id_, "w " * rng.randint(1, 40), "en", source)
            for id_, source in enumerate(sources)
        ],
    )
    settings = MixSettings(target_entropy=0.6, block_tokens=300)
    mixed_pdf = mix_sources(docs_df, settings).orderBy("token_offset").toPandas()

    assert list(mixed_pdf.token_offset) == [0, *mixed_pdf.n_tokens.cumsum()[:-1]]
    assert not mixed_pdf.duplicated(["doc_id", "epoch"]).any()
    for _, group in mixed_pdf.groupby("source", dropna=False):
        assert abs(group.n_tokens.sum() - group.quota.iloc[0]) <= 20
        assert group.epoch.is_monotonic_increasing
        assert set(group.epoch.value_counts().sort_index().iloc[:-1]) <= {
            sources.count(group.source.iloc[0])
        }
        assert group.n_tokens[group.index < len(mixed_pdf) / 2].sum() == pytest.approx(
            group.n_tokens.sum() / 2, rel=0.15
        )
    rare_pdf = mixed_pdf[mixed_pdf.source.isna()]
    assert (
        list(rare_pdf.doc_id[rare_pdf.epoch == 0])
        != list(rare_pdf.doc_id[rare_pdf.epoch == 1])
        and rare_pdf.epoch.max() >= 2
    )

    repartitioned_pdf = (
        mix_sources(docs_df.repartition(5), settings).orderBy("token_offset").toPandas()
    )
    assert list(repartitioned_pdf.doc_id) == list(mixed_pdf.doc_id)


def test_mixing_handles_edge_case_rows_and_preserves_columns(spark):
    eligible_rows = [
        (1, "a b", "en", "web"),
        (1, "a b", "en", "web"),
        (None, "w " * 500_000, None, "web"),
    ]
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [*eligible_rows, (2, None, "en", "web"), (3, " ", "en", "blank")],
    )
    mixed_df = get_mixed_documents(add_conflicting_columns(docs_df, "epoch", "block"))
    expected = [(1, 4, 0, "mine"), (1, 4, 0, "mine"), (None, 500_000, 0, "mine")]
    assert_same_rows(
        mixed_df.select("doc_id", "n_tokens", "epoch", "block").collect(), expected
    )
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_empty_mixture(spark):
    assert mix_sources(make_documents(spark, [])).collect() == []
