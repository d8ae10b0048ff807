import random
import re

import pytest

from hemline.llm.decontamination import (
    WORD_PATTERN,
    redact_contamination,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    table,
    add_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_overlap(
    text: str | None, items: list[str], ngram_size: int
) -> tuple[int, int, list[str]]:
    def tokenize(value):
        return re.findall(WORD_PATTERN, (value or "").encode().lower().decode())

    doc_words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(tokenize, items)):
        length = min(ngram_size, len(item_words))
        ngrams = [
            item_words[start : start + length]
            for start in range(len(item_words) - length + 1)
            if length
        ]
        for start in range(len(doc_words)):
            if doc_words[start : start + length] in ngrams:
                matched_positions.update(range(start, start + length))
                matched_item_ids.add(str(item_id))
    return len(doc_words), len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize("automaton_bytes", [2**20, 400])
def test_contamination_matches_brute_force_with_single_or_multiple_automata(
    spark, automaton_bytes
):
    rng = random.Random(4)

    def generate_text(num_words):
        words = rng.choices(["a", "B", "ab", "é", "É", "7"], k=num_words)
        return "".join(word + rng.choice([" ", ", ", "_\n"]) for word in words)

    items = [generate_text(length) for length in range(2, 14)]
    texts = [*EDGE_CASE_TEXTS, *(generate_text(length) for length in range(120))]
    benchmark_df = table(spark, BENCHMARK_SCHEMA, enumerate(items))
    rows_by_id = collect_by_id(
        find_contamination(
            make_documents(spark, texts),
            benchmark_df,
            4,
            automaton_bytes=automaton_bytes,
        )
    )
    actual = [
        (
            rows_by_id[doc_id].n_words,
            rows_by_id[doc_id].n_hit,
            rows_by_id[doc_id].item_ids,
        )
        for doc_id in range(len(texts))
    ]
    assert actual == [brute_force_overlap(text, items, 4) for text in texts]


def test_redacts_questions_and_answers_from_original_text(spark):
    benchmark_df = table(
        spark,
        "item_id int, question string, answer string",
        [(None, "Who wove the cloth?", "old Zoë")],
    )
    texts = [
        "🧵 é: WHO wove\n the -- cloth? It was Old Zoë.",
        "the cloth of bold Zoë",
        None,
    ]
    redacted_df = redact_contamination(
        make_documents(spark, texts), benchmark_df, "…", fields=["question", "answer"]
    )
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == [
        "🧵 é: …? It was ….",
        *texts[1:],
    ]


def test_drop_contaminated_preserves_clean_duplicates_and_conflicting_columns(spark):
    documents_df = add_conflicting_columns(
        make_documents(spark, ["clean", "a leak", None]), "spans", "contaminated"
    )
    clean_df = drop_contaminated(
        documents_df.union(documents_df), table(spark, BENCHMARK_SCHEMA, [(1, "leak")])
    )
    assert_same_rows(
        clean_df.collect(), documents_df.filter("doc_id <> 1").collect() * 2
    )
    assert (
        clean_df._jdf.queryExecution().optimizedPlan().toString().count("EvalPython")
        == 1
    )


def test_finds_match_at_end_of_very_long_text(spark):
    documents_df = add_conflicting_columns(
        make_documents(spark, ["filler " * 10**6 + "the leak"]), "spans", "n_hit"
    )
    row = (
        find_contamination(
            documents_df, table(spark, BENCHMARK_SCHEMA, [(1, "the leak")])
        )
        .drop("text")
        .first()
    )
    assert (row.n_hit, row.spans[0].start) == (2, 7 * 10**6)


def test_handles_empty_benchmark_or_documents(spark):
    assert (
        not find_contamination(
            make_documents(spark, ["text"]), table(spark, BENCHMARK_SCHEMA, [])
        )
        .first()
        .contaminated
    )
    assert (
        find_contamination(
            make_documents(spark, []), table(spark, BENCHMARK_SCHEMA, [(1, "text")])
        ).collect()
        == []
    )
