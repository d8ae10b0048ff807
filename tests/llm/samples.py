"""Small test corpora. All texts, addresses and credentials here are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hemline.runtime import create_local_dataframe
from tests.compare import assert_same_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "İ ß É é 🧵",
    "a\u00a0b\x1cc\x00d e\vf\fg\rh",
    "x" * 5000,
    "so " * 3000,
]

_WORDS = [
    prefix + suffix
    for prefix in ("lo", "we", "ta", "mi", "ru", "sé")
    for suffix in ("om", "ft", "x", "ll", "ne")
]


def make_markov_text(num_words: int, seed: int) -> str:
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng = random.Random(seed)
    word_index = seed % len(_WORDS)
    words = []
    for _ in range(num_words):
        word_index = (7 * word_index + rng.choice((1, 5, 12))) % len(_WORDS)
        words.append(_WORDS[word_index])
    return " ".join(words)


def make_random_text(num_words: int, seed: int) -> str:
    """Generate text by sampling uniformly from the vocabulary used by :func:`make_markov_text`."""
    return " ".join(random.Random(seed).choices(_WORDS, k=num_words))


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_local_dataframe(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0 and a fixed language and source."""
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, "en", "web", len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names may collide with an operator's output or temporary columns."""
    common_names = (
        "row",
        "key",
        "count",
        "size",
        "words",
        "node",
        "label",
        "weight",
        "tokens",
        "_salt",
        "a.b",
    )
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in dict.fromkeys([*common_names, *names]))
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def write_edge_case_corpus(corpus_dir: Path) -> str:
    rng, long_page = random.Random(1), "é" * 500
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(make_markov_text(rng.randrange(1, 200), seed) for seed in range(60)),
    ]
    texts += [
        make_markov_text(150, 99),
        make_markov_text(151, 99),
        make_markov_text(150, 99).upper(),
        f"(One), {make_markov_text(12, 500).replace(' ', '; ')}!",
    ]
    benchmark_items = [
        make_markov_text(12, 500),
        make_markov_text(12, 500),
        "One.",
        "",
        None,
        "?!",
        "so so",
    ]
    urls = [
        None,
        "",
        "example.com/en/",
        "x://",
        "HTTP://WWW.Example.COM/en/a",
        "http://example.com",
    ]
    urls += [
        "http://a.example.com/en/",
        "http://notexample.com/en/",
        "http://net/fr/\n",
    ]
    urls += ["s://É.net/es/?q#f", "a://b?c://d.com/", "h://a.net/ES/"]
    pages = [
        None,
        "",
        "short",
        "short",
        long_page,
        long_page,
        long_page,
        long_page[1:] + "e",
        long_page[1:] + "e",
    ]
    pages += ["\r\n\r\nWARC/1.1\r\n" * 100] * 2 + ["\x00🧵"]
    tables = {
        "documents": {
            "doc_id": [2**40 * (i % 2) + i - 4 for i in range(len(texts))],
            "text": texts,
            "lang": rng.choices(["en", "fr", None], k=len(texts)),
            "source": rng.choices(["web", "web", "web", "books", None], k=len(texts)),
            "n_chars": [len(text or "") for text in texts],
        },
        "labels": {
            "doc_id": [*range(0, 70, 2), None],
            "quality": [1] * 34 + [None, 1],
            "toxic": [0] * 35 + [None],
        },
        "benchmark": {"item_id": [10, 9, 2, 3, 4, 5, 6], "text": benchmark_items},
        "pages": {"page_id": list(range(len(urls))), "url": urls, "html": pages},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def assert_leading_columns_match_sql(
    result_df: DataFrame, sql: str, corpus_dir: str
) -> None:
    """Assert that the leading columns of ``result_df`` match the result of running ``sql`` in DuckDB."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
    expected = connection.sql(sql)
    assert result_df.columns[: len(expected.columns)] == expected.columns
    assert_same_rows(result_df.select(expected.columns).collect(), expected.fetchall())
