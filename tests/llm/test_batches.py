import re

import pyarrow as pa
from pyspark.sql import functions as F

from hemline.llm.batches import (
    BATCH_BYTES,
    ARROW_BATCH_CONFIG_KEY,
    ngram_hashes,
    iter_text_slices,
    split_words,
    configure_arrow_batch_size,
)
from hemline.llm.text import NON_WHITESPACE_PATTERN, word_count, extract_words
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents


def test_arrow_and_sql_tokenization_match_reference_regex(spark):
    expected = [
        re.findall(NON_WHITESPACE_PATTERN, (text or "").encode().lower().decode())
        for text in EDGE_CASE_TEXTS
    ]
    tokenized = split_words(pa.array(["skipped", *EDGE_CASE_TEXTS])[1:])
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert [word.decode() for word in tokenized.spellings().to_pylist()] == sum(
        expected, []
    )
    spark_rows = (
        make_documents(spark, EDGE_CASE_TEXTS)
        .orderBy("doc_id")
        .select(extract_words("text"), word_count("text"))
        .collect()
    )
    assert list(map(tuple, spark_rows)) == [(words, len(words)) for words in expected]


def test_word_hashes_match_spark_across_word_lengths(spark):
    text = " ".join(
        (stem * 40)[:length]
        for length in range(1, 41)
        for stem in ("Selvedge\0", "é🧵x")
    )
    spark_hashes = (
        spark.range(1)
        .select(F.transform(extract_words(F.lit(text)), lambda word: F.xxhash64(word)))
        .first()[0]
    )
    assert split_words(pa.array([text])).hashes().view("int64").tolist() == spark_hashes


def test_null_or_blank_texts_produce_no_tokens_or_hashes():
    for texts in ([], [None], ["", " \n"]):
        tokenized = split_words(pa.array(texts, pa.string()))
        assert (
            len(tokenized.hashes()),
            len(tokenized.spellings()),
            tokenized.counts.tolist(),
        ) == (0, 0, [0] * len(texts))


def test_ngram_hashes_match_spark(spark):
    tokens = ["warp", "é🧵", "x" * 70]
    hash_exprs = [
        F.xxhash64(*(F.xxhash64(F.lit(token)) for token in tokens[:length]))
        for length in (1, 2, 3)
    ]
    hashes = ngram_hashes(split_words(pa.array([" ".join(tokens)])).hashes(), 3)
    assert [int(row.view("int64")[0]) for row in hashes] == list(
        spark.range(1).select(hash_exprs).first()
    )


def test_slices_respect_max_bytes_except_for_single_oversized_text():
    slices = iter_text_slices(
        pa.array(["ab", None, "cd", "e", "long text", "f"]), max_bytes=4
    )
    assert [text_slice.to_pylist() for text_slice in slices] == [
        ["ab", None, "cd"],
        ["e"],
        ["long text"],
        ["f"],
    ]


def test_arrow_batch_size_is_set_unless_already_configured(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(ARROW_BATCH_CONFIG_KEY, "1000")
    for session in (default_session, configured_session):
        configure_arrow_batch_size(session)
    assert (
        default_session.conf.get(ARROW_BATCH_CONFIG_KEY),
        configured_session.conf.get(ARROW_BATCH_CONFIG_KEY),
    ) == (str(BATCH_BYTES), "1000")
