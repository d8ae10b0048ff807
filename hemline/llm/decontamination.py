"""Benchmark contamination detection using an Aho-Corasick automaton.

Text is normalised by lower-casing A-Z and treating non-alphanumeric ASCII characters as word separators.
The automaton indexes every sliding window of words in every benchmark item, so a single pass over a
document finds all matches regardless of punctuation, case or spacing. Document text is never shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hemline.llm.batches import as_bytes, iter_text_slices, configure_arrow_batch_size
from hemline.llm.columns import pack_extra_columns, unpack_extra_columns
from hemline.llm.spans import replace_spans
from hemline.llm.text import ngrams, extract_words
from hemline.runtime import materialize, materialize_with_metric

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_SPACE = ord(" ")
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if re.match(WORD_PATTERN, chr(byte)) else _SPACE
    for byte in bytes(range(256)).lower()
)
_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("start", "end", "first_word", "end_word")]
)
_SCAN_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    fields: Sequence[str] = ("text",),
    automaton_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` to ``documents`` (``text``).

    ``benchmark`` must contain ``item_id`` and the text columns in ``fields``, such as a question and an
    answer. A field shorter than ``window_words`` words forms a single window. ``n_hit`` counts the words
    covered by any matching window. ``spans`` lists contiguous runs of matched words: ``start`` and ``end``
    are code point offsets into the original text, and ``first_word`` and ``end_word`` are word indices.
    End positions are exclusive. ``item_ids`` is a sorted array of strings.

    The total size of the windows is computed first. Each broadcast automaton holds up to
    ``automaton_bytes`` of windows and uses roughly 50 times that in memory. Larger benchmarks are
    sharded, with one scan per shard, and produce the same result.

    Each row is evaluated independently, including duplicates. Null and empty texts have no words in
    either table. Items with a null id still match but are omitted from ``item_ids``. Existing columns
    with the same names as the output columns are overwritten.
    """
    configure_arrow_batch_size(documents.sparkSession)
    windows = _build_benchmark_windows(benchmark, fields, window_words)
    windows, total_bytes = materialize_with_metric(
        windows, F.sum(F.octet_length(F.concat_ws(" ", "window", "item_id")))
    )
    n_shards = max(1, math.ceil((total_bytes or 0) / automaton_bytes))
    scanned_df = documents.withColumn(
        "spans", F.lit(None).cast(from_arrow_type(_SCAN_RESULT_TYPE))
    )
    for shard in range(n_shards):
        automaton = _build_automaton(
            windows.where(
                F.pmod(F.xxhash64("item_id", "window"), F.lit(n_shards)) == shard
            )
        )
        broadcast_automaton = documents.sparkSession.sparkContext.broadcast(automaton)
        scanned_df = scanned_df.withColumn(
            "spans", _scan_column(broadcast_automaton, F.col("text"), F.col("spans"))
        )
        if shard < n_shards - 1:
            scanned_df = materialize(scanned_df, as_table=True)
            broadcast_automaton.unpersist()
    result = F.col("spans")
    n_hit = F.aggregate(
        result.spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return scanned_df.withColumns(
        {
            "n_words": result.n_words,
            "n_hit": n_hit,
            "item_ids": result.item_ids,
            "spans": result.spans,
            "contaminated": F.size(result.spans) > 0,
        }
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return the uncontaminated rows unchanged. ``options`` are passed to :func:`find_contamination`."""
    scanned_df = find_contamination(pack_extra_columns(documents), benchmark, **options)
    return unpack_extra_columns(
        scanned_df.where(~F.col("contaminated")), like=documents
    )


def redact_contamination(
    documents: DataFrame, benchmark: DataFrame, marker: str = "[REMOVED]", **options
) -> DataFrame:
    """Replace each benchmark passage with ``marker``, preserving all rows and all other content."""

    @F.udf("string", useArrow=True)
    def redact_spans(
        text: str | None, starts: list[int], ends: list[int]
    ) -> str | None:
        return text and replace_spans(text, zip(starts, ends), marker)

    scanned_df = find_contamination(pack_extra_columns(documents), benchmark, **options)
    redacted_text = redact_spans(
        F.when(F.col("contaminated"), F.col("text")), "spans.start", "spans.end"
    )
    return unpack_extra_columns(
        scanned_df.withColumn("text", F.coalesce(redacted_text, "text")), like=documents
    )


def _build_benchmark_windows(
    benchmark: DataFrame, fields: Sequence[str], window_words: int
) -> DataFrame:
    tokenized_fields = F.array(
        *(extract_words(field, WORD_PATTERN) for field in fields)
    )
    items = benchmark.select(
        F.col("item_id").cast("string"), F.explode(tokenized_fields).alias("words")
    )
    windows = ngrams("words", F.least(F.size("words"), F.lit(window_words)))
    return items.select("item_id", F.explode(windows).alias("window")).distinct()


def _build_automaton(windows: DataFrame) -> ahocorasick.Automaton:
    """Build an automaton that maps each window to its word count and item ids.

    Keys are padded with spaces and use one character per UTF-8 byte.
    """
    item_ids_by_window = defaultdict(list)
    for item_id, window in windows.collect():
        item_ids_by_window[window].append(item_id)
    automaton = ahocorasick.Automaton()
    for window, item_ids in item_ids_by_window.items():
        automaton.add_word(
            f" {window} ".encode().decode("latin-1"),
            (window.count(" ") + 1, frozenset(item_ids)),
        )
    automaton.make_automaton()
    return automaton


def _scan_column(automaton: Broadcast, text: Column, previous_result: Column) -> Column:
    """Scan ``text`` with the automaton and merge the matches with ``previous_result`` from earlier shards."""

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, previous in batches:
            raw_texts = (
                raw_text
                for chunk in iter_text_slices(texts)
                for raw_text in as_bytes(chunk)
            )
            yield pa.array(
                [
                    _scan_text(automaton.value, *pair)
                    for pair in zip(raw_texts, previous.to_pylist())
                ],
                _SCAN_RESULT_TYPE,
            )

    # Mark the UDF nondeterministic to block filter pushdown below the projection, which would scan each text twice.
    return scan.asNondeterministic()(text, previous_result)


def _scan_text(
    automaton: ahocorasick.Automaton, raw_text: bytes, previous_result: dict | None
) -> dict:
    padded = np.frombuffer(
        b" " + raw_text.translate(_BYTE_NORMALIZATION_TABLE) + b" ", np.uint8
    )
    in_word = padded != _SPACE
    normalized = " " + padded[1:][in_word[1:] | in_word[:-1]].tobytes().decode(
        "latin-1"
    )
    result = previous_result or {
        "n_words": normalized.count(" ") - 1,
        "item_ids": [],
        "spans": [],
    }
    matches = list(automaton.iter(normalized)) if len(automaton) else []
    if not matches:
        return result

    # A match ends on the space after its last word, and space n (zero-based) in the normalised text follows n words.
    space_offsets = np.flatnonzero(
        np.frombuffer(normalized.encode("latin-1"), np.uint8) == _SPACE
    )
    match_ends = np.searchsorted(
        space_offsets, [position for position, _ in matches]
    ).tolist()
    match_mask = np.zeros(result["n_words"], bool)
    for end, (_, (length, _)) in zip(match_ends, matches):
        match_mask[end - length : end] = True
    for span in result["spans"]:
        match_mask[span["first_word"] : span["end_word"]] = True
    word_spans = (
        np.flatnonzero(np.diff(match_mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )

    is_code_point_start = np.frombuffer(raw_text, np.uint8) & 0xC0 != 0x80
    code_point_offsets = np.concatenate([[0], np.cumsum(is_code_point_start)])
    word_starts, word_ends = (
        code_point_offsets[np.flatnonzero(np.diff(in_word))].reshape(-1, 2).T
    )
    item_ids = set(result["item_ids"]).union(*{ids for _, (_, ids) in matches}) - {None}
    return result | {
        "item_ids": sorted(item_ids),
        "spans": [
            {
                "start": word_starts[first],
                "end": word_ends[end - 1],
                "first_word": first,
                "end_word": end,
            }
            for first, end in word_spans
        ],
    }
