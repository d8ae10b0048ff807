"""Vectorized word tokenization and n-gram hashing for Arrow text batches, using NumPy within a task.

Hashes match Spark's ``xxhash64``, so they can be used as lookup keys for tables built in SQL.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20
SLICE_BYTES = 2 * BATCH_BYTES

# Spark's seed for xxhash64, and the five primes of the XXH64 specification.
SEED = 42
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
# XXH64 processes inputs of at least this length in stripes, so those are delegated to the xxhash library.
_STRIPE_BYTES = 32


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless it is explicitly set. Only network training results depend on it.

    Full documents fill Spark's default 64 MB batches, and each task holds several copies of a batch off-heap.
    """
    if spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, BATCH_BYTES)


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of up to ``max_bytes`` to bound task memory. An oversized text gets its own slice."""
    byte_offsets = offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, side="right")
            - 1,
        )
        yield texts[start:stop]
        start = stop


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``: each segment's start offset, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    range_offsets = offsets(lengths)
    return np.arange(range_offsets[-1]) + np.repeat(
        starts - range_offsets[:-1], lengths
    )


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts: all words in order, and the word count of each text.

    ``edges`` holds alternating start and end offsets into ``data``, which avoids a Python object per word.
    """

    data: bytes
    edges: np.ndarray
    counts: np.ndarray

    def spellings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the bytes of the words at ``indices``, or of all words by default."""
        buffers = [
            None,
            pa.py_buffer(np.append(self.edges, len(self.data))),
            pa.py_buffer(self.data),
        ]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self.edges), buffers
        )
        return words_and_separators.take(
            np.arange(0, len(self.edges), 2) if indices is None else 2 * indices
        )

    def hashes(self) -> np.ndarray:
        """Return the ``xxhash64`` of each word. Short words of equal length are hashed in one vectorized pass."""
        starts, ends = self.edges[::2], self.edges[1::2]
        lengths = np.minimum(ends - starts, _STRIPE_BYTES).astype(np.uint8)
        order = lengths.argsort(kind="stable")
        hashes = np.empty(len(lengths), np.uint64)
        for length, bounds in enumerate(pairwise(offsets(np.bincount(lengths)))):
            indices = order[slice(*bounds)]
            if length == _STRIPE_BYTES:
                hashes[indices] = [
                    xxhash.xxh64_intdigest(word, SEED)
                    for word in as_bytes(self.spellings(indices))
                ]
            elif len(indices):
                hashes[indices] = _xxh64_short(self.data, starts[indices], length)
        return hashes


def split_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace. Null and blank texts produce no words."""
    encoded_texts = as_bytes(texts)
    data = b" ".join([b"", *encoded_texts, b""]).lower()
    codes = np.frombuffer(data, np.uint8)
    is_whitespace = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    word_offsets = np.flatnonzero(np.diff(is_whitespace, prepend=True))
    text_offsets = offsets([len(text) + 1 for text in encoded_texts])
    return Words(
        data,
        word_offsets,
        np.diff(word_offsets.searchsorted(text_offsets, side="right")) // 2,
    )


def ngram_hashes(tokens: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """Yield the array of ``xxhash64(tokens[i], ..., tokens[i + n - 1])`` for each n from 1 to ``max_n``."""
    prime1, prime2, _, prime4, prime5 = _XXH64_PRIMES
    lanes = _rotate_left(tokens * prime2, 31) * prime1
    state = np.full(len(tokens), SEED, np.uint64)
    for shift in range(max_n):
        lane = lanes[shift:]
        state = _avalanche(
            _rotate_left((state[: len(lane)] + (prime5 + 8)) ^ lane, 27) * prime1
            + prime4
        )
        yield state


def _xxh64_short(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute XXH64 of ``length`` bytes at each start, consuming 8-byte lanes, a 4-byte lane, then single bytes."""
    prime1, prime2, prime3, prime4, prime5 = _XXH64_PRIMES

    def read_lanes(offset: int, size: int) -> np.ndarray:
        unaligned_view = np.ndarray(
            len(data) - offset - size + 1, f"<u{size}", data, offset, strides=(1,)
        )
        return unaligned_view[starts].astype(np.uint64, copy=False)

    state = np.full(len(starts), SEED + prime5 + length, np.uint64)
    for offset in range(0, length - 7, 8):
        state = (
            _rotate_left(
                state ^ (_rotate_left(read_lanes(offset, 8) * prime2, 31) * prime1), 27
            )
            * prime1
            + prime4
        )
    if length % 8 >= 4:
        state = (
            _rotate_left(state ^ (read_lanes(length - length % 8, 4) * prime1), 23)
            * prime2
            + prime3
        )
    for offset in range(length - length % 4, length):
        state = _rotate_left(state ^ (read_lanes(offset, 1) * prime5), 11) * prime1
    return _avalanche(state)


def _avalanche(state: np.ndarray) -> np.ndarray:
    for bits, prime in ((33, _XXH64_PRIMES[1]), (29, _XXH64_PRIMES[2])):
        state ^= state >> bits
        state *= prime
    state ^= state >> 32
    return state


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))
