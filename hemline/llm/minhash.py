"""Shingling, MinHash signatures, and block-wise Jaccard similarity checks within a task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from hemline.llm.batches import ngram_hashes, offsets, concat_ranges, split_words

_SHINGLE_BATCH_SIZE = 1024
_MATRIX_CELLS = 2**22
# Signature prefilter margin, in standard deviations. It misses about one true match in a million.
_SIGNATURE_DEVIATIONS = 5.5


@dataclass(frozen=True)
class MinHasher:
    """Matches texts whose word shingle sets have a Jaccard similarity of at least ``min_percent`` percent.

    A signature has ``bands * band_rows`` MinHash values. With the defaults, the LSH false negative rate
    is one in four million at exactly 85% similarity, and one in seventeen thousand at 80%.
    """

    min_percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    seed: int = 42

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A text shorter than a shingle yields one hash."""
        words = split_words(texts)
        shingle_size = self.shingle_words
        # Zero-pad each text so that a short one still forms a full shingle.
        starts = offsets(words.counts + shingle_size - 1)
        padded = np.zeros(starts[-1] + 1, np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        *_, shingles = ngram_hashes(padded, shingle_size)
        counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        return [
            _sorted_distinct(shingles[start : start + count])
            for start, count in zip(starts, counts)
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature row per set, using the universal multiply-add-shift hash family."""
        multipliers, addends = np.random.default_rng(self.seed).integers(
            2**64, size=(2, self.bands * self.band_rows), dtype=np.uint64
        )
        multipliers |= 1
        min_hashes = np.full((len(sets), len(multipliers)), 2**64 - 1, np.uint64)
        for row, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                hashed = (
                    shingles[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
                )
                hashed += addends
                np.minimum(row, hashed.min(axis=0), out=row)
        return (min_hashes >> 32).astype(np.uint32)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return the LSH bucket hashes, with one row per signature and one column per band."""
        bands = signatures.reshape(len(signatures), self.bands, self.band_rows)
        multipliers = np.random.default_rng([self.seed, 1]).integers(
            2**64, size=bands.shape[1:], dtype=np.uint64
        )
        return (bands * multipliers).sum(axis=2).view(np.int64)

    def alike(
        self,
        sets: list[np.ndarray],
        signatures: np.ndarray,
        num_probes: int,
        wanted: np.ndarray,
    ) -> np.ndarray:
        """Return a boolean matrix of matches between the first ``num_probes`` sets and the remaining sets.

        Only pairs in the ``wanted`` mask can match. Pairs with signature agreement far below the threshold
        are pruned, and the rest are verified with exact Jaccard similarity.
        """
        num_hashes = signatures.shape[1]
        threshold = self.min_percent / 100
        min_agreement = num_hashes * threshold - _SIGNATURE_DEVIATIONS * np.sqrt(
            num_hashes * threshold * (1 - threshold)
        )
        agreement = np.stack(
            [
                np.count_nonzero(signatures[num_probes:] == row, axis=1)
                for row in signatures[:num_probes]
            ]
        )
        matches = wanted & (agreement >= min_agreement)
        rows = np.flatnonzero(matches.any(axis=1))
        columns = np.flatnonzero(matches.any(axis=0))
        if len(rows):
            left = [sets[row] for row in rows]
            right = [sets[num_probes + column] for column in columns]
            intersection = _intersection_sizes(left, right)
            union = (
                np.add.outer(list(map(len, left)), list(map(len, right))) - intersection
            )
            matches[np.ix_(rows, columns)] &= (
                100 * intersection >= self.min_percent * union
            )
        return matches


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit hash of a shingle set, used to detect identical sets."""
    return xxhash.xxh3_128_digest(shingles)


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Count shared shingles for each pair of sets by multiplying incidence matrices, chunked to bound memory."""
    common = np.intersect1d(
        *(_sorted_distinct(np.concatenate(side)) for side in (left, right)),
        assume_unique=True
    )
    sizes = np.zeros((len(left), len(right)), np.int64)
    chunk_size = max(1, _MATRIX_CELLS // max(len(left), len(right)))
    for start in range(0, len(common), chunk_size):
        chunk = common[start : start + chunk_size]
        sizes += (
            _build_incidence_matrix(left, chunk)
            @ _build_incidence_matrix(right, chunk).T
        ).astype(np.int64)
    return sizes


def _build_incidence_matrix(sets: list[np.ndarray], chunk: np.ndarray) -> np.ndarray:
    matrix = np.zeros((len(sets), len(chunk)), np.float32)
    for row, shingles in zip(matrix, sets):
        in_range = shingles[
            shingles.searchsorted(chunk[0]) : shingles.searchsorted(
                chunk[-1], side="right"
            )
        ]
        indices = chunk.searchsorted(in_range)
        row[indices[chunk[indices] == in_range]] = 1
    return matrix
