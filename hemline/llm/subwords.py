"""Subword tokenization with a public byte-level BPE vocabulary in the ``tiktoken`` rank format."""

import base64
import os
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken

from hemline.llm.batches import Words, as_bytes, offsets, concat_ranges

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# The vocabulary's pre-tokenization pattern, assuming words separated by single spaces. Line feeds are skipped.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^ \n\p{L}\p{N}]+| """
)
# BPE merging is quadratic in pre-token length, so longer words are encoded in chunks of this many characters.
_MAX_PART_LENGTH = 128
_EMPTY_LEXICON = pa.schema(
    {"key": pa.int64(), "ids": pa.list_(pa.int32())}
).empty_table()


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a rank file on the driver. Defaults to :data:`DEFAULT_VOCABULARY` in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Name a rank file, or set TOKENIZER_DIR to a folder that holds {DEFAULT_VOCABULARY}."
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    with open(path, "rb") as rank_file:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }


class SubwordEncoder:
    """BPE encoder that tokenizes each word independently, with a leading space.

    ``lexicon`` is an optional cache of token ``ids`` for common words by hash (``key``). It does not affect results.
    """

    def __init__(self, ranks: dict[bytes, int], lexicon: pa.Table = _EMPTY_LEXICON):
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._begins_word = np.zeros(max(ranks.values()) + 1, bool)
        self._begins_word[
            [rank for token, rank in ranks.items() if token.startswith(b" ")]
        ] = True
        self._known = pd.Index(lexicon["key"].to_numpy())
        self._known_ids = lexicon["ids"].combine_chunks()

    def spell(self, words: list[bytes]) -> pa.ListArray:
        """Return the token ids of each word, using a single tokenizer call."""
        text = b" ".join([b"", *words]).decode(errors="replace")
        if max(map(len, words), default=0) > _MAX_PART_LENGTH:
            text = re.sub(f"[^ ]{{{_MAX_PART_LENGTH}}}", "\\g<0>\n", text)
        token_ids = np.array(self._encoding.encode_ordinary(text), np.int32)
        return pa.ListArray.from_arrays(
            np.append(np.flatnonzero(self._begins_word[token_ids]), len(token_ids)),
            token_ids,
        )

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        keys = words.hashes().view(np.int64)
        lexicon_indices = self._known.get_indexer(keys)
        cache_misses = np.flatnonzero(lexicon_indices < 0)
        _, first_indices, inverse_indices = np.unique(
            keys[cache_misses], return_index=True, return_inverse=True
        )
        lexicon_indices[cache_misses] = len(self._known) + inverse_indices
        new_entries = self.spell(as_bytes(words.spellings(cache_misses[first_indices])))
        lexicon = pa.concat_arrays(
            [self._known_ids.cast(new_entries.type), new_entries]
        )
        lexicon_offsets = lexicon.offsets.to_numpy()
        starts = lexicon_offsets.take(lexicon_indices)
        lengths = lexicon_offsets[1:].take(lexicon_indices) - starts
        token_ids = lexicon.values.to_numpy().take(concat_ranges(starts, lengths))
        return token_ids, np.diff(offsets(lengths)[offsets(words.counts)])
