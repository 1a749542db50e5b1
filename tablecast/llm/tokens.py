"""Dictionary-encoded tokens for a batch of texts, so each distinct spelling is processed once."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablecast.llm import arrays

# Larger slices of text have a higher share of duplicate tokens, but use more memory.
TOKEN_SLICE_SIZE = 2**21


@dataclass(frozen=True)
class Tokens:
    """Tokens split on Unicode whitespace: ``indices`` into ``spellings``, with per-text offsets."""

    spellings: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenize ``texts``. Leading or trailing whitespace produces an empty token."""
        token_lists = pc.utf8_split_whitespace(texts.cast(pa.string()))
        encoded = token_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            arrays.list_offsets(token_lists),
        )

    def once_per_text(self) -> Tokens:
        """Deduplicate tokens within each text, so that a repeated word counts only once."""
        pairs = arrays.row_indices(self.offsets) << 32 | self.indices
        pairs.sort()
        unique_idx = np.flatnonzero(arrays.run_start_mask(pairs))
        indices = pairs[unique_idx] & 0xFFFFFFFF
        return Tokens(
            self.spellings, indices, np.searchsorted(unique_idx, self.offsets)
        )


def normalize_spellings(spellings: pa.Array) -> pa.Array:
    """Apply Unicode NFKC normalization and convert to lowercase."""
    # Arrow's normalization only decomposes, so normalize all spellings in a single Python call.
    lines, _ = arrays.to_utf8_bytes(pc.binary_join_element_wise(spellings, "", "\n"))
    lines = unicodedata.normalize("NFKC", lines.tobytes().decode()).lower()
    return pc.split_pattern(pa.array([lines]), "\n").flatten()[:-1]


def is_word_character(character: str) -> bool:
    """Return whether ``character`` is a Unicode letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"
