"""Per-word encoding cache for tokenizers whose tokens never cross word boundaries."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from frostbay.llm.ragged import RaggedArray

CACHE_BYTES = 32 << 20


class WordCache:
    """Caches the token ids returned by `encode`. Evicted words are re-encoded when next seen."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], limit: int = CACHE_BYTES
    ) -> None:
        self._encode, self._limit = encode, limit
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, words: pa.Array, text_offsets: np.ndarray) -> RaggedArray:
        """Return token ids per text, given the flattened words and each text's offset into them."""
        dict_encoded = words.dictionary_encode()
        cache_indices = self._learn(dict_encoded.dictionary)
        ids_by_word = RaggedArray.of_lists(
            self._ids.take(cache_indices).take(dict_encoded.indices)
        )
        self._make_room()
        return RaggedArray(ids_by_word.values, ids_by_word.offsets[text_offsets])

    def _learn(self, unique_words: pa.Array) -> np.ndarray:
        """Encode and cache any missing words, then return each word's cache index."""
        input_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices[hits]] = hits
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = unique_words.take(misses)
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words]),
                pa.concat_arrays([self._ids, self._encode(new_words)]),
            )
        return cache_indices

    def _make_room(self) -> None:
        """Evict down to the size limit, newest first, since frequent words tend to appear early."""
        while self._words.nbytes + self._ids.nbytes > self._limit:
            num_retained = len(self._words) * 3 // 4
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
