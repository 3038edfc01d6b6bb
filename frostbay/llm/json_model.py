"""Wrap a Hugging Face `tokenizers` JSON tokenizer in the `PieceModel` interface."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from frostbay.llm.normalizer import is_character_start
from frostbay.llm.ragged import RaggedArray
from frostbay.llm.word_cache import WordCache

# Normalizers that preserve a space and normalize the text on either side of it independently.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "NFKC"},
    {"type": "NFKD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Pre-tokenizers that split on whitespace and drop it.
_SPACE_DROPPING_PRETOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {"type": "BertPreTokenizer"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
# Pre-tokenizers that split between a letter and a following space, and keep the space.
_SPACE_KEEPING_PRETOKENIZERS = ({"type": "ByteLevel", "use_regex": True},)

_WORDS_PER_CALL = 256
# A rare word that encodes to a single token in most vocabularies.
_DELIMITER = "~"


class JsonTokenizerModel:
    """Encodes text like `tokenizers`, without added special tokens, truncation or padding."""

    def __init__(self, serialized: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_buffer(serialized)
        self._library.no_truncation()
        self._library.no_padding()
        self._words = WordCache(self._encode_words)
        spec = json.loads(serialized)
        self._drops_spaces = _splits_on_whitespace(spec, _SPACE_DROPPING_PRETOKENIZERS)
        self.has_stable_boundaries = self._drops_spaces or _splits_on_whitespace(
            spec, _SPACE_KEEPING_PRETOKENIZERS
        )

    def is_stable_boundary(self, before: str, after: str) -> bool:
        """Return whether splitting text between two characters always preserves its encoding."""
        return (
            self.has_stable_boundaries
            and after == " "
            and before.isascii()
            and before.isalpha()
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each UTF-8 text."""
        texts = texts.cast(pa.string())
        if self._drops_spaces:
            words = pc.ascii_split_whitespace(texts)
            return self._words.encode(
                words.flatten().cast(pa.binary()), words.offsets.to_numpy()
            )
        return RaggedArray.of_rows(self._library_ids(texts.to_pylist()))

    def encode_with_spans(
        self, texts: pa.Array
    ) -> tuple[RaggedArray, RaggedArray, RaggedArray]:
        """Return the token ids of each UTF-8 text, with their start and end byte offsets."""
        rows = []
        for data in RaggedArray.of_bytes(texts):
            encoding = self._library.encode(
                data.tobytes().decode(), add_special_tokens=False
            )
            byte_offsets = np.append(
                np.flatnonzero(is_character_start(data)), len(data)
            )
            spans = byte_offsets[np.array(encoding.offsets, int).reshape(-1, 2)]
            rows.append((np.array(encoding.ids, np.int32), *spans.T))
        ids, starts, ends = map(RaggedArray.of_rows, zip(*rows))
        return ids, starts, ends

    def _encode_words(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        batches = [
            texts[i : i + _WORDS_PER_CALL]
            for i in range(0, len(texts), _WORDS_PER_CALL)
        ]
        return pa.concat_arrays(
            [self._encode_together(batch).to_lists() for batch in batches]
        )

    def _encode_together(self, words: list[str]) -> RaggedArray:
        """Encode words as one delimited string, which is faster than encoding them separately.

        Falls back to per-word encoding unless the delimiter is one token that no word contains.
        """
        delimiter_ids, ids = self._library_ids(
            [_DELIMITER, f" {_DELIMITER} ".join([*words, ""])]
        )
        is_delimiter = np.isin(ids, delimiter_ids)
        if len(delimiter_ids) != 1 or is_delimiter.sum() != len(words):
            return RaggedArray.of_rows(self._library_ids(words))
        return RaggedArray(ids, np.append(0, np.flatnonzero(is_delimiter) + 1)).where(
            ~is_delimiter
        )

    def _library_ids(self, texts: list[str]) -> list[np.ndarray]:
        encodings = self._library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, np.int32) for encoding in encodings]


@lru_cache(maxsize=1)
def load_json_model(serialized: bytes) -> JsonTokenizerModel:
    """Load a model from JSON bytes. Each worker reuses it, and its word cache, across tasks."""
    return JsonTokenizerModel(serialized)


def _splits_on_whitespace(spec: dict, splitters: tuple[dict, ...]) -> bool:
    """Return whether the first pre-tokenizer is in `splitters` and no other step spans a space."""
    normalizers = _get_stage_steps(spec["normalizer"], "normalizers")
    pretokenizers = _get_stage_steps(spec["pre_tokenizer"], "pretokenizers")
    return (
        any(_matches_any_spec(step, splitters) for step in pretokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pretokenizers[1:])
        and all(_matches_any_spec(step, _LOCAL_NORMALIZERS) for step in normalizers)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in spec["added_tokens"]
        )
        and not spec["model"].get("dropout")
    )


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _matches_any_spec(step: dict, specs: tuple[dict, ...]) -> bool:
    return any(
        all(step.get(key) == value for key, value in spec.items()) for spec in specs
    )
