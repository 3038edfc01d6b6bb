"""Posting lists for one document shard, clustered into blocks following Bruch et al. (2024).

Each document is a vector of saturated term frequencies. A term's posting list is clustered into
blocks of similar documents, and each block is summarised by the element-wise maximum of their
vectors. The dot product of a query and a summary is an upper bound on every score in the block.

Terms are ranked by descending document frequency, and a search traverses the query's posting lists
rarest first. A document is therefore first visited in the list of its rarest query term, so that
list's summaries can omit rarer terms. All other dimensions are retained, and maxima are rounded up
when quantised to one byte, so bounds never underestimate a score and the search is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from frostbay.llm.ragged import RaggedArray, concat_ranges
from frostbay.llm.tasks import Columns

POSTING_LIST_SCHEMA = (
    "term binary, rank int, n_documents int, documents binary, frequencies binary, "
    "block_sizes binary, summaries binary"
)
MAX_SHARD_DOCUMENTS = 4096

# Lowercases A-Z and maps non-alphanumeric ASCII bytes to 0.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_SATURATION_SCALE = 1_000_000
_SUMMARY_STEP = -(-_SATURATION_SCALE // 255)
# Blocks are enlarged until summaries fit this budget, keeping index size linear in corpus size.
_SUMMARY_BYTES_PER_POSTING = 32
_SKETCH_DIMENSIONS = 32


def split_terms(texts: pa.Array) -> pa.Array:
    """Tokenise each text into runs of letters, digits and non-ASCII characters, lowercasing A-Z."""
    rows = RaggedArray.of_bytes(texts)
    translated = np.frombuffer(
        rows.values.tobytes().translate(_TERM_TRANSLATION_TABLE), np.uint8
    )
    is_term_byte = translated != 0
    follows_term_byte = np.append(False, is_term_byte)
    follows_term_byte[rows.offsets] = False
    is_term_start = is_term_byte & ~follows_term_byte[:-1]
    boundaries = np.flatnonzero(np.append(is_term_start[is_term_byte], True))
    offsets = np.searchsorted(np.flatnonzero(is_term_start), rows.offsets).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, RaggedArray(translated[is_term_byte], boundaries).to_bytes()
    )


def compute_tf_saturation(frequencies: np.ndarray, dampings: np.ndarray) -> np.ndarray:
    """Compute `tf / (tf + damping / 1000)`, scaled by one million and rounded down."""
    scaled_tf = 1000 * frequencies.astype(np.int64)
    return _SATURATION_SCALE * scaled_tf // (scaled_tf + dampings)


def build_posting_lists(
    terms: pa.Array, dampings: np.ndarray, block_size: int
) -> Columns:
    """Build the `POSTING_LIST_SCHEMA` columns from each document's terms, ordered by term rank.

    A list too short to justify a summary treats each document as its own block and stores no
    block data, since a single vector is its own element-wise maximum.
    """
    vocabulary, posting_lists, frequencies = _build_inverted_index(terms)
    doc_frequencies = posting_lists.lengths
    ranks = np.arange(len(posting_lists))
    max_blocks = doc_frequencies * _SUMMARY_BYTES_PER_POSTING // (ranks + 1)
    n_blocks = np.minimum(doc_frequencies // block_size, max_blocks)
    n_common = np.count_nonzero(n_blocks)

    common_lists = RaggedArray(
        posting_lists.values[: posting_lists.offsets[n_common]],
        posting_lists.offsets[: n_common + 1],
    )
    saturated_tf = compute_tf_saturation(
        frequencies[: len(common_lists.values)], dampings[common_lists.values]
    )
    vectors = np.zeros((len(terms), n_common), np.uint8)
    vectors[common_lists.values, common_lists.owners] = -(
        -saturated_tf // _SUMMARY_STEP
    )
    sketches = _compute_sketches(
        vectors, np.log1p(len(terms) / doc_frequencies[:n_common])
    )

    block_sizes = [None] * len(posting_lists)
    summaries = [None] * len(posting_lists)
    for rank, (doc_ids, counts) in enumerate(
        zip(common_lists, RaggedArray(frequencies, common_lists.offsets))
    ):
        order, sizes = _cluster_into_blocks(sketches[doc_ids], n_blocks[rank])
        doc_ids[:], counts[:] = doc_ids[order], counts[order]
        maxima = [
            vectors[block, : rank + 1].max(axis=0)
            for block in RaggedArray.of_lengths(doc_ids, sizes)
        ]
        block_sizes[rank], summaries[rank] = sizes.astype("<u2").tobytes(), b"".join(
            maxima
        )
    return {
        "term": vocabulary,
        "rank": ranks,
        "n_documents": doc_frequencies,
        "documents": posting_lists.to_bytes(),
        "frequencies": RaggedArray(frequencies, posting_lists.offsets).to_bytes(),
        "block_sizes": block_sizes,
        "summaries": summaries,
    }


class ShardSearcher:
    """Runs top-k searches over a subset of a shard's posting lists.

    The lists must follow `POSTING_LIST_SCHEMA`, be sorted by rank and include each term's `weight`.
    """

    def __init__(self, posting_lists: pa.RecordBatch, dampings: np.ndarray) -> None:
        self._ranks = posting_lists["rank"].to_numpy()
        self._weights = posting_lists["weight"].to_numpy()
        doc_ids = (
            RaggedArray.of_bytes(posting_lists["documents"])
            .values.view("<u2")
            .astype(np.intp)
        )
        frequencies = RaggedArray.of_bytes(posting_lists["frequencies"]).values.view(
            "<u4"
        )
        self._lists = RaggedArray.of_lengths(
            doc_ids, posting_lists["n_documents"].to_numpy()
        )
        self._lengths = self._lists.lengths
        saturated_tf = compute_tf_saturation(frequencies, dampings[doc_ids])
        term_indices = self._lists.owners
        self._impacts = saturated_tf * self._weights[term_indices]

        block_data = zip(
            *[
                posting_lists[name].drop_null().to_pylist()
                for name in ("block_sizes", "summaries")
            ]
        )
        self._blocks = [
            (
                postings,
                np.frombuffer(sizes, "<u2"),
                np.frombuffer(maxima, "u1").reshape(-1, n_dimensions),
            )
            for postings, (sizes, maxima), n_dimensions in zip(
                self._lists, block_data, self._ranks + 1
            )
        ]
        common_postings = slice(self._lists.offsets[len(self._blocks)])
        self._vectors = np.zeros((len(dampings), len(self._blocks)), np.int32)
        self._vectors[doc_ids[common_postings], term_indices[common_postings]] = (
            saturated_tf[common_postings]
        )
        self.blocks_skipped = self.blocks_opened = self.documents_scored = 0

    def best(self, query: Sequence[int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` documents and their scores.

        `query` holds posting list indices in ascending order. Documents that score 0 are excluded,
        and ties are broken by the lower document index.
        """
        common_terms, rare_terms = np.split(
            np.asarray(query), [np.searchsorted(query, len(self._blocks))]
        )
        scores, is_scored = (
            np.zeros(len(self._vectors), dtype) for dtype in (np.int64, bool)
        )

        def score_documents(doc_ids: np.ndarray) -> int:
            """Add the common terms to these documents' scores and return the top-k threshold."""
            scores[doc_ids] += (
                self._vectors[doc_ids[:, None], common_terms]
                @ self._weights[common_terms]
            )
            is_scored[doc_ids] = True
            final_scores = scores[is_scored]
            return (
                max(np.partition(final_scores, -k)[-k], 1)
                if len(final_scores) >= k
                else 1
            )

        rare_postings = concat_ranges(
            self._lists.offsets[rare_terms], self._lengths[rare_terms]
        )
        np.add.at(
            scores, self._lists.values[rare_postings], self._impacts[rare_postings]
        )
        threshold = score_documents(np.unique(self._lists.values[rare_postings]))
        dimensions = self._ranks[common_terms]
        scaled_weights = self._weights[common_terms] * _SUMMARY_STEP
        for n_remaining in range(len(common_terms), 0, -1):
            postings, sizes, summaries = self._blocks[common_terms[n_remaining - 1]]
            is_candidate = (
                summaries[:, dimensions[:n_remaining]] @ scaled_weights[:n_remaining]
                >= threshold
            )
            n_opened = np.count_nonzero(is_candidate)
            self.blocks_opened += n_opened
            self.blocks_skipped += len(sizes) - n_opened
            if n_opened:
                threshold = score_documents(
                    postings[np.repeat(is_candidate, sizes) & ~is_scored[postings]]
                )

        self.documents_scored += np.count_nonzero(is_scored)
        matches = np.flatnonzero(scores)
        top_k = matches[np.argsort(-scores[matches], kind="stable")[:k]]
        return top_k, scores[top_k]


def _build_inverted_index(terms: pa.Array) -> tuple[pa.Array, RaggedArray, np.ndarray]:
    """Return the vocabulary, posting lists and term frequencies by descending document frequency."""
    encoded = terms.flatten().dictionary_encode()
    doc_ids = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy())
    term_doc_keys = encoded.indices.to_numpy().astype(np.int64) << 16 | doc_ids
    postings, frequencies = np.unique(term_doc_keys, return_counts=True)
    doc_frequencies = np.bincount(postings >> 16)
    term_order = np.argsort(-doc_frequencies, kind="stable")
    order = concat_ranges(
        (np.cumsum(doc_frequencies) - doc_frequencies)[term_order],
        doc_frequencies[term_order],
    )
    posting_lists = RaggedArray.of_lengths(
        postings[order].astype("<u2"), doc_frequencies[term_order]
    )
    return (
        encoded.dictionary.take(term_order),
        posting_lists,
        frequencies[order].astype("<u4"),
    )


def _compute_sketches(vectors: np.ndarray, idf_weights: np.ndarray) -> np.ndarray:
    """Randomly project IDF-weighted vectors to short unit vectors for estimating cosine similarity."""
    projection = np.random.default_rng(0).standard_normal(
        (vectors.shape[1], _SKETCH_DIMENSIONS)
    )
    sketches = vectors.astype(np.float32) @ (projection * idf_weights[:, None]).astype(
        np.float32
    )
    return sketches / np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1)


def _cluster_into_blocks(
    sketches: np.ndarray, n_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each sketch to the nearest sampled centroid and return the sort order and block sizes."""
    centroids = np.random.default_rng(len(sketches)).choice(
        sketches, n_blocks, replace=False
    )
    assignments = (sketches @ centroids.T).argmax(axis=1).astype(np.uint16)
    sizes = np.bincount(assignments)
    return np.argsort(assignments, kind="stable"), sizes[sizes > 0]
