"""Shingle sets and their banded one-permutation MinHash signatures, computed on executors."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from trialmetry.llm.tokens import GOLDEN_GAMMA, chunk_texts, hash_spans, mix64


def _hash_words(texts: list[bytes]) -> list[np.ndarray]:
    """Return the word hashes of each text, splitting on ASCII whitespace and lowercasing A-Z."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]).lower(), np.uint8)
    is_whitespace = (data == 32) | ((data >= 9) & (data <= 13))
    start, end = (
        (np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1).reshape(-1, 2).T
    )
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return np.split(
        hash_spans(data, start, end), np.searchsorted(start, text_ends[:-1])
    )


def _mark_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles of ``shingle_words`` words.

    A shorter text produces a single shingle, and a text with no words produces none.
    """
    for _, chunk in chunk_texts(texts):
        for word_hashes in _hash_words(chunk):
            n_shingles = max(len(word_hashes) - shingle_words + 1, 1)
            shingles = word_hashes[:n_shingles]
            for offset in range(1, min(shingle_words, len(word_hashes))):
                shingles = (
                    shingles * GOLDEN_GAMMA + word_hashes[offset : offset + n_shingles]
                )
            shingles = np.sort(mix64(shingles))
            yield shingles[_mark_run_starts(shingles)]


def to_arrow_lists(arrays: list[np.ndarray]) -> pa.Array:
    """Convert arrays of hashes to a single Arrow ``list<int64>`` array."""
    values = np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)]), values)


@dataclass(frozen=True)
class Banding:
    """LSH banding of ``bands * rows`` signature bins; texts matching on a full band share a bucket.

    Texts with Jaccard similarity ``s`` share no bucket with probability ``(1 - s ** rows) ** bands``.
    With the defaults, this false negative rate is 5e-6 at 0.8 and below 1e-8 at 0.85.
    """

    bands: int = 40
    rows: int = 6

    def probe_order(self) -> np.ndarray:
        """Return a matrix whose entry ``[j, i]`` is the rank of bin ``j`` in bin ``i``'s probe order.

        Each bin probes itself, then the others in its own hash-based order, which is the same for all
        texts. This is optimal densification (Shrivastava, 2017) without repeated probes.
        """
        n_bins = self.bands * self.rows
        priority = mix64(
            np.arange(1, n_bins * n_bins + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).reshape(n_bins, n_bins)
        np.fill_diagonal(priority, 0)
        return priority.argsort(axis=0).argsort(axis=0).astype(np.uint16)

    def signatures(
        self, sets: Iterator[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each set with its signature: the minimum hash per equal-width bin of the hash range."""
        probe_ranks = self.probe_order()
        probe_sequences = probe_ranks.argsort(axis=0)
        bins = np.arange(len(probe_ranks))
        for shingles in sets:
            if not len(shingles):
                yield shingles, shingles
                continue
            bin_idx = (((shingles >> 32) * np.uint64(len(bins))) >> 32).view(np.int64)
            is_bin_min = _mark_run_starts(bin_idx)
            nonempty_bins = bin_idx[is_bin_min]
            min_hashes = np.zeros(len(bins), np.uint64)
            min_hashes[nonempty_bins] = shingles[is_bin_min]
            yield shingles, min_hashes[
                probe_sequences[probe_ranks[nonempty_bins].min(axis=0), bins]
            ]

    def sketch(self, texts: pa.Array, shingle_words: int) -> pa.Array:
        """Return each text's ``n_shingles`` and ``buckets`` (one per band, plus one for the full set)."""
        salts = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        ) | np.uint64(1)
        sizes, buckets = [], []
        for shingles, keys in self.signatures(shingle_sets(texts, shingle_words)):
            if len(shingles):
                keys = np.append(
                    (keys * salts).reshape(self.bands, -1).sum(axis=1), shingles.sum()
                )
            sizes.append(len(shingles))
            buckets.append(keys)
        columns = [pa.array(sizes, pa.int64()), to_arrow_lists(buckets)]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "buckets"])
