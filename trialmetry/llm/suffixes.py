"""NumPy routines for substring deduplication: anchors, suffix arrays and longest previous factors.

A window is a ``length``-byte substring of a text. Its anchor (minimizer) is the shorter substring
within it that has the smallest hash, so identical windows have the same anchor at the same offset.
Adjacent windows usually share an anchor; such a run of windows and its bytes form an excerpt.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from trialmetry.llm.tokens import GOLDEN_GAMMA, sliding_uint64, expand_counts, mix64

# Number of windows to compute anchors for at a time, regardless of text length.
_BLOCK_SIZE = 2**15
_POSITION_MASK = np.uint64(2**20 - 1)
MAX_LENGTH = 2**10


class Excerpts(NamedTuple):
    """Runs of windows: text row, start window, exclusive end window, anchor position and hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor_at: np.ndarray
    anchor_hash: np.ndarray


def anchor_length(length: int) -> int:
    """Return the largest power of two up to a third of the window length (at least 1)."""
    return 1 << (max(length // 3, 1).bit_length() - 1)


def count_anchor_offsets(length: int) -> int:
    """Return the number of possible anchor offsets within a window."""
    return length - anchor_length(length) + 1


def _find_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor position (leftmost on ties) and the hash at every position."""
    anchor_size = anchor_length(length)
    n_offsets = count_anchor_offsets(length)
    width = min(anchor_size, 8)
    hashes = mix64(
        sliding_uint64(data)[: len(data) - width + 1] << np.uint64(64 - 8 * width)
    )
    while width < anchor_size:
        hashes = (
            hashes[:-width] * (GOLDEN_GAMMA + np.uint64(2 * width)) + hashes[width:]
        )
        width *= 2
    sliding_min = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < n_offsets:
        step = min(width, n_offsets - width)
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        width += step
    return (sliding_min & _POSITION_MASK).view(np.int64), hashes.view(np.int64)


def find_excerpts(texts: list[bytes], length: int) -> Excerpts:
    """Group each text's windows into runs that share an anchor. Windows never span texts."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    changes = [np.zeros((3, 0), np.int64)]
    prev_anchor_pos = -1
    for block_start in range(0, len(data) - length + 1, _BLOCK_SIZE):
        positions, hashes = _find_anchors(
            data[block_start : block_start + _BLOCK_SIZE + length - 1], length
        )
        change_idx = np.flatnonzero(
            np.diff(positions, prepend=prev_anchor_pos - block_start)
        )
        changes.append(
            np.stack(
                [
                    change_idx + block_start,
                    positions[change_idx] + block_start,
                    hashes[positions[change_idx]],
                ]
            )
        )
        prev_anchor_pos = positions[-1] + block_start
    change_pos, anchor_pos, anchor_hash = np.concatenate(changes, axis=1)

    text_bounds = np.cumsum([0, *map(len, texts)])
    split_points = np.union1d(change_pos, text_bounds)
    row = np.searchsorted(text_bounds, split_points[:-1], "right") - 1
    end = np.minimum(split_points[1:], text_bounds[row + 1] - length + 1)
    in_bounds = split_points[:-1] < end
    row = row[in_bounds]
    start = split_points[:-1][in_bounds]
    end = end[in_bounds]
    run_idx = np.searchsorted(change_pos, start, "right") - 1
    text_start = text_bounds[row]
    return Excerpts(
        row,
        start - text_start,
        end - text_start,
        anchor_pos[run_idx] - text_start,
        anchor_hash[run_idx],
    )


def suffix_array(excerpts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix array over the excerpts' suffixes of at least ``length`` bytes.

    Suffixes are indexed in input order. Returns the indices in sorted suffix order and the length
    of each suffix's longest common prefix (LCP) with its predecessor.
    """
    sizes = np.array([len(excerpt) for excerpt in excerpts])
    width = int(sizes.max())
    padded = (
        np.array(excerpts, f"S{2 * width - length}")
        .view(np.uint8)
        .reshape(len(sizes), -1)
    )
    excerpt_idx, offset = expand_counts(sizes - length + 1)
    suffixes = sliding_window_view(padded, width, axis=1)
    suffix_order = suffixes[excerpt_idx, offset].view(f"S{width}").ravel().argsort()

    excerpt_idx = excerpt_idx[suffix_order]
    offset = offset[suffix_order]
    suffix_lengths = sizes[excerpt_idx] - offset
    lcp = np.zeros(len(suffix_order), np.int64)
    lcp[1:] = np.minimum(suffix_lengths[1:], suffix_lengths[:-1])
    for block_start in range(1, len(suffix_order), _BLOCK_SIZE):
        ranks = slice(block_start - 1, block_start + _BLOCK_SIZE)
        rows = suffixes[excerpt_idx[ranks], offset[ranks]]
        differs = rows[1:] != rows[:-1]
        mismatch_pos = differs.argmax(axis=1)
        mismatch_pos[~differs[np.arange(len(mismatch_pos)), mismatch_pos]] = width
        block_lcp = lcp[block_start : block_start + _BLOCK_SIZE]
        np.minimum(block_lcp, mismatch_pos, out=block_lcp)
    return suffix_order, lcp


def _find_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the match length and position of each suffix's previous smaller value (PSV).

    Uses vectorised pointer jumping. A search stops once its match is shorter than ``length`` bytes.
    """
    pointers = np.arange(len(positions)) - 1
    match_len = lcp.copy()
    active_idx = np.flatnonzero(match_len >= length)
    while len(
        active_idx := active_idx[
            positions[pointers[active_idx]] > positions[active_idx]
        ]
    ):
        skipped_idx = pointers[active_idx]
        match_len[active_idx] = np.minimum(
            match_len[active_idx], match_len[skipped_idx]
        )
        pointers[active_idx] = pointers[skipped_idx]
        active_idx = active_idx[match_len[active_idx] >= length]
    return np.where(match_len >= length, match_len, 0), positions[pointers]


def longest_previous_factors(
    suffix_order: np.ndarray, lcp: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and location of the longest previous factor (LPF) at each position.

    The longest earlier match is at the previous or next smaller position in suffix order
    (Crochemore and Ilie, 2008). Matches shorter than ``length`` get length 0 and position -1.
    """
    prev_len, prev_pos = _find_previous_smaller(suffix_order, lcp, length)
    reversed_matches = _find_previous_smaller(
        suffix_order[::-1], np.roll(lcp, -1)[::-1], length
    )
    next_len, next_pos = (values[::-1] for values in reversed_matches)
    lpf = np.empty_like(suffix_order)
    match_pos = np.empty_like(suffix_order)
    lpf[suffix_order] = np.maximum(prev_len, next_len)
    match_pos[suffix_order] = np.where(prev_len >= next_len, prev_pos, next_pos)
    return lpf, np.where(lpf > 0, match_pos, -1)
