"""Vectorised tokenising and hashing of batches of text, for use inside tasks."""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are handled in runs of about this size, which keeps the work arrays in the CPU's cache.
CHUNK_BYTES = 2**18
# An odd multiplier: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Kinds of character. A run of LETTER or DIGIT is one token; an IDEOGRAPH or SIGN stands alone.
GAP, POINT, MARK, LETTER, DIGIT, IDEOGRAPH, SIGN = range(7)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class Tokens(NamedTuple):
    """The tokens of some texts, in order. All fields but ``codes`` have one entry per token."""

    codes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    kind: np.ndarray
    capitalised: np.ndarray

    def take(self, chosen: np.ndarray) -> "Tokens":
        """The tokens that a mask or an index array chooses."""
        return self._make([self.codes, *(field[chosen] for field in self[1:])])

    def words(self) -> "Tokens":
        """The tokens that consist of letters."""
        return self.take((self.kind == LETTER) | (self.kind == IDEOGRAPH))

    def hashes(self, max_length: int | None = None) -> np.ndarray:
        """A hash of each case-folded token, or of its first ``max_length`` characters."""
        end = (
            self.end
            if max_length is None
            else np.minimum(self.end, self.start + max_length)
        )
        return hash_spans(self.codes, self.start, end)


def chunk_texts(
    texts: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of whole texts as UTF-8, each with the index of its first text. Null is empty."""
    first, run, held = 0, [], 0
    for value in texts.cast(pa.large_binary()):
        run.append(value.as_py() or b"")
        held += len(run[-1]) + 1
        if held >= size:
            yield first, run
            first, run, held = first + len(run), [], 0
    if run:
        yield first, run


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For owners with ``counts`` items each: every item's owner, and its number there from 0."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For every position of a byte array, the eight bytes from there as one number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(units: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of an array of bytes or code points."""
    start, length = start * units.itemsize, (end - start) * units.itemsize
    n_pieces = (length + 7) >> 3
    span, piece = expand_counts(n_pieces)
    offset = piece << 3
    pieces = sliding_uint64(units.view(np.uint8))[start[span] + offset]
    pieces &= _LOW_BYTE_MASKS[np.minimum(length[span] - offset, 8)]
    running = np.cumsum(mix64(pieces + (piece + 1).view(np.uint64) * GOLDEN_GAMMA))
    sums = np.diff(running[np.cumsum(n_pieces) - 1], prepend=np.uint64(0))
    return mix64(sums + length.view(np.uint64))


def _classify_char(character: str) -> int:
    if character.isalpha():
        # Kana and Han are written without spaces.
        unspaced = "\u3040" <= character <= "\u9fff" or character >= "\U00020000"
        return IDEOGRAPH if unspaced else LETTER
    if character.isdecimal():
        return DIGIT
    category = unicodedata.category(character)
    if category == "Sc" or character == "%":
        return SIGN
    return POINT if character in ".," else MARK if category[0] == "M" else GAP


def _casefold_char(character: str) -> int:
    folded = character.casefold()
    return ord(folded if len(folded) == 1 else character.lower()[0])


def code_points(text: str) -> np.ndarray:
    """The text as an array of code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def tokenize(texts: list[bytes]) -> Tokens:
    """Cut texts into case-folded words, numbers and signs, in any script. Punctuation is skipped.

    A point or comma between digits belongs to the number, and an accent to what it follows.
    """
    decoded = [text.decode(errors="replace") for text in texts]
    codes = code_points(f" {' '.join(decoded)} ").astype(np.intp)
    seen = np.bincount(codes)
    alphabet = np.flatnonzero(seen)
    kind_of = np.zeros(len(seen), np.uint8)
    fold_of = np.zeros(len(seen), np.uint32)
    kind_of[alphabet] = [_classify_char(chr(code)) for code in alphabet]
    fold_of[alphabet] = [_casefold_char(chr(code)) for code in alphabet]
    kinds, folded = kind_of[codes], fold_of[codes]

    if MARK in kind_of[alphabet]:
        kinds = kinds[
            np.maximum.accumulate(np.where(kinds == MARK, 0, np.arange(len(kinds))))
        ]
    points = np.flatnonzero(kinds == POINT)
    in_number = (kinds[points - 1] == DIGIT) & (kinds[points + 1] == DIGIT)
    kinds[points] = np.where(in_number, DIGIT, GAP)

    cuts = np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] >= IDEOGRAPH)) + 1
    opens = np.flatnonzero(kinds[cuts] != GAP)
    start, end = cuts[opens], cuts[opens + 1]
    text_ends = np.searchsorted(start, np.cumsum([len(text) + 1 for text in decoded]))
    row = np.repeat(np.arange(len(texts)), np.diff(text_ends, prepend=0))
    capitalised = (codes[start] != folded[start]) & (
        codes[start + 1] == folded[start + 1]
    )
    return Tokens(
        folded, start, end, row, kinds[start], capitalised & (end - start > 1)
    )
