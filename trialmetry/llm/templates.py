"""Convert texts to templates with typed slots for numbers, names and units, and hash their windows.

Each text has two views. In the template view, a slot is represented only by its type. The literal
view has no slots, so it still matches copies with different casing, where names cannot be
distinguished from ordinary words.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from trialmetry.llm.tokens import (
    DIGIT,
    GOLDEN_GAMMA,
    SIGN,
    chunk_texts,
    mix64,
    tokenize,
)

WORD, NUMBER, NAME, UNIT = range(4)
# The low bits of a token's value hold its type.
TYPE_MASK = 3
LITERAL_VIEW, TEMPLATE_VIEW = range(2)

# English numbers written as words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen
fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
ninety hundred thousand million billion dozen"""

# Units of length, mass, volume, time, speed, temperature and currency, with spelling variants.
UNITS = """mm millimeter millimeters millimetre millimetres, cm centimeter centimeters centimetre
centimetres, m meter meters metre metres, km kilometer kilometers kilometre kilometres, inch inches,
ft foot feet, yd yard yards, mile miles, mg milligram milligrams, g gram grams, kg kilogram
kilograms, ton tons tonne tonnes, oz ounce ounces, lb lbs pound pounds, ml milliliter milliliters
millilitre millilitres, l liter liters litre litres, cup cups, pint pints, gallon gallons,
sec second seconds, min minute minutes, h hr hour hours, day days, week weeks, month months,
year years, mph, kph, degree degrees, percent, cent cents, dollar dollars, euro euros, yen"""

# Common English words that are capitalised at the start of a sentence but are not names.
SENTENCE_STARTERS = """a after all an and are as at before but by calculate can compute determine did do does
each every explain find for from given he her his how if in is it its let of on she so solve suppose
that the their then there these they this to we what when where which while who why with you"""


class View(NamedTuple):
    """Per-token arrays: text row, window hash input (``shape``) and slot value."""

    row: np.ndarray
    shape: np.ndarray
    value: np.ndarray


class Lexicon(NamedTuple):
    """Lookup table from word hash to token type and the hash of the canonical spelling."""

    words: pd.Index
    types: np.ndarray
    spellings: np.ndarray


def _build_lexicon() -> Lexicon:
    entries = [(NUMBER, word) for word in NUMBER_WORDS.split()]
    entries += [(UNIT, spellings) for spellings in UNITS.split(",")]
    entries += [(WORD, word) for word in SENTENCE_STARTERS.split()]
    tokens = tokenize([spellings.encode() for _, spellings in entries])
    hashes = tokens.hashes()
    types = np.array([token_type for token_type, _ in entries], np.uint64)
    canonical_hashes = hashes[np.searchsorted(tokens.row, tokens.row)]
    return Lexicon(pd.Index(hashes), types[tokens.row], canonical_hashes)


def _build_views(texts: list[bytes], lexicon: Lexicon) -> tuple[View, View]:
    """Build the literal and template views. Capitalised words not in the lexicon count as names."""
    tokens = tokenize([text.replace("ß".encode(), b"ss") for text in texts])
    hashes = tokens.hashes()
    types = tokens.capitalised * np.uint64(NAME)
    values = hashes.copy()
    types[tokens.kind == DIGIT], types[tokens.kind == SIGN] = NUMBER, UNIT
    lexicon_idx = lexicon.words.get_indexer(hashes)
    matched = np.flatnonzero(lexicon_idx >= 0)
    types[matched], values[matched] = (
        lexicon.types[lexicon_idx[matched]],
        lexicon.spellings[lexicon_idx[matched]],
    )

    # Merge adjacent slots of the same type, so "Mary Jane" and "twenty-five" each fill one slot.
    is_group_start = np.ones(len(types), bool)
    is_adjacent = (tokens.start[1:] == tokens.end[:-1] + 1) & (
        tokens.row[1:] == tokens.row[:-1]
    )
    is_group_start[1:] = ~is_adjacent | (types[1:] != types[:-1]) | (types[1:] == WORD)
    group_starts = np.flatnonzero(is_group_start)
    types = types[group_starts]
    values = np.add.reduceat(values, group_starts)
    is_slot = types != WORD
    slot_values = ((values << 2) | types) * is_slot
    literal_view = View(tokens.row, hashes, np.zeros_like(hashes))
    return literal_view, View(
        tokens.row[group_starts], ~np.where(is_slot, types, values), slot_values
    )


def window_hashes(view: View, lengths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length with the rolling hashes of its windows. Windows may span texts."""
    rolling_hash = np.zeros(len(view.shape) + 1, np.uint64)
    for length in range(1, min(max(lengths, default=0), len(view.shape)) + 1):
        rolling_hash = rolling_hash[:-1] * GOLDEN_GAMMA + view.shape[length - 1 :]
        if length in lengths:
            yield length, mix64(rolling_hash)


WINDOW_SCHEMA = (
    "view int, n_tokens long, position long, window long, fillers array<long>"
)


def window_rows(
    batches: Iterator[pa.RecordBatch],
    lengths: list[int],
    wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Convert batches of ``id`` and ``text`` to window rows with ``id`` and ``WINDOW_SCHEMA``.

    The ``wanted`` predicate selects the windows to emit. It receives the window length, the window
    hashes and the token count of each window's text. ``fillers`` holds the slot values, with 0 for
    ordinary words.
    """
    lexicon = _build_lexicon()
    for batch in batches:
        for chunk_start, texts in chunk_texts(batch["text"]):
            for view_id, view in enumerate(_build_views(texts, lexicon)):
                token_counts = np.bincount(view.row, minlength=len(texts))
                n_tokens = token_counts[view.row]
                text_starts = np.cumsum(token_counts) - token_counts
                for length, hashes in window_hashes(view, lengths):
                    starts = np.flatnonzero(
                        wanted(length, hashes, n_tokens[: len(hashes)])
                    )
                    starts = starts[view.row[starts] == view.row[starts + length - 1]]
                    if not len(starts):
                        continue
                    slot_values = (
                        view.value[starts[:, None] + np.arange(length)]
                        .ravel()
                        .view(np.int64)
                    )
                    columns = {
                        "id": batch["id"].take(view.row[starts] + chunk_start),
                        "view": np.full(len(starts), view_id, np.int32),
                        "n_tokens": n_tokens[starts],
                        "position": starts - text_starts[view.row[starts]],
                        "window": hashes[starts].view(np.int64),
                        "fillers": pa.ListArray.from_arrays(
                            np.arange(len(starts) + 1) * length, slot_values
                        ),
                    }
                    yield pa.record_batch(columns)
