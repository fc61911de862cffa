"""Password strength estimation by minimum-cost segmentation into commonly guessed patterns.

Based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016). Costs are in bits
(log2 of the number of guesses), so the costs of adjacent segments are additive.
"""

import re
from collections.abc import Iterator, Mapping
from math import inf, log2
from typing import NamedTuple

MAX_SEGMENT_LENGTH = 24
# An attacker also has to guess which of the five patterns comes next.
PATTERN_BITS = log2(5)
SEPARATORS = " _-."

_MAX_REPEAT_UNIT_LENGTH = 12
_YEAR_RANGE_SIZE = 200
_LEET_SUBSTITUTIONS = str.maketrans("4@31!05$7", "aaeiiosst")
# US keyboard rows, unshifted and shifted. Each row is offset half a key right of the one above.
_KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: complex(column + row / 2, row)
    for layout in (_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(layout)
    for column, key in enumerate(keys)
}
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)?[0-9]{2}"
_DATE_FIELD_ORDERS = (
    (_DAY, _MONTH, _YEAR),
    (_MONTH, _DAY, _YEAR),
    (_YEAR, _MONTH, _DAY),
)
_DATE_PATTERN = re.compile(
    "|".join("[-./_]?".join(order) for order in _DATE_FIELD_ORDERS)
)
_YEAR_ONLY_PATTERN = re.compile("(?:19|20)[0-9]{2}")


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    bits: float


def find_min_cost_segmentation(
    value: str, word_ranks: Mapping[str, int]
) -> tuple[float, list[Segment]]:
    """Return the minimum cost of guessing the value and the segments that achieve it.

    Runs in time linear in the length of the value.
    """
    costs, backpointers = [0.0], [None]
    brute_force = Segment("brute_force", 0, 0, inf)
    for end, candidates in enumerate(find_segments_by_end(value, word_ranks), 1):
        # The cheapest brute-force segment ending here either extends the previous one or restarts.
        bits = character_bits(value[end - 1])
        extended = brute_force._replace(end=end, bits=brute_force.bits + bits)
        restarted = Segment("brute_force", end - 1, end, bits)
        brute_force = min(
            extended, restarted, key=lambda seg: costs[seg.start] + seg.bits
        )
        best = min(
            *candidates,
            brute_force,
            restarted,
            key=lambda seg: costs[seg.start] + seg.bits,
        )
        costs.append(costs[best.start] + best.bits + PATTERN_BITS)
        backpointers.append(best)

    segments, end = [], len(value)
    while end:
        segments.append(backpointers[end])
        end = segments[-1].start
    return costs[-1], segments[::-1]


def find_segments_by_end(
    value: str, word_ranks: Mapping[str, int]
) -> Iterator[list[Segment]]:
    """Yield the word, date, keyboard walk and repeat segments ending at each character."""
    match_lengths = dict.fromkeys(range(1, _MAX_REPEAT_UNIT_LENGTH + 1), 0)
    for end in range(1, len(value) + 1):
        for lag, length in match_lengths.items():
            match_lengths[lag] = (
                length + 1
                if end > lag and value[end - 1] == value[end - 1 - lag]
                else 0
            )
        yield [
            *_match_words(value, end, word_ranks),
            *_match_dates(value, end),
            *_match_keyboard_walks(value, end),
            *_match_repeats(value, end, match_lengths, word_ranks),
        ]


def character_bits(character: str) -> float:
    """Return the cost in bits of brute-forcing a character within its character class."""
    if character in SEPARATORS:
        return log2(len(SEPARATORS))
    return log2(10 if character.isdigit() else 26 if character.isalpha() else 33)


def _word_bits(text: str, word_ranks: Mapping[str, int]) -> float:
    """Return log2 of the word's rank, plus penalties for capitalization and leet substitutions."""
    lowered = text.lower()
    word = lowered if lowered in word_ranks else lowered.translate(_LEET_SUBSTITUTIONS)
    if word not in word_ranks:
        return inf
    case_bits = {text.upper(): 1, text.capitalize(): 1, lowered: 0}.get(text, len(text))
    return (
        log2(word_ranks[word]) + case_bits + sum(a != b for a, b in zip(lowered, word))
    )


def _match_words(
    value: str, end: int, word_ranks: Mapping[str, int]
) -> Iterator[Segment]:
    for start in range(max(end - MAX_SEGMENT_LENGTH, 0), end - 2):
        if (bits := _word_bits(value[start:end], word_ranks)) < inf:
            yield Segment("word", start, end, bits)


def _match_dates(value: str, end: int) -> Iterator[Segment]:
    if end >= 4 and _YEAR_ONLY_PATTERN.fullmatch(value, end - 4, end):
        yield Segment("date", end - 4, end, log2(_YEAR_RANGE_SIZE))
    for start in range(max(end - 10, 0), end - 5):
        if _DATE_PATTERN.fullmatch(value, start, end):
            yield Segment("date", start, end, log2(366 * _YEAR_RANGE_SIZE))


def _match_keyboard_walks(value: str, end: int) -> Iterator[Segment]:
    """Yield keyboard walks, scored by start key, length, and each turn's direction and position."""
    turns, direction = 0, None
    for start in range(end - 2, max(end - MAX_SEGMENT_LENGTH, 0) - 1, -1):
        if value[start] not in _KEY_POSITIONS or value[start + 1] not in _KEY_POSITIONS:
            return
        step = _KEY_POSITIONS[value[start + 1]] - _KEY_POSITIONS[value[start]]
        if not 0 < abs(step) < 1.2:
            return
        turns = turns + (step != direction)
        direction = step
        length = end - start
        if length >= 3:
            yield Segment(
                "walk", start, end, log2(len(_KEY_POSITIONS)) + turns * log2(6 * length)
            )


def _match_repeats(
    value: str,
    end: int,
    match_lengths: Mapping[int, int],
    word_ranks: Mapping[str, int],
) -> Iterator[Segment]:
    """Yield the repeat segments ending at ``end``.

    ``match_lengths`` maps each unit length to the number of consecutive trailing characters that
    equal the character one unit earlier.
    """
    for unit_length, match_length in match_lengths.items():
        if (n_repeats := match_length // unit_length + 1) > 1:
            unit = value[end - unit_length : end]
            bits = min(_word_bits(unit, word_ranks), sum(map(character_bits, unit)))
            yield Segment(
                "repeat", end - n_repeats * unit_length, end, bits + log2(n_repeats)
            )
