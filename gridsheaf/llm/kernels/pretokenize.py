r"""Split texts according to this pattern, without using a regex engine::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

All lookahead is encoded in each character's class, which reduces the pattern to a small finite
automaton. Each class defines a state transition function. Function composition is associative, so
a single prefix scan computes the state before every character.
"""

import numpy as np

from gridsheaf.llm.kernels.arrays import scan
from gridsheaf.llm.kernels.text import BLANK, LETTER, OTHER, character_classes

# Additional character classes: a space, or other whitespace, followed by non-whitespace; an
# apostrophe followed by a one- or two-letter contraction suffix; and the end of a text.
_LAST_SPACE, _LAST_BLANK, _APOSTROPHE_1, _APOSTROPHE_2, _END = range(4, 9)
_CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")

# A state is the character class of the current run, or one of: piece ended; piece started with a
# space; contraction with one or two letters remaining.
_ENDED, _SPACED, _LACKS_1, _LACKS_2 = range(4, 8)
_STATES, _CLASSES = range(8), range(9)


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for a character class, and whether the character starts a piece."""
    if char_class == _END:
        return _ENDED, False
    if state in (_LACKS_1, _LACKS_2) and char_class == LETTER:
        return (_ENDED if state == _LACKS_1 else _LACKS_1), False
    if char_class in (_LAST_SPACE, _LAST_BLANK):
        return (_SPACED if char_class == _LAST_SPACE else _ENDED), True
    if char_class in (_APOSTROPHE_1, _APOSTROPHE_2):
        if state in (OTHER, _SPACED):
            return OTHER, False
        return (_LACKS_1 if char_class == _APOSTROPHE_1 else _LACKS_2), True
    return char_class, state not in (char_class, _SPACED)


class Pretokenizer:
    """Finds piece boundaries using a precomputed composition table of transition functions."""

    def __init__(self) -> None:
        self._classes = character_classes()
        transitions = [
            tuple(_transition(state, char_class)[0] for state in _STATES)
            for char_class in _CLASSES
        ]
        functions = list(dict.fromkeys(transitions))
        for prefix in functions:
            functions += sorted(
                {_compose(prefix, step) for step in transitions} - set(functions)
            )
        fn_ids = {fn: index for index, fn in enumerate(functions)}
        self._function_of = np.array([fn_ids[fn] for fn in transitions], np.uint8)
        self._products = np.array(
            [
                [fn_ids[_compose(first, second)] for second in functions]
                for first in functions
            ],
            np.uint8,
        )
        self._starts_piece = np.array(
            [
                [_transition(fn[_ENDED], char_class)[1] for char_class in _CLASSES]
                for fn in functions
            ]
        )

    def piece_starts(self, points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each piece's start offset in the code points of texts delimited by ``bounds``."""
        classes = np.insert(self._refined_classes(points, bounds), bounds[:-1], _END)
        prefixes = scan(
            self._function_of.take(classes), lambda a, b: _look_up(self._products, a, b)
        )
        starts_piece = _look_up(self._starts_piece, prefixes[:-1], classes[1:])
        return np.flatnonzero(starts_piece[classes[1:] != _END])

    def _refined_classes(self, points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        classes = self._classes.take(points)
        is_blank_or_end = np.append(classes == BLANK, True)
        is_blank_or_end[bounds] = True
        last_blanks = np.flatnonzero((classes == BLANK) & ~is_blank_or_end[1:])
        classes[last_blanks] = np.where(
            points[last_blanks] == ord(" "), _LAST_SPACE, _LAST_BLANK
        )

        apostrophes = np.flatnonzero(points == ord("'"))
        n_remaining = (
            bounds[np.searchsorted(bounds, apostrophes, "right")] - apostrophes - 1
        )
        for suffix in _CONTRACTIONS:
            matches = apostrophes[n_remaining >= len(suffix)]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[points[matches + offset] == ord(letter)]
            classes[matches] = _APOSTROPHE_1 if len(suffix) == 1 else _APOSTROPHE_2
        return classes


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows * np.uint16(table.shape[1]) + columns)
