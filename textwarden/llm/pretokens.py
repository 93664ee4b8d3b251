r"""Find pre-token boundaries from character class arrays, without running a regular expression over the text.

The boundaries match the standard byte-level BPE split pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

The pattern needs at most two characters of lookahead, which shifted comparisons encode in each character's class. This
reduces it to a small finite-state machine. Each class defines a state transition function, and function composition
is associative, so a parallel prefix scan computes the state at every position in a few array operations.
"""

import sys

import numpy as np
import tiktoken

# Character classes. The last four depend on lookahead: a space or other whitespace directly before a non-whitespace
# character, and an apostrophe before a one- or two-letter contraction suffix.
(
    OTHER,
    LETTER,
    NUMBER,
    SPACE,
    LAST_BLANK,
    LAST_SPACE,
    SHORT_CONTRACTION,
    LONG_CONTRACTION,
) = CLASSES = range(8)

# States: the type of pre-token in progress after a character.
(
    CLOSED,
    IN_OTHERS,
    IN_LETTERS,
    IN_NUMBERS,
    IN_SPACES,
    AFTER_BLANK,
    ONE_TO_GO,
    TWO_TO_GO,
) = STATES = range(8)

SHORT_CONTRACTION_SUFFIXES = ("s", "t", "m", "d")
LONG_CONTRACTION_SUFFIXES = ("re", "ve", "ll")

_RUN_STATE_BY_CLASS = {
    OTHER: IN_OTHERS,
    LETTER: IN_LETTERS,
    NUMBER: IN_NUMBERS,
    SPACE: IN_SPACES,
}
_START_STATE_BY_CLASS = {
    LAST_BLANK: AFTER_BLANK,
    LAST_SPACE: CLOSED,
    SHORT_CONTRACTION: ONE_TO_GO,
    LONG_CONTRACTION: TWO_TO_GO,
}


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for a character of the given class, and whether that character starts a pre-token."""
    if state in (ONE_TO_GO, TWO_TO_GO):
        return (CLOSED if state == ONE_TO_GO else ONE_TO_GO), False
    if char_class in (SHORT_CONTRACTION, LONG_CONTRACTION) and state in (
        IN_OTHERS,
        AFTER_BLANK,
    ):
        char_class = OTHER
    if char_class in _RUN_STATE_BY_CLASS:
        return _RUN_STATE_BY_CLASS[char_class], state not in (
            _RUN_STATE_BY_CLASS[char_class],
            AFTER_BLANK,
        )
    return _START_STATE_BY_CLASS[char_class], True


def _build_char_class_table() -> np.ndarray:
    """Classify every code point using the Unicode version of ``tiktoken``, which may be newer than Python's."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    single_bytes = {bytes([value]): value for value in range(256)}
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        encoding = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={}
        )
        table[list(map(ord, bytes(encoding.encode_ordinary(characters)).decode()))] = (
            char_class
        )
    return table


class PreTokeniser:
    """Prefix scan lookup tables. Transition functions are identified by their index in the composition closure."""

    def __init__(self) -> None:
        self._classes = _build_char_class_table()
        self._opens = np.array(
            [
                [_transition(state, char_class)[1] for char_class in CLASSES]
                for state in STATES
            ]
        )
        interior = [
            tuple(_transition(state, char_class)[0] for state in STATES)
            for char_class in CLASSES
        ]
        # Reset the state at the first character of each text so it does not carry over from the previous text.
        leading = [(function[CLOSED],) * len(STATES) for function in interior]
        functions = list(dict.fromkeys(interior + leading))
        for first in functions:
            functions += sorted(
                {_compose(first, second) for second in interior + leading}.difference(
                    functions
                )
            )
        function_to_id = {function: index for index, function in enumerate(functions)}
        self._inside = np.array(
            [function_to_id[function] for function in interior], np.int32
        )
        self._leading = np.array(
            [function_to_id[function] for function in leading], np.int32
        )
        self._composed = np.array(
            [[function_to_id[_compose(f, g)] for g in functions] for f in functions],
            np.int32,
        )
        self._is_constant = np.array(
            [len(set(function)) == 1 for function in functions]
        )
        self._value = np.array([function[CLOSED] for function in functions], np.uint8)

    def boundaries(
        self, code_points: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of pre-token starts for the code points of concatenated texts."""
        text_starts = text_starts[text_starts < len(code_points)]
        char_classes = self._classify(code_points, text_starts)
        func_ids = self._inside.take(char_classes)
        func_ids[text_starts] = self._leading[char_classes[text_starts]]
        # A constant function is unaffected by earlier transitions, so the scan can stop once all are constant.
        stride = 1
        while not self._is_constant.take(func_ids).all():
            func_ids[stride:] = self._composed.take(
                func_ids[:-stride] * len(self._composed) + func_ids[stride:]
            )
            stride *= 2
        prev_states = np.roll(self._value.take(func_ids), 1)
        prev_states[text_starts] = CLOSED
        return self._opens.take(prev_states * len(CLASSES) + char_classes)

    def _classify(self, code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        char_classes = self._classes.take(code_points)
        # Use a space as lookahead past the end of a text: it completes no contraction and extends a whitespace run.
        lookahead = np.roll(code_points, -1)
        lookahead[text_starts - 1] = ord(" ")
        spaces = np.flatnonzero(char_classes == SPACE)
        run_ends = spaces[self._classes.take(lookahead[spaces]) != SPACE]
        char_classes[run_ends] = np.where(
            code_points[run_ends] == ord(" "), LAST_BLANK, LAST_SPACE
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        first = lookahead[apostrophes]
        second = lookahead.take(apostrophes + 1, mode="clip")
        char_classes[
            apostrophes[np.isin(first, list(map(ord, SHORT_CONTRACTION_SUFFIXES)))]
        ] = SHORT_CONTRACTION
        for suffix in LONG_CONTRACTION_SUFFIXES:
            char_classes[
                apostrophes[(first == ord(suffix[0])) & (second == ord(suffix[1]))]
            ] = LONG_CONTRACTION
        return char_classes


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)
