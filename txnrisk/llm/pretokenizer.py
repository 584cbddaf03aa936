r"""Pre-tokenize text for byte-level BPE using vectorised array operations instead of a regular expression.

The resulting pieces are the matches of::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point maps to a character class, and each class to a transition function of a small finite automaton.
Function composition is associative, so a prefix scan computes the state after every character in a few passes
over the array. Whether a character starts a piece then depends only on the previous, current and next states.
"""

from enum import IntEnum
from functools import cache
from itertools import product

import numpy as np
import tiktoken

from txnrisk.llm.batches import code_points

# Letters used in contractions get their own character classes.
Kind = IntEnum(
    "Kind", "OTHER SPACE BLANK DIGIT APOSTROPHE LETTER S_T_M_D R_V E L", start=0
)

# QUOTE is an apostrophe that starts a piece; NEEDS_E and NEEDS_L need one more letter to complete a contraction.
State = IntEnum(
    "State",
    "EDGE SPACE BLANK NUMBER SYMBOLS WORD QUOTE NEEDS_E NEEDS_L CONTRACTION",
    start=0,
)

WHITESPACE_STATES = (State.SPACE, State.BLANK)
N_CODE_POINTS = 0x110000
SURROGATES = range(0xD800, 0xE000)


class Pretokenizer:
    """Table-driven automaton. Transition functions and all their compositions are identified by integer ids."""

    def __init__(
        self,
        char_classes: np.ndarray,
        transitions: np.ndarray,
        composition_table: np.ndarray,
        boundary_table: np.ndarray,
    ):
        self._kinds = char_classes
        self._composed = composition_table
        self._begins = boundary_table
        self._state_after = transitions[:, 0]
        self._is_constant = (transitions == transitions[:, :1]).all(axis=1)
        self._after_edge = composition_table[
            np.flatnonzero((transitions == 0).all(axis=1))[0]
        ]

    def piece_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each piece. ``data`` holds UTF-8 texts delimited by ``offsets``."""
        char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        text_starts = np.searchsorted(char_offsets, offsets[offsets < len(data)])
        transition_ids = self._kinds.take(code_points(data))
        transition_ids[text_starts] = self._after_edge[transition_ids[text_starts]]
        states = self._scan(transition_ids)
        prev_states = np.roll(states, 1)
        next_states = np.roll(states, -1)
        prev_states[text_starts] = next_states[text_starts - 1] = 0
        n_states = np.uint16(len(self._begins))
        return char_offsets[
            self._begins.take(
                (prev_states * n_states + states) * n_states + next_states
            )
        ]

    def _scan(self, transition_ids: np.ndarray) -> np.ndarray:
        """Return the state after each character by prefix-scanning until every composed transition is constant."""
        stride = 1
        n_transitions = np.uint16(len(self._composed))
        while not self._is_constant.take(transition_ids).all():
            transition_ids[stride:] = self._composed.take(
                transition_ids[:-stride] * n_transitions + transition_ids[stride:]
            )
            stride *= 2
        return self._state_after.take(transition_ids)


@cache
def build_pretokenizer() -> Pretokenizer:
    """Build the lookup tables. Transition ``k`` belongs to character class ``k``; state 0 marks a text boundary."""
    transitions = [
        tuple(_next_state(state, char_class) for state in State) for char_class in Kind
    ]
    transitions.append((State.EDGE,) * len(State))
    while new_transitions := {
        _compose_transitions(*pair) for pair in product(transitions, repeat=2)
    }.difference(transitions):
        transitions += sorted(new_transitions)
    composition_table = [
        [
            transitions.index(_compose_transitions(first, second))
            for second in transitions
        ]
        for first in transitions
    ]
    boundary_table = np.reshape(
        [_begins_piece(*window) for window in product(State, repeat=3)],
        (len(State),) * 3,
    )
    return Pretokenizer(
        _classify_code_points(),
        np.array(transitions, np.uint8),
        np.array(composition_table, np.uint8),
        boundary_table,
    )


def _compose_transitions(first: tuple, second: tuple) -> tuple:
    return tuple(second[state] for state in first)


def _next_state(state: State, char_class: Kind) -> State:
    match state, char_class:
        case _, Kind.SPACE:
            return State.SPACE
        case _, Kind.BLANK:
            return State.BLANK
        case _, Kind.DIGIT:
            return State.NUMBER
        case (_, Kind.OTHER) | (
            State.SPACE | State.SYMBOLS | State.QUOTE,
            Kind.APOSTROPHE,
        ):
            return State.SYMBOLS
        case _, Kind.APOSTROPHE:
            return State.QUOTE
        case (
            (State.QUOTE, Kind.S_T_M_D)
            | (State.NEEDS_E, Kind.E)
            | (State.NEEDS_L, Kind.L)
        ):
            return State.CONTRACTION
        case State.QUOTE, Kind.R_V:
            return State.NEEDS_E
        case State.QUOTE, Kind.L:
            return State.NEEDS_L
    return State.WORD


def _begins_piece(prev_state: State, state: State, next_state: State) -> bool:
    if prev_state is State.EDGE:
        return True
    if state in WHITESPACE_STATES:
        # The last character of a whitespace run starts a new piece, unless it ends the text.
        return prev_state not in WHITESPACE_STATES or next_state not in (
            *WHITESPACE_STATES,
            State.EDGE,
        )
    if prev_state is State.SPACE or state is State.CONTRACTION:
        return False
    if state in (State.NEEDS_E, State.NEEDS_L):
        return next_state is not State.CONTRACTION
    same_piece_predecessors = {
        State.WORD: (State.WORD, State.NEEDS_E, State.NEEDS_L),
        State.NUMBER: (State.NUMBER,),
        State.SYMBOLS: (State.SYMBOLS, State.QUOTE),
    }
    return prev_state not in same_piece_predecessors.get(state, ())


def _classify_code_points() -> np.ndarray:
    """Return the character class of every code point.

    Python's Unicode tables can be older than those used with rank files, so the letter, number and whitespace
    properties come from tiktoken instead: encoding with a single-property pattern drops all other characters.
    """
    all_chars = (
        np.delete(np.arange(N_CODE_POINTS, dtype="<u4"), SURROGATES)
        .tobytes()
        .decode("utf-32-le")
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    char_classes = np.full(N_CODE_POINTS, Kind.OTHER, np.uint8)
    for char_class, pattern in (
        (Kind.LETTER, r"\p{L}+"),
        (Kind.DIGIT, r"\p{N}+"),
        (Kind.BLANK, r"\s+"),
    ):
        encoding = tiktoken.Encoding(
            char_class.name,
            pat_str=pattern,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        char_classes[
            code_points(np.array(encoding.encode_ordinary(all_chars), np.uint8))
        ] = char_class
    overrides = {
        " ": Kind.SPACE,
        "'": Kind.APOSTROPHE,
        "stmd": Kind.S_T_M_D,
        "rv": Kind.R_V,
        "e": Kind.E,
        "l": Kind.L,
    }
    for characters, char_class in overrides.items():
        char_classes[list(map(ord, characters))] = char_class
    return char_classes
