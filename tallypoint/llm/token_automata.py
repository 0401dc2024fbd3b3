"""Compile templates with optional and replaceable regions into one word-level automaton.

Templates use SPDX license template markup:

- ``<<beginOptional>>`` ... ``<<endOptional>>`` may be omitted as a whole. Regions can be nested.
- ``<<var;match=.+>>`` matches one or more words, and ``.*`` matches zero or more.
- ``<<var;match=one|or the other>>`` matches one of the listed alternatives. They may be written as
  a pattern, such as ``(holder|author)s?( of .{1,40})?``; see ``expand_pattern``.

Other tag attributes are ignored. All remaining words are required and must appear consecutively,
in order. Case, ASCII punctuation and whitespace are ignored, so line wrapping and comment markers
do not affect matching. A template that can start with a wildcard is tried at every word of a text,
which is far slower than one that starts with a literal.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallypoint.arguments import require_integer
from tallypoint.llm.wordings import Gap, expand_pattern
from tallypoint.llm.words import (
    RaggedArray,
    TokenizedTexts,
    normalize_alphanumeric,
    concat_ranges,
)

_TAG = re.compile(r"<<(.*?)>>", re.DOTALL)
_MATCH = re.compile(r';\s*match=("?)(.*?)\1\s*(?:;\s*\w+=|;?$)', re.DOTALL)

# Reserved symbols for out-of-vocabulary words and wildcard transitions.
_UNKNOWN, _ANY = 0, 1
_START_STATE = 0
_START_POSITIONS_PER_BATCH = 2**14


class Matches(NamedTuple):
    """The template index and half-open word range ``[start, end)`` of each match."""

    template: np.ndarray
    start: np.ndarray
    end: np.ndarray


class TokenAutomaton:
    """A position automaton (Glushkov, 1961): one state per template word, no epsilon transitions.

    A wildcard region matches at most ``max_replaced_words`` words, so that it cannot consume
    inserted clauses.
    """

    def __init__(self, templates: Sequence[str], max_replaced_words: int = 24):
        require_integer("max_replaced_words", max_replaced_words, 1)
        builder = _AutomatonBuilder(max_replaced_words)
        accepting_states = [builder.add(markup) for markup in templates]
        self._accepts = np.full(len(builder.symbols), -1)
        for template_id, states in enumerate(accepting_states):
            self._accepts[list(states)] = template_id
        self._vocabulary = pa.array(list(builder.vocabulary), pa.string())
        self._alphabet = _ANY + 1 + len(builder.vocabulary)
        sources, targets = np.array(builder.moves, np.int64).reshape(-1, 2).T
        keys = sources * self._alphabet + np.array(builder.symbols)[targets]
        self._keys = np.sort(keys)
        self._targets = targets[keys.argsort()]
        self._opens = np.isin(np.arange(self._alphabet), keys) | (_ANY in keys)

    @property
    def size(self) -> int:
        """Approximate number of values stored in the automaton."""
        return 2 * len(self._keys) + len(self._accepts) + 2 * self._alphabet

    def matches(self, words: TokenizedTexts) -> Matches:
        """Return matches not contained in another match of the same template, in text order.

        Positions are word offsets into the concatenated texts, but no match crosses a text boundary.
        """
        vocab_indices = words.positions_in(self._vocabulary)
        symbol_by_code = np.where(vocab_indices < 0, _UNKNOWN, _ANY + 1 + vocab_indices)
        texts = RaggedArray(symbol_by_code[words.codes.values], words.codes.offsets)
        starts = np.flatnonzero(self._opens[texts.values])
        batches = np.array_split(starts, 1 + len(starts) // _START_POSITIONS_PER_BATCH)
        template_ids, start, end = np.concatenate(
            [self._run(texts, batch) for batch in batches], axis=1
        )
        order = np.lexsort((-end, start, template_ids))
        running_max_end = np.maximum.accumulate(
            (template_ids * (len(texts.values) + 1) + end)[order]
        )
        maximal = order[np.diff(running_max_end, prepend=-1) > 0]
        maximal = maximal[np.lexsort((template_ids[maximal], start[maximal]))]
        return Matches(template_ids[maximal], start[maximal], end[maximal])

    def _run(self, texts: RaggedArray, starts: np.ndarray) -> np.ndarray:
        """Simulate the NFA from all ``starts`` at once, one word per step, until no path is active."""
        accepted, length = [np.empty((3, 0), np.int64)], 0
        text_ends = texts.offsets[np.searchsorted(texts.offsets, starts, side="right")]
        run_ids, states = np.arange(len(starts)), np.full(len(starts), _START_STATE)
        while len(run_ids):
            symbols = texts.values[starts[run_ids] + length]
            lookup_keys = np.concatenate(
                [states * self._alphabet + symbol for symbol in (symbols, _ANY)]
            )
            first = np.searchsorted(self._keys, lookup_keys)
            n_transitions = (
                np.searchsorted(self._keys, lookup_keys, side="right") - first
            )
            run_ids, states = (
                np.repeat(np.tile(run_ids, 2), n_transitions),
                self._targets[concat_ranges(first, n_transitions)],
            )
            path_keys = np.unique(run_ids * len(self._accepts) + states)
            run_ids, states, length = (
                *np.divmod(path_keys, len(self._accepts)),
                length + 1,
            )
            spans = np.stack(
                [self._accepts[states], starts[run_ids], starts[run_ids] + length]
            )
            accepted.append(spans[:, spans[0] >= 0])
            has_next_word = spans[2] < text_ends[run_ids]
            run_ids, states = run_ids[has_next_word], states[has_next_word]
        return np.concatenate(accepted, axis=1)


class _AutomatonBuilder:
    """Builds the automaton incrementally. Each step maps the current end states to the new ones."""

    def __init__(self, max_replaced_words: int):
        self._max_replaced_words = max_replaced_words
        self.vocabulary: dict[str, int] = {}
        self.symbols = [_UNKNOWN]
        self.moves: list[tuple[int, int]] = []

    def add(self, markup: str) -> set[int]:
        states, optional_stack = {_START_STATE}, []
        for index, segment in enumerate(_TAG.split(markup)):
            tag = segment.partition(";")[0].strip()
            if index % 2 == 0:
                states = self._wording(states, segment)
            elif tag == "var":
                states = self._replaceable(states, segment)
            elif tag == "beginOptional":
                optional_stack.append(states)
            elif tag == "endOptional" and optional_stack:
                states = states | optional_stack.pop()
            else:
                raise ValueError(f"unexpected tag <<{segment}>>")
        if optional_stack:
            raise ValueError(f"an optional region is left open in {markup!r}")
        if _START_STATE in states:
            raise ValueError(f"nothing is mandatory in {markup!r}")
        return states

    def _replaceable(self, states: set[int], tag: str) -> set[int]:
        pattern, end_states = match[2] if (match := _MATCH.search(tag)) else ".+", set()
        for alternative in expand_pattern(pattern):
            branch_states = states
            for segment in alternative:
                branch_states = (
                    self._gap(branch_states, segment)
                    if isinstance(segment, Gap)
                    else self._wording(branch_states, segment)
                )
            end_states |= branch_states
        return end_states

    def _gap(self, states: set[int], gap: Gap) -> set[int]:
        end_states = set(states) if gap.is_optional else set()
        max_words = self._max_replaced_words
        for _ in range(
            max_words if gap.most_words is None else min(gap.most_words, max_words)
        ):
            states = self._word(states, _ANY)
            end_states |= states
        return end_states

    def _wording(self, states: set[int], text: str) -> set[int]:
        for word in filter(
            None, normalize_alphanumeric(pa.array([text]))[0].as_py().split(" ")
        ):
            symbol = self.vocabulary.setdefault(word, _ANY + 1 + len(self.vocabulary))
            states = self._word(states, symbol)
        return states

    def _word(self, states: set[int], symbol: int) -> set[int]:
        self.symbols.append(symbol)
        self.moves += [(state, len(self.symbols) - 1) for state in states]
        return {len(self.symbols) - 1}
