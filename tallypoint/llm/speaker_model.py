"""A hidden Markov model that assigns a speaker role to each line of a transcript.

A line's hidden state is its role and whether it starts or continues a turn. The observations are
the type of the line's leading speaker marker and a few layout features. Speaker names that do not
identify a role are tried as both user and assistant, and the more likely path is selected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallypoint.llm.words import RaggedArray, sizes_to_offsets

ROLES = ("system", "user", "assistant")

# State ``r`` starts a turn of role ``r``, and state ``len(ROLES) + r`` continues it.
NUM_STATES = 2 * len(ROLES)

# Known aliases for each role, in ``ROLES`` order.
ROLE_NAMES = (
    {"system", "sys", "instructions", "système", "sistema"},
    {
        "user",
        "human",
        "customer",
        "me",
        "q",
        "question",
        "utilisateur",
        "benutzer",
        "usuario",
    },
    {
        "assistant",
        "ai",
        "bot",
        "agent",
        "model",
        "a",
        "answer",
        "assistent",
        "asistente",
    },
)

# Supported speaker marker formats, each with an optional timestamp prefix.
_NAME_PATTERN = r"([^\W\d_][\w-]{0,19}(?: \w{1,20})?)"
_MARKER_PATTERN = re.compile(
    r"(\[?\d\d?:\d\d(?::\d\d)?\]? )?"
    rf"(?:#{{1,4}} ?{_NAME_PATTERN}(?::|$)|\*\*{_NAME_PATTERN}(?::\*\*|\*\*:)|<\|{_NAME_PATTERN}\|>|<{_NAME_PATTERN}>"
    rf"|\[{_NAME_PATTERN}\]:?|{_NAME_PATTERN} ?:(?= |$)|{_NAME_PATTERN}>) ?"
)

# Marker types numbered after the three roles: the inferred user name, the inferred assistant
# name, any other name, and no marker.
_USERS_NAME, _ASSISTANTS_NAME, _OTHER_NAME, _UNMARKED = range(
    len(ROLES), len(ROLES) + 4
)

# Features, in order: marker type; follows a blank line, crossed with unusual marker style (marked
# lines); follows a blank line (unmarked lines); is inside a code fence; ends in a question mark;
# and length bucket. Each line emits only one of the second and third features, so a missing marker
# is not penalized twice.
FEATURE_CARDINALITIES = (_UNMARKED + 1, 4, 2, 2, 2, 3)
_FEATURE_OFFSETS = sizes_to_offsets(FEATURE_CARDINALITIES)
_OBSERVED_FEATURE_OFFSETS = np.delete(_FEATURE_OFFSETS[:-1], 2)

# Weight of the initial model when smoothing, as a pseudocount of lines.
_PRIOR_LINES = 200


class Transcript(NamedTuple):
    """A transcript with the features, start offset and marker end offset of each non-blank line."""

    text: str
    features: list[tuple[int, ...]]
    starts: list[int]
    marker_ends: list[int]

    @classmethod
    def of(cls, text: str | None) -> Transcript:
        text = (text or "").replace("\r\n", "\n")
        lines = []
        offset = 0
        after_blank = True
        in_fence = False
        for line in text.split("\n"):
            if stripped := line.strip():
                length_bucket = (len(stripped) > 40) + (len(stripped) > 200)
                layout = in_fence, stripped.endswith("?"), length_bucket
                lines.append((offset, _MARKER_PATTERN.match(line), after_blank, layout))
                in_fence ^= line.count("```") % 2
            offset = offset + len(line) + 1
            after_blank = not stripped
        markers = [
            marker for _, marker, _, (fenced, *_) in lines if marker and not fenced
        ]
        dominant_style, marker_types = _infer_marker_conventions(markers)
        features = [
            (
                (
                    marker_types.get(_name(marker), _OTHER_NAME),
                    2 * (_marker_style(marker) != dominant_style) + follows_blank,
                    *layout,
                )
                if marker
                else (_UNMARKED, FEATURE_CARDINALITIES[1] + follows_blank, *layout)
            )
            for _, marker, follows_blank, layout in lines
        ]
        marker_ends = [
            start + (marker.end() if marker else 0) for start, marker, *_ in lines
        ]
        return cls(text, features, [start for start, *_ in lines], marker_ends)

    def readings(self) -> list[Transcript]:
        """Return candidate role assignments: the first name as user, then swapped if ambiguous."""
        marker_types = {marker_type for marker_type, *_ in self.features}
        has_explicit_roles = not marker_types.isdisjoint(
            map(ROLES.index, ("user", "assistant"))
        )
        if has_explicit_roles or _USERS_NAME not in marker_types:
            return [self]
        swap_map = {_USERS_NAME: _ASSISTANTS_NAME, _ASSISTANTS_NAME: _USERS_NAME}
        swapped = [
            (swap_map.get(marker_type, marker_type), *rest)
            for marker_type, *rest in self.features
        ]
        return [self, self._replace(features=swapped)]

    def turns(self, states: np.ndarray) -> list[tuple[str, str]]:
        """Return ``(role, text)`` for each turn, stripping the marker and surrounding whitespace."""
        start_lines = np.flatnonzero(states < len(ROLES)).tolist()
        ends = [*(self.starts[line] for line in start_lines[1:]), len(self.text)]
        return [
            (ROLES[states[line]], self.text[self.marker_ends[line] : end].strip())
            for line, end in zip(start_lines, ends)
        ]


class SpeakerModel(NamedTuple):
    """Transition and emission probabilities. The last transition row is the start distribution."""

    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(cls) -> SpeakerModel:
        """Return the prior: most turns alternate and start with a marker in the dominant style."""
        role_transitions = np.array(
            [[0.01, 0.94, 0.05], [0.01, 0.05, 0.94], [0.01, 0.94, 0.05]]
        )
        transitions = np.hstack([0.4 * role_transitions, 0.6 * np.eye(len(ROLES))])
        turn_start_probs = [0.398, 0.597, 0.002, 0.003, 0.1, 0.9, 1 - 1e-6, 1e-6]
        continuation_probs = [6e-5, 6e-5, 6e-5, 6e-5, 6e-5, 0.0197, 0.98]
        continuation_probs += [0.425, 0.075, 0.425, 0.075, 0.85, 0.15, 0.95, 0.05]
        user_probs = [0.75, 0.25, 0.4, 0.4, 0.2]
        non_user_probs = [0.95, 0.05, 0.3, 0.35, 0.35]
        emissions = [
            [
                0.97,
                1e-5,
                1e-5,
                0.005,
                1e-5,
                1e-5,
                0.025,
                *turn_start_probs,
                *non_user_probs,
            ],
            [1e-5, 0.72, 1e-5, 0.2, 1e-4, 1e-4, 0.08, *turn_start_probs, *user_probs],
            [
                1e-5,
                1e-5,
                0.72,
                1e-4,
                0.2,
                1e-4,
                0.08,
                *turn_start_probs,
                *non_user_probs,
            ],
            [*continuation_probs, *non_user_probs],
            [*continuation_probs, *user_probs],
            [*continuation_probs, *non_user_probs],
        ]
        initial_probs = [0.25, 0.7, 0.05, 0, 0, 0]
        return cls(
            np.vstack([transitions, transitions, initial_probs]), np.array(emissions)
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> SpeakerModel:
        """Estimate a model from aggregated ``counts``, smoothed towards the initial model."""
        prior = cls.initial()
        transitions, emissions = (
            observed.reshape(prior_probs.shape) + _PRIOR_LINES * prior_probs
            for observed, prior_probs in zip(
                np.split(counts, [prior.transitions.size]), prior
            )
        )
        totals = np.add.reduceat(emissions, _FEATURE_OFFSETS[:-1], axis=1)
        return cls(
            transitions / transitions.sum(axis=1, keepdims=True),
            emissions / np.repeat(totals, FEATURE_CARDINALITIES, axis=1),
        )

    def decode(self, transcripts: Sequence[Transcript]) -> RaggedArray:
        """Return each transcript's most likely state sequence under its best role assignment.

        Ties prefer the first assignment, then the lowest state when backtracking from the last line.
        """
        return self._best_readings(transcripts)[1]

    def _best_readings(
        self, transcripts: Sequence[Transcript]
    ) -> tuple[list[Transcript], RaggedArray]:
        candidate_groups = [transcript.readings() for transcript in transcripts]
        candidates = [candidate for group in candidate_groups for candidate in group]
        paths, scores = self._viterbi(candidates)
        offsets = sizes_to_offsets([len(group) for group in candidate_groups])
        first, last = offsets[:-1], offsets[1:] - 1
        best_indices = np.where(scores[last] > scores[first], last, first)
        return [candidates[index] for index in best_indices], paths.take(best_indices)

    def _viterbi(
        self, transcripts: Sequence[Transcript]
    ) -> tuple[RaggedArray, np.ndarray]:
        """Return each transcript's Viterbi path and log likelihood, vectorized over the batch."""
        sizes = np.array(
            [len(transcript.features) for transcript in transcripts], np.int64
        )
        offsets = sizes_to_offsets(sizes)
        with np.errstate(divide="ignore"):
            log_transitions = np.log(self.transitions)
        scores = self.log_likelihoods(transcripts)
        backpointers = np.zeros(scores.shape, np.int8)
        size_order = np.argsort(-sizes)
        active_counts = np.searchsorted(
            -sizes[size_order], -np.arange(sizes.max(initial=1))
        )
        first_lines = offsets[size_order]
        scores[first_lines[: active_counts[0]]] += log_transitions[-1]
        for step in range(1, len(active_counts)):
            lines = first_lines[: active_counts[step]] + step
            path_scores = scores[lines - 1, :, None] + log_transitions[:-1]
            backpointers[lines] = path_scores.argmax(axis=1)
            scores[lines] += path_scores.max(axis=1)
        states = scores.argmax(axis=1)
        for step in range(len(active_counts) - 1, 0, -1):
            lines = first_lines[: active_counts[step]] + step
            states[lines - 1] = backpointers[lines, states[lines]]
        best_scores = np.zeros(len(sizes))
        best_scores[sizes > 0] = scores[offsets[1:][sizes > 0] - 1].max(axis=1)
        return RaggedArray(states, offsets), best_scores

    def log_likelihoods(self, transcripts: Sequence[Transcript]) -> np.ndarray:
        """Return log likelihoods per line and state, assuming conditionally independent features."""
        log_emissions = np.log(self.emissions).T
        return sum(log_emissions[values] for values in _observations(transcripts).T)

    def counts(self, transcripts: Sequence[Transcript]) -> np.ndarray:
        """Return the transition and emission counts of the decoded paths as one flat vector."""
        best_candidates, paths = self._best_readings(transcripts)
        prev_states = np.roll(paths.values, 1)
        prev_states[paths.offsets[:-1][paths.sizes > 0]] = NUM_STATES
        transition_indices = prev_states * NUM_STATES + paths.values
        emission_indices = paths.values[:, None] * self.emissions.shape[
            1
        ] + _observations(best_candidates)
        flat_indices = np.append(
            transition_indices, self.transitions.size + emission_indices
        )
        return np.bincount(
            flat_indices, minlength=self.transitions.size + self.emissions.size
        )


def _observations(transcripts: Sequence[Transcript]) -> np.ndarray:
    """Return the emission matrix column indices observed on each line."""
    lines = [line for transcript in transcripts for line in transcript.features]
    return (
        np.array(lines, np.int64).reshape(-1, len(_OBSERVED_FEATURE_OFFSETS))
        + _OBSERVED_FEATURE_OFFSETS
    )


def _name(marker: re.Match) -> str:
    return marker[marker.lastindex].lower()


def _marker_style(marker: re.Match) -> tuple[int, bool]:
    return marker.lastindex, marker[1] is None


def _infer_marker_conventions(
    markers: list[re.Match],
) -> tuple[tuple[int, bool] | None, dict[str, int]]:
    """Return the dominant marker style and a mapping from speaker name to marker type."""
    marker_types = {
        name: role for role, aliases in enumerate(ROLE_NAMES) for name in aliases
    }
    role_markers = [marker for marker in markers if _name(marker) in marker_types]
    style_counts = Counter(map(_marker_style, markers + role_markers))
    dominant_style = max(style_counts, key=style_counts.get, default=None)
    name_counts = Counter(
        _name(marker) for marker in markers if _marker_style(marker) == dominant_style
    )
    # Treat unknown names as speakers only if the user or assistant has no known alias in the text.
    explicit_roles = {
        marker_types[name] for name in name_counts if name in marker_types
    }
    type_by_role = {
        ROLES.index("user"): _USERS_NAME,
        ROLES.index("assistant"): _ASSISTANTS_NAME,
    }
    unassigned_types = [
        marker_type
        for role, marker_type in type_by_role.items()
        if role not in explicit_roles
    ]
    unknown_names = Counter(
        {name: count for name, count in name_counts.items() if name not in marker_types}
    )
    speakers = dict(unknown_names.most_common(len(unassigned_types)))
    return dominant_style, marker_types | dict(
        zip((name for name in unknown_names if name in speakers), unassigned_types)
    )
