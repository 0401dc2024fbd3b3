"""Dense features for toxicity classification, each computed over the whole text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallypoint.llm.words import RaggedArray, TokenizedTexts

# Common English insults and abuse. Terms in other languages are learned from labelled texts.
INSULTS = tuple(
    """asshole bastard bitch clown creep cretin crap disgusting dumb dumbass filth fool freak fuck
    fucking garbage idiot idiotic imbecile jerk loser moron moronic pathetic scum scumbag shit slut
    stupid trash ugly useless vermin vile whore worthless""".split()
)

# Second-person pronouns of English, French, German and Spanish.
SECOND_PERSON = tuple(
    """you your yours yourself you're u ur tu toi ton vous votre dich dir dein deine euch tú tus
    usted ustedes vosotros""".split()
)

# Maps each letter to its leetspeak substitutes.
LEET_SUBSTITUTIONS = {"a": "4@", "e": "3", "i": "1!", "o": "0", "s": "5$", "t": "7"}

FEATURES = (
    "offensive_density",
    "offensive_count",
    "insult_density",
    "sure_word_density",
    "likely_word_density",
    "sure_stem_density",
    "likely_stem_density",
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "n_words",
)

_STEM_CHARS = 6
_PROXIMITY_WINDOW = 5
_OBFUSCATION_PATTERN = r"\pL[0-9!@$*#._]+\pL"


class Lexicon(NamedTuple):
    """Seed insults, plus learned toxic words and stems in two confidence tiers (sure and likely)."""

    insults: tuple[str, ...] = INSULTS
    sure_words: tuple[str, ...] = ()
    likely_words: tuple[str, ...] = ()
    sure_stems: tuple[str, ...] = ()
    likely_stems: tuple[str, ...] = ()


def stem_words(words: pa.Array) -> pa.Array:
    """Truncate words to a fixed-length prefix so that inflected forms share a stem."""
    return pc.utf8_slice_codeunits(words, 0, _STEM_CHARS)


def extract_toxicity_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, with zeros for a text that has no words."""
    raw_words = TokenizedTexts.of(texts)
    words = raw_words.normalized()
    vocabulary = words.vocabulary
    stems = stem_words(words.vocabulary)
    is_obfuscated = _matches_regex(vocabulary, _OBFUSCATION_PATTERN)
    insults = (*lexicon.insults, *(f"{insult}s" for insult in lexicon.insults))
    is_insult = _is_in(vocabulary, insults)
    is_insult[is_obfuscated] |= _is_in(
        _deobfuscate(vocabulary.filter(is_obfuscated)), insults
    )
    tier_masks = (
        _is_in(vocabulary, lexicon.sure_words),
        _is_in(vocabulary, lexicon.likely_words),
        _is_in(stems, lexicon.sure_stems),
        _is_in(stems, lexicon.likely_stems),
    )
    is_offensive = is_insult | tier_masks[0] | tier_masks[2]
    is_pronoun = _is_in(vocabulary, SECOND_PERSON)
    n_words = words.codes.sizes
    columns = (
        _word_density(words, is_offensive),
        _count(words, is_offensive),
        _word_density(words, is_insult),
        *(_word_density(words, mask) for mask in tier_masks),
        _word_density(words, is_pronoun),
        _pronoun_proximity(words.codes, is_offensive, is_pronoun)
        / np.maximum(n_words, 1),
        _word_density(
            raw_words,
            pc.utf8_is_upper(raw_words.vocabulary).to_numpy(zero_copy_only=False),
        ),
        _word_density(raw_words, _matches_regex(raw_words.vocabulary, "[!?]")),
        _word_density(words, is_obfuscated),
        n_words,
    )
    return np.stack(columns, axis=1)


def _is_in(words: pa.Array, terms: tuple[str, ...]) -> np.ndarray:
    return pc.is_in(words, pa.array(terms, pa.string())).to_numpy(False, writable=True)


def _matches_regex(words: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)


def _deobfuscate(words: pa.Array) -> pa.Array:
    for letter, substitutes in LEET_SUBSTITUTIONS.items():
        words = pc.replace_substring_regex(words, f"[{substitutes}]", letter)
    return pc.replace_substring_regex(words, r"\PL", "")


def _count(words: TokenizedTexts, vocab_mask: np.ndarray) -> np.ndarray:
    return words.codes.sums(vocab_mask.take(words.codes.values))


def _word_density(words: TokenizedTexts, vocab_mask: np.ndarray) -> np.ndarray:
    return _count(words, vocab_mask) / np.maximum(words.codes.sizes, 1)


def _pronoun_proximity(
    codes: RaggedArray, is_offensive: np.ndarray, is_pronoun: np.ndarray
) -> np.ndarray:
    """Sum, per text, each offensive word's inverse distance to the nearest pronoun in the window."""
    positions = np.flatnonzero(is_offensive.take(codes.values))
    text_indices = np.searchsorted(codes.offsets, positions, side="right") - 1
    proximity = np.zeros(len(positions))
    for distance in range(_PROXIMITY_WINDOW, 0, -1):
        for neighbors in (positions - distance, positions + distance):
            in_bounds = (neighbors >= codes.offsets[text_indices]) & (
                neighbors < codes.offsets[text_indices + 1]
            )
            proximity[
                in_bounds & is_pronoun[codes.values.take(neighbors, mode="clip")]
            ] = (1 / distance)
    return np.bincount(text_indices, proximity, len(codes.sizes))
