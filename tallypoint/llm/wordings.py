"""Expand the pattern of a replaceable region into the text variants it matches.

Patterns are character-level regular expressions, while templates are matched word by word. A pattern
such as ``holders?( and .+)?`` is therefore expanded first, and each expansion is then tokenized.
"""

import re
from itertools import groupby, product
from math import prod
from typing import NamedTuple

_MAX_EXPANSIONS = 4096

_TOKEN = re.compile(
    r"(?P<gap>\.(?:[*+]|\{(?P<least>\d+),(?P<most>\d*)\})\??)"
    r"|(?P<spaces>(?:\\s| )[*+]?)"
    r"|(?P<choice>\\d|\[(?!\^)(?:\\\W|[^\]\\])+\])"
    r"|(?P<literal>\\\W|[^\\()\[\]{}*+?|])"
    r"|\(\?:|.",
    re.DOTALL,
)


class Gap(NamedTuple):
    """Wildcard for up to ``most_words`` words (unbounded if None); may be empty if ``is_optional``."""

    is_optional: bool
    most_words: int | None


Expansion = tuple[str | Gap, ...]


def expand_pattern(pattern: str) -> list[Expansion]:
    """Expand groups, ``|``, ``?``, character classes, ``\\d``, ``\\s`` and escaped symbols.

    ``.+``, ``.*`` and ``.{m,n}`` become gaps, the last limited to the number of words that fit in
    ``n`` characters. A bare dot is a literal period. Any other quantifier or construct is rejected.
    """
    group_stack: list[list[list[list[Expansion]]]] = [[[]]]
    for token in _TOKEN.finditer(pattern):
        branch = group_stack[-1][-1]
        if token.lastgroup:
            branch.append([(option,) for option in _expand_token(token)])
        elif token[0] in ("(", "(?:"):
            group_stack.append([[]])
        elif token[0] == "|":
            group_stack[-1].append([])
        elif token[0] == ")" and len(group_stack) > 1:
            group_expansions = _expand_branches(group_stack.pop(), pattern)
            group_stack[-1][-1].append(group_expansions)
        elif token[0] == "?" and branch:
            branch[-1].append(())
        else:
            raise ValueError(f"cannot match {token[0]!r} in {pattern!r} by words")
    if len(group_stack) > 1:
        raise ValueError(f"a group is left open in {pattern!r}")
    return _expand_branches(group_stack[0], pattern)


def _expand_token(token: re.Match) -> list[str | Gap]:
    if token["gap"]:
        max_words = (int(token["most"]) + 1) // 2 if token["most"] else None
        return [Gap(token[0].startswith(".*") or token["least"] == "0", max_words)]
    if token["spaces"]:
        return [" ", ""] if token[0].endswith("*") else [" "]
    if token["choice"]:
        return re.findall(token[0], "".join(map(chr, range(ord(max(token[0])) + 1))))
    return [token[0][-1]]


def _expand_branches(
    branches: list[list[list[Expansion]]], pattern: str
) -> list[Expansion]:
    """Return the distinct expansions of a group, where each branch is a sequence of choices."""
    if sum(prod(map(len, branch)) for branch in branches) > _MAX_EXPANSIONS:
        raise ValueError(
            f"{pattern!r} has over {_MAX_EXPANSIONS} wordings; split the region"
        )
    expansions = (
        sum(choices, ()) for branch in branches for choices in product(*branch)
    )
    return list(dict.fromkeys(map(_join_pieces, expansions)))


def _join_pieces(pieces: Expansion) -> Expansion:
    joined = []
    for is_text, run in groupby(pieces, lambda piece: isinstance(piece, str)):
        joined += ["".join(run)] if is_text else run
    return tuple(joined)
