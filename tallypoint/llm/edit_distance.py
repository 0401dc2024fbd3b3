"""Column expressions for edit distance joins. Characters are Unicode code points."""

from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    call_function,
    concat,
    encode,
    get,
    getbit,
    least,
    lit,
    log2,
    octet_length,
    reverse,
    sequence,
    shiftright,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from tallypoint.llm.frames import bind_once

# The band and its carry bit must fit in a signed 64-bit word.
MAX_EDITS = 30


def encode_fixed_width(line: Column) -> Column:
    """Encode with four bytes per character, so substrings can be located without a scan."""
    return encode(line, "UTF-32")


class SubstringSelection(NamedTuple):
    """A substring, offset by ``shift``, that may match ``segment`` of a line ``surplus`` shorter.

    Each line is split evenly into ``max_edits + 1`` segments, so at least one is left unedited.
    """

    surplus: int | Column
    shift: int | Column
    segment: int | Column
    max_edits: int

    @property
    def is_own_segment(self) -> bool | Column:
        return (self.surplus == 0) & (self.shift == 0)

    def span(self, line: Column) -> tuple[Column, Column]:
        """Return the 0-based start and length, in characters, in an ``encode_fixed_width`` line."""
        start, end = (
            (self._other_length(line) * boundary / (self.max_edits + 1)).cast("int")
            for boundary in (self.segment, self.segment + 1)
        )
        return start + self.shift, end - start

    def key(self, line: Column) -> Column:
        start, size = self.span(line)
        content = substring(line, 4 * start + 1, 4 * size)
        return xxhash64(self._other_length(line), lit(self.segment), content)

    def _other_length(self, line: Column) -> Column:
        return shiftright(F.length(line), 2).cast("bigint") - self.surplus


def substring_selections(max_edits: int, longer_too: bool) -> list[SubstringSelection]:
    """Return the substrings to probe for lines within ``max_edits``, the line's own segments first.

    Longer lines are covered only if ``longer_too`` is set. This is the substring selection of
    Pass-Join (Li, Deng, Wang and Feng, 2011): some unedited segment ``i`` has at most ``i`` edits
    before it and ``max_edits - i`` after it, which bounds its shift.
    """
    selections = (
        SubstringSelection(length_diff, shift, segment, max_edits)
        for length_diff in range(-max_edits if longer_too else 0, max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    )
    return sorted(selections, key=lambda selection: not selection.is_own_segment)


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix, using binary search."""

    def extend_prefix(length: Column, power: Column) -> Column:
        step = call_function("shiftleft", lit(1), power)
        is_match = substring(left, length + 1, step) == substring(
            right, length + 1, step
        )
        return when(is_match, length + step).otherwise(length)

    powers = sequence(log2(octet_length(left) + 1).cast("int"), lit(0))
    return least(aggregate(powers, lit(0), extend_prefix), F.length(left))


def character_parity(line: Column) -> Column:
    """Return a parity bitmask of counts in 64 character buckets. An edit flips at most two bits."""
    return aggregate(
        split(line, ""),
        _word(0),
        lambda bits, char: bits.bitwiseXOR(
            call_function("shiftleft", _word(1), F.ascii(char))
        ),
    )


def banded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance, capped at ``max_edits + 1``."""
    pair = array(left, right)
    for _ in range(2):
        pair = transform(
            bind_once(pair, _strip_common_prefix), lambda text: reverse(text)
        )
    # Append a sentinel so neither string is empty. This does not change the distance.
    characters = transform(pair, lambda text: split(concat(text, lit(".")), ""))
    distance = bind_once(
        characters, lambda chars: _bit_parallel_distance(chars[0], chars[1], max_edits)
    )
    within_band = F.abs(F.length(left) - F.length(right)) <= max_edits
    return when(within_band, distance).when(~within_band, max_edits + 1)


def _word(value: int) -> Column:
    return lit(value).cast("bigint")


def _strip_common_prefix(pair: Column) -> Column:
    return bind_once(
        common_prefix_length(pair[0], pair[1]),
        lambda prefix_length: transform(
            pair, lambda text: substr(text, prefix_length + 1)
        ),
    )


def _bit_parallel_distance(rows: Column, columns: Column, max_edits: int) -> Column:
    """Evaluate Hyyro's (2003) bit-parallel recurrence on a band of ``2 * max_edits + 1`` diagonals.

    Bit ``k`` of column ``j`` represents row ``j + k - max_edits``. The ``rises`` and ``falls``
    fields hold the positive and negative vertical deltas (VP and VN). The distance is tracked along
    the diagonal ending in the last cell. It never decreases there, so the remaining columns are
    skipped once it exceeds ``max_edits``.
    """
    width = 2 * max_edits + 1
    band_mask = _word(2**width - 1)
    length_diff = F.size(rows) - F.size(columns)

    def make_state(vp: Column, vn: Column, distance: Column) -> Column:
        return struct(vp.alias("rises"), vn.alias("falls"), distance.alias("distance"))

    def step(state: Column, column: Column) -> Column:
        vp, vn = state["rises"], state["falls"]

        def find_diagonal_zeros(matches: Column) -> Column:
            carries = (matches.bitwiseAND(vp) + vp).bitwiseXOR(vp)
            return carries.bitwiseOR(matches).bitwiseOR(vn).bitwiseAND(band_mask)

        def update_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_not(d0.bitwiseOR(vp)))
            shifted_d0 = shiftright(d0, 1)
            d0_nor_hp = bitwise_not(shifted_d0.bitwiseOR(hp))
            return make_state(
                d0.bitwiseAND(vp).bitwiseOR(d0_nor_hp).bitwiseAND(band_mask),
                shifted_d0.bitwiseAND(hp),
                state["distance"] + 1 - getbit(d0, length_diff + max_edits),
            )

        bits = (
            when(
                get(rows, column + (k - max_edits)) == get(columns, column), _word(2**k)
            )
            for k in range(width)
        )
        matches = reduce(add, (bit.otherwise(_word(0)) for bit in bits))
        next_state = bind_once(bind_once(matches, find_diagonal_zeros), update_state)
        return when(state["distance"] > max_edits, state).otherwise(next_state)

    initial_vn = 2**max_edits - 1
    initial = make_state(band_mask - initial_vn, _word(initial_vn), F.abs(length_diff))
    return aggregate(
        sequence(lit(0), F.size(columns) - 1),
        initial,
        step,
        lambda state: state["distance"],
    )
