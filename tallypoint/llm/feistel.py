"""A keyed permutation of mixed-radix numbers, as a column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    when,
)

from tallypoint.llm.frames import bind_once

_PASSES = 10


def feistel_permute(digits: Column, radices: Column, key: Column) -> Column:
    """Apply a keyed permutation over the set of arrays with ``0 <= digits[i] < radices[i]``.

    Even and odd positions form the two halves of a Feistel network. Each round shifts the digits
    of one half by SHA-256 hashes of the key and the other half. Rounds are invertible, so distinct
    inputs never collide, and every output is in range without cycle walking.
    """

    def apply_network(inputs: Column) -> Column:
        def apply_round(state: Column, round_idx: Column) -> Column:
            fixed_half = F.filter(
                state, lambda _, position: (position + round_idx) % 2 == 1
            )
            message = concat_ws(
                ":", inputs["key"], round_idx, fixed_half.cast("array<string>")
            )
            return bind_once(
                sha2(message, 256), lambda seed: shift_half(state, round_idx, seed)
            )

        def shift_half(state: Column, round_idx: Column, seed: Column) -> Column:
            def shift_digit(digit: Column, position: Column) -> Column:
                digest = sha2(concat_ws(":", seed, position), 256)
                offset = conv(substring(digest, 1, 15), 16, 10).cast("bigint")
                shifted = (digit + offset) % inputs["radices"][position]
                return when((position + round_idx) % 2 == 0, shifted).otherwise(digit)

            return transform(state, shift_digit)

        rounds = sequence(lit(0), lit(_PASSES - 1))
        return aggregate(rounds, digits.cast("array<bigint>"), apply_round)

    domain_key = concat_ws(":", key, radices.cast("array<string>"))
    return bind_once(
        struct(domain_key.alias("key"), radices.alias("radices")), apply_network
    )
