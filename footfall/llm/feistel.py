"""A keyed permutation of mixed-radix numbers, implemented as a Spark SQL expression.

This is an alternating Feistel network with digit-wise addition, modelled on the FFX mode
(Bellare, Rogaway and Spies, 2010). Each round adds a keyed hash of the even-indexed digits to the
odd-indexed ones, or vice versa, and is inverted by subtracting it. It is not a certified cipher.
"""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    substring,
    transform,
    when,
)

NUM_ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how many times ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


@dataclass(frozen=True)
class FeistelCipher:
    """A family of permutations keyed by ``secret``. Set ``inverse`` to decrypt."""

    secret: str = field(repr=False)
    inverse: bool = False

    def permute(self, digits: Column, radices: Column, tweak: str) -> Column:
        """Apply the permutation selected by ``tweak`` to an array of digits, each below its radix."""
        rounds, sign = (
            (range(NUM_ROUNDS)[::-1], -1) if self.inverse else (range(NUM_ROUNDS), 1)
        )

        def run_rounds(radices: Column) -> Column:
            def apply_round(state: Column, round_no: Column) -> Column:
                unchanged_digits = F.filter(
                    state, lambda _, index: index % 2 != round_no % 2
                )
                parts = [round_no, radices, unchanged_digits]
                message = concat_ws(
                    "|",
                    lit(self.secret),
                    lit(tweak),
                    *(part.cast("string") for part in parts)
                )

                def shift_digit(seed: Column, digit: Column, index: Column) -> Column:
                    digest = sha2(concat(seed, index.cast("string")), 256)
                    offset = conv(substring(digest, 1, 15), 16, 10).cast("bigint")
                    shifted = pmod(digit + sign * offset, radices[index]).cast("int")
                    return when(index % 2 == round_no % 2, shifted).otherwise(digit)

                return let(
                    sha2(message, 256),
                    lambda seed: transform(
                        state, lambda digit, index: shift_digit(seed, digit, index)
                    ),
                )

            return aggregate(lit(list(rounds)), digits.cast("array<int>"), apply_round)

        return let(radices, run_rounds)
