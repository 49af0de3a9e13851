"""A keyed permutation of mixed-radix numbers, written in SQL functions.

A number is an array of symbols, each a ``value`` below its own ``radix``. The even and the odd
positions are the two halves of an alternating Feistel network: a round hashes one half with the
key and adds the outcome to the other, position by position. So every round can be undone, and
every symbol stays within its radix without any retrying.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    transform,
    when,
)

ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def make_symbol(value: Column, radix: Column | int) -> Column:
    return struct(
        value.cast("int").alias("value"), lit(radix).cast("int").alias("radix")
    )


def permute(symbols: Column, key: Column, inverse: bool = False) -> Column:
    """The values of the symbols after the permutation that ``key`` chooses, or its inverse."""

    def one_round(state: Column, number: Column) -> Column:
        def moves(position: Column) -> Column:
            return (position + number) % 2 == 0

        def moved(old: Column, position: Column, digest: Column) -> Column:
            stream = sha2(concat(digest, position.cast("string")), 256)
            step = conv(substring(stream, 1, 12), 16, 10).cast("long")
            value = old["value"] - step if inverse else old["value"] + step
            new = make_symbol(pmod(value, old["radix"]), old["radix"])
            return when(moves(position), new).otherwise(old)

        resting = transform(
            state, lambda old, at: when(moves(at), old["radix"]).otherwise(old["value"])
        )
        message = concat_ws(
            "|", key, number.cast("string"), resting.cast("array<string>")
        )
        return let(
            sha2(message, 256),
            lambda digest: transform(state, lambda old, at: moved(old, at, digest)),
        )

    numbers = sorted(range(ROUNDS), reverse=inverse)
    return aggregate(lit(numbers), symbols, one_round)["value"]
