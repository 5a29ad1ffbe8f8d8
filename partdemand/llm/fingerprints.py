"""Composable fingerprints of turn sequences: those of `a` and `b` determine that of `a + b`.

A fingerprint is a struct of the sequence's `turns` and `chars` counts and a polynomial rolling
`hash` (Karp and Rabin, 1987) with several independent lanes. Fingerprints form a monoid under
`combine`, so a long sequence can be fingerprinted in blocks, and a spliced sequence without
rehashing its text.
"""

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Fingerprints:
    """Builds fingerprints with `lanes` hashes modulo `prime`, whose square must fit in 63 bits."""

    lanes: int = 4
    prime: int = 2**31 - 1

    def empty(self) -> Column:
        """Return the fingerprint of the empty sequence, the identity element for `combine`."""
        return _fingerprint(F.lit(0), F.lit(0), F.lit([0] * self.lanes))

    def of_turn(self, role: Column, text: Column) -> Column:
        hashes = (
            F.pmod(F.xxhash64(F.lit(n), role, text), self.prime)
            for n in range(self.lanes)
        )
        return _fingerprint(F.lit(1), F.length(text), F.array(*hashes))

    def combine(self, prefix: Column, suffix: Column) -> Column:
        """Return the fingerprint of the concatenation of two sequences."""
        shifted = self._shifted(suffix["hash"], prefix["turns"])
        hashes = F.zip_with(prefix["hash"], shifted, lambda a, b: (a + b) % self.prime)
        return _fingerprint(
            prefix["turns"] + suffix["turns"], prefix["chars"] + suffix["chars"], hashes
        )

    def without(self, prefix: Column, combined: Column) -> Column:
        """Return the fingerprint of `combined` without `prefix`, which it must start with."""
        hash_diff = F.zip_with(
            combined["hash"], prefix["hash"], lambda a, b: F.pmod(a - b, self.prime)
        )
        hashes = self._shifted(hash_diff, prefix["turns"], direction=-1)
        return _fingerprint(
            combined["turns"] - prefix["turns"],
            combined["chars"] - prefix["chars"],
            hashes,
        )

    def with_running_product(
        self, df: DataFrame, column: str, window: WindowSpec
    ) -> DataFrame:
        """Add `product`, the fingerprints in `column` combined cumulatively over `window`."""
        current = F.col(column)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        lanes = (
            F.sum(F.col("_placed")[n]).over(running_window) % self.prime
            for n in range(self.lanes)
        )
        product = _fingerprint(
            F.col("_turns"),
            F.sum(current["chars"]).over(running_window),
            F.array(*lanes),
        )
        return (
            df.withColumn("_turns", F.sum(current["turns"]).over(running_window))
            .withColumn(
                "_placed",
                self._shifted(current["hash"], F.col("_turns") - current["turns"]),
            )
            .withColumn("product", product)
            .drop("_turns", "_placed")
        )

    def _shifted(self, hashes: Column, offset: Column, direction: int = 1) -> Column:
        """Multiply each lane by its base raised to `direction * offset`, by repeated squaring."""
        random_bases = (
            random.Random(lane).randrange(2, self.prime) for lane in range(self.lanes)
        )
        bases = F.lit([pow(base, direction, self.prime) for base in random_bases])

        def shift_lane(value: Column, base: Column) -> Column:
            def square_and_multiply(acc: Column, bit: Column) -> Column:
                squared = acc * acc % self.prime
                return F.when(bit == "1", squared * base % self.prime).otherwise(
                    squared
                )

            power = F.aggregate(
                F.split(F.bin(offset), ""), F.lit(1).cast("bigint"), square_and_multiply
            )
            return value * power % self.prime

        return F.when(offset == 0, hashes).otherwise(
            F.zip_with(hashes, bases, shift_lane)
        )


def _fingerprint(n_turns: Column, n_chars: Column, hashes: Column) -> Column:
    return F.struct(
        n_turns.cast("bigint").alias("turns"),
        n_chars.cast("bigint").alias("chars"),
        hashes.cast("array<bigint>").alias("hash"),
    )
