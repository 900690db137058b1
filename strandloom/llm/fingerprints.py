"""Short fingerprints from which the Jaccard similarity of two texts can be estimated, in built-in functions alone.

The method is one-permutation hashing (Li, Owen and Zhang 2012) with optimal densification (Shrivastava 2017),
stored as b-bit values (Li and König 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    bit_count,
    coalesce,
    concat,
    format_string,
    get,
    greatest,
    lit,
    lower,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from strandloom.llm.columns import bind_once, typed_literal, text_or_empty, total, words

_HASH_BITS = 62
_DIRECT_PROBES = 12


@dataclass(frozen=True)
class MinHasher:
    """Makes and compares fingerprints of `n_bins` values of `bits` bits each, packed into 64-bit integers."""

    shingle_words: int = 5
    n_bins: int = 256
    bits: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.bits not in (1, 2, 4, 8)
            or self.n_bins < 1
            or self.n_bins * self.bits % 64
        ):
            raise ValueError(
                "Shingles need a word, and values of 1, 2, 4 or 8 bits must fill whole 64-bit integers."
            )

    def fingerprint(self, text: Column) -> Column:
        """The fingerprint of the shingles of a whole text, in lower case. `text` must not be null."""
        hashes = bind_once(words(lower(text)), self._shingle_hashes)
        return bind_once(
            bind_once(self._bin_minima(hashes), self._densified), self._packed
        )

    def likeness(self, one: Column, other: Column) -> Column:
        """The Jaccard similarity that two fingerprints suggest, from 0 to 1, less what few bits agree by chance."""
        lowest_bits = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def n_unequal(difference: Column) -> Column:
            shifted = (
                shiftrightunsigned(difference, shift) for shift in range(self.bits)
            )
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(lowest_bits)
            )

        agreement = (
            1
            - total(zip_with(one, other, lambda a, b: n_unequal(a.bitwiseXOR(b))))
            / self.n_bins
        )
        chance = 2.0**-self.bits
        return greatest((agreement - chance) / (1 - chance), lit(0.0))

    def _shingle_hashes(self, found: Column) -> Column:
        def odd_hash(start: Column) -> Column:
            shingle = (
                get(found, start + offset) for offset in range(self.shingle_words)
            )
            return shiftrightunsigned(
                xxhash64(lit(self.seed), *shingle), 64 - _HASH_BITS
            ).bitwiseOR(1)

        return transform(
            sequence(lit(0), greatest(size(found) - self.shingle_words, lit(0))),
            odd_hash,
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """The least hash in each bin, or null. Even fences are sorted in among the odd hashes, to mark the bins."""
        width = (1 << _HASH_BITS) // self.n_bins // 2 * 2 + 2
        fences = typed_literal(
            [number * width for number in range(self.n_bins + 1)], "array<bigint>"
        )
        after_fences = bind_once(
            sort_array(concat(hashes, fences)),
            lambda ordered: F.filter(
                ordered, lambda _, i: get(ordered, i - 1).bitwiseAND(1) == 0
            ),
        )
        return transform(
            after_fences,
            lambda value: when(value.bitwiseAND(1) == 1, shiftright(value, 1)),
        )

    def _densified(self, minima: Column) -> Column:
        """Each empty bin borrows from the first filled bin in a random order of its own, the same for all texts.

        That order starts with direct probes and goes on through all bins by a hashed rank, so it always ends. What
        is borrowed is hashed with the borrower's number. Otherwise two tiny texts that agree by chance in the low
        bits of one value would agree in all.
        """
        filled = F.filter(
            sequence(lit(0), lit(self.n_bins - 1)),
            lambda number: minima[number].isNotNull(),
        )

        def borrowed(number: Column, lenders: Column) -> Column:
            probes = (
                pmod(xxhash64(number, lit(-1 - n)), lit(self.n_bins))
                for n in range(_DIRECT_PROBES)
            )
            ranked = transform(
                lenders,
                lambda lender: struct(xxhash64(number, lender), lender.alias("lender")),
            )
            value = coalesce(
                *(minima[probe] for probe in probes),
                minima[array_min(ranked)["lender"]]
            )
            return xxhash64(number, value)

        return bind_once(
            filled,
            lambda lenders: transform(
                minima, lambda own, i: coalesce(own, borrowed(i, lenders))
            ),
        )

    def _packed(self, values: Column) -> Column:
        per_integer = 64 // self.bits

        def append(packed: Column, number: Column) -> Column:
            return shiftleft(packed, self.bits).bitwiseOR(
                values[number].bitwiseAND((1 << self.bits) - 1)
            )

        return transform(
            sequence(lit(0), lit(self.n_bins - 1), lit(per_integer)),
            lambda first: aggregate(
                sequence(first, first + per_integer - 1), lit(0).cast("long"), append
            ),
        )


def with_fingerprint(docs: DataFrame, hasher: MinHasher = MinHasher()) -> DataFrame:
    """Add `fingerprint`, an array of integers that is as long for an empty text as for a very long one.

    A text of fewer words than a shingle is one shingle. So all texts without words, null included, have the same
    fingerprint, which is unlike any other. Rows are hashed one by one, without a shuffle: equal texts get equal
    fingerprints, and an empty table gives an empty one. The result replaces a column of the same name.
    """
    return docs.withColumn("fingerprint", hasher.fingerprint(text_or_empty()))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """A fingerprint as lower-case hexadecimal text."""
    return array_join(
        transform(fingerprint, lambda packed: format_string("%016x", packed)), ""
    )
