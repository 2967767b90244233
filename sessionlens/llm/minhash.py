"""Compact document fingerprints using one-permutation MinHash and only built-in Spark functions.

Each shingle is hashed once, and the top bits of the hash select its bin (Li, Owen and Zhang, 2012).
Empty bins are filled by optimal densification, which minimizes variance: each one copies the first
non-empty bin in its own random probe sequence (Shrivastava, 2017). Only a few low-order bits of
each bin are stored, and the estimate is corrected for the resulting collisions (Li and König,
2010).

All operations are per row, so fingerprinting needs no shuffle.
"""

import json
from dataclasses import dataclass
from functools import reduce
from itertools import count

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.functions import casing
from sessionlens.llm.corpus import to_hex64, bind_once

# This many probes fill almost every empty bin; only the rest scan their full probe sequence.
_INITIAL_PROBES = 6


@dataclass(frozen=True)
class MinHash:
    """Computes ``n_bins * bits``-bit fingerprints, comparable only under identical settings."""

    shingle_words: int = 5
    n_bins: int = 128
    bits: int = 4

    def __post_init__(self):
        if self.shingle_words < 1 or self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError(
                "a shingle needs a word, and bits must be a power of two up to 32"
            )
        if self.n_bins.bit_count() != 1 or self.n_bins * self.bits < 64:
            raise ValueError(
                "n_bins must be a power of two, and the bins must fill 64 bits"
            )

    def add_fingerprints(self, documents: DataFrame) -> DataFrame:
        """Add a ``fingerprint`` column computed from ``text``, replacing any existing one."""
        return documents.withColumn("fingerprint", self.fingerprint(F.col("text")))

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of the full text as an array of 64-bit integers.

        The text is lowercased and split on ASCII whitespace. A text shorter than ``shingle_words``
        words forms a single shingle, so null, empty and blank texts all have the same fingerprint.
        """
        words = F.array_remove(
            F.split(casing.lower(F.coalesce(text, F.lit(""))), r"\s"), ""
        )
        steps = (self._sorted_hashes, self._bin_minima, self._densified, self._packed)
        return reduce(bind_once, steps, words)

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        lowest_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        mask = F.lit(int.from_bytes(lowest_bits.to_bytes(8), signed=True)).cast("long")

        def count_mismatches(a: Column, b: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(a.bitwiseXOR(b), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda x, y: x.bitwiseOR(y), shifted).bitwiseAND(mask)
            )

        n_mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches),
            F.lit(0),
            lambda total, n: total + n,
        )
        expected_random_mismatches = self.n_bins * (1 - 2.0**-self.bits)
        estimate = 1 - n_mismatches / expected_random_mismatches
        return bind_once(
            estimate, lambda value: F.when(value < 0, 0.0).otherwise(value)
        )

    def probe_paths(self) -> list[list[int]]:
        """Return the hash-based probe sequence of each bin, with duplicate probes removed."""
        paths = []
        for bin_id in range(self.n_bins):
            path, attempts = {}, count()
            while len(path) < self.n_bins:
                path[
                    xxhash.xxh64_intdigest(next(attempts).to_bytes(8), bin_id)
                    % self.n_bins
                ] = None
            paths.append(list(path))
        return paths

    def _sorted_hashes(self, words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
        )
        hashes = F.transform(
            starts, lambda i: F.xxhash64(F.slice(words, i, self.shingle_words))
        )
        return F.sort_array(hashes)

    def _bin_minima(self, hashes: Column) -> Column:
        """Return each bin's minimum (first) hash from sorted ``hashes``, or null if it is empty."""

        def get_bin(value: Column) -> Column:
            return F.shiftright(value, 65 - self.n_bins.bit_length())

        minima = F.filter(
            hashes, lambda h, i: (i == 0) | (get_bin(h) != get_bin(hashes[i - 1]))
        )
        min_by_bin = F.map_from_entries(
            F.transform(minima, lambda h: F.struct(get_bin(h), h))
        )
        half = F.lit(self.n_bins // 2).cast("long")
        bins = F.sequence(-half, half - 1)
        return bind_once(
            min_by_bin, lambda m: F.transform(bins, lambda i: F.try_element_at(m, i))
        )

    def _densified(self, bins: Column) -> Column:
        paths = F.from_json(F.lit(json.dumps(self.probe_paths())), "array<array<int>>")

        def find_first_non_null(path: Column) -> Column:
            return F.get(bins, F.get(F.filter(path, lambda i: bins[i].isNotNull()), 0))

        def fill_bin(bin_min: Column, path: Column) -> Column:
            initial_hit = find_first_non_null(F.slice(path, 1, _INITIAL_PROBES))
            return F.coalesce(bin_min, initial_hit, find_first_non_null(path))

        # Rehash with the bin index so that copies of the same hash collide independently.
        return F.transform(
            F.zip_with(bins, paths, fill_bin), lambda value, i: F.xxhash64(value, i)
        )

    def _packed(self, bins: Column) -> Column:
        bins_per_word = 64 // self.bits

        def append_bits(word: Column, value: Column) -> Column:
            return F.shiftleft(word, self.bits).bitwiseOR(
                value.bitwiseAND(2**self.bits - 1)
            )

        return F.transform(
            F.sequence(F.lit(1), F.lit(self.n_bins), F.lit(bins_per_word)),
            lambda i: F.aggregate(
                F.slice(bins, i, bins_per_word), F.lit(0).cast("long"), append_bits
            ),
        )


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.array_join(F.transform(fingerprint, to_hex64), "")
