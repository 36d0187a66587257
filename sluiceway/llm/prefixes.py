"""Build shingle sets and k-wise token signatures for prefix filtering.

Tokens are sorted by ascending frequency. Each rare token is a signature on its own. More frequent tokens are divided
into frequency classes, each hash-partitioned into groups, and a signature is a combination of ``k`` tokens from one
group: two for frequent tokens and three for the most frequent. Sets with no signature in common share fewer than ``k``
tokens per group, so each additional token in a group guarantees one more mismatch. The prefix is extended until the
mismatches make the threshold unreachable (Wang et al., "Local Similarity Search for Unstructured Text", 2016).
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from sluiceway.llm.arrays import (
    combine,
    find_equal_runs,
    mix64,
    lengths_to_offsets,
    run_indices,
    ranges,
)
from sluiceway.llm.text import WordIndex, rolling_hashes

# A token stores its frequency level in the top byte and its shingle hash in the rest, so tokens sort rarest first.
_LEVEL_SHIFT = 56


def quantize_counts(counts: np.ndarray | float) -> np.ndarray:
    """Quantize counts to one byte on a log scale, with eight levels per doubling."""
    return np.minimum(
        8 * np.log2(np.float32(1) + np.asarray(counts, np.float32)), 255
    ).astype(np.uint8)


def shingle_hashes(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the count per text. A non-empty text shorter than ``n_words`` is one shingle."""
    words = WordIndex.of(texts, lower=True)
    counts = words.counts
    # Pad short texts to the shingle length with a sentinel that no word hashes to.
    padding = np.where(counts > 0, np.maximum(n_words - counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    n_shingles = np.maximum(counts + padding - n_words + 1, 0)
    return (
        mix64(
            rolling_hashes(hashes, n_words)[
                ranges(lengths_to_offsets(counts + padding)[:-1], n_shingles)
            ]
        ),
        n_shingles,
    )


def distinct_sorted(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each run of ``counts`` values, returning the sets and their sizes. Mutates ``values``."""
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return values[unique_idx], np.diff(np.searchsorted(unique_idx, offsets))


@dataclass(frozen=True)
class PrefixScheme:
    """Prefix-filter signature scheme for a Jaccard similarity threshold.

    Tokens above ``pair_level`` are combined in pairs, and tokens above ``triple_level`` in triples.
    """

    threshold: Fraction
    pair_level: int
    triple_level: int

    @staticmethod
    def tokens(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Encode shingle hashes as tokens, given the frequency level of each bucket in a hashed counter table."""
        return (
            levels[(hashes & len(levels) - 1).view(np.int64)].astype(np.uint64)
            << _LEVEL_SHIFT
            | hashes >> 8
        )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for each set size, which is also the minimum size of a similar set."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def sign(
        self, tokens: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Generate signatures for sorted sets. Returns set indices, signatures and maximum candidate sizes.

        Any two similar sets share a signature for which neither exceeds the other's maximum candidate size.
        """
        # Larger sets need more groups, but both sets in a pair need the same count, so use the smaller set's tier.
        own_tier = _size_tier(sizes)
        min_tier = _size_tier(self.least_overlap(sizes))
        offsets = lengths_to_offsets(sizes)
        tier_results = []
        for tier_delta in range(int((own_tier - min_tier).max(initial=0)) + 1):
            set_idx = np.flatnonzero(own_tier - tier_delta >= min_tier)
            local_idx, signatures, mismatches = self._sign_in_tier(
                tokens, offsets[set_idx], sizes[set_idx], own_tier[set_idx] - tier_delta
            )
            tier_results.append((set_idx[local_idx], signatures, mismatches))
        set_idx, signatures, mismatches = map(np.concatenate, zip(*tier_results))
        order = np.lexsort([mismatches, signatures, set_idx])
        order = order[find_equal_runs(set_idx[order], signatures[order])[0]]
        set_idx, signatures, max_overlap = (
            set_idx[order],
            signatures[order],
            sizes[set_idx[order]] - mismatches[order],
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            set_idx,
            signatures,
            max_overlap * (numerator + denominator) // numerator - sizes[set_idx],
        )

    def _sign_in_tier(
        self,
        tokens: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        tiers: np.ndarray,
    ):
        max_mismatches = sizes - self.least_overlap(sizes)
        min_size = np.left_shift(1, tiers)
        min_overlap = self.least_overlap(min_size)
        # A pair group and a triple group hold three tokens that imply no mismatch; these must not exceed the overlap.
        n_groups = np.minimum(min_size - min_overlap + 1, (min_overlap - 1) // 3)
        prefix_lengths = np.minimum(sizes, max_mismatches + 1 + 3 * n_groups)
        tokens = tokens[ranges(starts, prefix_lengths)]
        set_idx = run_indices(prefix_lengths)

        levels = tokens >> _LEVEL_SHIFT
        n_groups = n_groups[set_idx]
        k = np.where(
            n_groups > 0,
            1 + (levels > self.pair_level) + (levels > self.triple_level),
            1,
        )
        group = ((tokens & 0xFFFFFFFF).view(np.int64) * n_groups >> 32) * (k > 1)
        keys = set_idx << 34 | k << 32 | group
        group_order = np.argsort(keys, kind="stable")
        group_starts, group_sizes = find_equal_runs(keys[group_order])
        sorted_pos = np.empty_like(group_order)
        rank_in_group = np.empty_like(group_order)
        sorted_pos[group_order] = np.arange(len(tokens))
        rank_in_group[group_order] = ranges(np.zeros_like(group_starts), group_sizes)

        completes_signature = rank_in_group >= k - 1
        cumulative_mismatches = lengths_to_offsets(completes_signature)
        mismatches = (
            cumulative_mismatches[:-1]
            - cumulative_mismatches[lengths_to_offsets(prefix_lengths)[:-1]][set_idx]
        )
        last_idx = np.flatnonzero(
            completes_signature & (mismatches <= max_mismatches[set_idx])
        )

        single_idx = last_idx[k[last_idx] == 1]
        last_idx = last_idx[k[last_idx] > 1]
        token_idx = [single_idx]
        signatures = [tokens[single_idx]]
        for size, rank in sorted(
            set(zip(k[last_idx].tolist(), rank_in_group[last_idx].tolist()))
        ):
            selected_idx = last_idx[
                (k[last_idx] == size) & (rank_in_group[last_idx] == rank)
            ]
            lookbacks = np.array(
                [
                    (0, *steps)
                    for steps in itertools.combinations(range(1, rank + 1), size - 1)
                ]
            )
            token_combos = tokens[
                group_order[sorted_pos[selected_idx, None, None] - lookbacks]
            ]
            token_idx.append(np.repeat(selected_idx, len(lookbacks)))
            signatures.append(
                combine(
                    mix64(token_combos).sum(axis=2).ravel(),
                    tiers[set_idx[token_idx[-1]]].astype(np.uint64),
                )
            )
        token_idx = np.concatenate(token_idx)
        return set_idx[token_idx], np.concatenate(signatures), mismatches[token_idx]


def _size_tier(sizes: np.ndarray) -> np.ndarray:
    """Return ``floor(log2(size))`` for each size, treating zero as one."""
    return np.frexp(np.maximum(sizes, 1))[1].astype(np.int64) - 1
