"""Bin packing by large-item matching and best fit, computed on a histogram of item lengths.

Items of equal length are interchangeable, so a packing can be expressed as *patterns*: the number
of bins holding each combination of lengths. Each step either exhausts a length or updates a whole
pattern, so the plan's size depends on the capacity rather than the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Pattern(NamedTuple):
    """A group of ``bins`` with the same free space (``gap``) and (length, item count) ``runs``."""

    gap: int
    bins: int
    runs: tuple[tuple[int, int], ...] = ()

    def adding(self, num_bins: int, length: int, items_per_bin: int) -> "Pattern":
        """Return a pattern for ``num_bins`` of these bins with a run of items appended to each."""
        return Pattern(
            self.gap - length * items_per_bin,
            num_bins,
            (*self.runs, (length, items_per_bin)),
        )


class Slot(NamedTuple):
    """The placement of items of one ``length`` with ranks in [``first_rank``, ``end_rank``).

    The items fill consecutive sequences from ``first_sequence``, with ``per_sequence`` items in
    each, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_patterns(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack ``counts[length]`` items of each length into bins of the given capacity."""
    large_counts = {
        length: count for length, count in counts.items() if 3 * length > capacity
    }
    patterns = sorted(_pair_large_items(Counter(large_counts), capacity))
    for length in sorted(counts.keys() - large_counts.keys(), reverse=True):
        _pack_best_fit(patterns, length, counts[length], capacity)
    return patterns


def plan_slots(patterns: list[Pattern]) -> Iterator[Slot]:
    """Yield slots that map item ranks within each length to bin ids, both zero-based."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, items_per_bin in pattern.runs:
            end_rank = next_rank[length] + pattern.bins * items_per_bin
            yield Slot(
                length, next_rank[length], end_rank, sequence_id, items_per_bin, offset
            )
            next_rank[length] = end_rank
            offset += length * items_per_bin
        sequence_id += pattern.bins


def _pair_large_items(remaining: Counter[int], capacity: int) -> Iterator[Pattern]:
    """Greedily pair the longest item with the longest that still fits, at most two per bin."""
    lengths = sorted(remaining, reverse=True)
    for length in lengths:
        base_pattern = Pattern(capacity, 0).adding(0, length, 1)
        for other_length in (n for n in lengths if n <= min(length, base_pattern.gap)):
            num_pairs = (
                remaining[length] // 2
                if other_length == length
                else min(remaining[length], remaining[other_length])
            )
            if num_pairs:
                yield base_pattern.adding(num_pairs, other_length, 1)
                remaining[length] -= num_pairs
                remaining[other_length] -= num_pairs
            if not remaining[length]:
                break
        if remaining[length]:
            yield base_pattern._replace(bins=remaining.pop(length))


def _pack_best_fit(
    patterns: list[Pattern], length: int, count: int, capacity: int
) -> None:
    """Place each of ``count`` items in its best-fit bin, opening a new bin if none has room."""
    while count:
        best_idx = bisect_left(patterns, (length,))
        best_fit = (
            patterns.pop(best_idx)
            if best_idx < len(patterns)
            else Pattern(capacity, count)
        )
        # A bin that receives an item remains the best fit for the next one while it has room.
        items_per_bin = min(best_fit.gap // length, count)
        num_bins = min(best_fit.bins, count // items_per_bin)
        insort(patterns, best_fit.adding(num_bins, length, items_per_bin))
        if best_fit.runs and num_bins < best_fit.bins:
            insort(patterns, best_fit._replace(bins=best_fit.bins - num_bins))
        count -= num_bins * items_per_bin
