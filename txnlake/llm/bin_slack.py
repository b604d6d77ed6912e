"""Minimum bin slack (MBS) bin packing over a histogram of lengths.

See Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem" (1999).
Two refinements come from Fleszar and Hindi (2002): each bin is seeded with the longest remaining
piece, which is the hardest to place later, and packing is retried with a small slack allowance.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

# Slack allowed in each attempt, as a fraction of bin capacity. The first attempt allows none.
_SLACK_FRACTIONS = (0, 1 / 1024, 1 / 512, 1 / 256, 1 / 128, 1 / 64, 1 / 32)


class BinPattern(NamedTuple):
    """A layout shared by ``bins`` bins. ``pieces`` maps length to count, longest first."""

    pieces: dict[int, int]
    bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return the zero-slack packing, unless allowing some slack uses fewer bins.

    Filling the first bins completely can use up the short pieces that later bins need.
    """
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    plans_by_bin_count = {}
    for slack_fraction in _SLACK_FRACTIONS:
        plan = list(fill_bins(histogram, capacity, int(slack_fraction * capacity)))
        plans_by_bin_count.setdefault(sum(pattern.bins for pattern in plan), plan)
        if lower_bound in plans_by_bin_count:
            break
    return plans_by_bin_count[min(plans_by_bin_count)]


def fill_bins(
    histogram: Mapping[int, int], capacity: int, slack: int = 0
) -> Iterator[BinPattern]:
    """Yield bin patterns that pack exactly the pieces in ``histogram`` (length to count).

    Removing pieces never makes a fuller combination possible, so each pattern is repeated until
    its pieces run out. Running time therefore depends on ``capacity``, not on the counts.
    """
    available = Counter(histogram)
    if any(not 0 < length <= capacity for length in available):
        raise ValueError(f"every length must be from 1 to {capacity}")
    for longest in sorted(available, reverse=True):
        while available[longest]:
            available[longest] -= 1
            pieces = solve_subset_sum(available, capacity - longest, slack)
            available[longest] += 1
            pieces[longest] += 1
            num_bins = min(
                available[length] // count for length, count in pieces.items()
            )
            available.subtract(
                {length: count * num_bins for length, count in pieces.items()}
            )
            yield BinPattern(dict(sorted(pieces.items(), reverse=True)), num_bins)


def solve_subset_sum(
    available: Mapping[int, int], capacity: int, slack: int = 0
) -> Counter[int]:
    """Return the pieces with the largest sum within ``capacity``, avoiding short pieces on ties.

    Bit ``s`` of the bitset is set if the lengths seen so far can sum to ``s``. Shorter lengths are
    tried only until a sum is within ``slack`` of ``capacity``.
    """
    capacity_mask = (2 << capacity) - 1
    reachable, history = 1, []
    for length in filter(available.get, range(capacity, 0, -1)):
        history.append((length, reachable))
        for _ in range(min(available[length], capacity // length)):
            reachable |= (reachable << length) & capacity_mask
        if reachable.bit_length() > capacity - slack:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected
