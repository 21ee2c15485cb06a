"""Pack items into fixed-size bins from a length histogram, using minimum bin slack.

Based on Gupta and Ho (1999), seeding each bin with the longest item as in Fleszar and Hindi (2002).
Each packing pattern is repeated while enough items remain, which consumes at least half the items
of one of its lengths. Plan size therefore depends on the capacity and barely grows with item count.
"""

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class PlacementRun(NamedTuple):
    """Placement of the items of one `length` with ranks in [`first_rank`, `end_rank`).

    Positions are offsets into the concatenation of all bins. The first item starts at `position`
    and the next ones at the same offset in subsequent bins. After `windows` items, placement wraps
    around to the run's first bin, with the offset advanced by `length`.
    """

    length: int
    first_rank: int
    end_rank: int
    position: int
    windows: int


def plan_runs(
    histogram: Mapping[int, int], capacity: int, max_slack: int
) -> list[PlacementRun]:
    """Plan the placement of all items in `histogram`, a map of length (1 to `capacity`) to count.

    Items with no pattern that fills a bin to within `max_slack` are concatenated after the last
    bin, where they may cross bin boundaries.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    runs, overflow, position = [], {}, 0
    while remaining:
        seed_length = next(iter(remaining))
        pattern = find_closest_fill(
            {**remaining, seed_length: remaining[seed_length] - 1},
            capacity - seed_length,
        ) + Counter([seed_length])
        if capacity - sum(pattern.elements()) > max_slack:
            overflow[seed_length] = remaining.pop(seed_length)
            continue
        num_bins = min(
            remaining[length] // items_per_bin
            for length, items_per_bin in pattern.items()
        )
        offset = 0
        for length, items_per_bin in sorted(pattern.items(), reverse=True):
            rank = histogram[length] - remaining[length]
            runs.append(
                PlacementRun(
                    length,
                    rank,
                    rank + items_per_bin * num_bins,
                    position + offset,
                    num_bins,
                )
            )
            offset += items_per_bin * length
            remaining[length] -= items_per_bin * num_bins
            if not remaining[length]:
                del remaining[length]
        position += num_bins * capacity
    for length, count in overflow.items():
        runs.append(
            PlacementRun(
                length, histogram[length] - count, histogram[length], position, 1
            )
        )
        position += count * length
    return runs


def find_closest_fill(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of lengths from `length_counts` with the largest sum up to `capacity`.

    Solves bounded subset sum with a bitset, where bit n is set if the sum n is reachable. Lengths
    are tried in iteration order until an exact fit is found, so passing the longest first saves
    short items for later gaps.
    """
    capacity_mask = (2 << capacity) - 1
    reachable, steps = 1, []
    for length, count in length_counts.items():
        if length > capacity:
            continue
        steps.append((length, reachable))
        for _ in range(min(count, capacity // length)):
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break

    total = reachable.bit_length() - 1
    pattern = Counter()
    for length, prev_reachable in reversed(steps):
        while not prev_reachable >> total & 1:
            total -= length
            pattern[length] += 1
    return pattern
