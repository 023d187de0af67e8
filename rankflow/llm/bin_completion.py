"""Bin packing by bin completion; see Korf, "A New Algorithm for Optimal Bin Packing" (2002).

The search fills one bin at a time, starting with the largest remaining item. It branches on the
undominated completions, fullest first, and prunes branches that waste too much to beat the best
known packing. Items of equal size are interchangeable, so only counts per size are tracked.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

Bin = tuple[int, ...]


def complete_bins(sizes: Iterable[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack items of size 1 to ``capacity`` into the fewest bins found within ``max_steps``.

    The result is optimal if the search completes, and never worse than best-fit decreasing.
    """
    return _BranchAndBoundSearch(Counter(sizes), capacity, max_steps).run()


def best_fit_decreasing(counts: Counter, capacity: int) -> list[Bin]:
    """Place each item, largest first, into the fullest bin that has space for it."""
    bins_by_space: dict[int, list[list[int]]] = defaultdict(list)
    free_spaces: list[int] = []
    for size in sorted(counts.elements(), reverse=True):
        index = bisect_left(free_spaces, size)
        if index == len(free_spaces):
            space, items = capacity, []
        else:
            space, items = free_spaces[index], bins_by_space[free_spaces[index]].pop()
            if not bins_by_space[space]:
                del free_spaces[index]
        items.append(size)
        if not bins_by_space[space - size]:
            insort(free_spaces, space - size)
        bins_by_space[space - size].append(items)
    return [tuple(items) for bins in bins_by_space.values() for items in bins]


def bin_count_lower_bound(counts: Counter, capacity: int) -> int:
    """Return a lower bound on the bin count, including unavoidable waste next to large items."""
    waste = carry = 0
    for space in range((capacity + 1) // 2):
        carry += space * (counts[space] - counts[capacity - space])
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
    return -(
        -(sum(size * copies for size, copies in counts.items()) + waste) // capacity
    )


class _BranchAndBoundSearch:
    """Depth-first branch-and-bound search, where ``path`` holds the bins filled so far."""

    def __init__(self, counts: Counter, capacity: int, max_steps: int) -> None:
        self.counts = counts
        self.capacity = capacity
        self.steps_left = max_steps
        self.sizes = sorted(counts)
        self.size_bits = sum(1 << size for size in counts)
        self.volume = sum(counts.elements())
        self.path: list[Bin] = []
        self.best = best_fit_decreasing(counts, capacity)

    def run(self) -> list[Bin]:
        lower_bound = bin_count_lower_bound(self.counts, self.capacity)
        branches = [self._bins_around_largest()]
        best_fit_threshold = self.volume // 2
        while branches and len(self.best) > lower_bound and self.steps_left > 0:
            completed_bin = next(branches[-1], None)
            if completed_bin is None:
                branches.pop()
                self._put_back(self.path.pop() if self.path else ())
                continue
            self._take(completed_bin)
            self.path.append(completed_bin)
            if self.volume <= best_fit_threshold:
                self._finish_by_best_fit()
                best_fit_threshold = self.volume // 2
            branches.append(self._bins_around_largest())
        self._finish_by_best_fit()
        return self.best

    def _finish_by_best_fit(self) -> None:
        self.best = min(
            self.best,
            self.path + best_fit_decreasing(self.counts, self.capacity),
            key=len,
        )

    def _affordable_waste(self) -> int:
        """Return the maximum space the remaining bins can waste and still beat the best packing."""
        return (len(self.best) - 1 - len(self.path)) * self.capacity - self.volume

    def _bins_around_largest(self) -> Iterator[Bin]:
        if not self.sizes:
            return
        largest = self.sizes[-1]
        self._take([largest])
        for waste in range(self.capacity - largest + 1):
            if waste + largest > self._affordable_waste() or self.steps_left <= 0:
                break
            self.steps_left -= 1
            for completion in self._fillings(self.capacity - largest - waste):
                if not self._is_dominated(completion, waste):
                    self._put_back([largest])
                    yield (largest, *completion)
                    self._take([largest])
        self._put_back([largest])

    def _fillings(self, total: int) -> Iterator[Bin]:
        """Yield the subsets of remaining items that sum to ``total``.

        Subsets with fewer, larger items come first, which saves small items for smaller gaps.
        """
        if total == 0:
            yield ()
        elif self.sizes:
            for count in range(-(-total // self.sizes[-1]), total // self.sizes[0] + 1):
                yield from self._subsets(total, count, 1)

    def _subsets(self, total: int, count: int, min_size: int) -> Iterator[Bin]:
        """Yield subsets of ``count`` remaining items, each >= ``min_size``, summing to ``total``."""
        self.steps_left -= 1
        start = bisect_left(
            self.sizes, max(min_size, total - (count - 1) * self.sizes[-1])
        )
        for size in reversed(
            self.sizes[start : bisect_right(self.sizes, total // count)]
        ):
            if size * count == total and self.counts[size] >= count:
                yield (size,) * count
            for copies in range(1, min(self.counts[size], count - 1) + 1):
                if self.steps_left <= 0:
                    return
                for larger in self._subsets(
                    total - copies * size, count - copies, size + 1
                ):
                    yield larger + (size,) * copies

    def _is_dominated(self, items: Bin, waste: int) -> bool:
        """Return whether one excluded item could replace a (possibly empty) subset of ``items``."""
        self.steps_left -= len(items)
        single_sums = multi_sums = (
            0  # Bitsets: bit s is set if one item, or several, sum to s
        )
        for size in items:
            multi_sums |= (multi_sums | single_sums) << size
            single_sums |= 1 << size
        larger_sizes = (1 | single_sums | multi_sums) << 1 if waste else 0
        covered = 1
        while covered < waste:
            larger_sizes |= larger_sizes << min(covered, waste - covered)
            covered *= 2
        exhausted = sum(
            1 << size for size in set(items) if items.count(size) == self.counts[size]
        )
        return bool((multi_sums | larger_sizes) & self.size_bits & ~exhausted)

    def _take(self, items: Iterable[int]) -> None:
        for size in items:
            self.counts[size] -= 1
            self.volume -= size
            if not self.counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]
                self.size_bits ^= 1 << size

    def _put_back(self, items: Iterable[int]) -> None:
        for size in items:
            if not self.counts[size]:
                insort(self.sizes, size)
                self.size_bits ^= 1 << size
            self.counts[size] += 1
            self.volume += size
