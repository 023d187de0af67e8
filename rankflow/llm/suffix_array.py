"""A suffix array over one shard's tokens, with vectorized search for batches of queries."""

import numpy as np

_COMPARISON_BATCH_SIZE = 1 << 20


class SuffixArray:
    """A suffix array over non-negative token IDs.

    The last token must be a sentinel that occurs nowhere else, including in queries. A query is a
    slice of a token array, given by its start and length. Negative query tokens never match.
    """

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.order = _sort_suffixes(tokens)

    def longest_matches(
        self, queries: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of each query's longest matching prefix and one of its positions."""
        insert_idx, lcp_before, lcp_after = self._bisect(
            queries, starts, lengths, past_equals=False
        )
        best_idx = np.clip(
            insert_idx - (lcp_before > lcp_after), 0, len(self.order) - 1
        )
        return np.maximum(lcp_before, lcp_after), self.order[best_idx]

    def occurrences(
        self, queries: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index in `order` and the count of each query's full matches."""
        lower_bound, *_ = self._bisect(queries, starts, lengths, past_equals=False)
        upper_bound, *_ = self._bisect(queries, starts, lengths, past_equals=True)
        return lower_bound, upper_bound - lower_bound

    def _bisect(
        self,
        queries: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        past_equals: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's insertion point in `order` and LCP lengths with adjacent suffixes.

        The longest common prefix (LCP) that a query shares with both ends of its search interval
        is not compared again (Manber and Myers, 1993).
        """
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        lcp_low = np.zeros_like(starts)
        lcp_high = np.zeros_like(starts)
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            position = self.order[middle]
            start = starts[active]
            length = lengths[active]
            lcp = np.minimum(lcp_low[active], lcp_high[active])
            lcp += self._common(position + lcp, queries, start + lcp, length - lcp)
            is_smaller = self.tokens[position + lcp] < queries.take(
                start + lcp, mode="clip"
            )
            go_right = np.where(lcp == length, past_equals, is_smaller)
            low[active[go_right]], lcp_low[active[go_right]] = (
                middle[go_right] + 1,
                lcp[go_right],
            )
            high[active[~go_right]], lcp_high[active[~go_right]] = (
                middle[~go_right],
                lcp[~go_right],
            )
        return low, lcp_low, lcp_high

    def _common(
        self,
        positions: np.ndarray,
        queries: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Compute longest common prefix lengths, comparing tokens in doubling strides."""
        lcp = np.zeros_like(starts)
        active = np.flatnonzero(lengths)
        stride = 1
        while len(active):
            offsets = lcp[active, None] + np.arange(stride)
            suffix_tokens = self.tokens.take(
                positions[active, None] + offsets, mode="clip"
            )
            mismatches = suffix_tokens != queries.take(
                starts[active, None] + offsets, mode="clip"
            )
            has_mismatch = mismatches.any(axis=1)
            lcp[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
            active = active[~has_mismatch & (lcp[active] < lengths[active])]
            stride = min(2 * stride, 1 + _COMPARISON_BATCH_SIZE // (1 + len(active)))
        return np.minimum(lcp, lengths)


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, skipping those whose rank is already final."""
    order = np.arange(len(tokens))
    active = np.arange(len(tokens))
    rank = tokens.astype(np.int64)
    base = max(len(tokens), int(tokens.max()) + 1)
    prefix_len = 1
    while len(active):
        positions = order[active]
        keys = rank[positions] * base + rank.take(positions + prefix_len, mode="clip")
        sort_idx = np.argsort(keys)
        positions = positions[sort_idx]
        keys = keys[sort_idx]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[active] = positions
        rank[positions] = np.maximum.accumulate(
            np.where(is_group_start[:-1], active, 0)
        )
        active = active[~(is_group_start[:-1] & is_group_start[1:])]
        prefix_len *= 2
    return order
