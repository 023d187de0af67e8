"""The few numerical steps that run in numpy inside tasks, each on input of bounded size."""

import math
import sys

import numpy as np
from pyspark import cloudpickle

# Tasks receive these functions by value, so the executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_random_walk_scores(
    ranks: np.ndarray, steps: int, jump: float
) -> np.ndarray:
    """Where a walk towards better-ranked SPUs ends, for many lists of one length at once.

    ``ranks`` is indexed by ranking, list and SPU. The result is indexed by list and SPU.
    """
    rankings, _, n = ranks.shape
    order = np.argsort(ranks, axis=2, kind="stable")
    place = np.argsort(order, axis=2)
    ascending = np.take_along_axis(ranks, order, axis=2)
    opens_tie = np.diff(ascending, axis=2, prepend=-1) != 0
    closes_tie = np.diff(ascending, axis=2, append=-1) != 0
    tie_start = np.maximum.accumulate(np.where(opens_tie, np.arange(n), 0), axis=2)
    tie_end = np.minimum.accumulate(
        np.where(closes_tie, np.arange(n), n)[..., ::-1], axis=2
    )
    beaten_by = np.take_along_axis(tie_start, place, axis=2).sum(axis=0)
    last_equal = np.take_along_axis(tie_end[..., ::-1], place, axis=2)

    scores = np.full(ranks.shape[1:], 1 / n)
    for _ in range(steps):
        so_far = np.take_along_axis(scores[None], order, axis=2).cumsum(axis=2)
        worse = (so_far[..., -1:] - np.take_along_axis(so_far, last_equal, axis=2)).sum(
            axis=0
        )
        scores = jump / n + (1 - jump) * (
            scores + (worse - scores * beaten_by) / (rankings * n)
        )
    return scores


def bootstrap_mean_quantiles(
    values: np.ndarray, shares: list[float], draws: int
) -> np.ndarray:
    """Quantiles of the mean when as many values are drawn again with replacement."""
    picks = np.random.default_rng(len(values)).integers(
        len(values), size=(draws, len(values))
    )
    return np.quantile(values[picks].mean(axis=1), shares, method="inverted_cdf")


def sample_footrule_distances(
    ranks: np.ndarray, ties: np.ndarray, draws: int, seed: int
) -> np.ndarray:
    """Sorted sums of |place - rank| when the places 1..n are dealt at random to n rows.

    ``ties`` says how many rows have each of the ``ranks``. Only the places of the rows outside the
    most common rank have to be drawn.
    """
    n = int(ties.sum())
    common = int(ranks[ties.argmax()])
    others = np.repeat(ranks, np.where(ranks == common, 0, ties))
    random = np.random.default_rng([n, len(others), seed])
    # With evenly drawn shares, all ways to leave the other places between these are equally likely.
    skipped = random.multinomial(
        n - len(others), random.dirichlet(np.ones(len(others) + 1), draws)
    )
    places = random.permuted(np.cumsum(skipped[:, :-1] + 1, axis=1), axis=1)
    all_common = math.comb(common, 2) + math.comb(n - common + 1, 2)
    return np.sort(
        all_common + (np.abs(places - others) - np.abs(places - common)).sum(axis=1)
    )
