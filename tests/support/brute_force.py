"""Unoptimised reference implementations that follow the model definitions directly."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import numpy as np


def group_rows(rows: Iterable[tuple], n_keys: int) -> dict[tuple, list[tuple]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[:n_keys]].append(row[n_keys:])
    return groups


def random_walk_distribution(ranks: Sequence[tuple], steps: int) -> np.ndarray:
    """Return the final random walk distribution over rank triples, using the full transition matrix."""
    rank_matrix = np.array(
        [[np.inf if rank is None else rank for rank in row] for row in ranks]
    )
    n = len(rank_matrix)
    move_probs = (rank_matrix[None, :, :] < rank_matrix[:, None, :]).sum(axis=2) / (
        3 * n
    )
    transitions = 0.15 / n + 0.85 * (move_probs + np.diag(1 - move_probs.sum(axis=1)))
    return np.full(n, 1 / n) @ np.linalg.matrix_power(transitions, steps)


def min_footrule_cost(ranks: Sequence[tuple]) -> int:
    """Return the minimum footrule cost, assigning each row via its shortest augmenting path."""
    n = len(ranks)
    cost = np.abs(np.array(ranks)[:, :, None] - np.arange(1, n + 1)).sum(axis=1)
    assignment = np.full(n, -1)
    for row in range(n):
        distance, predecessor, occupied = (
            cost[row].copy(),
            np.full(n, -1),
            np.flatnonzero(assignment >= 0),
        )
        while len(occupied):
            path_costs = (
                cost[assignment[occupied]]
                + (distance[occupied] - cost[assignment[occupied], occupied])[:, None]
            )
            if not (improved := path_costs.min(axis=0) < distance).any():
                break
            distance[improved] = path_costs.min(axis=0)[improved]
            predecessor[improved] = occupied[path_costs.argmin(axis=0)][improved]
        position = min(
            np.flatnonzero(assignment < 0), key=lambda candidate: distance[candidate]
        )
        while predecessor[position] >= 0:
            assignment[position], position = (
                assignment[predecessor[position]],
                predecessor[position],
            )
        assignment[position] = row
    return int(cost[assignment, np.arange(n)].sum())


def fit_strengths(rankings: Sequence[Sequence[tuple]], iterations: int) -> list[tuple]:
    """Fit Plackett-Luce strengths to lists of (spu, total) and return (spu, lists, wins, strength)."""
    appearances = Counter(spu for rows in rankings for spu, _ in rows)
    winners = [
        [row for row in rows if any(row[1] > t for _, t in rows)] for rows in rankings
    ]
    wins = Counter(spu for rows in winners for spu, _ in rows)
    strength = dict.fromkeys(appearances, 1.0)
    for _ in range(iterations):
        denominators = Counter()
        for rows, winning_rows in zip(rankings, winners):
            for _, winning_total in winning_rows:
                choice_set = [spu for spu, total in rows if total <= winning_total]
                denominators.update(
                    dict.fromkeys(
                        choice_set, 1 / sum(strength[spu] for spu in choice_set)
                    )
                )
        strength = {spu: (1 + wins[spu]) / (1 + denominators[spu]) for spu in strength}
    return [(spu, appearances[spu], wins[spu], strength[spu]) for spu in strength]


def fit_slot_biases(cells: Sequence[tuple], iterations: int) -> list[tuple]:
    """Return (slot, impressions, clicks, bias) fitted to cells of (item, slot, impressions, clicks)."""

    def update_factors(axis: int, fixed_factors: dict) -> dict:
        clicks, expected = Counter(), Counter()
        for cell in cells:
            clicks[cell[axis]] += cell[3]
            expected[cell[axis]] += cell[2] * fixed_factors[cell[1 - axis]]
        return {
            key: clicks[key] / total if total else 0.0
            for key, total in expected.items()
        }

    factors = {cell[1]: 1.0 for cell in cells}
    for _ in range(iterations):
        factors = update_factors(1, update_factors(0, factors))
    return [
        (
            slot,
            sum(cell[2] for cell in cells if cell[1] == slot),
            sum(cell[3] for cell in cells if cell[1] == slot),
            factor / factors[1] if factors.get(1) else None,
        )
        for slot, factor in factors.items()
    ]


def permutation_p_value(ranks: Sequence[tuple], n_permutations: int = 20_000) -> float:
    """For (r1, r2) rows, return the fraction of random r1 permutations at least as close to r2 as r1."""
    r1, r2 = np.array(ranks).T
    permutations = np.random.default_rng(7).permuted(
        np.tile(r1, (n_permutations, 1)), axis=1
    )
    return float(
        np.mean(np.abs(permutations - r2).sum(axis=1) <= np.abs(r1 - r2).sum())
    )
