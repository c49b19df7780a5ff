"""Gibbs sampling steps for the Pitman-Yor Chinese restaurant process.

Prediction depends on a seating arrangement only through the number of tables ``t`` occupied by each dish's ``c``
customers. Given an auxiliary gamma variable per restaurant and the parent distribution, dishes are independent, and
``t`` has weight ``S(c, t) * rate ** t``, where ``S`` is a generalized Stirling number (Teh 2006). All customers of a
dish can therefore be resampled at once, and each sweep needs only the per-restaurant totals from the previous one.
"""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import pairwise

import numpy as np

from shiftwise.llm import arrays

# Table counts are sampled exactly up to this many customers, and from an asymptotic approximation above it.
MAX_EXACT_CUSTOMERS = 256

_STRENGTH_GRID = np.geomspace(0.1, 100_000, 61)
_log_gamma = np.vectorize(math.lgamma, otypes=[float])


@lru_cache(4)
def log_stirling(
    discount: float, max_customers: int = MAX_EXACT_CUSTOMERS
) -> np.ndarray:
    """Tabulate ``log S(c, t)``, the log total weight of all seatings of ``c`` customers at ``t`` tables."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[1, 1] = 0
    for c in range(1, max_customers):
        row, next_row = log_s[c, 1 : c + 1], log_s[c + 1]
        next_row[1 : c + 1] = row + np.log(c - discount * np.arange(1, c + 1))
        next_row[2 : c + 2] = np.logaddexp(next_row[2 : c + 2], row)
    return log_s


def _draw_tables_exact(
    customers: int, rates: np.ndarray, discount: float, seeds: np.ndarray
) -> np.ndarray:
    tables = np.arange(1, customers + 1)[:, None]
    log_weights = log_stirling(discount)[customers, tables] + tables * np.log(rates)
    cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
    return 1 + (cumulative[:-1] <= cumulative[-1] * (seeds / 2.0**64)).sum(axis=0)


def _draw_tables_approx(
    customers: np.ndarray, rates: np.ndarray, discount: float, seeds: np.ndarray
) -> np.ndarray:
    """Sample 1 plus a binomial with the saddle-point mean and variance. Cost is independent of the customer count."""
    low = np.full(len(rates), -700.0)
    high = np.zeros(len(rates))
    for _ in range(50):
        mid = (low + high) / 2
        exceeds_count = np.log(-rates * np.expm1(mid)) + (discount - 1) * mid > np.log(
            customers
        )
        low = np.where(exceeds_count, mid, low)
        high = np.where(exceeds_count, high, mid)
    mean = np.minimum(-rates / discount * np.expm1(discount * low), customers - 1)
    variance_correction = customers / (1 + (1 - discount) * np.expm1(-low))
    success_prob = np.clip(variance_correction / mean, mean / (customers - 1), 1)
    trials = np.minimum(np.ceil(mean / success_prob), customers - 1).astype(np.int64)
    params = zip(seeds.tolist(), trials.tolist(), np.minimum(mean / trials, 1).tolist())
    return 1 + np.array(
        [np.random.default_rng(seed).binomial(n, p) for seed, n, p in params],
        dtype=np.int64,
    )


def draw_tables(
    customers: np.ndarray, rates: np.ndarray, discount: float, seeds: np.ndarray
) -> np.ndarray:
    """Sample each dish's table count. Each sample depends only on that dish's customer count, rate and 64-bit seed."""
    tables = np.minimum(customers, 1)
    rates = np.maximum(rates.astype(np.float64), 1e-100)
    exact_idx = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
    exact_idx = exact_idx[
        np.argsort(customers[exact_idx].astype(np.int16), kind="stable")
    ]
    for start, stop in pairwise(arrays.run_offsets(customers[exact_idx])):
        group_idx = exact_idx[start:stop]
        tables[group_idx] = _draw_tables_exact(
            customers[group_idx[0]], rates[group_idx], discount, seeds[group_idx]
        )
    approx_idx = np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)
    tables[approx_idx] = _draw_tables_approx(
        customers[approx_idx], rates[approx_idx], discount, seeds[approx_idx]
    )
    return tables


def _draw_uniform(seeds: np.ndarray) -> np.ndarray:
    return ((seeds >> 12) + 0.5) / 2.0**52


def draw_gamma(shapes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sample gamma variates (Marsaglia and Tsang 2000). Each sample depends only on its own shape and 64-bit seed."""
    samples = _draw_uniform(seeds) ** (1 / np.maximum(shapes, 1e-100))
    pending = np.arange(len(shapes))
    while len(pending):
        radius_seeds = arrays.mix64(seeds)
        angle_seeds = arrays.mix64(radius_seeds)
        seeds = arrays.mix64(angle_seeds)
        normal = np.sqrt(-2 * np.log(_draw_uniform(radius_seeds))) * np.cos(
            2 * np.pi * _draw_uniform(angle_seeds)
        )
        shifted_shapes = shapes[pending] + 2 / 3
        cube = np.maximum(1 + normal / np.sqrt(9 * shifted_shapes), 1e-100) ** 3
        accepted = np.log(_draw_uniform(seeds)) < normal**2 / 2 + shifted_shapes * (
            1 - cube + np.log(cube)
        )
        samples[pending[accepted]] *= (shifted_shapes * cube)[accepted]
        pending = pending[~accepted]
        seeds = seeds[~accepted]
    return samples


def draw_rates(
    tables: np.ndarray,
    discount: float,
    strength: float,
    rng_or_seeds: np.random.Generator | np.ndarray,
) -> np.ndarray:
    """Sample each restaurant's auxiliary variable. A dish's rate is this value times its parent probability.

    ``rng_or_seeds`` is either a random generator or an array with one seed per restaurant.
    """
    shapes = strength / discount + tables
    return discount * (
        draw_gamma(shapes, rng_or_seeds)
        if isinstance(rng_or_seeds, np.ndarray)
        else rng_or_seeds.gamma(shapes)
    )


def draw_strength(
    sizes: np.ndarray,
    customer_hist: np.ndarray,
    table_hist: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> float:
    """Sample the strength parameter shared by the restaurants, under a log-uniform prior.

    ``customer_hist[i]`` and ``table_hist[i]`` count the restaurants with ``sizes[i]`` customers or tables respectively.
    """

    def sum_log_rising(bases: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        nonzero = frequencies > 0
        return (
            _log_gamma(bases[:, None] + sizes[nonzero]) - _log_gamma(bases)[:, None]
        ) @ frequencies[nonzero]

    log_weights = sum_log_rising(
        _STRENGTH_GRID / discount, table_hist
    ) - sum_log_rising(_STRENGTH_GRID, customer_hist)
    return float(
        _STRENGTH_GRID[np.argmax(log_weights + rng.gumbel(size=len(log_weights)))]
    )
