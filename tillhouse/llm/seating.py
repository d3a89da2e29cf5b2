"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process (Teh, 2006).

Prediction needs only the table count of each dish, not the full seating arrangement. Given one auxiliary Gamma
variable per restaurant, dishes are conditionally independent, and a dish with ``c`` customers has ``t`` tables with
probability proportional to ``S(c, t) * rate ** t``, where ``S`` are the generalized Stirling numbers. All table counts
can therefore be resampled in one blocked Gibbs step, however the dishes are partitioned across tasks.
"""

from __future__ import annotations

import numpy as np

EXACT_CUSTOMERS = 2048

_WEIGHTS_PER_BATCH = 1_000_000


def sample_restaurant_rates(
    rng: np.random.Generator, tables: np.ndarray, discount: float, strength: float
) -> np.ndarray:
    """Sample each restaurant's auxiliary variable given its table count.

    A dish's rate is this value multiplied by the dish's parent probability.
    """
    return discount * rng.gamma(strength / discount + tables)


def _sample_table_counts_approx(
    rng: np.random.Generator, customers: np.ndarray, rates: np.ndarray, discount: float
) -> np.ndarray:
    """Sample table counts for large customer counts using a saddle-point approximation of the mean and variance."""
    low = np.full(len(rates), -700.0)
    high = np.zeros(len(rates))
    for _ in range(60):
        mid = (low + high) / 2
        exceeds_customers = np.log(rates) + np.log(-np.expm1(mid)) + (
            discount - 1
        ) * mid > np.log(customers)
        low = np.where(exceeds_customers, mid, low)
        high = np.where(exceeds_customers, high, mid)
    gap = np.exp(low)
    mean = rates / discount * (1 - gap**discount)
    variance = np.clip(
        mean - customers * gap / (gap + (1 - discount) * (1 - gap)), 0, mean
    )
    extra_tables = np.where(
        mean < 30, rng.poisson(mean), np.rint(rng.normal(mean, np.sqrt(variance)))
    )
    return np.clip(1 + extra_tables, 1, customers)


def sample_table_counts(
    rng: np.random.Generator, customers: np.ndarray, rates: np.ndarray, discount: float
) -> np.ndarray:
    """Sample each dish's table count. Exact up to ``EXACT_CUSTOMERS`` customers and asymptotically exact above that."""
    tables = np.minimum(customers, 1).astype(np.int64)
    multi_customer_dishes = np.flatnonzero(customers > 1)
    multi_customer_dishes = multi_customer_dishes[
        np.argsort(customers[multi_customer_dishes], kind="stable")
    ]
    max_exact_count = min(int(customers.max(initial=0)), EXACT_CUSTOMERS)
    bounds = np.searchsorted(
        customers[multi_customer_dishes], np.arange(max_exact_count + 2)
    )
    log_stirling = np.zeros(1)
    for count in range(2, max_exact_count + 1):
        existing_table_term = log_stirling + np.log(
            count - 1 - discount * np.arange(1, count)
        )
        log_stirling = np.logaddexp(
            np.append(existing_table_term, -np.inf), np.append(-np.inf, log_stirling)
        )
        for start in range(
            bounds[count], bounds[count + 1], _WEIGHTS_PER_BATCH // count
        ):
            dishes = multi_customer_dishes[
                start : min(start + _WEIGHTS_PER_BATCH // count, bounds[count + 1])
            ]
            log_weights = log_stirling + np.log(rates[dishes, None]) * np.arange(count)
            cumulative = np.exp(
                log_weights - log_weights.max(axis=1, keepdims=True)
            ).cumsum(axis=1)
            tables[dishes] += (
                cumulative < rng.random((len(dishes), 1)) * cumulative[:, -1:]
            ).sum(axis=1)
    approx_dishes = multi_customer_dishes[bounds[-1] :]
    tables[approx_dishes] = _sample_table_counts_approx(
        rng, customers[approx_dishes], rates[approx_dishes], discount
    )
    return tables
