"""Table-count sampling for the Pitman-Yor Chinese restaurant process.

For a dish with ``c`` customers, the probability of ``t`` tables, marginalised over seating
arrangements, is proportional to ``S(c, t) * x ** t``. ``S`` is the generalised Stirling number and
``x`` is the weight of opening a new table for that dish (Teh, 2006; Buntine and Hutter, 2010). A
single sample therefore reseats all of a dish's customers, at a cost that does not grow with ``c``.
"""

import numpy as np

from claimlake.llm.arrays import changes, splitmix64

MAX_EXACT_CUSTOMERS = 64

_POISSON_TABLE_THRESHOLD = 10


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Compute ``log S(c, t)`` for all ``c`` and ``t`` up to ``max_customers``."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = 0
    for seated in range(max_customers):
        tables = np.arange(1, seated + 1)
        log_s[seated + 1, 1:] = log_s[seated, :-1]
        log_join_weight = log_s[seated, tables] + np.log(seated - discount * tables)
        log_s[seated + 1, tables] = np.logaddexp(
            log_s[seated + 1, tables], log_join_weight
        )
    return log_s


def _uniform(seeds: np.ndarray) -> np.ndarray:
    return ((seeds >> np.uint64(12)) + 0.5) / 2.0**52


def _sample_approx_table_counts(
    customers, weights, discount: float, seeds: np.ndarray
) -> np.ndarray:
    """Sample using the saddle-point mean and variance: Poisson for small means, else normal."""
    extra_customers = customers - 1.0
    log_ratio = np.log(weights / extra_customers)
    tilt = -log_ratio
    for _ in range(6):
        softplus = np.logaddexp(0, tilt)
        tilt -= (log_ratio + tilt - discount * softplus) / (
            1 - discount * np.exp(tilt - softplus)
        )
    mean = -weights / discount * np.expm1(-discount * np.logaddexp(0, tilt))
    variance = mean - extra_customers / (
        1 + (1 - discount) * np.exp(np.minimum(tilt, 500))
    )
    uniform = _uniform(seeds)
    normal = np.sqrt(-2 * np.log(uniform)) * np.cos(
        2 * np.pi * _uniform(splitmix64(seeds))
    )
    extra_tables = np.rint(mean + np.sqrt(np.maximum(variance, 0)) * normal)
    poisson_idx = np.flatnonzero(mean < _POISSON_TABLE_THRESHOLD)
    extra_tables[poisson_idx], pmf = 0, np.exp(-mean[poisson_idx])
    for count in range(1, 6 * _POISSON_TABLE_THRESHOLD):
        uniform[poisson_idx] -= pmf
        poisson_idx, pmf = (
            poisson_idx[uniform[poisson_idx] > 0],
            pmf[uniform[poisson_idx] > 0],
        )
        extra_tables[poisson_idx], pmf = count, pmf * mean[poisson_idx] / count
    return 1 + np.clip(extra_tables, 0, extra_customers)


def sample_table_counts(
    customers: np.ndarray, weights: np.ndarray, discount: float, seeds: np.ndarray
) -> np.ndarray:
    """Sample the number of tables for each dish, deterministically for the given arguments.

    Sampling is exact up to ``MAX_EXACT_CUSTOMERS`` customers and asymptotic above that.
    """
    tables = np.minimum(customers, 1)
    weights = weights.astype(np.float64)
    seeds = splitmix64(seeds)
    large = np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)
    tables[large] = _sample_approx_table_counts(
        customers[large], weights[large], discount, seeds[large]
    )
    small = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
    small = small[np.argsort(customers[small].astype(np.uint8), kind="stable")]
    log_s = log_stirling(MAX_EXACT_CUSTOMERS, discount)
    for dishes in np.split(small, np.flatnonzero(changes(customers[small])))[1:]:
        support = np.arange(1, customers[dishes[0]] + 1)[:, None]
        logits = log_s[len(support), support] + support * np.log(weights[dishes])
        cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
        tables[dishes] += (cumulative < _uniform(seeds[dishes]) * cumulative[-1]).sum(
            axis=0
        )
    return tables
