"""Deterministic random sampling and tail probabilities."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

# Above the cutoff, erfc(sqrt(x)) < 1e-18; below it, this many series terms reach that precision.
_ERFC_CUTOFF, _ERFC_TERMS = 40, 150


def deterministic_uniform(key: Column | str, seed: int, salt: str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the key, seed and salt.

    Unlike ``rand``, it is stable across repartitioning and task retries. Different salts give
    independent values, so sampling an already rebalanced dataset is unbiased.
    """
    return shiftrightunsigned(xxhash64(lit(f"{salt}/{seed}"), key), 11) / float(2**53)


def chi_square_tail(statistic: Column, degrees: Column) -> Column:
    """Return the chi-square upper tail probability (p-value); 1 for zero degrees of freedom.

    For integer degrees of freedom this is a finite sum, plus erfc if they are odd (Abramowitz and
    Stegun, 26.4.4 and 26.4.5).
    """
    x = statistic / 2
    num_terms = floor(degrees / 2).cast("int")
    erfc = when(x < _ERFC_CUTOFF, 1 - _poisson_sum(x, 0.5, lit(_ERFC_TERMS))).otherwise(
        0.0
    )
    p_value = when(degrees % 2 == 0, _poisson_sum(x, 0.0, num_terms)).otherwise(
        erfc + _poisson_sum(x, 0.5, num_terms)
    )
    clamped = greatest(lit(0.0), least(lit(1.0), p_value))
    return when((degrees == 0) | (statistic <= 0), 1.0).otherwise(clamped)


def _poisson_sum(x: Column, start: float, num_terms: Column) -> Column:
    """Sum x^j e^-x / Gamma(j + 1) over j = start, start + 1, ..., using logs to avoid underflow."""

    def make_state(order: Column, log_term: Column, total: Column) -> Column:
        return struct(
            order.alias("order"), log_term.alias("log_term"), total.alias("total")
        )

    def add_term(acc: Column, log_x: Column) -> Column:
        order = acc["order"] + 1
        return make_state(
            order,
            acc["log_term"] + log_x - log(order),
            acc["total"] + exp(acc["log_term"]),
        )

    initial_state = make_state(
        lit(start), start * log(x) - x - math.lgamma(start + 1), lit(0.0)
    )
    return aggregate(array_repeat(log(x), num_terms), initial_state, add_term)["total"]
