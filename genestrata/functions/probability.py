"""Tail probabilities in log space, which stay finite where a double would underflow.

Each tail is computed as its first term times a series built from ratios of consecutive terms.
The series is always summed away from the mode, where the terms decay like a Gaussian, so ten
standard deviations are enough for double precision. A tail that contains the mode is computed as
the complement of the opposite tail.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    exp,
    factorial,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)

_MAX_EXACT_FACTORIAL = 20
# Enough for Student's t to converge to double precision at any degrees of freedom.
_CONTINUED_FRACTION_STEPS = 100


def _stirling_log_factorial(n: Column) -> Column:
    correction = (1 / 12 - (1 / 360 - (1 / 1260) / (n * n)) / (n * n)) / n
    return (n + 0.5) * log(n) - n + 0.5 * math.log(2 * math.pi) + correction


def log_factorial(count: Column) -> Column:
    """Compute ``ln(count!)``, using Stirling's series when the factorial overflows 64 bits."""
    n = count.cast("double")
    return when(n > _MAX_EXACT_FACTORIAL, _stirling_log_factorial(n)).otherwise(
        log(factorial(n.try_cast("int")))
    )


def _log_choose(n: Column, k: Column) -> Column:
    return log_factorial(n) - log_factorial(k) - log_factorial(n - k)


def _log_series(
    variance_bound: Column, term_ratio: Callable[[Column], Column]
) -> Column:
    """Compute the log of ``1 + term_ratio(0) * (1 + term_ratio(1) * (1 + ...))``."""
    indices = sequence(ceil(sqrt(variance_bound) * 10) + 40, lit(0))
    return log(aggregate(indices, lit(1.0), lambda acc, i: 1 + term_ratio(i) * acc))


def _log_complement(log_prob: Column) -> Column:
    return log1p(-exp(log_prob))


def _as_neg_log10(log_prob: Column) -> Column:
    return F.abs(log_prob) / math.log(10)


def chi_square_tail(statistic: Column, half_dof: Column) -> Column:
    """Compute ``-log10 P(X >= statistic)`` for a chi-square variable ``X``.

    With ``2k`` degrees of freedom (``k = half_dof``), this is the probability that a Poisson
    variable with mean ``statistic / 2`` is less than ``k``.
    """
    mean, k = statistic / 2, half_dof.cast("double")

    def log_pmf(count: Column) -> Column:
        return count * log(mean) - mean - log_factorial(count)

    log_lower = log_pmf(k - 1) + _log_series(
        k, lambda i: greatest(k - 1 - i, lit(0.0)) / mean
    )
    log_upper = log_pmf(k) + _log_series(k, lambda i: mean / (k + 1 + i))
    return _as_neg_log10(
        when(mean <= 0, 0.0)
        .when(mean >= k, log_lower)
        .otherwise(_log_complement(log_upper))
    )


def hypergeometric_tail(
    hits: Column, draws: Column, successes: Column, total: Column
) -> Column:
    """Compute ``-log10 P(X >= hits)`` for a hypergeometric variable ``X``.

    ``X`` counts the successes among ``draws`` items sampled without replacement from a population
    of ``total`` items, of which ``successes`` are successes.
    """
    hits, draws, successes, total = (
        count.cast("double") for count in (hits, draws, successes, total)
    )
    is_certain = hits <= greatest(draws + successes - total, lit(0.0))
    is_above_mean = hits * total > draws * successes

    # Fewer than `hits` successes is equivalent to more than `draws - hits` failures.
    tail_start = when(is_above_mean, hits).otherwise(draws - hits + 1)
    class_size = when(is_above_mean, successes).otherwise(total - successes)

    def term_ratio(i: Column) -> Column:
        k = tail_start + i
        return when(
            k < least(class_size, draws),
            (class_size - k)
            * (draws - k)
            / ((k + 1) * (total - class_size - draws + k + 1)),
        ).otherwise(0.0)

    log_tail = (
        _log_choose(class_size, tail_start)
        + _log_choose(total - class_size, draws - tail_start)
        - _log_choose(total, draws)
        + _log_series(draws, term_ratio)
    )
    return _as_neg_log10(
        when(is_certain, 0.0)
        .when(is_above_mean, log_tail)
        .otherwise(_log_complement(log_tail))
    )


def _log_beta_with_half(dof: Column) -> Column:
    """Compute the log of the beta function ``B(dof / 2, 1 / 2)``."""
    small_dofs = range(1, 2 * _MAX_EXACT_FACTORIAL + 3)
    exact_values = lit(
        [math.lgamma(n / 2) - math.lgamma(n / 2 + 0.5) for n in small_dofs]
    )
    approximation = _stirling_log_factorial(dof / 2 - 1) - _stirling_log_factorial(
        dof / 2 - 0.5
    )
    return coalesce(
        get(exact_values, (dof - 1).try_cast("int")), approximation
    ) + math.lgamma(0.5)


def _beta_continued_fraction(given: Column) -> Column:
    """Evaluate the incomplete beta function's continued fraction for a struct ``(x, a, b)``."""
    x, a, b = given["x"], given["a"], given["b"]

    def apply_term_pair(acc: Column, m: Column) -> Column:
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        even = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        return 1 + odd / (1 + even / acc)

    return a * aggregate(
        sequence(lit(_CONTINUED_FRACTION_STEPS), lit(0)), lit(1.0), apply_term_pair
    )


def student_t_two_sided_p_value(statistic: Column, dof: Column) -> Column:
    """Compute the two-sided p-value of a t statistic. Returns null for null input.

    The result is a plain probability, not log-scaled. It comes from a continued fraction for
    either the tails or the central region of the distribution.
    """
    half_dof = dof / 2
    ratio = statistic * statistic / dof
    is_in_tail = ratio * (half_dof + 1) > 1.5
    tail_args = struct(1 / (1 + ratio), half_dof, lit(0.5))
    central_args = struct(ratio / (1 + ratio), lit(0.5), half_dof)
    tail_args, central_args = (
        args.cast("struct<x: double, a: double, b: double>")
        for args in (tail_args, central_args)
    )
    beta_args = when(is_in_tail, tail_args).otherwise(central_args)
    fraction = get(transform(array(beta_args), _beta_continued_fraction), 0)
    log_powers = -half_dof * log1p(ratio) - log1p(1 / ratio) / 2
    incomplete_beta = exp(log_powers - _log_beta_with_half(dof)) / fraction
    p_value = F.abs(when(is_in_tail, 0.0).otherwise(1.0) - incomplete_beta)
    return when(statistic.isNotNull(), when(ratio == 0, 1.0).otherwise(p_value))
