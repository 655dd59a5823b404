"""Aggregate functions that behave the same with and without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import covar_samp, greatest, least, lit, stddev_samp, when


def correlation(x: str, y: str, min_stddev: float = 0.0) -> Column:
    """Compute the Pearson correlation, or null unless both sample stddevs exceed ``min_stddev``.

    ``F.corr`` divides by zero on a constant column, which fails the job in ANSI mode.
    """
    x_stddev = stddev_samp(x)
    y_stddev = stddev_samp(y)
    coefficient = covar_samp(x, y) / x_stddev / y_stddev
    return when(
        least(x_stddev, y_stddev) > min_stddev,
        greatest(least(coefficient, lit(1.0)), lit(-1.0)),
    )
