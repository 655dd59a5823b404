"""Vector arithmetic on array columns of equal length."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, zip_with


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product, which equals cosine similarity for unit vectors."""
    return _total(zip_with(left, right, lambda x, y: x * y))


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Compute the squared Euclidean distance."""
    return _total(zip_with(left, right, lambda x, y: (x - y) * (x - y)))
