"""Eigendecomposition of a positive semidefinite integer matrix via its characteristic polynomial.

The polynomial is computed modulo many primes and reconstructed exactly with the Chinese remainder
theorem. Its roots are then isolated using exact sign counts, which distinguish repeated
eigenvalues from close ones and zero eigenvalues from small ones. Rounding occurs only during
inverse iteration, at a precision derived from the root's isolating interval.

Polynomials are lists of integer coefficients, highest degree first. Each prime and each eigenvalue
can be processed independently.
"""

import math
import random
from collections.abc import Iterator, Sequence
from decimal import Decimal, localcontext
from fractions import Fraction
from functools import reduce
from itertools import accumulate, count, islice, pairwise
from typing import NamedTuple

import numpy as np

# With primes of at most this many bits, the product of two residues fits in 64 bits.
_PRIME_BITS = 31
# Minimum ratios to an interval's width: of the root itself, and of the gap to any root outside it.
_PRECISION = 2**96
_SEPARATION_FACTOR = 2**32
# Each inverse iteration shrinks components outside the eigenspace by about the separation factor.
_ITERATIONS = 5
_GUARD_DIGITS = 40


def _generate_primes() -> Iterator[int]:
    divisors = np.arange(3, math.isqrt(2**_PRIME_BITS) + 1, 2)
    return (
        candidate
        for candidate in count(2**_PRIME_BITS - 1, -2)
        if (candidate % divisors).all()
    )


def select_primes(matrix: np.ndarray) -> list[int]:
    """Return primes whose product exceeds twice any coefficient of the characteristic polynomial.

    The eigenvalues are non-negative, so the coefficients are largest when all equal their mean.
    """
    mean = -(-int(matrix.trace()) // len(matrix))
    bits = len(matrix) * (mean + 1).bit_length() + 1
    return list(islice(_generate_primes(), bits // (_PRIME_BITS - 1) + 1))


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Return an upper Hessenberg matrix that is similar to ``matrix`` modulo ``prime``."""
    hessenberg = (matrix % prime).astype(np.int64)
    for pivot in range(1, len(hessenberg) - 1):
        if not len(nonzero := np.flatnonzero(hessenberg[pivot:, pivot - 1])):
            continue
        swap = [pivot, pivot + nonzero[0]]
        rest = slice(pivot + 1, None)
        hessenberg[swap] = hessenberg[swap[::-1]]
        hessenberg[:, swap] = hessenberg[:, swap[::-1]]
        factors = (
            hessenberg[rest, pivot - 1]
            * pow(int(hessenberg[pivot, pivot - 1]), -1, prime)
            % prime
        )
        hessenberg[rest] = (
            hessenberg[rest] - np.outer(factors, hessenberg[pivot])
        ) % prime
        hessenberg[:, pivot] = (
            hessenberg[:, pivot] + (hessenberg[:, rest] * factors % prime).sum(axis=1)
        ) % prime
    return hessenberg


def characteristic_polynomial_mod(matrix: np.ndarray, prime: int) -> list[int]:
    """Compute the characteristic polynomial modulo ``prime`` by recurrence over leading blocks."""
    hessenberg = _reduce_to_hessenberg(matrix, prime)
    size = len(matrix)
    block_polys = np.zeros((size + 1, size + 1), np.int64)
    subdiagonal = np.ones(size, np.int64)
    block_polys[0, -1] = 1
    for k in range(size):
        subdiagonal[:k] = subdiagonal[:k] * hessenberg[k, k - 1] % prime
        weights = hessenberg[: k + 1, k] * subdiagonal[: k + 1] % prime
        expansion = (weights[:, None] * block_polys[: k + 1] % prime).sum(axis=0)
        block_polys[k + 1] = (np.roll(block_polys[k], -1) - expansion) % prime
    return block_polys[size].tolist()


def chinese_remainder(
    residues: Sequence[Sequence[int]], primes: Sequence[int]
) -> list[int]:
    """Reconstruct the integers of smallest magnitude from their ``residues`` modulo ``primes``."""
    values, modulus = np.zeros(len(residues[0]), object), 1
    for prime_residues, prime in zip(residues, primes, strict=True):
        delta = np.array(prime_residues, object) - values % prime
        values += modulus * (delta * pow(modulus, -1, prime) % prime)
        modulus *= prime
    return [value - modulus if 2 * value > modulus else value for value in values]


def _clear_denominator(polynomial: Sequence[int], point: Fraction) -> list[int]:
    return [coeff * point.denominator**i for i, coeff in enumerate(polynomial)]


def count_roots_above(polynomial: Sequence[int], point: Fraction) -> int:
    """Count roots above ``point``. Descartes' rule of signs is exact because all roots are real."""
    shifted = _clear_denominator(polynomial, point)
    shift = point.numerator
    for stop in range(len(shifted), 1, -1):
        shifted[:stop] = accumulate(
            shifted[:stop], lambda acc, coeff: acc * shift + coeff
        )
    return sum(a != b for a, b in pairwise(coeff > 0 for coeff in shifted if coeff))


def _has_extra_root_above(
    polynomial: Sequence[int], point: Fraction, known_count: int
) -> bool:
    """Check by sign whether ``known_count + 1`` rather than ``known_count`` roots exceed ``point``."""
    coeffs = _clear_denominator(polynomial, point)
    return (-1) ** known_count * reduce(
        lambda acc, coeff: acc * point.numerator + coeff, coeffs
    ) < 0


class RootInterval(NamedTuple):
    """An interval ``(low, high]`` with ``multiplicity`` roots inside and ``greater`` roots above."""

    low: Fraction
    high: Fraction
    greater: int
    multiplicity: int


def _is_isolated(polynomial: Sequence[int], root: RootInterval) -> bool:
    margin = (root.high - root.low) * _SEPARATION_FACTOR
    return (
        (root.high - root.low) * _PRECISION <= root.low
        and count_roots_above(polynomial, root.high + margin) == root.greater
        and count_roots_above(polynomial, root.low - margin)
        == root.greater + root.multiplicity
    )


def isolate_root(polynomial: Sequence[int], rank: int) -> RootInterval:
    """Isolate the positive root at ``rank`` by bisection, where rank 0 is the largest root."""
    low = Fraction(0)
    high = Fraction(2 ** polynomial[1].bit_length())
    above_low = count_roots_above(polynomial, low)
    above_high = 0
    if not 0 <= rank < above_low:
        raise ValueError(f"there are only {above_low} positive roots")
    while not _is_isolated(
        polynomial, root := RootInterval(low, high, above_high, above_low - above_high)
    ):
        mid = (low + high) / 2
        if root.multiplicity == 1:
            above_mid = above_high + _has_extra_root_above(polynomial, mid, above_high)
        else:
            above_mid = count_roots_above(polynomial, mid)
        if above_mid > rank:
            low, above_low = mid, above_mid
        else:
            high, above_high = mid, above_mid
    return root


def _lu_factorize(matrix: np.ndarray) -> np.ndarray:
    """LU-factorize ``matrix`` in place with partial pivoting, and return the row permutation."""
    permutation = np.arange(len(matrix))
    for pivot in range(len(matrix)):
        swap = [pivot, pivot + np.abs(matrix[pivot:, pivot]).argmax()]
        rest = slice(pivot + 1, None)
        matrix[swap], permutation[swap] = matrix[swap[::-1]], permutation[swap[::-1]]
        matrix[rest, pivot] /= matrix[pivot, pivot]
        matrix[rest, rest] -= np.outer(matrix[rest, pivot], matrix[pivot, rest])
    return permutation


def _solve(factors: np.ndarray, vector: np.ndarray) -> np.ndarray:
    for row in range(len(vector)):
        vector[row] -= (factors[row, :row] * vector[:row]).sum()
    for row in reversed(range(len(vector))):
        vector[row] -= (factors[row, row + 1 :] * vector[row + 1 :]).sum()
        vector[row] /= factors[row, row]
    return vector


def _null_space(
    matrix: np.ndarray, root: RootInterval, vector_count: int
) -> list[np.ndarray]:
    """Return the first ``vector_count`` orthonormal null space basis vectors of ``matrix - root``."""
    width, basis = root.high - root.low, []
    shift = root.high + width
    digits = (
        math.ceil(math.log10(math.ceil(int(matrix.trace()) / width))) + _GUARD_DIGITS
    )
    with localcontext(prec=digits):
        factors = np.frompyfunc(Decimal, 1, 1)(matrix.astype(object))
        factors[np.diag_indices_from(factors)] -= (
            Decimal(shift.numerator) / shift.denominator
        )
        permutation = _lu_factorize(factors)
        for rng in map(random.Random, range(vector_count)):
            vector = np.array([Decimal(rng.uniform(-1, 1)) for _ in permutation])
            for _ in range(_ITERATIONS):
                vector = _solve(factors, vector[permutation])
                for basis_vector in basis:
                    vector -= basis_vector * (basis_vector * vector).sum()
                vector /= (vector * vector).sum().sqrt()
            basis.append(vector)
    return [vector.astype(float) for vector in basis]


def compute_eigenpair(
    matrix: np.ndarray, polynomial: Sequence[int], rank: int
) -> tuple[float, np.ndarray]:
    """Return the positive eigenvalue at ``rank`` and a corresponding unit eigenvector.

    The eigenvector's largest-magnitude entry is positive. Repeated eigenvalues get successive
    vectors from the same orthonormal basis.
    """
    root = isolate_root(polynomial, rank)
    vector = _null_space(matrix, root, rank - root.greater + 1)[-1]
    return float(root.high), vector * np.sign(vector[np.abs(vector).argmax()])
