"""Polynomial term order, widths and names.

A feature row of ``k`` standardized inputs is expanded into every monomial of
total degree 1 to ``degree`` (no constant term).  Terms are ordered ascending
by their exponent tuple read from the last input back to the first, which for
inputs ``a, b`` at degree 2 gives ``a, aa, b, ab, bb``.  This is the order in
which stored feature vectors and classifier weights are laid out.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence
from math import comb

from pyspark.sql import Column
from pyspark.sql import functions as F


def expansion_width(n_inputs: int, degree: int) -> int:
    """Number of expanded terms: ``C(k + degree, degree) - 1``."""
    if n_inputs < 0 or degree < 0:
        raise ValueError("n_inputs and degree must be non-negative")
    return comb(n_inputs + degree, degree) - 1


_EXPONENTS: dict[tuple[int, int], tuple[tuple[int, ...], ...]] = {}


def _exponents_up_to(n_inputs: int, degree: int) -> tuple[tuple[int, ...], ...]:
    # All exponent tuples of total degree <= degree, including the zero
    # tuple, ordered ascending by the reversed tuple.  The last input's
    # exponent is the most significant key, so recurse on the inputs
    # before it for each value of the last exponent.
    key = (n_inputs, degree)
    if key not in _EXPONENTS:
        if n_inputs == 0:
            _EXPONENTS[key] = ((),)
        else:
            out: list[tuple[int, ...]] = []
            for last in range(degree + 1):
                for head in _exponents_up_to(n_inputs - 1, degree - last):
                    out.append(head + (last,))
            _EXPONENTS[key] = tuple(out)
    return _EXPONENTS[key]


def monomial_exponents(n_inputs: int, degree: int) -> list[tuple[int, ...]]:
    """Exponent tuples of every expanded term, in expansion order."""
    if degree < 1:
        raise ValueError("degree must be at least 1")
    terms = [t for t in _exponents_up_to(n_inputs, degree) if any(t)]
    return terms


def term_factors(exponents: Sequence[int]) -> list[int]:
    """Input positions multiplied together for one term, e.g. (2, 1) -> [0, 0, 1]."""
    return [i for i, e in enumerate(exponents) for _ in range(e)]


def term_factor_lists(n_inputs: int, degree: int) -> list[list[int]]:
    """Factor positions of every term, in expansion order."""
    return [term_factors(t) for t in monomial_exponents(n_inputs, degree)]


def term_name(input_names: Sequence[str], exponents: Sequence[int]) -> str:
    """Readable name of a term, e.g. ``sepal_length_cm^2*sepal_width_cm``."""
    parts = []
    for name, e in zip(input_names, exponents):
        if e == 1:
            parts.append(name)
        elif e > 1:
            parts.append(f"{name}^{e}")
    return "*".join(parts)


def term_names(input_names: Sequence[str], degree: int) -> list[str]:
    """Names of every expanded term of ``input_names``, in expansion order."""
    return [term_name(input_names, t) for t in monomial_exponents(len(input_names), degree)]


def expand_columns(inputs: Sequence[Column], degree: int) -> list[Column]:
    """One product Column per expanded term of ``inputs``, in expansion order.

    Each product multiplies its factors in input order, so the expression
    stays a plain arithmetic tree inside whole-stage code generation.
    """
    terms = []
    for exps in monomial_exponents(len(inputs), degree):
        factors = [inputs[i] for i in term_factors(exps)]
        terms.append(functools.reduce(operator.mul, factors))
    return terms


def expand_array(values: Column, factor_lists: Column) -> Column:
    """Expand an ``array<double>`` with per-row term structure.

    ``factor_lists`` is an ``array<array<int>>`` of 0-based factor positions
    per term (see :func:`term_factor_lists`).  Used where the degree differs
    between rows, e.g. when each row is scored by its own model.
    """
    return F.transform(
        factor_lists,
        lambda factors: F.aggregate(
            factors,
            F.lit(1.0).cast("double"),
            lambda acc, i: acc * F.element_at(values, i + 1),
        ),
    )
