"""Spark SQL expression builders for vector arithmetic over scalar columns.

A point is a sequence of SQL terms, one per feature. Unrolling distances and dot products keeps them
in whole-stage code generation, which does not support higher-order array functions. Expressions are built
as strings because every ``Column`` operator is a JVM call, and a fit needs hundreds per iteration.
"""

import math
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

Terms = Sequence[str]

# Maps new column names to SQL expressions. A step may reference columns added by earlier steps.
ProjectionStep = Mapping[str, str]

MODEL_INDEX_COL = "_model_no"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def coordinates(features: Iterable[str]) -> list[str]:
    """Return SQL expressions that cast each feature column to double."""
    return [f"CAST({quoted(name)} AS DOUBLE)" for name in features]


def literal(value: float) -> str:
    """Format ``value`` as a SQL double literal without loss of precision."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"


def literals(values: np.ndarray) -> np.ndarray:
    """Return an array of SQL double literals with the same shape as ``values``."""
    return np.vectorize(literal, otypes=[object])(values)


def array_of(values: np.ndarray) -> str:
    """Build a nested SQL array of doubles with the same shape as ``values``."""
    return (
        f"array({', '.join(map(array_of, values))})"
        if np.ndim(values)
        else literal(values)
    )


def total(terms: Iterable[str]) -> str:
    return "(" + " + ".join(terms) + ")"


def difference(left: Terms, right: Terms) -> list[str]:
    return [f"({a} - {b})" for a, b in zip(left, right, strict=True)]


def dot(left: Terms, right: Terms) -> str:
    return total(f"{a} * {b}" for a, b in zip(left, right, strict=True))


def squared_distance(left: Terms, right: Terms) -> str:
    diff = difference(left, right)
    return dot(diff, diff)


def least(terms: Terms) -> str:
    return f"least({', '.join(terms)})" if len(terms) > 1 else terms[0]


def greatest(terms: Terms) -> str:
    return f"greatest({', '.join(terms)})" if len(terms) > 1 else terms[0]


def index_of(value: str, terms: Terms) -> str:
    """Build an expression for the index of the term equal to ``value``, breaking ties by lowest index."""
    return f"CASE {' '.join(f'WHEN {term} = {value} THEN {i}' for i, term in enumerate(terms))} END"


def term_at(index: str, terms: Terms) -> str:
    """Build an expression that selects the term at ``index`` without evaluating the others."""
    return f"CASE {index} {' '.join(f'WHEN {i} THEN {term}' for i, term in enumerate(terms))} END"


def sums(terms: Iterable[str]) -> str:
    """Build an aggregate expression that returns an array with the sum of each term."""
    return f"array({', '.join(f'sum({term})' for term in terms)})"


def apply_steps(df: DataFrame, steps: Iterable[ProjectionStep]) -> DataFrame:
    """Add each step's columns in order. The column names must not already exist."""
    for step in steps:
        df = df.selectExpr(
            "*", *(f"{term} AS {quoted(name)}" for name, term in step.items())
        )
    return df


def apply_steps_without_temp_columns(
    df: DataFrame, steps: Sequence[ProjectionStep]
) -> DataFrame:
    """Add or replace the steps' columns, then drop their temporary (underscore-prefixed) columns."""
    names = [name for step in steps for name in step]
    if replaced_cols := [name for name in df.columns if name in names]:
        df = df.drop(*replaced_cols)
    return apply_steps(df, steps).drop(
        *[name for name in names if name.startswith("_")]
    )


def parameter_names(prefix: str, shape: tuple[int, ...]) -> np.ndarray:
    """Generate one column name per element of an array with the given shape."""
    return np.array(
        [f"{prefix}_{i}" for i in range(math.prod(shape))], dtype=object
    ).reshape(shape)


def cross_join_models(
    df: DataFrame, *parameters: np.ndarray
) -> tuple[DataFrame, list[np.ndarray]]:
    """Cross join ``df`` with a small set of models, adding each model's parameters as columns.

    The first axis of each parameter array indexes the model. Returns the joined DataFrame, including
    ``MODEL_INDEX_COL``, and the column names for each array, shaped like a single model's slice.

    Scalar literals are inlined in generated code, which would force compilation and JIT warm-up on every
    training iteration. A single array literal is passed by reference, so all iterations reuse the same code.
    """
    names = [
        parameter_names(f"_parameter_{i}", values.shape[1:])
        for i, values in enumerate(parameters)
    ]
    flat_params = np.hstack([values.reshape(len(values), -1) for values in parameters])
    models = ", ".join(
        f"struct({i}, {', '.join(literals(values))})"
        for i, values in enumerate(flat_params)
    )
    columns = ", ".join(
        [MODEL_INDEX_COL, *(name for group in names for name in group.flat)]
    )
    return df.selectExpr("*", f"inline(array({models})) AS ({columns})"), names
