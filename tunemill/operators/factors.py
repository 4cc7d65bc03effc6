"""Principal component analysis (PCA) and factor analysis of mixed data (FAMD).

Spark aggregates the rows into a matrix whose size depends only on the number of columns. Only that
matrix is decomposed on the driver.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.columns import quoted
from tunemill.operators.correlation import correlation_matrix
from tunemill.operators.reshape import create_local_df

_ZERO_EIGENVALUE = 1e-9


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale finite columns to mean 0 and population variance 1. Constant columns become 0."""
    cast_exprs = {name: f"double({quoted(name)})" for name in columns}
    stats = df.selectExpr(
        *(
            f"struct(avg({x}), stddev_pop({x}), min({x}) < max({x}))"
            for x in cast_exprs.values()
        )
    ).first()
    scaled_cols = {
        name: (F.expr(expr) - mean) / stddev if has_variance and stddev else F.lit(0.0)
        for (name, expr), (mean, stddev, has_variance) in zip(
            cast_exprs.items(), stats, strict=True
        )
    }
    return df.withColumns(scaled_cols)


def principal_components(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the unit eigenvectors of the correlation matrix, ordered by descending eigenvalue.

    Signs are chosen so that each vector's largest loading by magnitude is positive. The result is
    empty if any column is constant.
    """
    pairs = correlation_matrix(df, columns).collect()
    correlations = {(pair.column_a, pair.column_b): pair.correlation for pair in pairs}
    rows = []
    if None not in correlations.values():
        matrix = np.array([[correlations[a, b] for b in columns] for a in columns])
        for component, (eigenvalue, vector) in enumerate(_eigenpairs(matrix), start=1):
            loadings = vector * np.sign(vector[np.abs(vector).argmax()])
            rows += [
                (component, name, float(loading), eigenvalue, eigenvalue / len(columns))
                for name, loading in zip(columns, loadings, strict=True)
            ]
    schema = "component INT, feature STRING, loading DOUBLE, eigenvalue DOUBLE"
    return create_local_df(df.sparkSession, rows, f"{schema}, explained_share DOUBLE")


def mixed_factors(
    df: DataFrame, numeric_cols: Sequence[str], category_col: str, num_components: int
) -> DataFrame:
    """Return the leading FAMD components and each attribute's contribution to them.

    Pass boolean columns in ``numeric_cols``, since a binary category is equivalent to its
    standardised 0/1 column. ``category_col`` may have any cardinality. ``df`` is scanned twice.
    """
    total_cov, between_cov, num_levels = _level_moments(
        standardize(df, numeric_cols), numeric_cols, category_col
    )

    # The indicator columns have identity covariance on the num_levels - 1 dimensions they span.
    # Rotating them so that only the first few correlate with the numeric columns preserves the
    # eigenvalues and the category's total contribution, so the other dimensions can be dropped.
    cross_cov = np.column_stack(
        [vector * np.sqrt(variance) for variance, vector in _eigenpairs(between_cov)]
    )
    num_dims = min(max(num_levels - 1, 0), len(numeric_cols) + num_components)
    cross_cov = np.pad(cross_cov, ((0, 0), (0, num_components)))[:, :num_dims]
    covariance = np.block([[total_cov, cross_cov], [cross_cov.T, np.eye(num_dims)]])

    rows = []
    for component, (eigenvalue, vector) in enumerate(
        _eigenpairs(covariance)[:num_components], start=1
    ):
        if eigenvalue > _ZERO_EIGENVALUE:
            squares = vector**2
            contributions = [
                *squares[: len(numeric_cols)],
                squares[len(numeric_cols) :].sum(),
            ]
            rows += [
                (component, name, eigenvalue, float(contribution))
                for name, contribution in zip(
                    [*numeric_cols, category_col], contributions, strict=True
                )
            ]
    schema = "component INT, attribute STRING, eigenvalue DOUBLE, contribution DOUBLE"
    return create_local_df(df.sparkSession, rows, schema)


def _level_moments(
    scaled_df: DataFrame, numeric_cols: Sequence[str], category_col: str
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the total and between-level covariances of centred columns, and the level count."""
    upper_indices = np.triu_indices(len(numeric_cols))
    pairs = list(zip(*upper_indices, strict=True))
    names = [quoted(name) for name in numeric_cols]
    level_stats_df = scaled_df.groupBy(category_col).agg(
        F.count("*").alias("n"),
        *(F.expr(f"sum({name}) AS sum_{a}") for a, name in enumerate(names)),
        *(F.expr(f"sum({names[a]} * {names[b]}) AS product_{a}_{b}") for a, b in pairs),
    )
    total_cov_sql = ", ".join(f"sum(product_{a}_{b}) / sum(n)" for a, b in pairs)
    between_cov_sql = ", ".join(
        f"sum(sum_{a} * sum_{b} / n) / sum(n)" for a, b in pairs
    )
    num_levels, *triangles = level_stats_df.selectExpr(
        "count(*)",
        f"array({total_cov_sql}) AS of_rows",
        f"array({between_cov_sql}) AS of_means",
    ).first()

    matrices = np.zeros((2, len(numeric_cols), len(numeric_cols)))
    if num_levels:
        for matrix, triangle in zip(matrices, triangles, strict=True):
            matrix[upper_indices] = matrix.T[upper_indices] = triangle
    return matrices[0], matrices[1], num_levels


def _eigenpairs(covariance: np.ndarray) -> list[tuple[float, np.ndarray]]:
    values, vectors = np.linalg.eigh(covariance)
    return [
        (max(float(values[i]), 0.0), vectors[:, i])
        for i in reversed(range(len(values)))
    ]
