"""Pearson correlation using pairwise complete observations."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.columns import quoted
from tunemill.functions.missing import is_finite_sql
from tunemill.operators.reshape import create_local_df


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``correlation`` of each ordered column pair over the ``n`` rows finite in both.

    The correlation is null if either column is constant over those rows. All pairs are computed
    in one scan, and each task shuffles a single row per pair.
    """
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    num_cols = len(columns)
    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    pair_ids = ", ".join(str(a * num_cols + b) for a, b in pairs)
    # Spark's corr raises on a constant column, whose computed variance may not be exactly zero.
    correlation_sql = """
        IF(min(a) < max(a) AND min(b) < max(b),
           try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)), NULL) AS r"""
    correlations = (
        df.selectExpr(f"array({values_sql}) AS cells")
        .selectExpr("cells", f"explode(array({pair_ids})) AS pair")
        .selectExpr(
            "pair",
            f"cells[int(pair div {num_cols})] AS a",
            f"cells[pair % {num_cols}] AS b",
        )
        .filter(f"{is_finite_sql('a')} AND {is_finite_sql('b')}")
        .groupBy("pair")
        .agg(F.count("*").alias("n"), F.expr(correlation_sql))
    )
    labels = [
        (min(a, b) * num_cols + max(a, b), columns[a], columns[b])
        for a in range(num_cols)
        for b in range(num_cols)
    ]
    matrix = create_local_df(
        df.sparkSession, labels, "pair INT, column_a STRING, column_b STRING"
    )
    return matrix.join(correlations, "pair", "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(n, 0) AS n",
        "IF(column_a = column_b OR abs(r) > 1, signum(r), r) AS correlation",
    )
