"""Gram matrix computation for least squares and covariance estimation."""

import numpy as np
from pyspark.sql import DataFrame


def inner_products(df: DataFrame) -> np.ndarray:
    """Compute the Gram matrix (pairwise inner products of the columns) in a single aggregation."""
    num_cols = len(df.columns)
    upper_indices = np.triu_indices(num_cols)
    sum_exprs = [
        f"zeroifnull(sum(c{i} * c{j}))" for i, j in zip(*upper_indices, strict=True)
    ]
    gram = np.zeros((num_cols, num_cols))
    gram[upper_indices] = (
        df.toDF(*(f"c{i}" for i in range(num_cols))).selectExpr(*sum_exprs).first()
    )
    return gram + np.triu(gram, 1).T
