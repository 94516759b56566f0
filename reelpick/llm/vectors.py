"""Shared helpers for the embedding operators."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether all of the vector's components are finite and at least one is nonzero."""
    all_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return coalesce(
        all_finite & exists(vector, lambda component: component != 0), lit(False)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize valid vectors in double precision, scaling them first to avoid overflow and underflow."""
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
