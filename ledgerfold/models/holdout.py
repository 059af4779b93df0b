"""Deterministic train/test split, with a separate split for unlabelled rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, when

TEST_ONE_IN = 5
IS_TRAINING = "split_name = 'train'"


def split_name(label_col: str, id_col: str) -> Column:
    """Return ``missing`` for null labels, otherwise ``test`` or ``train`` by ID, so the split is reproducible."""
    is_held_out = col(id_col) % TEST_ONE_IN == 0
    return (
        when(isnull(label_col), "missing").when(is_held_out, "test").otherwise("train")
    )
