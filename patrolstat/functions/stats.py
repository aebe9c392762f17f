"""Aggregate expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(y, x) -> Column:
    """Pearson correlation that is NULL (not an error) for a constant column.

    `regr_*` aggregates skip rows where either side is NULL, which gives
    pairwise deletion; filter first for listwise deletion.
    """
    y, x = _col(y).cast("double"), _col(x).cast("double")
    sxx, syy = F.regr_sxx(y, x), F.regr_syy(y, x)
    return F.when((sxx > 0) & (syy > 0), F.regr_sxy(y, x) / F.sqrt(sxx * syy))
