"""Ratcliff-Obershelp similarity (the ratio of Python's difflib), vectorized with Arrow.

score(candidate, name) = 2 M / (len(candidate) + len(name)), where M is the
total size of the matching blocks found by taking the longest common substring
(earliest in the candidate, then earliest in the name) and recursing on both
sides. It is case-sensitive and not symmetric. Only pairs that survive the
JVM-side length and edit-distance filters reach this function.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ratio(candidate: str, name: str) -> float:
    """Similarity of one pair, with no junk heuristic."""
    return SequenceMatcher(None, candidate, name, autojunk=False).ratio()


@F.pandas_udf(T.DoubleType())
def _ratio_udf(candidates: pd.Series, names: pd.Series) -> pd.Series:
    return pd.Series([ratio(c, n) for c, n in zip(candidates, names)], dtype="float64")


# Marked nondeterministic only so the optimizer keeps the score in one projection:
# otherwise a filter on the score is pushed below it and the Python function runs twice.
_ratio_once = _ratio_udf.asNondeterministic()


def similarity(candidate: Column, name: Column) -> Column:
    """Column of ``ratio(candidate, name)``."""
    return _ratio_once(candidate, name)
