"""Small per-value Python helpers that run inside Spark tasks, Arrow-batched.

Used only where Spark has no built-in: Unicode NFKD decomposition. The module
is registered with cloudpickle to be shipped by value, so executors need no
installed copy of this package to run these helpers.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _strip_marks(s: pd.Series) -> pd.Series:
    def one(v):
        if v is None:
            return None
        return "".join(ch for ch in unicodedata.normalize("NFKD", v) if not unicodedata.combining(ch))

    return s.map(one)


strip_marks = F.pandas_udf(_strip_marks, T.StringType())


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
