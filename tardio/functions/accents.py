"""Accent folding for display names, as an Arrow-batched pandas UDF.

Spark SQL has no Unicode normalisation function, so this one step runs in Python. The
module is shipped to workers by value, so executors need no installed copy of the
package; callers apply it to distinct names only, never to every row of a large table.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_accents(text: str) -> str:
    """Canonical decomposition with combining marks dropped."""
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def strip_accents(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else fold_accents(v))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
