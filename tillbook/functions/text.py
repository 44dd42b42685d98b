"""Text folding for comparing name spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def name_key(col: str | Column) -> Column:
    """Folded form of a name, so case, blank and accent variants compare equal.

    Names are decomposed, lose their combining marks and case, are trimmed, and
    runs of blanks count as one.  Spark has no Unicode normalisation function, so
    this runs as an Arrow-batched pandas UDF; apply it to distinct names only.
    """
    # defined here so that it travels to the executors by value
    @F.pandas_udf(T.StringType())
    def fold(names: pd.Series) -> pd.Series:
        def one(name: str) -> str:
            bare = "".join(c for c in unicodedata.normalize("NFKD", name)
                           if not unicodedata.combining(c))
            return " ".join(bare.lower().split())
        return names.map(one, na_action="ignore")
    return fold(F.col(col) if isinstance(col, str) else col)
