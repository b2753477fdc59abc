"""Text normalization that Spark has no built-in for.

Unicode NFC normalization is not a Spark SQL function, so tag and hashtag
normalization runs as one Arrow-batched pandas UDF (vectorized string methods,
no per-row Python call from the JVM).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _normalize(s: pd.Series) -> pd.Series:
    out = s.str.normalize("NFC").str.strip().str.lower()
    return out.where(out.str.len() > 0, None)


@F.pandas_udf(T.StringType())
def _normalize_hashtag(s: pd.Series) -> pd.Series:
    out = s.str.normalize("NFC").str.strip().str.lower()
    out = out.str.replace(r"^#", "", n=1, regex=True)
    return out.where(out.str.len() > 0, None)


def normalize_tag(c: Column) -> Column:
    """NFC, surrounding white space trimmed, lower-cased; NULL when nothing is left."""
    return _normalize(c)


def normalize_hashtag(c: Column) -> Column:
    """As ``normalize_tag``, and one leading '#' removed."""
    return _normalize_hashtag(c)
