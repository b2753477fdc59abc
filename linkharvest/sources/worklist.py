"""CSV worklists: the frontier exported with a header row and read back by name.

CSV cannot tell an empty string from NULL, so an empty key comes back NULL.
Jobs pass DataFrames directly; the worklist is an export for other tools.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Keys are kept as they are: outer white space, quotes, backslashes and line breaks too.
_EXACT = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def write_worklist(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").options(**_EXACT, quoteAll=True).csv(path)


def read_worklist(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a worklist by header names (column order in the file does not matter)."""
    raw = spark.read.options(**_EXACT, inferSchema=False, multiLine=True).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            cols.append(F.nullif(c, F.lit("")).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)
