"""Loading the input tables of a harvesting run.

Tables live as ``<base>/<name>.parquet``. Sources that may be missing (the
related-video table, either stored table) are loaded with ``optional_table``,
which returns ``None`` instead of failing analysis, so a job can drop that
branch of its plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINK_TABLE = "validated_url"
RELATED_TABLE = "youtube_related_video"
TWINT_TABLES = ("twint_screen_name", "twint_video_id")
TWEEPY_TABLES = ("tweepy_screen_name", "tweepy_video_id")
TWEET_TABLES = TWINT_TABLES + TWEEPY_TABLES
PRIMARY_STORE = "collected_video"
COMPLEMENTARY_STORE = "collected_complementary_video"
REPLY_TABLE = "service_reply"
LINE_TABLE = "snippet_line"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through the Hadoop file system, so it works on any store."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def optional_table(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """The table, or None when it does not exist."""
    path = table_path(base, name)
    return spark.read.parquet(path) if path_exists(spark, path) else None


class Tables:
    """Lazy accessor for the tables of one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def optional(self, name: str) -> DataFrame | None:
        return optional_table(self.spark, self.base, name)

    def tweets(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in TWEET_TABLES}
