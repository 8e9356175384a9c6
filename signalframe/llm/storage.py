"""Reading corpus tables and writing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.session import fresh_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write a table into the shared checkpoint folder and read it back, so that
    later steps neither compute it again nor lose it with an executor."""
    path = fresh_path(df.sparkSession, "corpus", name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_parts(spark: SparkSession) -> int:
    """Into how many groups packed rows are dealt: the session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


#: Rows of a narrow table that are sent to every task; about 30 MB.
SENT_ROWS = 1_000_000


def sent_if_small(rows: DataFrame) -> DataFrame:
    """A stored table, marked to be sent to every task if it has few rows, so that a join
    with it needn't shuffle the other side. A larger one is joined as usual."""
    return F.broadcast(rows) if rows.count() <= SENT_ROWS else rows
