"""Groups of keys that are connected by links, over any number of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.session import fresh_dir


def _attach_higher(links: DataFrame) -> DataFrame:
    """Link each key's higher neighbours to the lowest key around it."""
    both = links.union(links.select("low", "high")).toDF("key", "next")
    lowest = both.groupBy("key").agg(F.least("key", F.min("next")).alias("low"))
    return both.filter("next > key").join(lowest, "key").select(F.col("next").alias("high"), "low").distinct()


def _attach_lower(links: DataFrame) -> DataFrame:
    """Link each key and its lower neighbours to the lowest of these."""
    lowest = links.groupBy("high").agg(F.min("low").alias("lowest"))
    lower = links.join(lowest, "high").filter("low != lowest").select("low", "lowest")
    return lower.union(lowest).toDF("high", "low").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every key has one link, to a key that is itself the lowest of its group."""
    several = links.groupBy("high").agg(F.min("low").alias("a"), F.max("low").alias("b")).filter("a != b")
    onward = links.join(links.select(F.col("high").alias("low")), "low", "left_semi")
    return several.isEmpty() and onward.isEmpty()


def connected_groups(links: DataFrame, a: str, b: str, work_dir: str | None = None) -> DataFrame:
    """``key`` and ``group``, the smallest key that links reach, for every key of
    ``links`` that isn't the smallest of its group itself.

    Links have no direction.  Those with a null end, to the key itself or repeated
    add nothing.  Each round replaces links by ones to lower keys, first around
    higher neighbours, then around lower ones, which takes few rounds for long
    chains too.  A round never has more links than keys and links before it, so a
    key with very many links isn't expanded into pairs.  Rounds are written under
    ``work_dir`` (by default a new folder in the shared ``spark.checkpoint.dir``).
    """
    spark, number = links.sparkSession, 0
    path = work_dir or fresh_dir(spark, "groups")
    ends = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = ends.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low"))).distinct()
    while True:
        links.write.parquet(f"{path}/round={number}")
        links = spark.read.parquet(f"{path}/round={number}")
        if _settled(links):
            return links.toDF("key", "group")
        links, number = _attach_lower(_attach_higher(links)), number + 1
