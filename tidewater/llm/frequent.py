"""The most frequent rows of a counted table, in bounded number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, column: str, most: int) -> DataFrame:
    """Rows of `counts` with the highest values (1 or more) of a column, never
    more than `most`. Rows are taken by classes of similar counts, a quarter of
    a doubling wide, so only the classes' sizes are collected and equal counts
    stay together."""
    level = F.floor(4 * F.log2(column))
    left, least = most, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        left -= row["count"]
        if left < 0:
            break
        least = row["level"]
    return counts.where(level >= least) if least is not None else counts.limit(0)
