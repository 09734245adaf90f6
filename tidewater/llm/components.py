"""Connected components of a large table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import stored


def _stars(links: DataFrame, small: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest node around it: the
    larger neighbours, or (small) the smaller ones and the node itself."""
    around = links if small else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("of"), F.least("of", "least").alias("least"))
    joined = around.join(least, F.col("a") == F.col("of"))
    if small:
        out = joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select(F.col("of").alias("a"), F.col("least").alias("b")))
    else:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return out.distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b), numbers both;
    the component is its smallest node. Large-star and small-star steps
    alternate until nothing changes, which takes about as many rounds as the
    logarithm of the longest chain."""
    now = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = found
        now = stored(_stars(_stars(now, small=False), small=True), "links")
