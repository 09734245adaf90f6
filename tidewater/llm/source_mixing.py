"""Mix documents of many sources to target weights by repeating or dropping
whole documents.

Each source gets a target size in words. Its documents are repeated at one
rate, the target over the source's size: floor(rate) copies of each, and one
more with the rate's fraction as probability, drawn from a seeded hash of the
document, so that a rerun takes the same copies.

By chance a few long documents can carry a source far from its target. So the
draw is tried with several seeds at once, which only takes sums of sizes, and
each source uses the seed whose draw comes nearest to its target.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import stored

CYCLE = 3  # sources weigh 1, 2, 3, 1, 2, 3, ... in the order of their names
MOST_COPIES = 3
SEEDS = 256  # draws tried for each source


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, cycle: int = CYCLE, most_copies: int = MOST_COPIES) -> DataFrame:
    """Targets for a table of (source, source_size), one row for each source.

    The sum of all sizes is shared by weight. No target exceeds `most_copies`
    times its source's size; what is above goes to the other sources by
    weight, until none is above. Sources with the least room for their weight
    fill up first, so in that order running sums tell which are full.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    weighed = (
        sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("weight", ((F.col("rank") - 1) % cycle + 1).cast("long"))
        .withColumn("most", F.col("source_size") * most_copies)
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("size_left", F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0)))
        .withColumn("level", F.col("size_left") / F.col("weight_left"))
        .withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    )
    # The first source that is not full sets the level for all that are not.
    level = F.min(F.when(~F.col("full"), F.struct("rank_by_room", "level"))).over(everything)["level"]
    target = F.when(F.col("full"), F.col("most").cast("double")).otherwise(F.col("weight") * F.col("shared_level"))
    return weighed.withColumn("rank_by_room", F.row_number().over(by_room)).withColumn("shared_level", level).select("source", F.col("rank").cast("long").alias("source_rank"), "source_size", target.alias("target"))


def _gets_further_copy(draw: Column, seed: Column, fraction: Column) -> Column:
    """Whether a document gets the copy of the rate's fraction: a number from 0
    up to 1 out of its hash and the seed, compared with the fraction."""
    return F.shiftrightunsigned(F.xxhash64(draw, seed), 11) / F.lit(float(1 << 53)) < fraction


def best_seeds(sizes: DataFrame, targets: DataFrame, seeds: int = SEEDS) -> DataFrame:
    """For each source (`source_rank`) the `seed` whose draw brings its words
    nearest to the target; of equals the smallest. Sizes are summed where they
    lie, so a large source sends one row for each seed and partition."""
    trials = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn("seed", F.explode(F.sequence(F.lit(1), F.lit(seeds))))
    further = F.when(_gets_further_copy(F.col("draw"), F.col("seed"), F.col("fraction")), F.col("size")).otherwise(0)
    drawn = trials.groupBy("source_rank", "seed").agg(F.sum(F.col("copies") * F.col("size") + further).alias("taken"), F.first("target").alias("target"))
    return drawn.groupBy("source_rank").agg(F.min(F.struct(F.abs(F.col("taken") - F.col("target")).alias("off"), "seed"))["seed"].alias("seed"))


def mix(docs: DataFrame, cycle: int = CYCLE, most_copies: int = MOST_COPIES) -> DataFrame:
    """Each document once, as `row` (all its columns), with `size` (words),
    its source's `source_size` and `target`, and `copies`, the times the mix
    takes it. A null source is a source of its own; a null text has size 0.
    Rows that repeat a source, doc_id and text are taken equally often."""
    sized = docs.select(F.struct("*").alias("row"), F.col("source"), word_count(F.col("text")).alias("size"), F.xxhash64("source", "doc_id", "text").alias("draw"))
    sizes = stored(sized.select("source", "size", "draw"), "document-sizes")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), cycle, most_copies)
    targets = stored(targets.withColumn("copies", F.floor(rate)).withColumn("fraction", rate - F.floor(rate)).withColumnRenamed("source", "of"), "source-targets")

    # One row for each source, so the texts stay where they are.
    plans = stored(targets.join(best_seeds(sizes, targets), "source_rank"), "source-seeds")
    further = _gets_further_copy(F.col("draw"), F.col("seed"), F.col("fraction"))
    joined = sized.join(plans, F.col("source").eqNullSafe(F.col("of")))
    return joined.select("row", "size", "source_size", "target", (F.col("copies") + further.cast("long")).alias("copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, repeats as rows of their own, all columns kept."""
    return mix(docs).select(F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row")).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the words that the mix takes of it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return mix(docs).select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
