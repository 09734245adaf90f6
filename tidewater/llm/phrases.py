"""Find words that stand together more often than their own counts explain.

The texts form a weighted de Bruijn graph: an edge is a run of as many words as
the longest phrase has, and joins the two shorter runs that it begins and ends
with. Only edges are counted in the texts. The count of a shorter run is what
flows out of its node, plus the runs at the end of a piece of text, where no
edge goes on. Frequent edges that always follow each other are compacted into
one path, the passage that a phrase always stands in.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.bytetext import TO_LOWER, hash_runs, hash_spans, mix, text_batches
from tidewater.llm.tables import stored
from tidewater.llm.tokens import gather

BATCH_BYTES = 4 << 20
OUTPUT_RUNS = 100_000  # runs written at once
LONGEST = 3
LEAST_COUNT = 10
PER_LANGUAGE = 2000
NO_LANGUAGE = "und"
SHARES = 8  # tasks over which the runs that begin with one word are spread

ENDS_PIECE = np.zeros(256, dtype=bool)
ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
BETWEEN_WORDS = ENDS_PIECE.copy()
BETWEEN_WORDS[list(b" \t")] = True


def counted_runs(docs: DataFrame, longest: int = LONGEST) -> DataFrame:
    """For every word of the texts the run of `longest` words that it begins,
    shorter where its piece ends before: (share, lang, phrase, n), counted within
    each batch of texts. A-Z are in lower case. Runs with the same first two words
    have the same `share`, and those with one first word are in up to SHARES."""

    def count(batches):
        for part, texts in text_batches(batches, max_bytes=BATCH_BYTES):
            starts, ends, first = texts.words(BETWEEN_WORDS)
            if not len(starts):
                continue
            row = np.repeat(np.arange(texts.rows), np.diff(first))
            # All words again, with one space after each: a run of words is one span.
            sizes = ends - starts + 1
            begins = np.append(0, np.cumsum(sizes))
            words = gather(np.append(TO_LOWER[texts.data], np.uint8(32)), starts, sizes)
            words[begins[1:] - 1] = 32
            piece = np.cumsum(np.append(0, ENDS_PIECE[texts.data]))[starts] + row
            change = np.append(np.flatnonzero(piece[1:] != piece[:-1]) + 1, len(piece))
            at = np.arange(len(piece))
            length = np.minimum(longest, change[np.searchsorted(change, at, side="right")] - at)
            stops = begins[at + length] - 1

            langs = part.column("lang").dictionary_encode()
            lang = langs.indices.to_numpy()[row]
            word = hash_spans(words, begins[:-1], begins[1:])
            keys = mix(hash_runs(word, at, at + length) + lang.astype(np.uint64))
            # Runs with the same first word stand together, so they compress well on their way.
            order = np.lexsort((keys, word))
            new = np.flatnonzero(np.append(True, keys[order[1:]] != keys[order[:-1]]))
            distinct, n = order[new], np.diff(np.append(new, len(order)))
            second = np.where(length > 1, np.append(word[1:], np.uint64(0)) % np.uint64(SHARES), np.uint64(0))
            share = (mix(word + second) >> np.uint64(48)).astype(np.int32)
            for i in range(0, len(distinct), OUTPUT_RUNS):
                one = distinct[i : i + OUTPUT_RUNS]
                spans = stops[one] - begins[one]
                offsets = np.append(0, np.cumsum(spans)).astype(np.int32)
                phrases = pa.StringArray.from_buffers(len(one), pa.py_buffer(offsets), pa.py_buffer(gather(words, begins[one], spans)))
                columns = [pa.array(share[one]), langs.dictionary.take(pa.array(lang[one])), phrases, pa.array(n[i : i + OUTPUT_RUNS])]
                yield pa.RecordBatch.from_arrays(columns, names=["share", "lang", "phrase", "n"])

    return docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").mapInArrow(count, "share int, lang string, phrase string, n long")


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, phrase, size, n) of all phrases of up to `longest` words that occur
    `least` times or more; the empty phrase has the number of all words.

    From the longest down, each run gives its count to the run without its last
    word, and goes on itself only if it is frequent. All runs that begin with the
    same two words are in one task, so only counts of words are shuffled again."""
    start = lambda words: F.substring_index("phrase", " ", words)
    counts = counted_runs(docs, longest).repartition("share")
    for size in range(longest, -1, -1):
        within = ["share"] if size > 1 else []
        counts = counts.groupBy(*within, "lang", "phrase").agg(F.sum("n").alias("n"))
        if size:
            itself, shorter = F.struct("phrase", "n"), F.struct(start(size - 1).alias("phrase"), "n")
            other_size = (start(size - 1) == F.col("phrase")) | (start(size) != F.col("phrase"))
            passed = F.when(other_size, F.array(itself)).when(F.col("n") >= least, F.array(shorter, itself)).otherwise(F.array(shorter))
            counts = counts.select(*within, "lang", F.inline(passed))
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return counts.select("lang", "phrase", words.cast("long").alias("size"), "n")


def part(phrase: Column, start: Column, size: Column) -> Column:
    """Some words of a phrase; `start` counts from 0."""
    return F.array_join(F.slice(F.split(phrase, " "), start + 1, size), " ")


def passages(counts: DataFrame, longest: int = LONGEST) -> DataFrame:
    """(lang, phrase, passage) for the longest phrases counted: the run of words
    that all their occurrences share.

    Two edges belong to one path if their common node occurs exactly as often as
    each of them. Every edge looks up the edge that its path begins with, twice
    as far back in each round. No path is a circle, since every text ends."""
    edges = counts.where(F.col("size") == longest).select("lang", "phrase", "n")
    node = lambda start: part(F.col("phrase"), F.lit(start), F.lit(longest - 1))
    nodes = counts.where(F.col("size") == longest - 1).select("lang", F.col("phrase").alias("node"), "n")
    before = edges.select("lang", node(1).alias("node"), F.col("phrase").alias("back"), "n").join(nodes, ["lang", "node", "n"])
    steps = edges.withColumn("node", node(0)).join(before, ["lang", "node", "n"], "left")
    paths = stored(steps.select("lang", "phrase", F.coalesce("back", "phrase").alias("head"), F.when(F.col("back").isNull(), 0).otherwise(1).alias("place")), "paths")
    total = None
    while (now := paths.agg(F.sum("place")).first()[0]) != total:
        total = now
        back = paths.select("lang", F.col("phrase").alias("head"), F.col("head").alias("further"), F.col("place").alias("more"))
        paths = stored(paths.join(back, ["lang", "head"]).select("lang", "phrase", F.col("further").alias("head"), (F.col("place") + F.col("more")).alias("place")), "paths")
    last_word = F.substring_index("phrase", " ", -1)
    following = F.array_sort(F.collect_list(F.when(F.col("place") > 0, F.struct("place", last_word.alias("word")))))
    whole = paths.groupBy("lang", "head").agg(following.alias("following"))
    joined = F.array_join(F.concat(F.array("head"), F.col("following.word")), " ")
    return paths.join(whole.select("lang", "head", joined.alias("passage")), ["lang", "head"]).select("lang", "phrase", "passage")


def scored_phrases(counts: DataFrame) -> DataFrame:
    """Phrases of two words and more with `a`, their count, and the cut at which
    the parts' counts `l` and `r` explain them best: `score` is the lowest of
    floor(1000000 * a * a / (l * r)), of equals the one of the earliest cut.
    Phrases that lie in a longer one at least half as frequent are left out."""
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    known = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1).cast("long"), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.col("phrase"), F.lit(0), F.col("cut").cast("int")).alias("head"), part(F.col("phrase"), F.col("cut").cast("int"), F.col("size").cast("int")).alias("tail"))
    cuts = cuts.join(known("head", "l"), ["lang", "head"]).join(known("tail", "r"), ["lang", "tail"])
    exact = lambda c: F.col(c).cast("decimal(15,0)")  # the product of two and a million still fits 38 digits
    cuts = cuts.withColumn("up", F.lit(1_000_000).cast("decimal(7,0)") * (exact("a") * exact("a"))).withColumn("down", exact("l") * exact("r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("up div down").alias("score"), "cut", "l", "r")).alias("best"))

    inner = phrases.where("size > 2").select("lang", "size", "a", "phrase", F.explode(F.sequence(F.lit(2).cast("long"), F.col("size") - 1)).alias("within"))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - F.col("within"))))
    inner = inner.select("lang", part(F.col("phrase"), F.col("start").cast("int"), F.col("within").cast("int")).alias("phrase"), "a")
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")
    return kept.select("lang", "phrase", "a", "best.l", "best.r", "best.score")


def collocations(docs: DataFrame, most: int = PER_LANGUAGE, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """The `most` best scored phrases of each language: lang, rank, phrase, a, l,
    r, n (all words of the language), score, and the passage that a phrase of
    `longest` words always stands in (its own words for shorter ones).

    Rows without a lang are in the language `und`; null and empty texts hold no
    words; repeated rows count each. Equal scores go by count, then by phrase."""
    counts = stored(phrase_counts(docs, longest, least), "phrase-counts")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored_phrases(counts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    words = counts.where("size = 0").select("lang", "n")
    found = best.join(words, "lang").join(passages(counts, longest), ["lang", "phrase"], "left")
    return found.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score", F.coalesce("passage", "phrase").alias("passage"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of two and three words in each language."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text"))
