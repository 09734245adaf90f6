"""From raw documents to packed training sequences.

`STAGES` lists the stages in order. Each takes the session, the documents that
the stage before it left, and the folder of input tables; what it returns is
written as Parquet and read again for the next one. All but the last return
documents with the columns they came with.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.line_dedup import without_repeated_lines
from tidewater.llm.near_duplicates import without_near_duplicates
from tidewater.llm.packing import pack
from tidewater.llm.quality_rules import keep_good
from tidewater.llm.source_mixing import mixed_documents
from tidewater.llm.tables import stored
from tidewater.llm.tokens import tokenizer_path


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return keep_good(docs)


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents left without
    words."""
    return without_repeated_lines(docs).where(F.col("text").rlike(r"[^ \t\n\x0B\f\r]"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that sources meet their target weights."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences, one row for each
    piece with its token ids. Repeats of a document come one after the other, so
    rows are dealt out in turn first: no sequence holds a text several times."""
    return pack(docs.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))), tokenizer_path())


STAGES = [("quality", quality), ("lines", lines), ("near_duplicates", near_duplicates), ("mixing", mixing), ("packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
