"""Remove lines that other documents hold too, keeping each in one document.

Only 64-bit hashes of lines leave the documents' tasks. The hashes found in
several documents are split into shards; each shard is a minimal perfect hash
function with compact arrays beside it: the fingerprint, the number of
documents and the first document of each line. Documents probe the arrays of
the shards that their hashes belong to, and drop the lines found there that
they are not the first to hold.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bytetext import IS_SPACE, TO_LOWER, Lines, Texts, code_points, hash_spans, mix, text_batches
from tidewater.llm.tables import stored

MIN_CHARS = 10
SHARD_LINES = 500_000
GROUP_PROBES = 1_000_000  # probes that one task takes at once
NO_ID = (1 << 63) - 1  # stands for a null doc_id: it comes after all others


def line_keys(texts: Texts, min_chars: int) -> tuple[Lines, np.ndarray, np.ndarray]:
    """The lines, the hash of each without outer white space and with A-Z in
    lower case, and which of them are long enough to be compared."""
    lines, visible = Lines(texts), ~IS_SPACE[texts.data]
    before = np.append(0, np.cumsum(visible))
    places = np.flatnonzero(visible)
    some = before[lines.ends] > before[lines.starts]
    starts, ends = lines.starts.copy(), lines.starts.copy()
    starts[some] = places[before[lines.starts[some]]]
    ends[some] = places[before[lines.ends[some]] - 1] + 1
    chars = code_points(texts.data)
    return lines, hash_spans(TO_LOWER[texts.data], starts, ends).view(np.int64), chars[ends] - chars[starts] >= min_chars


class PerfectHash:
    """Minimal perfect hash over distinct 64-bit keys: at each level, a key
    that has a bit to itself takes it, the others go on to the next level. A
    key's index is the number of bits set before its own."""

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.rank = np.cumsum(bits) - 1

    @staticmethod
    def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        sizes, bits = [], []
        while len(keys):
            sizes.append(2 * len(keys) + 1)
            at = cls.places(keys, len(sizes) - 1, sizes[-1])
            alone = np.bincount(at, minlength=sizes[-1]) == 1
            bits.append(alone)
            keys = keys[~alone[at]]
        return cls(sizes, np.concatenate(bits))

    def index(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key; of keys that were not built in, some index or -1."""
        out, open_, base = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = base + self.places(keys[open_], level, size)
            found = self.bits[at]
            out[open_[found]] = self.rank[at[found]]
            open_, base = open_[~found], base + size
        return out


SHARDS_SQL = "shard long, sizes array<long>, bits binary, fingerprints binary, counts binary, first_docs binary"


def _build_shard(key, table):
    keys = table.column("line").to_numpy().view(np.uint64)
    function = PerfectHash.build(keys)
    order = np.argsort(function.index(keys))
    column = lambda name, kind: table.column(name).to_numpy()[order].astype(kind).tobytes()
    row = {"shard": key[0].as_py(), "sizes": function.sizes, "bits": np.packbits(function.bits).tobytes(), "fingerprints": column("line", "<i8"), "counts": column("n_docs", "<i8"), "first_docs": column("first_doc", "<i8")}
    return pa.Table.from_pylist([row], schema=pa.schema([("shard", pa.int64()), ("sizes", pa.list_(pa.int64())), ("bits", pa.binary()), ("fingerprints", pa.binary()), ("counts", pa.binary()), ("first_docs", pa.binary())]))


def _probe(key, probes, arrays):
    """The probes whose line an earlier document holds."""
    if not arrays.num_rows or not probes.num_rows:
        return probes.select(["doc", "line"]).slice(0, 0)
    row = arrays.drop_columns(["group"]).to_pylist()[0]
    sizes = row["sizes"]
    function = PerfectHash(sizes, np.unpackbits(np.frombuffer(row["bits"], dtype=np.uint8), count=sum(sizes)).astype(bool))
    lines = probes.column("line").to_numpy()
    at = function.index(lines.view(np.uint64))
    later = (at >= 0) & (np.frombuffer(row["fingerprints"], dtype="<i8")[at] == lines) & (np.frombuffer(row["first_docs"], dtype="<i8")[at] != probes.column("doc").to_numpy())
    return probes.select(["doc", "line"]).filter(pa.array(later))


def shard_groups(found: DataFrame, shard: Column) -> DataFrame:
    """Into how many groups each shard's probes are dealt (of, groups), so that a
    group has about GROUP_PROBES, whether their lines are shared or not."""
    return found.groupBy(shard.alias("of")).agg((F.floor(F.count("*") / GROUP_PROBES) + 1).alias("groups"))


def dealt_probes(found: DataFrame, shard: Column, groups: DataFrame) -> DataFrame:
    """The lines of all documents with their shard and group."""
    probes = found.withColumn("shard", shard).join(groups, F.col("shard") == F.col("of"))
    return probes.select("shard", F.pmod(F.xxhash64("doc"), "groups").alias("group"), "doc", "line")


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """For each document (`doc`, its id) the hashes of the lines that it
    shares with a document of smaller id, as the array `drop`."""

    def hashes(batches):
        for part, texts in text_batches(batches):
            lines, keys, long_enough = line_keys(texts, min_chars)
            doc = part.column("doc").to_numpy(zero_copy_only=False)[lines.rows]
            yield pa.RecordBatch.from_arrays([pa.array(doc[long_enough]), pa.array(keys[long_enough])], names=["doc", "line"])

    found = stored(docs.mapInArrow(hashes, "doc long, line long").distinct(), "line-hashes")
    shared = stored(found.groupBy("line").agg(F.min("doc").alias("first_doc"), F.count("*").alias("n_docs")).where("n_docs > 1"), "shared-lines")
    shards = shared.count() // SHARD_LINES + 1
    shard = F.pmod(F.xxhash64("line"), F.lit(shards))
    arrays = stored(shared.groupBy(shard.alias("shard")).applyInArrow(_build_shard, SHARDS_SQL), "line-index")
    groups = shard_groups(found, shard)
    probes = dealt_probes(found, shard, groups)
    # Every group of probes gets the arrays of its shard.
    copies = arrays.join(groups, F.col("shard") == F.col("of")).withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1))).drop("of", "groups")
    drop = probes.groupBy("shard", "group").cogroup(copies.groupBy("shard", "group")).applyInArrow(_probe, "doc long, line long")
    return drop.groupBy("doc").agg(F.collect_list("line").alias("drop"))


def _without(texts: Texts, drops: pa.Array, min_chars: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The texts without the lines to drop, their lines and dropped lines."""
    lines, keys, long_enough = line_keys(texts, min_chars)
    dropped = np.zeros(len(keys), dtype=bool)
    flat = drops.flatten().to_numpy(zero_copy_only=False)
    if len(flat):
        of = np.repeat(np.arange(texts.rows), np.asarray(drops.value_lengths().fill_null(0)))
        salted = lambda line, row: mix(line.view(np.uint64) + mix(row.astype(np.uint64) + np.uint64(1)))
        dropped = long_enough & np.isin(salted(keys, lines.rows), salted(flat.astype(np.int64), of))
    # A kept line takes the line feed before it along, except the first kept one of its text.
    kept_before = np.cumsum(~dropped) - ~dropped
    leads = ~dropped & (kept_before == kept_before[lines.first[:-1]][lines.rows])
    edge = np.zeros(len(texts.data) + 1, dtype=np.int64)
    inner = lines.starts > texts.offsets[lines.rows]
    gone_from = np.where(inner, lines.starts - 1, lines.starts)
    np.add.at(edge, gone_from[dropped], 1)
    np.add.at(edge, lines.ends[dropped], -1)
    np.add.at(edge, gone_from[leads & inner], 1)
    np.add.at(edge, lines.starts[leads & inner], -1)
    keep = np.cumsum(edge[:-1]) == 0
    offsets = np.append(0, np.cumsum(keep))[texts.offsets].astype(np.int32)
    out = pa.StringArray.from_buffers(texts.rows, pa.py_buffer(offsets), pa.py_buffer(texts.data[keep]))
    return out, np.diff(lines.first), np.bincount(lines.rows[dropped], minlength=texts.rows)


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Each document once, as `row` (all its columns), with `kept_text`,
    `n_lines` and `n_dropped`.

    Lines are compared without outer white space and with A-Z in lower case,
    when that leaves at least min_chars characters. Of documents that share a
    line, the one with the smallest doc_id keeps all its occurrences; a null
    doc_id comes last, and rows with the same doc_id count as one document. A
    null text is one empty line.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    drops = repeated_lines(keyed.select("doc", "text"), min_chars).withColumnRenamed("doc", "of")

    def rewrite(batches):
        for part, texts in text_batches(batches):
            text, n_lines, n_dropped = _without(texts, part.column("drop"), min_chars)
            yield pa.RecordBatch.from_arrays([part.column("row"), text, pa.array(n_lines), pa.array(n_dropped)], names=["row", "kept_text", "n_lines", "n_dropped"])

    rest = keyed.withColumn("row", F.col("row").dropFields("text"))
    joined = rest.join(drops, F.col("doc") == F.col("of"), "left").select("row", "text", "drop")
    return joined.mapInArrow(rewrite, joined.select("row").schema.add("kept_text", "string").add("n_lines", "long").add("n_dropped", "long"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with their remaining lines as text, other columns kept."""
    return dedup_lines(docs).select(*[F.col("kept_text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What line dedup leaves of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return dedup_lines(docs).select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
