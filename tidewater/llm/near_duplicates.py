"""Near-duplicate documents by a Hamming join of MinHash signatures.

A document's signature has 40 MinHash values of 12 bits, in 8 chunks of 5. Two
signatures that differ in at most 15 values have, by the pigeonhole principle,
a chunk in which at most one value differs. So each chunk is looked up five
times, each time with another value left out, and every pair within that
distance meets under one of 40 keys. All links are confirmed on the full sets.

Documents with the same set are one node from the start. Documents that meet
under a key are first compared with one hub of the key and joined into groups,
for a few rounds with other hubs; then all pairs under a key that still lie in
different groups are compared. Pairs within a group can't change the result, so
no link that matters is lost.

These last pairs pass a filter that never drops a link: each set has a table
of 1024 parities of how many shingles fall on each place. Where the parities of
two sets differ, a shingle belongs to one of them only, so the number of such
places is at most the size of the sets' difference. Members of a large group
of copies that are just too different to be linked stop here.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.bytetext import TO_LOWER, Texts, hash_runs, hash_spans, mix, ramps, text_batches
from tidewater.llm.components import components
from tidewater.llm.tables import stored

WORDS = 5
SIMILARITY = 80  # per cent
CHUNKS, VALUES, BITS = 8, 5, 12
FIELDS = [(1 << BITS) - 1 << BITS * v for v in range(VALUES)]
HIGH_BITS = sum(1 << BITS * (v + 1) - 1 for v in range(VALUES))
LOW_BITS = sum((1 << BITS - 1) - 1 << BITS * v for v in range(VALUES))
HUB_ROUNDS = 3
PARITIES = 1024
CHUNK_NAMES = [f"chunk{i}" for i in range(CHUNKS)]
PARITY_NAMES = [f"parity{i}" for i in range(PARITIES // 64)]


def shingle_sets(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all rows, as sorted 48-bit hashes row after row,
    and the offset of each row. A row with fewer words is one shingle."""
    starts, ends, first = texts.words()
    hashes = hash_spans(TO_LOWER[texts.data], starts, ends)
    n = np.diff(first)
    counts = np.where(n >= words, n - words + 1, np.minimum(n, 1))
    begins = np.repeat(first[:-1], counts) + ramps(counts)
    rows = np.repeat(np.arange(texts.rows, dtype=np.uint64), counts)
    found = hash_runs(hashes, begins, np.minimum(begins + words, np.repeat(first[1:], counts)))
    found = np.sort(rows << np.uint64(48) | found >> np.uint64(16))
    found = found[np.append(True, found[1:] != found[:-1])] if len(found) else found
    return found & np.uint64((1 << 48) - 1), np.searchsorted(found >> np.uint64(48), np.arange(texts.rows + 1, dtype=np.uint64))


def _set_keys(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One number for each set, the same for equal sets."""
    sums = np.append(np.uint64(0), np.cumsum(mix(sets)))
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _parities(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each set, packed into 64-bit numbers, whether an odd number of its
    shingles falls on each place."""
    counts = np.zeros((len(offsets) - 1) * PARITIES, dtype=np.uint8)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    np.add.at(counts, rows * PARITIES + (mix(sets) % np.uint64(PARITIES)).astype(np.int64), 1)
    return np.packbits((counts & 1).reshape(-1, PARITIES), axis=1).view(np.int64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, `node` (names the set), the signature's
    chunks and the parities; from `node` on null for a text without words."""

    def sign(batches):
        for part, texts in text_batches(batches):
            sets, offsets = shingle_sets(texts, words)
            full = np.flatnonzero(np.diff(offsets))
            chunks = np.zeros((CHUNKS, texts.rows), dtype=np.int64)
            for i in range(CHUNKS * VALUES) if len(full) else ():
                seed = mix(np.array([2 * i + 1], dtype=np.uint64))[0] | np.uint64(1)
                least = np.minimum.reduceat((sets + seed) * seed ^ (sets * seed >> np.uint64(32)), offsets[full])
                chunks[i // VALUES, full] |= (mix(least) >> np.uint64(64 - BITS)).astype(np.int64) << BITS * (i % VALUES)
            empty = np.diff(offsets) == 0
            columns = [part.column("doc_id"), part.column("text_hash"), pa.array(np.diff(offsets)), pa.array(_set_keys(sets, offsets), mask=empty), *[pa.array(c, mask=empty) for c in (*chunks, *_parities(sets, offsets).T)]]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "text_hash", "n_shingles", "node", *CHUNK_NAMES, *PARITY_NAMES]
    return docs.mapInArrow(sign, ", ".join(f"{c} long" for c in names))


def _differing(a: Column, b: Column) -> Column:
    """Number of values in which two chunks differ."""
    x = a.bitwiseXOR(b)
    return F.bit_count((x.bitwiseAND(LOW_BITS) + F.lit(LOW_BITS)).bitwiseOR(x).bitwiseAND(HIGH_BITS))


def _keys(nodes: DataFrame) -> DataFrame:
    """(key, node, chunk, gap): the 40 keys of each signature."""
    masked = [F.struct(F.lit(c).alias("chunk"), F.lit(v).alias("gap"), F.xxhash64(F.lit(c * VALUES + v), F.col(name).bitwiseAND(~FIELDS[v])).alias("key")) for c, name in enumerate(CHUNK_NAMES) for v in range(VALUES)]
    return nodes.select("node", F.explode(F.array(*masked)).alias("k")).select("k.key", "node", "k.chunk", "k.gap")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def compare(batches):
        wide = lambda raw: np.pad(np.frombuffer(raw, dtype=np.uint8).reshape(-1, 6), ((0, 0), (0, 2))).view(np.uint64).ravel()
        for batch in batches:
            good = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = wide(x.as_buffer()), wide(y.as_buffer())
                both = np.sort(np.concatenate([x, y]))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                good.append(100 * shared >= similarity * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(good, type=pa.bool_()))

    side = lambda name: sets.select(F.col("node").alias(f"node_{name}"), F.col("shingles").alias(f"set_{name}"), F.length("shingles").alias(f"size_{name}"))
    joined = pairs.join(side("a"), F.col("a") == F.col("node_a")).join(side("b"), F.col("b") == F.col("node_b"))
    able = 100 * F.least("size_a", "size_b") >= similarity * F.greatest("size_a", "size_b")
    return joined.where(able).select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """For every document n_shingles, `component_id` (the smallest doc_id that
    it reaches over links, its own included) and `kept` (whether it is the
    document that stays of those: the one with that doc_id).

    Documents are linked when the sets of their shingles, runs of so many
    words with A-Z in lower case, share the given per cent of their union. A
    text without words is linked with nothing. Null doc_ids come after all
    others; rows with one doc_id are separate documents, of which the one with
    the smallest hash of its text comes first.
    """
    return _decided(docs, words, similarity).drop("text_hash")


def _decided(docs: DataFrame, words: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """near_duplicates() with the text_hash that tells apart documents without
    a doc_id of their own."""
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    signed = stored(signatures(docs, words), "signatures")
    nodes = signed.where("node is not null").dropDuplicates(["node"]).select("node", "n_shingles", *CHUNK_NAMES, *PARITY_NAMES)
    keys = _keys(nodes)
    shared = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    met = stored(keys.join(shared.select(F.col("key").alias("shared_key")), F.col("key") == F.col("shared_key")).drop("shared_key"), "shared-keys")
    active = met.select(F.col("node").alias("active")).distinct()

    def collect_sets(batches):
        for _, texts in text_batches(batches):
            sets, offsets = shingle_sets(texts, words)
            raw = np.ascontiguousarray(sets.view(np.uint8).reshape(-1, 8)[:, :6])
            packed = pa.Array.from_buffers(pa.binary(), texts.rows, [None, pa.py_buffer((offsets * 6).astype(np.int32)), pa.py_buffer(raw)])
            yield pa.RecordBatch.from_arrays([pa.array(_set_keys(sets, offsets), mask=np.diff(offsets) == 0), packed], names=["node", "shingles"])

    found = docs.select("text").mapInArrow(collect_sets, "node long, shingles binary").join(active, F.col("node") == F.col("active"), "left_semi")
    sets = stored(found.dropDuplicates(["node"]), "shingle-sets")

    links, groups = None, None
    for step in range(HUB_ROUNDS + 1):
        grouped = met.withColumn("in_group", F.col("node"))
        if groups is not None:
            grouped = met.join(groups.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left").withColumn("in_group", F.coalesce("component", "node")).drop("member", "component")
        if step < HUB_ROUNDS:
            pairs = _hub_pairs(grouped, step)
        else:
            pairs = _remaining_pairs(grouped, nodes, similarity)
        confirmed = _confirmed(pairs, sets, similarity)
        links = stored(confirmed if links is None else confirmed.unionByName(links), "similar")
        groups = stored(components(links), "groups")

    labelled = signed.select("doc_id", "text_hash", "n_shingles", "node").join(groups.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left").withColumn("group", F.coalesce("component", "node"))
    labelled = stored(labelled.select("doc_id", "text_hash", "n_shingles", "group"), "labelled")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"))
    least = labelled.where("group is not null").groupBy(F.col("group").alias("of")).agg(first.alias("least"))
    stays = F.col("of").isNull() | (F.col("doc_id").eqNullSafe(F.col("least.doc_id")) & (F.col("text_hash") == F.col("least.text_hash")))
    out = labelled.join(least, F.col("group") == F.col("of"), "left")
    return out.select("doc_id", "text_hash", "n_shingles", F.coalesce("least.doc_id", "doc_id").alias("component_id"), stays.alias("kept"))


def _hub_pairs(grouped: DataFrame, step: int) -> DataFrame:
    """For each node the hub, out of those of its keys that lie in another
    group, with which it shares the most keys. The hub of a key is its first
    node in an order that differs with each step."""
    first = F.min(F.struct(F.xxhash64("node", F.lit(step)).alias("order"), "node", "in_group"))
    hubs = grouped.groupBy("key").agg(first.alias("hub"), F.min("in_group").alias("low"), F.max("in_group").alias("high")).where("low < high").select(F.col("key").alias("of"), "hub")
    met = grouped.join(hubs, F.col("key") == F.col("of")).where("in_group != hub.in_group")
    often = met.groupBy("node", F.col("hub.node").alias("hub")).agg(F.count("*").alias("n"))
    return often.groupBy("node").agg(F.max(F.struct("n", "hub")).alias("best")).select(F.col("node").alias("a"), F.col("best.hub").alias("b"))


def _remaining_pairs(grouped: DataFrame, nodes: DataFrame, similarity: int) -> DataFrame:
    """Every pair of nodes in different groups that meets under a key and that
    the parities allow to be linked, once: under the first key that both share."""
    mixed = grouped.groupBy("key").agg(F.min("in_group").alias("low"), F.max("in_group").alias("high")).where("low < high").select(F.col("key").alias("of"))
    plain = lambda name: F.coalesce(F.col(name), F.lit(0)).alias(name)  # never null, for a shorter join condition
    signed = nodes.select(F.col("node").alias("signed"), F.array(*CHUNK_NAMES).alias("chunks"), "n_shingles", *PARITY_NAMES)
    left = stored(grouped.join(mixed, F.col("key") == F.col("of"), "left_semi").join(signed, F.col("node") == F.col("signed")).drop("signed"), "mixed-keys")
    left = left.select("key", "node", "chunk", "gap", "chunks", *map(plain, ["in_group", "n_shingles", *PARITY_NAMES]))
    a, b = left.alias("a"), left.alias("b")
    apart = F.lit(0)
    for name in PARITY_NAMES:
        apart = apart + F.bit_count(F.col(f"a.{name}").bitwiseXOR(F.col(f"b.{name}")))
    able = (100 + similarity) * apart <= (100 - similarity) * (F.col("a.n_shingles") + F.col("b.n_shingles"))
    before = lambda side: F.slice(f"{side}.chunks", F.lit(1), F.col("a.chunk"))
    earlier = F.exists(F.zip_with(before("a"), before("b"), lambda x, y: _differing(x, y) <= 1), lambda met: met)
    here = (F.col("a.gap") == 0) | (F.get("a.chunks", F.col("a.chunk")) != F.get("b.chunks", F.col("a.chunk")))
    met = (F.col("a.key") == F.col("b.key")) & (F.col("a.in_group") < F.col("b.in_group")) & able & here & ~earlier
    return a.join(b, met).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents, one of each group, with all their columns. Of rows that
    repeat a doc_id and its text, one stays."""
    dropped = _decided(docs).where("not kept").select(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_hash")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc"), F.xxhash64("text").alias("text_hash"))
    kept = rows.join(dropped, F.col("doc").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash")), "left_anti")
    nth = F.row_number().over(Window.partitionBy("doc", "text_hash").orderBy("doc"))
    return kept.withColumn("nth", nth).where("nth = 1").select("row.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents on shingles of two words."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=2)
