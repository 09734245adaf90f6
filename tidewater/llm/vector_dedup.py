"""Near-duplicate embedding vectors, found with binary codes of randomly
rotated vectors.

A vector's code is the signs of its coordinates after several random
rotations. With each code the inner product of the vector and its own code is
stored; divided by it, the inner product of a code with any other vector is an
unbiased estimate of the cosine of the two vectors, with a known error bound.

Vectors that agree in one of several groups of code bits are candidates. The
code of one and the vector of the other then give the estimate, and only where
the bound allows the wanted cosine is the exact one computed.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.tables import stored

COSINE = 0.98
MISSED = 1e-4  # chance that a pair at exactly the wanted cosine meets in no group of bits
DEVIATIONS = 5.0  # of the estimate's error that the bound allows


def bit_groups(vectors: int, cosine: float = COSINE, missed: float = MISSED) -> tuple[int, int]:
    """Bits in a group, so many that unrelated vectors rarely agree in all,
    and the number of groups that the allowed misses then take."""
    bits = max(8, math.ceil(math.log2(vectors + 1)))
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log(1 - agree))


_rotations: dict[tuple[int, int], np.ndarray] = {}


def rotations(size: int, count: int) -> np.ndarray:
    """The same random rotations in every task, stacked."""
    if (size, count) not in _rotations:
        random = np.random.default_rng(20_240_229)
        _rotations[size, count] = np.concatenate([np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(count)])
    return _rotations[size, count]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _by_size(batches, column: str):
    """The batches cut into parts whose vectors have one length."""
    for batch in batches:
        sizes = np.asarray(batch.column(column).value_lengths())
        for size in np.unique(sizes):
            yield int(size), batch.filter(pa.array(sizes == size))


def _encoded(nodes: DataFrame, bits: int, groups: int) -> DataFrame:
    """node, label, embedding with `code` (packed signs), `factors` (of each
    rotation) and `bit_groups` (one number for each group of bits)."""

    def encode(batches):
        for size, part in _by_size(batches, "embedding"):
            vectors = _matrix(part.column("embedding"), size)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            count = -(-bits * groups // size)
            turned = vectors @ rotations(size, count).T
            signs = turned > 0
            factors = np.abs(turned).reshape(len(turned), count, size).sum(axis=2) / math.sqrt(size)
            values = signs[:, : bits * groups].reshape(len(signs), groups, bits) @ (1 << np.arange(bits, dtype=np.int64))
            lists = lambda x: pa.array(list(x))
            yield pa.RecordBatch.from_arrays([*[part.column(c) for c in ("node", "label", "embedding")], pa.array([x.tobytes() for x in np.packbits(signs, axis=1)], type=pa.binary()), lists(factors), lists(values)], names=["node", "label", "embedding", "code", "factors", "bit_groups"])

    label = nodes.schema["label"].dataType.simpleString()
    return nodes.select("node", "label", "embedding").mapInArrow(encode, f"node long, label {label}, embedding array<double>, code binary, factors array<double>, bit_groups array<long>")


def _candidates(coded: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes with one label, and one length, that agree in a
    group of bits, once: in the first group where they do."""
    keys = F.transform("bit_groups", lambda x, i: F.xxhash64("label", F.size("embedding"), i, x))
    met = coded.select("node", keys.alias("keys")).select("node", "keys", F.posexplode("keys").alias("nth", "key"))
    a, b = met.alias("a"), met.alias("b")
    before = lambda side: F.slice(F.col(f"{side}.keys"), F.lit(1), F.col("a.nth"))
    once = (F.col("a.key") == F.col("b.key")) & (F.col("a.node") < F.col("b.node")) & ~F.arrays_overlap(before("a"), before("b"))
    return a.join(b, once).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def _links(pairs: DataFrame, coded: DataFrame, cosine: float) -> DataFrame:
    """The pairs with at least the wanted cosine."""

    def estimate(batches):
        for size, part in _by_size(batches, "vector_a"):
            vectors = _matrix(part.column("vector_a"), size)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            factors = np.array(part.column("factors_b").to_pylist())
            count = factors.shape[1]
            codes = np.frombuffer(b"".join(part.column("code_b").to_pylist()), dtype=np.uint8).reshape(len(vectors), -1)
            signs = np.unpackbits(codes, axis=1, count=count * size).astype(np.float64) * 2 - 1
            turned = (vectors @ rotations(size, count).T * signs).reshape(len(vectors), count, size).sum(axis=2) / math.sqrt(size)
            cosines = (turned / factors).mean(axis=1)
            variance = (np.maximum(1 - factors**2, 0) / factors**2 / max(size - 1, 1)).sum(axis=1) / count**2
            able = cosines + DEVIATIONS * np.sqrt(variance) >= cosine - 1e-9
            yield part.select(["a", "b", "vector_a"]).filter(pa.array(able))

    def recompute(batches):
        for size, part in _by_size(batches, "vector_a"):
            a, b = _matrix(part.column("vector_a"), size), _matrix(part.column("vector_b"), size)
            found = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
            yield part.select(["a", "b"]).filter(pa.array(found >= cosine))

    vector = lambda side: coded.select(F.col("node").alias(f"node_{side}"), F.col("embedding").alias(f"vector_{side}"))
    code = coded.select(F.col("node").alias("node_b"), F.col("code").alias("code_b"), F.col("factors").alias("factors_b"))
    estimated = pairs.join(vector("a"), F.col("a") == F.col("node_a")).join(code, F.col("b") == F.col("node_b"))
    able = estimated.select("a", "b", "vector_a", "code_b", "factors_b").mapInArrow(estimate, "a long, b long, vector_a array<double>")
    return able.join(vector("b"), F.col("b") == F.col("node_b")).select("a", "b", "vector_a", "vector_b").mapInArrow(recompute, "a long, b long")


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """For every row of (vec_id, embedding, label): `n_links`, the other rows
    of its label with at least this cosine; `component_id`, the smallest
    vec_id that it reaches over links, its own included; and `kept`, whether
    that is its own.

    Rows with a null label, or a vector that is null, empty, zero or holds a
    null or a number that isn't finite, are linked with nothing; so are vectors
    of different lengths. Equal vectors are one node with a number of copies.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>"))
    tagged = rows.withColumn("node", F.when(usable, F.xxhash64("label", "embedding")))
    copies = tagged.where("node is not null").groupBy("node").agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"))
    nodes = stored(copies, "vectors")
    coded = stored(_encoded(nodes, *bit_groups(nodes.count(), cosine)), "vector-codes")
    links = stored(_links(_candidates(coded), coded, cosine), "vector-links")

    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sizes = nodes.select("node", "copies")
    around = both.join(sizes, F.col("b") == F.col("node")).groupBy("a").agg(F.sum("copies").alias("around"))
    groups = components(links).withColumnRenamed("node", "member")
    known = sizes.join(around, F.col("node") == F.col("a"), "left").join(groups, F.col("node") == F.col("member"), "left")
    known = known.select(F.col("node").alias("of"), (F.col("copies") - 1 + F.coalesce("around", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component"))
    labelled = tagged.select("vec_id", "node").join(known, F.col("node") == F.col("of"), "left").select("vec_id", "n_links", "component")
    least = labelled.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("least")).withColumnRenamed("component", "in_component")
    out = labelled.join(least, F.col("component") == F.col("in_component"), "left").withColumn("component_id", F.coalesce("least", "vec_id"))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate vectors within each label."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
