"""Token ids of documents in compressed files with random access.

The documents are written in ascending doc_id order, in blocks of about two
megabytes of text. Within a block, frequent pairs of neighbouring ids are
replaced by new symbols, again and again (Re-Pair); the block stores these
rules and the number of ids that each symbol expands to, so that any span of
a document can be decoded alone.

A block is one row of a Parquet table. Its symbols and rules are binary
columns of little-endian 16-bit numbers; symbols from `N_IDS` on are rules.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.bytetext import text_batches
from tidewater.llm.tables import stored
from tidewater.llm.tokens import encoder, tokenizer_path
from tidewater.session import work_folder

N_IDS = 50_257
END_ID = 0
PASSES = 5  # over a block; a pass replaces up to a fifth of all rules' pairs
LEAST_COUNT = 8  # a rule must replace so many pairs

BLOCKS = pa.schema([
    ("shard", pa.int64()), ("block", pa.int64()), ("shard_start", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("symbol_ends", pa.list_(pa.int64())), ("symbols", pa.binary()), ("rules", pa.binary()), ("lengths", pa.list_(pa.int64())),
])
BLOCKS_SQL = "shard long, block long, shard_start long, n_tokens long, doc_ids array<long>, symbol_ends array<long>, symbols binary, rules binary, lengths array<long>"


def compress(ids: np.ndarray, row_ends: np.ndarray, n_ids: int = N_IDS, passes: int = PASSES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, the end of each row in them, and rules as pairs of symbols.
    No pair reaches over the end of a row."""
    symbols, last = ids.astype(np.uint32), np.zeros(len(ids), dtype=bool)
    last[row_ends - 1] = True
    rules: list[np.ndarray] = []
    made = 0
    for _ in range(passes):
        room = min(((1 << 16) - n_ids) // passes, (1 << 16) - n_ids - made)
        pairs = (symbols[:-1] << np.uint32(16)) | symbols[1:]
        inside = ~last[:-1]
        ordered = np.sort(pairs[inside])
        if not len(ordered):
            break
        at = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        counts = np.diff(np.append(at, len(ordered)))
        often = np.flatnonzero(counts >= LEAST_COUNT)
        often = often[np.argsort(-counts[often], kind="stable")[:room]]
        chosen = ordered[at[often]]
        # A table by a hash of the pair; of pairs that meet there, the most frequent is taken now.
        slot = lambda x: (x * np.uint32(0x9E3779B1)) >> np.uint32(14)
        _, first = np.unique(slot(chosen), return_index=True)
        chosen = chosen[np.sort(first)]
        if not len(chosen):
            break
        table_pair, table_symbol = np.zeros(1 << 18, dtype=np.uint32), np.zeros(1 << 18, dtype=np.uint32)
        table_pair[slot(chosen)] = chosen
        table_symbol[slot(chosen)] = n_ids + made + np.arange(len(chosen))
        slots = slot(pairs)
        hits = np.flatnonzero((table_pair[slots] == pairs) & (table_symbol[slots] > 0) & inside)
        # Of overlapping pairs in a row, every second one is replaced.
        run = np.append(True, np.diff(hits) > 1)
        hits = hits[(hits - np.maximum.accumulate(np.where(run, hits, 0))) % 2 == 0]
        symbols[hits] = table_symbol[slots[hits]]
        last[hits] = last[hits + 1]
        keep = np.ones(len(symbols), dtype=bool)
        keep[hits + 1] = False
        symbols, last = symbols[keep], last[keep]
        rules.append(np.stack([chosen >> np.uint32(16), chosen & np.uint32(0xFFFF)], axis=1))
        made += len(chosen)
    return symbols, np.flatnonzero(last) + 1, np.concatenate(rules) if rules else np.empty((0, 2), dtype=np.uint32)


def expansion_lengths(rules: np.ndarray, n_ids: int = N_IDS) -> np.ndarray:
    """Number of ids that each rule stands for; a rule uses earlier ones only."""
    lengths = np.zeros(len(rules), dtype=np.int64)
    size = lambda s: np.where(s < n_ids, 1, lengths[np.maximum(s.astype(np.int64) - n_ids, 0)])
    while (open_ := np.flatnonzero(lengths == 0)).size:
        a, b = size(rules[open_, 0]), size(rules[open_, 1])
        lengths[open_] = np.where((a > 0) & (b > 0), a + b, 0)
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, n_ids: int = N_IDS) -> np.ndarray:
    """The ids that some symbols stand for."""
    symbols = symbols.astype(np.int64)
    while (at := np.flatnonzero(symbols >= n_ids)).size:
        sizes = np.ones(len(symbols), dtype=np.int64)
        sizes[at] = 2
        places = np.cumsum(sizes) - sizes
        pairs = rules[symbols[at] - n_ids]
        symbols = np.repeat(symbols, sizes)
        symbols[places[at]], symbols[places[at] + 1] = pairs[:, 0], pairs[:, 1]
    return symbols.astype(np.uint32)


class Block:
    """One stored block, for decoding documents or spans of them."""

    def __init__(self, row: dict):
        self.doc_ids = row["doc_ids"]
        self.symbols = np.frombuffer(row["symbols"], dtype="<u2")
        self.rules = np.frombuffer(row["rules"], dtype="<u2").reshape(-1, 2)
        self.ends = np.asarray(row["symbol_ends"], dtype=np.int64)
        self.lengths = np.append(np.ones(N_IDS, dtype=np.int64), np.asarray(row["lengths"], dtype=np.int64))

    def all_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents, and the end of each in them."""
        return expand(self.symbols, self.rules), np.cumsum(self.lengths[self.symbols])[self.ends - 1]

    def span(self, i: int, start: int, stop: int) -> np.ndarray:
        """Ids start to stop of the block's document i; only the symbols that
        hold them are expanded."""
        symbols = self.symbols[self.ends[i - 1] if i else 0 : self.ends[i]]
        ends = np.cumsum(self.lengths[symbols])
        a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop) + 1
        skipped = ends[a - 1] if a else 0
        return expand(symbols[a:b], self.rules)[start - skipped : stop - skipped]


def write_tokens(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode whole texts, close each with id 0 and write all in ascending
    doc_id order. A null text is empty; null doc_ids come first; rows with
    the same doc_id follow each other in the order of their texts' hashes."""

    def encode(batches):
        shard, written = TaskContext.get().partitionId(), 0
        for block, (part, texts) in enumerate(text_batches(batches)):
            ids, offsets = encoder(tokenizer).encode(texts)
            closed = np.insert(ids, offsets[1:], np.uint32(END_ID))
            symbols, ends, rules = compress(closed, offsets[1:] + np.arange(1, texts.rows + 1))
            row = [shard, block, written, len(closed), part.column("doc_id").to_pylist(), ends, symbols.astype("<u2").tobytes(), rules.astype("<u2").tobytes(), expansion_lengths(rules)]
            yield pa.RecordBatch.from_arrays([pa.array([x], type=t) for x, t in zip(row, BLOCKS.types)], schema=BLOCKS)
            written += len(closed)

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    ordered = rows.repartitionByRange("doc_id", "text_hash").sortWithinPartitions("doc_id", "text_hash")
    ordered.select("doc_id", "text").mapInArrow(encode, BLOCKS_SQL).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """For every stored document, decoded from its block: `start`, the ids of
    all documents before it, `n_tokens` and `ids_crc32`, the checksum of its
    ids as little-endian 32-bit numbers."""
    blocks = spark.read.schema(BLOCKS_SQL).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("shard")) - F.col("size")  # one row for each file
    starts = stored(shards.select(F.col("shard").alias("of"), before.alias("before")), "shard-starts")

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                ids, ends = block.all_ids()
                raw, begins = memoryview(ids.astype("<u4").tobytes()), np.append(0, ends[:-1])
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
                columns = [pa.array(block.doc_ids, type=pa.int64()), pa.array(begins + row["before"] + row["shard_start"]), pa.array(ends - begins), pa.array(sums, type=pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    placed = blocks.join(starts, F.col("shard") == F.col("of")).drop("of")
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents, and report what reading them
    back gives."""
    path = work_folder(spark, "tokens")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path(), path)
    return read_tokens(spark, path)
