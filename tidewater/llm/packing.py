"""Pack tokenized documents into training sequences of one length.

Every partition keeps a fixed number of open windows. What is left of a
document after its full windows goes where it fits best; when it fits nowhere,
the fullest window is topped up from it and emitted. The windows still open
at the end of each partition are merged across partitions.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bytetext import text_batches
from tidewater.llm.tables import stored
from tidewater.llm.tokens import encoder, tokenizer_path

LENGTH = 1024
OPEN_WINDOWS = 32
END_ID = 0
MERGED_PARTITIONS = 64  # whose leftovers one task merges: at most this times OPEN_WINDOWS windows

FIELDS = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
PIECES = pa.schema([*FIELDS, ("ids", pa.binary()), ("left_by", pa.int64())])
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary, left_by long"


class Packer:
    """Places pieces (doc_id, start, ids, doc_tokens) into windows and keeps
    the rows of the windows that it has emitted."""

    def __init__(self, first_id: int, length: int, windows: int, with_ids: bool):
        self.next_id, self.length, self.windows, self.with_ids = first_id, length, windows, with_ids
        self.open: list[tuple[int, list]] = []  # used tokens and pieces
        self.rows: list[tuple] = []

    def emit(self, pieces: list, left_by: int | None = None) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            raw = ids.astype("<u4").tobytes()
            kept = raw if self.with_ids or left_by is not None else None
            self.rows.append((doc_id, start, len(ids), zlib.crc32(raw), doc_tokens, self.next_id, offset, kept, left_by))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc_id: int | None, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        while len(ids) >= self.length:
            self.emit([(doc_id, start, ids[: self.length], doc_tokens)])
            start, ids = start + self.length, ids[self.length :]
        while len(ids):
            fitting = [(used, i) for i, (used, _) in enumerate(self.open) if used + len(ids) <= self.length]
            if not fitting and len(self.open) < self.windows:
                self.open.append((len(ids), [(doc_id, start, ids, doc_tokens)]))
                return
            used, i = max(fitting) if fitting else max((used, i) for i, (used, _) in enumerate(self.open))
            room = self.length - used
            pieces = self.open[i][1]
            pieces.append((doc_id, start, ids[:room], doc_tokens))
            if len(ids) < room:
                self.open[i] = (used + len(ids), pieces)
                return
            self.emit(pieces)
            self.open.pop(i)
            start, ids = start + room, ids[room:]

    def batches(self, least: int = 1) -> Iterator[pa.RecordBatch]:
        """The emitted rows, once there are enough of them."""
        if len(self.rows) >= least:
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*self.rows), PIECES.types)], schema=PIECES)
            self.rows = []


def pack(docs: DataFrame, path: str, length: int = LENGTH, windows: int = OPEN_WINDOWS, with_ids: bool = True) -> DataFrame:
    """One row for each piece of a document: where it lies in the document's
    ids (the text's ids, then the end id 0) and in which sequence at which
    offset, and with `with_ids` the ids as little-endian 32-bit numbers.

    Null and empty texts are the end id alone; null doc_ids stay null and
    repeated rows are packed each. Only a few sequences, one for each group
    of merged partitions, are not full.
    """

    def pack_partition(batches):
        packer = Packer(TaskContext.get().partitionId() << 33, length, windows, with_ids)
        for part, texts in text_batches(batches):
            ids, offsets = encoder(path).encode(texts)
            for doc_id, a, b in zip(part.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                packer.add(doc_id, 0, np.append(ids[a:b], np.uint32(END_ID)), b - a + 1)
            yield from packer.batches(20_000)
        for _, pieces in packer.open:
            packer.emit(pieces, left_by=TaskContext.get().partitionId())
        yield from packer.batches()

    def merge(key, table):
        packer = Packer((1 << 62) | key[0].as_py() << 32, length, 1, with_ids)
        for x in table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist():
            packer.add(x["doc_id"], x["start"], np.frombuffer(x["ids"], dtype="<u4"), x["doc_tokens"])
        for _, pieces in packer.open:
            packer.emit(pieces)
        return pa.Table.from_batches(packer.batches(), schema=PIECES)

    packed = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack_partition, SCHEMA), "packed")
    left = packed.where("left_by is not null").groupBy(F.floor(F.col("left_by") / MERGED_PARTITIONS)).applyInArrow(merge, SCHEMA)
    return packed.where("left_by is null").unionByName(left).drop("left_by", *([] if with_ids else ["ids"]))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path(), with_ids=False)
