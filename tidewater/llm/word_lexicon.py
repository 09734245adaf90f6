"""Encode texts with a lower-casing word tokenizer by looking frequent words up
in a transducer.

The tokenizer never joins characters over white space, so the ids of a text are
those of its words. The corpus' frequent words are compiled into a minimal
acyclic transducer: words share their beginnings and their endings, and the
outputs along a word's path add up to its number, under which its ids are
stored. The file is memory-mapped by every worker. Words outside the lexicon
are merged by the tokenizer itself.
"""

import os

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bytetext import Texts, hash_spans, text_batches
from tidewater.llm.frequent import most_frequent
from tidewater.llm.tables import stored
from tidewater.llm.tokens import gather, tokenizer_path
from tidewater.session import work_folder

LEXICON_WORDS = 100_000
LONGEST = 32  # in bytes; longer words stay outside the lexicon
WHITE_SPACE = r"[ \t\n\x0B\f\r]+"


def word_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def minimal_automaton(words: list[bytes]) -> list[tuple[bool, tuple]]:
    """States of the smallest automaton that accepts exactly the given words,
    which must be sorted and distinct. A state is (accepts here, its edges as
    (byte, state)); edges lead to earlier states and the last one is the start.
    States that accept the same endings are one."""
    numbers: dict[tuple, int] = {}
    path = [(False, [])]  # the states along the last word, whose edges may still grow
    labels: list[int] = []

    def close(depth: int) -> None:
        while len(labels) > depth:
            accepts, edges = path.pop()
            state = numbers.setdefault((accepts, tuple(edges)), len(numbers))
            path[-1][1].append((labels.pop(), state))

    last = b""
    for word in words:
        shared = len(os.path.commonprefix((last, word)))
        close(shared)
        for byte in word[shared:]:
            labels.append(byte)
            path.append((False, []))
        path[-1] = (True, path[-1][1])
        last = word
    close(0)
    return [*numbers, (path[0][0], tuple(path[0][1]))]


class Lexicon:
    """The transducer as flat arrays. Edges are sorted by state and byte; an
    edge's output is the number of accepted words that come before its own."""

    FIELDS = ["edges", "targets", "outputs", "accepts", "offsets", "ids"]

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        self.edges, self.targets, self.outputs, self.accepts, self.offsets, self.ids = (arrays[f] for f in self.FIELDS)

    @classmethod
    def build(cls, ids_of: dict[bytes, list[int]]) -> "Lexicon":
        words = sorted(ids_of)
        states = minimal_automaton(words)
        edges, targets, outputs, accepted = [], [], [], []
        for state, (accepts, leaving) in enumerate(states):
            before = int(accepts)
            for byte, target in leaving:
                edges.append(state << 8 | byte)
                targets.append(target)
                outputs.append(before)
                before += accepted[target]
            accepted.append(before)
        ids = [ids_of[w] for w in words]
        columns = [edges, targets, outputs, [int(a) for a, _ in states], np.cumsum([0, *map(len, ids)]), [i for x in ids for i in x]]
        return cls({f: np.array(c, dtype=np.int64) for f, c in zip(cls.FIELDS, columns)})

    def to_bytes(self) -> bytes:
        batch = pa.RecordBatch.from_arrays([pa.array([self.arrays[f]], type=pa.list_(pa.int64())) for f in self.FIELDS], names=self.FIELDS)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    @classmethod
    def open(cls, path: str) -> "Lexicon":
        """Map the file into memory; nothing is read before it is needed."""
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        return cls({f: batch.column(f).values.to_numpy() for f in cls.FIELDS})

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of each word in the lexicon, -1 if it isn't there. All words
        take their next byte together."""
        found = np.full(len(starts), -1)
        if not len(self.edges):
            return found
        at = np.flatnonzero(ends - starts <= LONGEST)
        place, close = starts[at], ends[at]
        state, number = np.full(len(at), len(self.accepts) - 1), np.zeros(len(at), dtype=np.int64)
        while len(at):
            done = place == close
            whole = done & (self.accepts[state] == 1)
            found[at[whole]] = number[whole]
            at, place, close, state, number = (x[~done] for x in (at, place, close, state, number))
            wanted = state << 8 | data[place]
            edge = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
            on = self.edges[edge] == wanted
            edge = edge[on]
            at, place, close, state, number = at[on], place[on] + 1, close[on], self.targets[edge], number[on] + self.outputs[edge]
        return found


def frequent_words(docs: DataFrame, most: int) -> list[str]:
    """The most frequent words of all texts, `most` at most."""
    words = docs.select(F.explode(F.split("text", WHITE_SPACE)).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    counts = stored(words.where((F.octet_length("word") <= LONGEST) & (F.col("word") != "") & (F.col("n") > 1)), "word-counts")
    return [r["word"] for r in most_frequent(counts, "n", most).select("word").collect()]


def share_lexicon(docs: DataFrame, tokenizer: str, most: int = LEXICON_WORDS) -> str:
    """Compile the frequent words and hand the file to all executors, later ones
    included. Returns its name there."""
    spark = docs.sparkSession
    words = frequent_words(docs, most)
    ids = [x.ids for x in word_tokenizer(tokenizer).encode_batch_fast(words, add_special_tokens=False)]
    content = Lexicon.build({w.encode(): i for w, i in zip(words, ids)}).to_bytes()
    path = work_folder(spark, "lexicon")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    try:
        out.write(bytearray(content))
    finally:
        out.close()
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


class WordEncoder:
    """Encodes batches of texts and spells their ids out again."""

    def __init__(self, tokenizer: str, lexicon: Lexicon):
        self.tokenizer, self.lexicon = word_tokenizer(tokenizer), lexicon
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        spelled = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            spelled[i] = token.encode() + b" "
        self.letters = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.lengths = np.array([len(x) for x in spelled])
        self.begins = np.cumsum(self.lengths) - self.lengths

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in one array, and where each row begins, closed by
        the total."""
        starts, ends, first = texts.words()
        number = self.lexicon.find(texts.data, starts, ends)
        new = np.flatnonzero(number < 0)
        _, one, which = np.unique(hash_spans(texts.data, starts[new], ends[new]), return_index=True, return_inverse=True)
        raw = texts.data.tobytes()
        words = [raw[a:b].decode() for a, b in zip(starts[new[one]].tolist(), ends[new[one]].tolist())]
        merged = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        merged_offsets = np.cumsum([0, *map(len, merged)])
        # The lexicon's ids come first in the pool, those of the new words after them.
        pool = np.concatenate([self.lexicon.ids, np.array([i for x in merged for i in x], dtype=np.int64)])
        bounds = np.concatenate([self.lexicon.offsets[:-1], len(self.lexicon.ids) + merged_offsets])
        number[new] = len(self.lexicon.offsets) - 1 + which
        sizes = bounds[number + 1] - bounds[number]
        return gather(pool, bounds[number], sizes), np.append(0, np.cumsum(sizes))[first]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Each row's tokens, joined by a space, as the tokenizer decodes them."""
        ends = np.append(0, np.cumsum(self.lengths[ids]))[offsets]
        text = gather(self.letters, self.begins[ids], self.lengths[ids])
        keep = np.ones(len(text), dtype=bool)
        keep[ends[1:][np.diff(ends) > 0] - 1] = False  # the space after a row's last token
        places = np.append(0, np.cumsum(keep))[ends]
        return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(places), pa.py_buffer(text[keep]))


_encoders: dict[tuple[str, str], WordEncoder] = {}


def encode_words(docs: DataFrame, tokenizer: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """For each document its doc_id, `ids` (little-endian 32-bit numbers) and
    `decoded`, what the tokenizer makes of these ids.

    Null and empty texts have no ids and decode to an empty text. Null doc_ids
    stay null and repeated rows are encoded each. Names of special tokens within
    a text become these tokens, as in a plain call of the tokenizer.
    """
    name = share_lexicon(docs, tokenizer, lexicon_words)

    def encode(batches):
        if (tokenizer, name) not in _encoders:
            _encoders[tokenizer, name] = WordEncoder(tokenizer, Lexicon.open(SparkFiles.get(name)))
        encoder = _encoders[tokenizer, name]
        for part, texts in text_batches(batches):
            ids, offsets = encoder.encode(texts)
            packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), texts.rows, [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), packed.cast(pa.binary()), encoder.decode(ids, offsets).cast(pa.string())], names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary, decoded string")


def document_word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the
    text that they decode to."""
    encoded = encode_words(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path(name="word_bpe_49k.json"))
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
