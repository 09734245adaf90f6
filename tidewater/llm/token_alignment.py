"""Align the tokens of two tokenizers over the same texts, and count how often
two ids stand for the same text.

A byte-level tokenizer (A) reads a space and the text; a SentencePiece model (B)
reads the text and puts the space before it itself. Both give a span for each
token, and places where spans of both end are cuts. Spans can't tell tokens
apart that share a character (parts of a multibyte character, bytes that B falls
back to), so those places are refined with the tokens' decoded bytes. Between
two cuts lies a group: the smallest stretch that whole tokens of both cover.

No token of either reaches from a visible character over the space after it.
So a text falls into chunks there, and a chunk that comes again isn't aligned
again.
"""

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bytetext import IS_SPACE, Texts, hash_spans, ramps, text_batches
from tidewater.llm.frequent import most_frequent
from tidewater.llm.tables import stored
from tidewater.llm.tokens import gather, tokenizer_path

BATCH_BYTES = 4 << 20  # texts whose distinct chunks are aligned once
PART_BYTES = 1 << 18  # chunks given to the tokenizers as one text
REMEMBERED = 400_000  # aligned chunks that a worker keeps for later batches: about 100 MB
FREQUENT_PAIRS = 200_000  # sent to all tasks: 25 bytes each
MARK = "▁"  # how B writes a space
SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"

# Characters beyond ASCII that a chunk can't end with, by the number of their
# bytes: white space, which A joins to a space after it, and B's mark.
OPEN_ENDS = {
    size: [int.from_bytes(chr(c).encode(), "big") for c in codes]
    for size, codes in {2: [0x85, 0xA0], 3: [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000, ord(MARK)]}.items()
}


def chunk_starts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where chunks start, and which can stand before any other chunk."""
    data = texts.data
    closed = ~IS_SPACE[data]
    for size, codes in OPEN_ENDS.items():
        code = np.zeros(len(data), dtype=np.int64)
        for back in range(size):
            code[size - 1 :] |= data[size - 1 - back : len(data) - back].astype(np.int64) << 8 * back
        closed &= ~np.isin(code, codes)
    starts = np.zeros(len(data) + 1, dtype=bool)
    starts[1:-1] = (data[1:] == 32) & closed[:-1]
    starts[texts.offsets[1:] - 1] = False  # B reads a single space as nothing: it stays with the chunk before
    starts[texts.offsets] = True
    starts = np.flatnonzero(starts[:-1])
    return starts, closed[np.append(starts[1:], len(data)) - 1] if len(starts) else np.empty(0, dtype=bool)


class Aligner:
    def __init__(self, path_a: str, path_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True  # their names in a text are ordinary text
        self.b = SentencePieceProcessor(model_file=path_b)
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        self.lengths_a = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self.lengths_a[i] = len(token)  # one character stands for one byte
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        decoded = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace(MARK, " ").encode() for i, p in pieces]
        self.letters_b = np.frombuffer(b"".join(decoded), dtype=np.uint8)
        self.lengths_b = np.array([len(x) for x in decoded])
        self.begins_b = np.cumsum(self.lengths_b) - self.lengths_b
        # Every id in decimal digits, with room for a separator.
        numbers = [b"%d " % i for i in range(max(len(self.lengths_a), len(pieces)))]
        self.digits = np.frombuffer(b"".join(numbers), dtype=np.uint8)
        self.digit_sizes = np.array([len(x) for x in numbers])
        self.digit_begins = np.cumsum(self.digit_sizes) - self.digit_sizes
        self.keys = np.empty(0, dtype=np.uint64)
        self.known: dict[str, np.ndarray | list] = {}

    @staticmethod
    def _ends(spans: np.ndarray, lengths: np.ndarray, bytes_at: np.ndarray) -> np.ndarray:
        """Byte offset at which each token ends: that of its span, unless the
        next token has part of the same character."""
        ends = bytes_at[spans[:, 1]]
        inside = spans[:, 0] == spans[:, 1]  # B gives a shared character to its last token
        inside[:-1] |= spans[1:, 0] < spans[:-1, 1]  # A gives it to all of them
        if inside.any():
            # Decoded bytes since the last token with a certain end.
            total = np.cumsum(lengths)
            certain = np.maximum.accumulate(np.where(inside, -1, np.arange(len(ends))))
            ends = np.where(inside, total + np.where(certain >= 0, ends[certain] - total[certain], 0), ends)
        return ends

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of A and the byte offsets at which they end, and those of B. The
        text begins with a space."""
        sizes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
        sizes = 1 + (sizes > 0x7F).astype(np.int64) + (sizes > 0x7FF) + (sizes > 0xFFFF)
        bytes_at = np.append(0, np.cumsum(sizes))
        a = self.a.encode(text, add_special_tokens=False)
        ids_a = np.array(a.ids, dtype=np.int64)
        b = self.b.encode(text[1:], return_type="offset_mapping")
        ids_b = np.array(b["ids"], dtype=np.int64)
        ends_a = self._ends(np.array(a.offsets, dtype=np.int64), self.lengths_a[ids_a], bytes_at)
        ends_b = self._ends(np.array(b["offsets"], dtype=np.int64).reshape(-1, 2) + 1, self.lengths_b[ids_b], bytes_at)
        return ids_a, ends_a, ids_b, ends_b

    def align(self, text: str, closes: np.ndarray) -> dict[str, np.ndarray | list]:
        """Align the chunks of a text, which end at the given byte offsets. For
        each chunk its numbers of tokens, groups and links, whether B's tokens
        spell it, and its groups as text; and the linked pairs of all chunks."""
        ids_a, ends_a, ids_b, ends_b = self.tokens(text)
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        in_a, in_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
        to_a, to_b = np.cumsum(in_a), np.cumsum(in_b)
        partners = in_b[group_a]
        other = ids_b[np.repeat((to_b - in_b)[group_a], partners) + ramps(partners)]

        sizes = self.lengths_b[ids_b]
        wrong = np.diff(ends_b, prepend=0) != sizes
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        right = np.flatnonzero(~wrong)
        same = gather(self.letters_b, self.begins_b[ids_b[right]], sizes[right]) == gather(data, ends_b[right] - sizes[right], sizes[right])
        wrong[np.repeat(right, sizes[right])[~same]] = True

        # A group is written as its A tokens, then its B tokens.
        place_a, place_b = np.arange(len(ids_a)) + (to_b - in_b)[group_a], np.arange(len(ids_b)) + to_a[group_b]
        ids, separators = np.empty(len(ids_a) + len(ids_b), dtype=np.int64), np.full(len(ids_a) + len(ids_b), ord(","), dtype=np.uint8)
        ids[place_a], ids[place_b] = ids_a, ids_b
        separators[place_a[to_a - 1]], separators[place_b[to_b - 1]] = ord("|"), ord(";")
        written = gather(self.digits, self.digit_begins[ids], self.digit_sizes[ids])
        ends = np.cumsum(self.digit_sizes[ids])
        written[ends - 1] = separators
        written = written.tobytes().decode()

        last = np.searchsorted(cuts, closes, side="right")
        up_to = lambda totals: np.diff(np.append(0, totals)[last], prepend=0)
        return {
            "n_a": up_to(to_a),
            "n_b": up_to(to_b),
            "n_groups": np.diff(last, prepend=0),
            "n_links": up_to(np.cumsum(in_a * in_b)),
            "n_wrong": np.bincount(np.searchsorted(closes, ends_b[wrong]), minlength=len(closes)),
            "groups": [written[i:j] for i, j in pairwise(np.append(0, ends)[np.append(0, (to_a + to_b)[last - 1])].tolist())],
            "pairs": np.repeat(ids_a, partners) * len(self.lengths_b) + other,
        }

    def align_chunks(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, closed: np.ndarray) -> tuple[dict[str, np.ndarray | list], np.ndarray]:
        """Aligned chunks, and which of them each of the given ones is."""
        keys, one, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        new = one[~np.isin(keys, self.keys)]
        # Those that can stand before others go to the tokenizers many at once, the rest one by one.
        together, alone = new[closed[new]], new[~closed[new]]
        share = np.cumsum(ends[together] - starts[together]) // PART_BYTES
        texts = np.split(together, np.flatnonzero(np.diff(share)) + 1) if len(together) else []
        texts += list(alone[:, None])
        raw = data.tobytes()
        parts = []
        for some in texts:
            text = b"".join([raw[a:b] for a, b in zip(starts[some].tolist(), ends[some].tolist())])
            parts.append(self.align(text.decode(), np.cumsum(ends[some] - starts[some])))
            parts[-1]["keys"] = keys[which[some]]
        if self.known:
            parts.insert(0, self.known)
        chunks = {k: [x for p in parts for x in p[k]] if k == "groups" else np.concatenate([p[k] for p in parts]) for k in parts[0]}
        order = np.argsort(chunks["keys"])
        place = order[np.searchsorted(chunks["keys"], keys, sorter=order)]
        keep = len(order) <= REMEMBERED
        self.known, self.keys = (chunks, chunks["keys"]) if keep else ({}, self.keys[:0])
        return chunks, place[which]


_aligners: dict[tuple[str, str], Aligner] = {}


def _align_batch(aligner: Aligner, texts: Texts) -> list[pa.Array]:
    """The result columns of some texts, each with a space before it."""
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    if not len(texts.data):
        none, empty = pa.array([0] * texts.rows), pa.array([[]] * texts.rows, type=pa.list_(pa.int64()))
        return [none] * len(counts) + [pa.array([""] * texts.rows), empty, empty]
    starts, closed = chunk_starts(texts)
    ends = np.append(starts[1:], len(texts.data))
    chunks, which = aligner.align_chunks(texts.data, starts, ends, closed)
    first = np.searchsorted(starts, texts.offsets)
    total = lambda column: np.diff(np.append(0, np.cumsum(chunks[column][which]))[first])
    good = total("n_wrong") == 0

    # Pairs of each text, distinct, with the number of links that show them.
    row = np.repeat(np.arange(texts.rows), np.diff(first))
    used = which[good[row]]
    sizes = chunks["n_links"][used]
    begins = (np.cumsum(chunks["n_links"]) - chunks["n_links"])[used]
    n_b = len(aligner.lengths_b)
    n_pairs = len(aligner.lengths_a) * n_b
    found, times = np.unique(np.repeat(row[good[row]], sizes) * n_pairs + gather(chunks["pairs"], begins, sizes), return_counts=True)
    offsets = pa.array(np.searchsorted(found, np.arange(texts.rows + 1) * n_pairs), type=pa.int32())
    pairs = found % n_pairs
    lists = [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (pairs // n_b << 32 | pairs % n_b, times)]

    spelled, bounds = chunks["groups"], first.tolist()
    which = which.tolist()
    groups = ["".join([spelled[i] for i in which[a:b]])[:-1] if ok else "" for a, b, ok in zip(bounds[:-1], bounds[1:], good.tolist())]
    return [*[pa.array(np.where(good, total(c), 0)) for c in counts], pa.array(groups), *lists]


def align_tokens(docs: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """For each document the numbers of its tokens by both tokenizers, of groups
    and of links (pairs of an A and a B token in one group); its groups as
    `a1,a2|b1;a3|b2,b3`; and its linked id pairs (A's id times 2**32 plus B's),
    distinct, with the number of links of each.

    Names of special tokens are ordinary text. Null and empty texts, and texts
    that B's tokens don't spell byte for byte, count as having no tokens. Null
    doc_ids stay null and repeated rows are aligned each.
    """

    def align(batches):
        if (tokenizer, model) not in _aligners:
            _aligners[tokenizer, model] = Aligner(tokenizer, model)
        for part, texts in text_batches(batches, max_bytes=BATCH_BYTES):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *_align_batch(_aligners[tokenizer, model], texts)], names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    spaced = F.when(F.col("text") != "", F.concat(F.lit(" "), "text"))
    return docs.select(F.col("doc_id").cast("long"), spaced.alias("text")).mapInArrow(align, SCHEMA)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each id pair the number of documents that link it, and whether no
    other pair with the same A id is linked in more."""
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs")), "pair-counts")
    of_a = F.shiftright("pair", 32)
    most = counts.groupBy(of_a.alias("a")).agg(F.max("docs").alias("most"))
    return counts.join(most, of_a == F.col("a")).select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame) -> DataFrame:
    """Add to each aligned document `n_best`, its links whose pair is the
    commonest of its A id, and `count_sum`, the document counts of all its links
    added up."""
    aligned = stored(aligned.withColumn("row_id", F.monotonically_increasing_id()), "aligned")
    counts = stored(pair_counts(aligned), "pairs")
    links = aligned.select("row_id", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row_id", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    # Few pairs make up most links. Their counts go to all tasks, so that only the rare rest is shuffled.
    frequent = F.broadcast(most_frequent(counts, "docs", FREQUENT_PAIRS))
    known = links.join(frequent, "pair")
    rest = links.join(frequent, "pair", "left_anti").join(counts, "pair")
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum")]
    scores = known.unionByName(rest).groupBy("row_id").agg(*sums)
    kept = aligned.drop("pairs", "times").join(scores.withColumnRenamed("row_id", "scored"), F.col("row_id") == F.col("scored"), "left")
    return kept.drop("row_id", "scored").fillna(0, ["n_best", "count_sum"])


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    aligned = align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path(), tokenizer_path(name="piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    scored = score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
