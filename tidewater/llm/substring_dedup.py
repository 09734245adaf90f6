"""Remove passages that occur more than once in a corpus, wherever they stand.

A passage is a window of consecutive words. Windows of the wanted length are
too many to compare all of them, so the search goes by levels that double the
length: first windows of half the length, sampled so that every full window
holds the one that its own words select; only where such a half occurs again
are the full windows around it compared. Most text has no candidates after the
first level.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.bytetext import Texts, hash_runs, hash_spans, ramps, text_batches
from tidewater.llm.tokens import gather

WORDS = 35


class Windows:
    """The windows of some texts: `at` their first words, `rows` their texts,
    `halves` for each the first word of the half that it selects, the one of
    the smallest hash."""

    def __init__(self, texts: Texts, words: int):
        self.words = words
        self.starts, self.ends, self.first = texts.words()
        self.hashes = hash_spans(texts.data, self.starts, self.ends)
        counts = np.maximum(np.diff(self.first) - words + 1, 0)
        self.rows = np.repeat(np.arange(texts.rows), counts)
        self.at = np.repeat(self.first[:-1], counts) + ramps(counts)

    def _runs(self, at: np.ndarray, words: int) -> np.ndarray:
        return hash_runs(self.hashes, at, at + words)

    def full_hashes(self, which: np.ndarray) -> np.ndarray:
        return self._runs(self.at[which], self.words)

    def select_halves(self) -> tuple[np.ndarray, np.ndarray]:
        """For each window the place of its selected half, and the hashes of
        the halves at all places."""
        half = (self.words + 1) // 2
        span, size = self.words - half + 1, max(len(self.hashes) - half + 1, 0)
        hashes = self._runs(np.arange(size), half)
        # Smallest of 1, 2, 4, ... places; two overlapping ones make up the span. The first of equals wins.
        place, width = np.arange(size), 1
        while width < span and len(self.at):
            step = min(width, span - width)
            a, b = place[:-step], place[step:]
            place = np.where(hashes[b] < hashes[a], b, a)
            width += step
        return place[self.at] if len(self.at) else self.at, hashes


def _told_apart(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The hashes of places in texts (`rows`), changed where a text holds one
    hash at many places, as a text that repeats a word does.

    Such places are known to repeat. So they are counted in twos and threes
    under hashes of their own, not all in one task; the first two keep the hash,
    for other texts to meet."""
    order = np.lexsort((hashes, rows))
    same = (np.diff(hashes[order]) == 0) & (np.diff(rows[order]) == 0)
    sizes = np.diff(np.concatenate([[0], np.flatnonzero(~same) + 1, [len(order)]]))
    group = np.minimum(ramps(sizes) // 2, np.maximum(np.repeat(sizes, sizes) - 2, 0) // 2)
    changed = hashes.copy()
    changed[order] += group.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)  # odd, so that no two groups meet
    return changed


def _repeated(found: DataFrame) -> DataFrame:
    """Places whose hash occurs at another place too, as one list for each
    document. No hash can hold more than a small part of the rows, since a
    document has many windows and gives at most three of them one hash."""
    often = F.count("*").over(Window.partitionBy("hash"))
    return found.withColumn("often", often).where("often > 1").groupBy("doc_id", "text_hash").agg(F.collect_list("place").alias("places"))


def _with_places(docs: DataFrame, places: DataFrame, how: str) -> DataFrame:
    other = places.select(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash"), "places")
    return docs.join(other, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash")), how).drop("of_id", "of_hash")


def _flat_places(part: pa.RecordBatch, first: np.ndarray) -> np.ndarray:
    """The batch's listed places as numbers of words in the whole batch."""
    places = part.column("places")
    sizes = np.asarray(places.value_lengths().fill_null(0))
    return places.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(first[:-1], sizes)


PLACES_SQL = "doc_id long, text_hash long, place int, hash long"


def _places(part: pa.RecordBatch, rows: np.ndarray, places: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    of, hashes = pa.array(rows), _told_apart(hashes, rows)
    return pa.RecordBatch.from_arrays([part.column("doc_id").take(of), part.column("text_hash").take(of), pa.array(places.astype(np.int32)), pa.array(hashes.view(np.int64))], names=["doc_id", "text_hash", "place", "hash"])


def repeated_windows(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """For each document of (doc_id, text_hash, text) the first words of its
    windows that occur elsewhere too, as the array `places`."""

    def halves(batches):
        for part, texts in text_batches(batches):
            windows = Windows(texts, words)
            selected, hashes = windows.select_halves()
            new = np.flatnonzero(np.append(True, selected[1:] != selected[:-1])[: len(selected)])
            yield _places(part, windows.rows[new], selected[new] - windows.first[windows.rows[new]], hashes[selected[new]])

    def wholes(batches):
        for part, texts in text_batches(batches):
            windows = Windows(texts, words)
            selected, _ = windows.select_halves()
            candidate = np.zeros(len(windows.hashes), dtype=bool)
            candidate[_flat_places(part, windows.first)] = True
            which = np.flatnonzero(candidate[selected])
            yield _places(part, windows.rows[which], windows.at[which] - windows.first[windows.rows[which]], windows.full_hashes(which))

    candidates = _with_places(docs, _repeated(docs.mapInArrow(halves, PLACES_SQL)), "inner")
    return _repeated(candidates.mapInArrow(wholes, PLACES_SQL))


def dedup_passages(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """For each document doc_id, `n_words`, `n_removed` and `kept_text`, its
    remaining words joined by single spaces.

    A word goes when it lies in a window of so many words that also starts
    anywhere else, in this document or another; no occurrence is spared. A
    null text has no words. Rows that repeat a document count as occurrences.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))

    def remove(batches):
        for part, texts in text_batches(batches):
            starts, ends, first = texts.words()
            edge = np.zeros(len(starts) + words + 1, dtype=np.int64)
            places = _flat_places(part, first)
            np.add.at(edge, places, 1)
            np.add.at(edge, places + words, -1)
            kept = np.cumsum(edge)[: len(starts)] == 0
            before = np.append(0, np.cumsum(kept))[first]
            sizes = (ends - starts + 1)[kept]  # with a space after each
            data = gather(np.append(texts.data, np.uint8(32)), starts[kept], sizes)
            stops = np.append(0, np.cumsum(sizes))
            data[stops[1:] - 1] = 32
            last = stops[before[1:]][np.diff(before) > 0] - 1  # no space after a text's last word
            offsets = stops[before] - np.append(0, np.cumsum(np.diff(before) > 0))
            text = pa.StringArray.from_buffers(texts.rows, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.delete(data, last)))
            n_words, n_kept = np.diff(first), np.diff(before)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n_words), pa.array(n_words - n_kept), text], names=["doc_id", "n_words", "n_removed", "kept_text"])

    return _with_places(docs, repeated_windows(docs, words), "left").mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept_text string")


def document_substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages of 35 words leaves of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return dedup_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
