"""Count the tokens of each section of a document after encoding the whole
document once.

Encoding sections one by one would give other tokens at their borders. Here
each token of the whole text has a span of characters, and the spans are
joined to the sections' intervals; a token over a border goes to one section
by a stated rule, so that the sections' counts sum to the document's.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bytetext import Lines, code_points, text_batches
from tidewater.llm.tokens import encoder, tokenizer_path

SCHEMA = "doc_id long, section long, start long, n_chars long, n_tokens long, n_crossing long"


def allocate(token_starts: np.ndarray, token_ends: np.ndarray, section_starts: np.ndarray, rule: str) -> np.ndarray:
    """Section of each token. The sections tile the text from section_starts
    on. Rule "start" takes the section of the token's first position, "most"
    the one that holds most of the token, the earlier one of equals."""
    first = np.searchsorted(section_starts, token_starts, side="right") - 1
    if rule == "start":
        return first
    if rule != "most":
        raise ValueError(f"unknown rule {rule!r}")
    best, closes = first.copy(), np.append(section_starts[1:], np.iinfo(np.int64).max)
    held = np.minimum(token_ends, closes[first]) - token_starts
    at, section = np.arange(len(first)), first + 1
    while (more := np.flatnonzero((section < len(section_starts)) & (section_starts[np.minimum(section, len(section_starts) - 1)] < token_ends[at]))).size:
        at, section = at[more], section[more]
        share = np.minimum(token_ends[at], closes[section]) - section_starts[section]
        larger = share > held[at]
        best[at[larger]], held[at[larger]] = section[larger], share[larger]
        section = section + 1
    return best


def count_section_tokens(docs: DataFrame, tokenizer: str, rule: str = "most") -> DataFrame:
    """One row for each line of each document, its sections: `start` and
    `n_chars` in characters (the line feed belongs to the line it ends),
    `n_tokens` by the rule, and `n_crossing`, those of them that reach over a
    border. A null or empty text is one section without tokens."""

    def count(batches):
        for part, texts in text_batches(batches):
            coder, lines, chars = encoder(tokenizer), Lines(texts), code_points(texts.data)
            ids, _ = coder.encode(texts)
            ends = np.cumsum(coder.byte_lengths[ids])
            # In characters; several tokens may share one.
            token_ends, token_starts = chars[ends], chars[ends - coder.byte_lengths[ids] + 1] - 1
            starts = chars[lines.starts]
            # No token reaches from one text into the next, and empty texts hold none: of equal starts the last line counts.
            section = allocate(token_starts, token_ends, starts, rule)
            next_start = np.append(starts[1:], chars[-1])
            crossing = (token_starts < starts[section]) | (token_ends > next_start[section])
            columns = [
                part.column("doc_id").take(pa.array(lines.rows)),
                pa.array(np.arange(len(starts)) - lines.first[lines.rows]),
                pa.array(starts - chars[texts.offsets[lines.rows]]),
                pa.array(next_start - starts),
                pa.array(np.bincount(section, minlength=len(starts))),
                pa.array(np.bincount(section[crossing], minlength=len(starts))),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "section", "start", "n_chars", "n_tokens", "n_crossing"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, SCHEMA)


def document_section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every line of every document."""
    return count_section_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path())
