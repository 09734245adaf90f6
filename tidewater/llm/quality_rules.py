"""Rule-based quality filter for documents: counts taken from the text, a
table of thresholds over them, and one projection that evaluates both with
Spark's own functions.

Words are runs of characters other than ASCII white space. A null text has no
words; every count of it is 0 and it is rejected.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for with on as are be this was by it from or at an not "
    "der die und den von zu mit das nicht ist im ein eine für auf dem sich des als auch es "
    "de la le les et un une en dans que pour par du au sur pas est qui ne se "
    "el los del las por con para una no al y su lo como más"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes when low <= 1000 * count / of <= high. The unit is a
    thousandth, so that thresholds are whole numbers and compare exactly."""

    count: str
    of: str
    low: int | None = None
    high: int | None = None


#: A document must also have `MIN_WORDS` words, at most half of them in repeated runs of three.
MIN_WORDS = 50
RULES = (
    Rule("word_chars", "n_words", low=2_000, high=15_000),
    Rule("n_symbols", "n_words", high=100),
    Rule("n_stop_words", "n_words", low=20),
    Rule("n_dup_lines", "n_lines", high=500),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with the value computed once however often body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def repeated_run_words(words: Column, run: int = 3) -> Column:
    """Number of words that lie in a run of so many words found at least twice
    in the array. Each run is one number: its hash in the high bits, its
    position in the low ones, so that sorting brings equal runs together."""

    def with_unit(unit: Column) -> Column:
        high = -unit

        def starts(runs: Column) -> Column:
            def twice(x: Column, i: Column) -> Column:
                same = [x.bitwiseXOR(F.get(runs, i + d)).bitwiseAND(high) == 0 for d in (-1, 1)]
                return F.coalesce(same[0], F.lit(False)) | F.coalesce(same[1], F.lit(False))

            return F.sort_array(F.transform(F.filter(runs, twice), lambda x: x.bitwiseAND(unit - 1)))

        runs = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + d) for d in range(1, run)]).bitwiseAND(high).bitwiseOR(i.cast("long")))
        covered = lambda at: F.aggregate(F.transform(at, lambda p, i: F.least(F.lit(run).cast("long"), F.coalesce(F.get(at, i + 1) - p, F.lit(run).cast("long")))), F.lit(0).cast("long"), lambda a, b: a + b)
        return _let(_let(F.sort_array(runs), starts), covered)

    return _let(F.pow(F.lit(2.0), F.length(F.bin(F.size(words)))).cast("long"), with_unit)


def text_counts(text: Column) -> Column:
    """All counts that rules can refer to, as one struct."""
    text = F.coalesce(text, F.lit(""))
    of_words = _let(
        _words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            repeated_run_words(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: x.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        ),
    )
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    of_lines = _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return F.struct(
        of_words.alias("w"),
        of_lines.alias("l"),
        (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    )


def _passes(rule: Rule, count: Callable[[str], Column]) -> Column:
    share, whole = 1000 * count(rule.count), count(rule.of)
    bounds = [share >= rule.low * whole] if rule.low is not None else []
    bounds += [share <= rule.high * whole] if rule.high is not None else []
    out = F.lit(True)
    for b in bounds:
        out = out & b
    return out


def quality(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Struct of the counts of a text, `base_failed` (too short or mostly
    repeated runs) and `kept` (passes that and every rule)."""

    def verdict(c: Column) -> Column:
        fields = {"n_words": "w", "n_repeat_words": "w", "n_stop_words": "w", "n_lines": "l", "n_dup_lines": "l"}
        count = lambda name: c[fields[name]][name] if name in fields else c[name]
        failed = (count("n_words") < MIN_WORDS) | (100 * count("n_repeat_words") > 50 * count("n_words"))
        kept = ~failed
        for rule in rules:
            kept = kept & _passes(rule, count)
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_lines")
        return F.struct(*[count(x).alias(x) for x in names], failed.alias("base_failed"), kept.alias("kept"))

    return _let(text_counts(text), verdict)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass, with all their columns."""
    return docs.where(quality(F.col("text"), rules)["kept"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", quality(F.col("text")).alias("q")).select("doc_id", "q.*")
