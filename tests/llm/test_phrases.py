import random
import re
from collections import Counter, defaultdict

import pytest

from tidewater.llm import phrases


def plain_counts(rows, longest):
    """Occurrences of every phrase, counted one by one."""
    found = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            for i in range(len(words)):
                found[lang or "und"][()] += 1
                for size in range(1, min(longest, len(words) - i) + 1):
                    found[lang or "und"][tuple(words[i : i + size])] += 1
    return found


def plain_collocations(rows, most, longest, least):
    out = []
    for lang, f in plain_counts(rows, longest).items():
        candidates = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        ranked = []
        for p, a in candidates.items():
            inside = any(100 * b >= 50 * a for q, b in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)))
            if not inside:
                score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, f[()], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Invented texts over few words, so that many phrases repeat."""
    rng = random.Random(9)
    words = ["The", "the", "of", "a", "é", "É", "日本", "x\x1cy", "ＡＢ", "\xa0", "-", "ab"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"]) for _ in range(n))
    fixed = "all rights are reserved by their many owners"
    made = [(rng.choice(["en", "de", None, "und"]), text(rng.randrange(60)) + rng.choice(["", fixed, "\n" + fixed + "."])) for _ in range(150)]
    return made + [("en", None), ("fr", ""), (None, " . ,"), ("one", "word")] + [("de", "same same same same")] * 12


@pytest.mark.parametrize("most, longest, least", [(2000, 3, 10), (7, 2, 3), (50, 4, 5)])
def test_phrases_match_plain_counting(spark, rows, most, longest, least):
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    got = phrases.collocations(docs, most, longest, least).drop("passage")
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, most, longest, least)


def test_passages_are_what_all_occurrences_share(spark):
    fixed = "all rights are reserved by their many owners"
    docs = spark.createDataFrame([("en", f"{w} {fixed} {w}") for w in "abcdefghijkl"] + [("en", "are reserved by us")] * 10, "lang string, text string")
    found = {r["phrase"]: r["passage"] for r in phrases.collocations(docs).collect()}
    assert found["all rights are"] == "all rights are reserved"
    assert found["by their many"] == "reserved by their many owners"
    assert found["are reserved by"] == "are reserved by"


def test_exact_scores_beyond_64_bits(spark):
    n = 30_000_000_000
    counts = spark.createDataFrame([("en", "a b", 2, n), ("en", "a", 1, n + 1), ("en", "b", 1, n + 7), ("en", "", 0, 9 * n)], "lang string, phrase string, size long, n long")
    assert phrases.scored_phrases(counts).first()["score"] == 1_000_000 * n * n // ((n + 1) * (n + 7))


def test_clashing_columns_and_no_rows(docs, no_docs):
    assert phrases.collocations(docs).count() > 0
    assert phrases.collocations(no_docs).count() == 0
