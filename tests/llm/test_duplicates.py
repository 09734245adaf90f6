"""Dedup operators against brute-force versions."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import line_dedup, near_duplicates, substring_dedup, vector_dedup

SPACES = " \t\n\x0b\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def reachable(ids, links):
    """Smallest id that each id reaches."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates(docs, texts, words):
    sets = {}
    for i, text in texts:
        w = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = reachable(ids, links)
    assert len(set(root.values())) < len(ids) - 20
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs, words).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in ids}


def test_one_document_of_each_group_stays(docs, repeated, no_docs):
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    groups = near_duplicates.near_duplicates(docs).where("kept").count()
    assert kept.count() == groups
    assert near_duplicates.without_near_duplicates(repeated).where("doc_id = 1").count() == 1
    assert near_duplicates.without_near_duplicates(no_docs).count() == 0


def test_documents_without_an_id_of_their_own_are_judged_by_themselves(spark):
    words = [f"w{i}" for i in range(400)]
    text = lambda k, *more: " ".join([*words[100 * k : 100 * k + 100], *more])
    rows = [(1, text(0)), (None, text(0, "x")), (None, text(1)), (None, text(1, "x")), (None, text(2)), (2, text(0, "y")), (2, text(3)), (2, text(3, "x"))]
    made_up = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r["doc_id"], r["text"].split()[0]) for r in near_duplicates.without_near_duplicates(made_up).collect()]
    assert sorted(kept, key=str) == [(1, "w0"), (2, "w300"), (None, "w100"), (None, "w200")]
    assert near_duplicates.near_duplicates(made_up).where("kept").count() == 4


def test_parities_never_exceed_the_difference():
    rng = np.random.default_rng(1)
    for n in (1, 50, 3000):
        a, b = (np.unique(rng.integers(0, 4 * n, n).astype(np.uint64)) for _ in range(2))
        p, q = (near_duplicates._parities(x, np.array([0, len(x)])) for x in (a, b))
        assert sum(bin(int(x) & (1 << 64) - 1).count("1") for x in (p ^ q)[0]) <= len(np.setxor1d(a, b))


def test_line_dedup(docs, texts, repeated, no_docs):
    key = lambda line: line.strip(SPACES).translate(LOWER)
    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    got = {r["doc_id"]: r for r in line_dedup.dedup_lines(docs).select("row.doc_id", "kept_text", "n_lines", "n_dropped").collect()}
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        assert (got[i]["kept_text"], got[i]["n_lines"], got[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    out = line_dedup.without_repeated_lines(docs)
    assert out.columns == docs.columns and out.count() == docs.count()
    assert line_dedup.without_repeated_lines(repeated).where("doc_id = 1 and text != ''").count() == 3
    assert line_dedup.without_repeated_lines(no_docs).count() == 0


def test_probe_groups_are_bounded_however_few_lines_are_shared(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "GROUP_PROBES", 1000)
    found = spark.range(40_000).selectExpr("id as doc", "if(id % 2 = 0, -1, id) as line")
    shard = F.lit(0).cast("long")
    groups = line_dedup.dealt_probes(found, shard, line_dedup.shard_groups(found, shard)).groupBy("shard", "group").count().collect()
    assert len(groups) == 41 and max(r["count"] for r in groups) < 1300


def test_perfect_hash_is_minimal_and_knows_all_keys():
    keys = np.random.default_rng(2).integers(0, 1 << 63, 5000).astype(np.uint64)
    assert sorted(line_dedup.PerfectHash.build(keys).index(keys)) == list(range(5000))


@pytest.mark.parametrize("words", [2, 35])
def test_repeated_passages(docs, texts, no_docs, words):
    found = {i: WORD.findall(text or "") for i, text in texts}
    count = Counter(tuple(w[k : k + words]) for w in found.values() for k in range(len(w) - words + 1))
    got = {r["doc_id"]: r for r in substring_dedup.dedup_passages(docs, words).collect()}
    for i, w in found.items():
        gone = {j for k in range(len(w) - words + 1) if count[tuple(w[k : k + words])] > 1 for j in range(k, k + words)}
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_text"]) == (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    assert substring_dedup.dedup_passages(no_docs).count() == 0


def test_repeated_rows_are_occurrences_of_their_passages(repeated):
    rows = substring_dedup.dedup_passages(repeated).where("doc_id = 1").collect()
    assert len(rows) == 3 and all(r["kept_text"] == "" and r["n_removed"] == r["n_words"] >= 30 for r in rows if r["n_words"] >= 35)


def test_near_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(0, None, 1), (1, [0.0] * 16, 1), (2, [1.0] * 15 + [None], 1), (3, [float("nan")] * 16, 1), (4, [], 1), (5, [1.0] * 16, None), (6, [1.0] * 8, 1), (7, [3.0] * 8, 1)]
    for i in range(60):
        base = rng.normal(size=16)
        for noise in (0, 0.0, 0.1, 0.14, 0.2):
            rows.append((len(rows), (base + noise * rng.normal(size=16)).tolist(), i % 3))
    usable = [(i, np.array(v), label) for i, v, label in rows if i > 5]
    links = [(a, b) for a, x, p in usable for b, y, q in usable if a < b and p == q and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98]
    root, n = reachable([r[0] for r in rows], links), Counter(i for pair in links for i in pair)
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert got == {i: (n[i], root[i], root[i] == i) for i in root}
    assert vector_dedup.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_one_hash_at_many_places_of_a_text_is_spread_and_still_repeats():
    hashes = np.array([7] * 9 + [8, 7, 9] + [7] * 2 + [5], dtype=np.uint64)
    rows = np.array([0] * 11 + [1] * 3 + [2])
    spread = substring_dedup._told_apart(hashes, rows).tolist()
    often = Counter(spread)
    assert max(often.values()) <= 2 + 2 and spread[-1] == 5 and spread[9] == 8
    assert all((often[new] > 1) == (old == 7) for old, new in zip(hashes.tolist(), spread))
    assert len(substring_dedup._told_apart(hashes[:0], rows[:0])) == 0
