import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tidewater.llm import token_alignment
from tidewater.llm.bytetext import Texts
from tidewater.llm.tokens import tokenizer_path


@pytest.fixture(scope="module")
def paths():
    return tokenizer_path(), tokenizer_path(name="piece_bpe_32k.model")


@pytest.fixture(scope="module")
def aligner(paths):
    return token_alignment.Aligner(*paths)


def plain_groups(aligner, text):
    """Groups of ids from whole-text calls and decoded bytes alone."""
    if not text:
        return []
    ids_a = aligner.a.encode(" " + text, add_special_tokens=False).ids
    ids_b = aligner.b.encode(text)
    spelled = b"".join(bytes([int(aligner.b.id_to_piece(i)[1:-1], 16)]) if aligner.b.is_byte(i) else aligner.b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b)
    if spelled != (" " + text).encode():
        return []
    groups, a, b, at_a, at_b = [], [], [], 0, 0
    rest = iter(ids_b)
    for i in ids_a:
        a.append(i)
        at_a += int(aligner.lengths_a[i])
        while at_b < at_a:
            b.append(next(rest))
            at_b += int(aligner.lengths_b[b[-1]])
        if at_a == at_b:
            groups.append((a, b))
            a, b = [], []
    return groups


def written(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


@pytest.mark.parametrize("remembered", [0, 400_000])
def test_chunks_align_like_whole_texts(aligner, remembered, monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED", remembered)
    rng = random.Random(2)
    parts = ["a", "be", " ", "  ", "\n", "é", "日", "𐍈", "한", "́", "the", "\r", ";", "\xa0", "　", "\x00", "<0x41>", "<unk>", "<|endoftext|>", "👩‍👩‍👧", "\x1c"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(2500)] + ["a▁", " b", "x▁ y", "▁"]
    token_alignment._align_batch(aligner, Texts(pa.array([" " + t for t in texts[::5] if t])))
    columns = token_alignment._align_batch(aligner, Texts(pa.array([t and " " + t for t in texts])))
    for i, text in enumerate(texts):
        groups = plain_groups(aligner, text)
        links = Counter(a << 32 | b for x, y in groups for a in x for b in y)
        counts = [sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), links.total()]
        got = [c[i].as_py() for c in columns]
        assert got[:5] == [*counts, written(groups)], repr(text)
        assert dict(zip(got[5], got[6])) == links


@pytest.mark.parametrize("frequent", [0, 50, 200_000])
def test_scores_count_documents(docs, texts, aligner, paths, frequent, monkeypatch):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    links = {i: Counter((a, b) for x, y in plain_groups(aligner, t) for a in x for b in y) for i, t in texts}
    held = Counter(pair for x in links.values() for pair in x)
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    got = {r["doc_id"]: r for r in token_alignment.score_links(token_alignment.align_tokens(docs, *paths)).collect()}
    for i, text in texts:
        best = sum(n for (a, b), n in links[i].items() if held[a, b] == most[a])
        assert (got[i]["n_best"], got[i]["count_sum"]) == (best, sum(n * held[p] for p, n in links[i].items()))
        assert got[i]["groups"] == written(plain_groups(aligner, text))


def test_null_ids_repeated_rows_and_no_rows(repeated, no_docs, paths):
    rows = token_alignment.score_links(token_alignment.align_tokens(repeated, *paths)).collect()
    assert sorted(r["doc_id"] or 0 for r in rows) == [0] * 12 + [1] * 3
    assert len({r["count_sum"] for r in rows if r["doc_id"]}) == 1
    assert token_alignment.score_links(token_alignment.align_tokens(no_docs, *paths)).count() == 0
