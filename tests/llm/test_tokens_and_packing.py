import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidewater.llm import packing, section_tokens, token_store
from tidewater.llm.bytetext import Texts
from tidewater.llm.tokens import PieceEncoder, tokenizer_path


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(tokenizer_path())


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pieces_encode_like_whole_texts(encoder, plain):
    rng = random.Random(3)
    texts = [None, "", "  ", "a   b\n\n c  ", "<|endoftext|> x", "a  <|endoftext|>  b<|endoftext|>", "x　 　y"]
    texts += ["".join(rng.choice("ab \n\té  '1.日 \x1c\x85") for _ in range(rng.randrange(40))) for _ in range(1500)]
    for _ in range(2):  # the second time from memory
        ids, offsets = encoder.encode(Texts(pa.array(texts)))
        for i, text in enumerate(texts):
            assert ids[offsets[i] : offsets[i + 1]].tolist() == plain(text), text


def test_store_round_trip_and_random_access(spark, docs, texts, plain, tmp_path):
    path = str(tmp_path / "tokens")
    token_store.write_tokens(docs, tokenizer_path(), path)
    got, start = {r["doc_id"]: r for r in token_store.read_tokens(spark, path).collect()}, 0
    expected = {i: plain(t) + [0] for i, t in texts}
    for i in sorted(expected):
        ids = np.array(expected[i], dtype="<u4")
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    for row in spark.read.parquet(path).collect():
        block = token_store.Block(row.asDict())
        assert len(block.symbols) < row["n_tokens"]
        for k, i in enumerate(block.doc_ids):
            n = len(expected[i])
            assert block.span(k, n // 3, n // 3 + 5).tolist() == expected[i][n // 3 : n // 3 + 5]


def test_store_takes_null_ids_repeated_rows_and_no_rows(spark, repeated, no_docs, tmp_path):
    token_store.write_tokens(repeated, tokenizer_path(), str(tmp_path / "a"))
    got = token_store.read_tokens(spark, str(tmp_path / "a")).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [None] * 12 + [1] * 3
    token_store.write_tokens(no_docs, tokenizer_path(), str(tmp_path / "b"))
    assert token_store.read_tokens(spark, str(tmp_path / "b")).count() == 0


def test_packing_holds_every_id_once(docs, texts, plain, repeated, no_docs):
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, tokenizer_path(), length=128, windows=4).collect():
        ids = np.frombuffer(r["ids"], dtype="<u4")
        assert r["length"] == len(ids) and r["ids_crc32"] == zlib.crc32(r["ids"])
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append((r["start"], ids.tolist(), r["doc_tokens"]))
    for i, text in texts:
        joined = [x for _, ids, _ in sorted(pieces[i]) for x in ids]
        assert joined == plain(text) + [0] and {n for _, _, n in pieces[i]} == {len(joined)}
    used = []
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        used.append(sum(n for _, n in parts))
    assert max(used) <= 128 and sum(n < 128 for n in used) <= 1
    assert packing.pack(repeated, tokenizer_path()).groupBy("doc_id").count().count() == 2
    assert packing.pack(no_docs, tokenizer_path()).count() == 0


@pytest.mark.parametrize("rule", ["start", "most"])
def test_sections_share_out_all_tokens(docs, texts, plain, encoder, no_docs, rule):
    got = defaultdict(dict)
    for r in section_tokens.count_section_tokens(docs, tokenizer_path(), rule).collect():
        got[r["doc_id"]][r["section"]] = r
    for i, text in texts:
        lines = (text or "").split("\n")
        assert sorted(got[i]) == list(range(len(lines)))
        assert [got[i][k]["n_chars"] for k in range(len(lines))] == [len(x) + (k < len(lines) - 1) for k, x in enumerate(lines)]
        starts, counts = [got[i][k]["start"] for k in range(len(lines))], [0] * len(lines)
        for a, b in encoder.tokenizer.encode(text or "", add_special_tokens=False).offsets:
            share = [min(b, e) - max(a, s) for s, e in zip(starts, [*starts[1:], len(text)])]
            counts[max(range(len(lines)), key=lambda k: (share[k], -k)) if rule == "most" else max(k for k, s in enumerate(starts) if s <= a)] += 1
        assert [got[i][k]["n_tokens"] for k in range(len(lines))] == counts
    assert section_tokens.count_section_tokens(no_docs, tokenizer_path()).count() == 0


def test_token_over_several_sections_goes_to_the_largest_share():
    starts = np.array([0, 2, 3, 9])
    place = lambda a, b, rule: section_tokens.allocate(np.array([a]), np.array([b]), starts, rule)[0]
    assert [place(1, 8, "start"), place(1, 8, "most"), place(1, 3, "most"), place(8, 10, "most")] == [0, 2, 0, 2]
