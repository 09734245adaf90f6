import random

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import word_lexicon
from tidewater.llm.bytetext import Texts
from tidewater.llm.tokens import tokenizer_path


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(name="word_bpe_49k.json")


@pytest.fixture(scope="module")
def plain(path):
    tokenizer = word_lexicon.word_tokenizer(path)

    def encode(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return ids, tokenizer.decode(ids, skip_special_tokens=False)

    return encode


def words_of(states, state=-1):
    accepts, edges = states[state]
    return ([b""] if accepts else []) + [bytes([byte]) + rest for byte, target in edges for rest in words_of(states, target)]


def test_automaton_accepts_the_words_and_shares_endings():
    words = sorted({"".join(random.Random(i).choices("ab", k=i % 7)).encode() + b"ing" for i in range(200)} | {b"a"})
    states = word_lexicon.minimal_automaton(words)
    assert words_of(states) == words
    assert len({tuple(words_of(states, s)) for s in range(len(states))}) == len(states)
    assert word_lexicon.minimal_automaton([]) == [(False, ())]


def test_lexicon_file_finds_its_words_only(tmp_path):
    ids = {w.encode(): [i] * (i % 4) for i, w in enumerate(["a", "ab", "b", "é", "walking", "talking", "walk"])}
    (tmp_path / "words").write_bytes(word_lexicon.Lexicon.build(ids).to_bytes())
    lexicon = word_lexicon.Lexicon.open(str(tmp_path / "words"))
    asked = [*ids, b"", b"wal", b"talk", b"walkings", b"\xc3", b"z" * 90]
    ends = np.cumsum([len(w) for w in asked])
    found = lexicon.find(np.frombuffer(b"".join(asked), dtype=np.uint8), np.append(0, ends[:-1]), ends)
    for word, number in zip(asked, found):
        assert (lexicon.ids[lexicon.offsets[number] : lexicon.offsets[number + 1]].tolist() if number >= 0 else None) == ids.get(word)


def test_words_encode_and_decode_like_whole_texts(path, plain):
    rng = random.Random(11)
    texts = [None, "", " \n", "<|endoftext|>", "a<|startoftext|>B c", "İI é ́x", "ﬁ Å Ω ǅ ΣΑΣ"]
    texts += ["".join(rng.choice("abAB  \n\t\x0b\x1c'sé́\xa0　1.日한가ß") for _ in range(rng.randrange(50))) for _ in range(2000)]
    some = {w: plain(w)[0] for t in texts[::3] if t for w in t.split()[:3] if not set(w) & set("\x1c\xa0　")}
    encoder = word_lexicon.WordEncoder(path, word_lexicon.Lexicon.build({w.encode(): i for w, i in some.items()}))
    ids, offsets = encoder.encode(Texts(pa.array(texts)))
    decoded = encoder.decode(ids, offsets).to_pylist()
    for i, text in enumerate(texts):
        assert (ids[offsets[i] : offsets[i + 1]].tolist(), decoded[i]) == plain(text), repr(text)


@pytest.mark.parametrize("most", [0, 300])
def test_documents_encode_like_plain_calls(docs, texts, plain, path, most):
    got = {r["doc_id"]: r for r in word_lexicon.encode_words(docs, path, most).collect()}
    for i, text in texts:
        assert (np.frombuffer(got[i]["ids"], dtype="<u4").tolist(), got[i]["decoded"]) == plain(text)


def test_null_ids_repeated_rows_and_no_rows(repeated, no_docs, path):
    assert sorted(r["doc_id"] or 0 for r in word_lexicon.encode_words(repeated, path).collect()) == [0] * 12 + [1] * 3
    assert word_lexicon.encode_words(no_docs, path).count() == 0
