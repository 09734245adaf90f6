"""Token ids of whole texts from a byte-level BPE tokenizer file, encoded
once for each distinct word of a task instead of once for each occurrence.

The tokenizer first cuts a text into words with their leading white space,
and no cut word reaches over a change from a visible character to white
space. A text can therefore be cut at these changes, each piece encoded
alone, and the ids joined, with the same result as encoding the whole text.
"""

import os

import numpy as np

from tidewater.llm.bytetext import IS_SPACE, Texts, hash_spans, ramps

SLOTS = 1 << 20  # remembered pieces for each worker: about 45 MB
WIDTH = 8  # a remembered piece has at most so many ids


def tokenizer_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of the tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Encodes batches of texts; keeps the ids of recently seen pieces in a
    table of fixed size."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.byte_lengths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self.byte_lengths[i] = len(token)  # one character stands for one byte
        self.keys = np.zeros(SLOTS, dtype=np.uint64)
        self.sizes = np.zeros(SLOTS, dtype=np.int64)
        self.ids = np.zeros(SLOTS * WIDTH, dtype=np.uint32)

    def _pieces(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all pieces, and which of them may be joined to others:
        those that begin at a change to white space and end at another."""
        data = texts.data
        space = IS_SPACE[data]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = space[1:] & ~space[:-1]
        # White space beyond ASCII takes part in the tokenizer's rules: no cut after its last two bytes.
        late = np.flatnonzero(cut[2:-1] & (data[1:-1] >= 0x80)) + 2
        a, b = data[late - 2], data[late - 1]
        wide = ((a == 0xC2) & ((b == 0x85) | (b == 0xA0))) | ((a == 0x9A) & (b == 0x80)) | ((a == 0x80) & ((b <= 0x8A) | (b == 0xA8) | (b == 0xA9) | (b == 0xAF))) | ((a == 0x81) & (b == 0x9F))
        cut[late[wide]] = False
        inner = cut.copy()
        cut[texts.offsets] = True
        inner[texts.offsets] = False
        starts = np.flatnonzero(cut[:-1])
        inner_start = inner[starts]
        return starts, inner_start & np.append(inner_start[1:], False)

    def _encode_new(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, joinable: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given pieces, joined, and the number of ids of each."""
        sizes = np.zeros(len(starts), dtype=np.int64)
        order, found = [], []
        raw = data.tobytes()
        together = np.flatnonzero(joinable)
        if len(together):
            text = b"".join([raw[s:e] for s, e in zip(starts[together].tolist(), ends[together].tolist())]).decode("utf-8", "replace")
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)
            closes = np.cumsum(ends[together] - starts[together])
            last = np.searchsorted(np.cumsum(self.byte_lengths[ids]), closes)  # the token that ends a piece
            sizes[together] = np.diff(last + 1, prepend=0)
            order.append(together)
            found.append(ids)
        alone = np.flatnonzero(~joinable)
        if len(alone):
            texts = [raw[s:e].decode("utf-8", "replace") for s, e in zip(starts[alone].tolist(), ends[alone].tolist())]
            each = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            sizes[alone] = [len(x) for x in each]
            order.append(alone)
            found.append(np.array([i for x in each for i in x], dtype=np.uint32))
        if not order:
            return np.empty(0, dtype=np.uint32), sizes
        ids, order = np.concatenate(found), np.concatenate(order)
        begins = np.empty(len(starts), dtype=np.int64)
        begins[order] = np.cumsum(sizes[order]) - sizes[order]
        return gather(ids, begins, sizes), sizes

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in one array, and the offset of each row in it,
        closed by the total."""
        if not len(texts.data):
            return np.empty(0, dtype=np.uint32), np.zeros(texts.rows + 1, dtype=np.int64)
        starts, joinable = self._pieces(texts)
        ends = np.append(starts[1:], len(texts.data))
        keys = hash_spans(texts.data, starts, ends)
        slots = (keys & np.uint64(SLOTS - 1)).astype(np.int64)
        known = self.keys[slots] == keys
        sizes, begins = self.sizes[slots], slots * WIDTH
        pool = self.ids
        new = np.flatnonzero(~known)
        if len(new):
            _, first, which = np.unique(keys[new], return_index=True, return_inverse=True)
            at = new[first]
            ids, counts = self._encode_new(texts.data, starts[at], ends[at], joinable[at])
            offsets = np.cumsum(counts) - counts
            sizes[new], begins[new] = counts[which], offsets[which]
            out = np.empty(int(sizes.sum()), dtype=np.uint32)
            is_new = np.repeat(~known, sizes)
            out[~is_new] = gather(pool, begins[known], sizes[known])
            out[is_new] = gather(ids, begins[new], sizes[new])
            self._remember(keys[at], ids, offsets, counts)
        else:
            out = gather(pool, begins, sizes)
        row_ends = np.append(0, np.cumsum(sizes))
        return out, row_ends[np.searchsorted(starts, texts.offsets)]

    def _remember(self, keys: np.ndarray, ids: np.ndarray, offsets: np.ndarray, counts: np.ndarray) -> None:
        short = np.flatnonzero(counts <= WIDTH)
        slots = (keys[short] & np.uint64(SLOTS - 1)).astype(np.int64)
        _, one = np.unique(slots, return_index=True)  # the others stay unknown
        short, slots = short[one], slots[one]
        self.keys[slots], self.sizes[slots] = keys[short], counts[short]
        self.ids[np.repeat(slots * WIDTH, counts[short]) + ramps(counts[short])] = gather(ids, offsets[short], counts[short])


def gather(pool: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of the pool that begin at the given places, joined."""
    ends = np.cumsum(sizes)
    return pool[np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file, read once."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]
