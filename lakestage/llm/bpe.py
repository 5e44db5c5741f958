"""Byte-pair encoding and decoding with a segment tree over adjacent pair ranks.

Each word is a row of a segment tree whose leaves hold the merge rank of the
pair that starts there.  The root yields the lowest rank, and the leftmost of
equals; a merge changes three leaves, which are carried up in logarithmic
time.  All new words of a batch advance together, one merge a step, until no
pair of theirs can merge.

Null and empty texts have no tokens.  The string of a special token inside a
text becomes that token, as the tokenizers library does by default.
"""

from __future__ import annotations

import hashlib
import json

import numpy as np
import regex
from pyspark.sql import DataFrame

from lakestage.llm.batches import held, map_text, spans, texts
from lakestage.llm.chunks import BLANK, ChunkTokens, Sequences

NO_PAIR = np.iinfo(np.int64).max
#: The split of byte-level BPE into words: contractions, letters, digits, others, white space.
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{BLANK}\p{{L}}\p{{N}}]+"
    rf"|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class BytePairs:
    """Vocabulary and merges of a byte-level tokenizer file."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.of_byte[byte] = vocab[letter]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
            + ")") if self.special else None
        strings = {i: bytes(letters[c] for c in s) for s, i in vocab.items()
                   if s not in self.special}
        strings |= {i: s.encode() for s, i in self.special.items()}
        ordered = [strings.get(i, b"") for i in range(max(strings) + 1)]
        self.sizes = np.array([len(s) for s in ordered], np.int64)
        self.offsets = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(ordered), np.uint8)
        self.decimals = [str(i) for i in range(len(ordered))]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NO_PAIR`` where it has none."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.keys[at] == pairs),
                        self.order[at], NO_PAIR)

    def _merge(self, words: list[bytes], width: int) -> list[np.ndarray]:
        """Ids of words of at most ``width`` bytes (a power of two)."""
        n = np.array([len(w) for w in words], np.int64)
        rows = np.repeat(np.arange(len(words)), n)
        cols = spans(np.zeros(len(words), np.int64), n)
        symbols = np.full((len(words), width + 1), -1, np.int64)  # the last column ends a word
        symbols[rows, cols] = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (len(words), 1))
        before = np.tile(np.arange(-1, width), (len(words), 1))
        tree = np.full((len(words), 2 * width), NO_PAIR)

        def leaf(left, right, at):
            ranks = self._ranks(left, right)
            return np.where(ranks == NO_PAIR, NO_PAIR, ranks << 32 | at)

        tree[:, width:] = leaf(symbols[:, :-1], symbols[:, 1:], np.arange(width))
        level = width
        while level > 1:
            level //= 2
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2],
                                                  tree[:, 2 * level + 1:4 * level:2])
        live = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(live):
            best = tree[live, 1]
            at, merged = best & 0xFFFFFFFF, self.merged[best >> 32]
            gone = after[live, at]
            follow, lead = after[live, gone], before[live, at]
            symbols[live, at], symbols[live, gone] = merged, -1
            after[live, at], before[live, follow] = follow, at
            tree[live, width + gone] = NO_PAIR
            tree[live, width + at] = leaf(merged, symbols[live, follow], at)
            led = np.maximum(lead, 0)
            tree[live, width + led] = np.where(
                lead >= 0, leaf(symbols[live, led], merged, led), tree[live, width + led])
            nodes = width + np.stack([gone, at, led])
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[live, nodes] = np.minimum(tree[live, 2 * nodes], tree[live, 2 * nodes + 1])
            live = live[tree[live, 1] < NO_PAIR]
        return [row[row >= 0] for row in symbols]

    def encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of every word, words of like length together."""
        out: list = [None] * len(words)
        by_width: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            by_width.setdefault(1 << max(1, (len(word) - 1).bit_length()), []).append(i)
        for width, members in by_width.items():
            step = max(1, (1 << 21) // width)
            for k in range(0, len(members), step):
                part = members[k:k + step]
                for i, ids in zip(part, self._merge([words[i] for i in part], width)):
                    out[i] = ids
        return out

    def encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        plans, words = [], {}
        for chunk in chunks:
            plan = []
            for k, part in enumerate(self.special_split.split(chunk) if self.special_split
                                     else [chunk]):
                if k % 2:
                    plan.append(-1 - self.special[part])
                else:
                    plan += [words.setdefault(w, len(words)) for w in WORDS.findall(part)]
            plans.append(plan)
        ids = [x.tolist() for x in self.encode_words([w.encode() for w in words])]
        return [ids[p[0]] if len(p) == 1 and p[0] >= 0 else
                [t for i in p for t in (ids[i] if i >= 0 else (-1 - i,))] for p in plans]

    def decode(self, ids: np.ndarray) -> str:
        return self.bytes[spans(self.offsets[ids], self.sizes[ids])].tobytes().decode(
            "utf-8", "replace")


def _model(tokenizer: str) -> tuple[BytePairs, ChunkTokens]:
    def make():
        pairs = BytePairs(tokenizer)
        return pairs, ChunkTokens(lambda chunks: Sequences.of(pairs.encode_chunks(chunks)))

    return held(("pairs", tokenizer), make)


def encode_and_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, ``ids`` (array<int>) and ``decoded``, the text made from those ids.

    ``tokenizer`` is the text of a byte-level tokenizer file.
    """
    def work(batch):
        pairs, cache = _model(tokenizer)
        ids, ends = cache.encode_texts(texts(batch, "text"))
        own = np.split(ids, ends[:-1])
        return {"ids": own, "decoded": [pairs.decode(x) for x in own]}

    return map_text(docs, id_col, text_col, "ids array<int>, decoded string", work)


def round_trip_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Digests of the ids and of the text decoded from them, made where the ids are.

    ``n_tokens``, ``ids_sha256`` (over the decimal ids joined by commas) and
    ``decoded_sha256`` per row; comparing the last with the digest of the text
    proves a corpus encodes without loss, and the ids need not be stored.
    """
    def work(batch):
        pairs, cache = _model(tokenizer)
        ids, ends = cache.encode_texts(texts(batch, "text"))
        own = np.split(ids, ends[:-1])
        sha = lambda data: hashlib.sha256(data).hexdigest()
        return {
            "n_tokens": np.diff(ends, prepend=0),
            "ids_sha256": [sha(",".join(map(pairs.decimals.__getitem__, x.tolist())).encode())
                           for x in own],
            "decoded_sha256": [sha(pairs.decode(x).encode()) for x in own],
        }

    return map_text(docs, id_col, text_col,
                    "n_tokens bigint, ids_sha256 string, decoded_sha256 string", work)
