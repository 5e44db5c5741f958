"""Token ids of whole texts by way of a cache of their space-separated chunks.

Byte-level BPE never joins a non-blank character with white space after it, so
a text falls into chunks (white space, then non-blank characters) that encode
independently.  Few chunks of a batch are new to a worker; only those are
encoded, all others are array look-ups.  Once the cache is full, chunks that
were met only once make way, so its memory is bounded whatever the corpus holds.
"""

from __future__ import annotations

import itertools
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakestage.llm.batches import held, spans

#: Unicode white space.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RUN = re.compile(rf"[{BLANK}] ")
_CHUNK = re.compile(rf"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+$")
CACHE_CHUNKS = 1_000_000
CACHE_CHARS = 20_000_000
JOINED_CHUNKS = 1000


def split_chunks(text: str) -> list:
    """Chunk keys: a string stands for a space and itself, a 1-tuple for just its string."""
    if _RUN.search(text):
        return [(c,) for c in _CHUNK.findall(text)]
    keys: list = text.split(" ")
    if keys[0]:
        keys[0] = (keys[0],)
        return keys
    return keys[1:]


def distinct_chunks(texts: list[str]) -> tuple[list, np.ndarray, np.ndarray]:
    """Keys of the texts' chunks, each chunk's place among the keys, and each text's number of chunks.

    Words after a text's first space become keys in Arrow, once for each different
    word, as looking up every word of a text takes several times as long.
    """
    lead, lead_counts, rests = [], [], []
    for text in texts:
        first, space, rest = text.partition(" ")
        if _RUN.search(text):
            own, space = split_chunks(text), ""
        else:
            own = [(first,)] if first else []
        lead += own
        lead_counts.append(len(own))
        rests.append(rest if space else None)
    words = pc.split_pattern(pa.array(rests, pa.large_string()), " ")
    own_words = pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False)
    coded = pc.dictionary_encode(words.flatten())
    counts = np.array(lead_counts, np.int64) + own_words
    places = np.empty(int(counts.sum()), np.int64)
    leads = np.zeros(len(places), bool)
    leads[spans(np.cumsum(counts) - counts, np.array(lead_counts, np.int64))] = True
    places[leads] = np.arange(len(lead))
    places[~leads] = len(lead) + coded.indices.to_numpy()
    return lead + coded.dictionary.to_numpy(zero_copy_only=False).tolist(), places, counts


def chunk_text(key) -> str:
    return key[0] if isinstance(key, tuple) else " " + key


def key_numbers() -> defaultdict:
    """A table that numbers its keys 0, 1, 2 ... as they are first looked up."""
    return defaultdict(itertools.count().__next__)


def number_keys(numbers: defaultdict, keys: list) -> tuple[np.ndarray, list]:
    """Each key's number, and the keys that were new, in the order of their numbers."""
    known = len(numbers)
    rows = np.fromiter(map(numbers.__getitem__, keys), np.int64, len(keys))
    new = np.flatnonzero(rows >= known)
    _, first = np.unique(rows[new], return_index=True)
    return rows, [keys[i] for i in new[first]]


@dataclass
class Sequences:
    """Id sequences end to end in one array; a list for each would take much longer."""

    tokens: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, lists: list) -> Sequences:
        lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        return cls(np.fromiter(itertools.chain.from_iterable(lists), np.int32, int(lengths.sum())), lengths)

    def __iter__(self) -> Iterator[np.ndarray]:
        ends = np.cumsum(self.lengths)
        return (self.tokens[start:end] for start, end in zip(ends - self.lengths, ends))


class ChunkTokens:
    """Token ids per chunk, filled on demand by ``encode``, which gives a sequence for each."""

    def __init__(self, encode: Callable[[list[str]], Sequences], limit: int = CACHE_CHUNKS):
        self.encode, self.limit = encode, limit
        self.rows = key_numbers()
        self.chars = 0
        self.uses = np.empty(0, np.int64)  # since chunks last made way
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)
        self.tokens = np.empty(0, np.int32)

    def _make_way(self) -> None:
        """Keeps the chunks used most, none that was used once, and half of the room at most."""
        order = np.argsort(-self.uses, kind="stable")[:self.limit // 2]
        keys = list(self.rows)
        lengths = np.fromiter((len(chunk_text(keys[i])) for i in order), np.int64, len(order))
        stay = (self.uses[order] > 1) & (np.cumsum(lengths) <= CACHE_CHARS // 2)
        order, self.chars = order[stay], int(lengths[stay].sum())
        self.rows = key_numbers()
        for i in order:
            self.rows[keys[i]]
        self.tokens = self.tokens[spans(self.starts[order], self.lengths[order])]
        self.lengths = self.lengths[order]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.uses = np.zeros(len(order), np.int64)

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text ends in it."""
        if len(self.rows) > self.limit or self.chars > CACHE_CHARS:
            self._make_way()
        distinct, places, counts = distinct_chunks(texts)
        numbers, new = number_keys(self.rows, distinct)
        rows = numbers[places]
        if len(new):
            chunks = [k[0] if type(k) is tuple else " " + k for k in new]
            self.chars += sum(map(len, chunks))
            ids = self.encode(chunks)
            self.starts = np.concatenate([self.starts,
                                          len(self.tokens) + np.cumsum(ids.lengths) - ids.lengths])
            self.lengths = np.concatenate([self.lengths, ids.lengths])
            self.tokens = np.concatenate([self.tokens, ids.tokens])
        uses = np.bincount(rows, minlength=len(self.rows))
        uses[:len(self.uses)] += self.uses
        self.uses = uses
        sizes = self.lengths[rows]
        tokens = self.tokens[spans(self.starts[rows], sizes)]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]
        return tokens, ends


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file; ``folder`` defaults to the variable ``TOKENIZER_DIR``.

    The text travels to the tasks with their code, so executors need no file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def library_tokens(tokenizer: str) -> ChunkTokens:
    """The worker's cache that the tokenizers library fills, from a tokenizer file's text."""
    return held(("library", tokenizer), lambda: _library_tokens(tokenizer))


def _library_tokens(tokenizer: str) -> ChunkTokens:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    model.no_truncation()
    model.no_padding()
    return ChunkTokens(chunk_encoder(model))


def chunk_encoder(model) -> Callable[[list[str]], Sequences]:
    """Encodes chunks by a tokenizer of the library, many in one text.

    That takes half the time of a text for each.  The bytes that tokens stand for
    show where a chunk ends; where a token crosses such an end, as in a tokenizer
    of another kind, the chunks are encoded one by one.
    """
    vocabulary = model.get_vocab()
    sizes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
    for token, i in vocabulary.items():
        sizes[i] = len(token)  # a character for each byte
    for i, added in model.get_added_tokens_decoder().items():
        sizes[i] = len(added.content.encode())

    def encode(texts: list[str]) -> list:
        return [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_chunks(chunks: list[str]) -> Sequences:
        words = pa.array(chunks, pa.large_string())
        bytes_ = pc.binary_length(words).to_numpy()
        blank = pc.or_(pc.utf8_is_space(pc.utf8_slice_codeunits(words, 1, 2)),
                       pc.utf8_is_space(pc.utf8_slice_codeunits(words, -1)))
        joined = np.flatnonzero(pc.and_not(pc.starts_with(words, " "), blank).to_numpy(zero_copy_only=False))
        groups = [joined[i:i + JOINED_CHUNKS] for i in range(0, len(joined), JOINED_CHUNKS)]
        lengths, order, parts = np.full(len(chunks), -1), [], []
        for group, ids in zip(groups, encode(["".join([chunks[i] for i in g.tolist()]) for g in groups])):
            ids = np.array(ids, np.int32)
            ends = np.cumsum(sizes[ids])
            wanted = np.cumsum(bytes_[group])
            last = np.searchsorted(ends, wanted)
            if len(ids) and ends[-1] == wanted[-1] and (ends[last] == wanted).all():
                lengths[group] = np.diff(last, prepend=-1)
                order.append(group)
                parts.append(ids)
        alone = np.flatnonzero(lengths < 0)
        others = Sequences.of(encode([chunks[i] for i in alone]))
        lengths[alone] = others.lengths
        order, starts = np.concatenate([*order, alone]).astype(np.int64), np.empty(len(chunks), np.int64)
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        return Sequences(np.concatenate([*parts, others.tokens])[spans(starts, lengths)], lengths)

    return encode_chunks
