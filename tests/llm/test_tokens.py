"""Token operators against the tokenizers library and exact round trips, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from lakestage.llm import bpe, packing, rans, token_counts, token_files
from lakestage.llm.chunks import (
    chunk_encoder, chunk_text, distinct_chunks, read_tokenizer, split_chunks)

SCHEMA = "doc_id bigint, text string, lang string, ids int"


def odd_texts() -> list:
    draw = random.Random(3)
    made = ["".join(draw.choice(["a", "b", " ", "\n", "\t", "'s", "é", "1", "!", "\xa0", "Σ", "the",
                                 "<|endoftext|>"]) for _ in range(40)) for _ in range(150)]
    return [None, "", " ", "  ", "x  \nb", "a\x1cb", "日本語 テキスト", "ab" * 3000,
            "long text " * 2000, "same", "same", *made]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i // 2 if i < 4 else i, t, None, 1) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def ids_of(name: str) -> list[list[int]]:
    model = library(name)
    return [model.encode(t or "", add_special_tokens=False).ids for t in odd_texts()]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_encode_together_as_they_do_alone(name):
    class Counted:
        """A tokenizer that counts the texts it gets."""

        def __init__(self):
            self.model, self.texts = library(name), 0

        def __getattr__(self, attribute):
            return getattr(self.model, attribute)

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return self.model.encode_batch_fast(texts, **options)

    words = [f" {w}{i}" for i in range(2000) for w in ("word", "é", "Σ's")]
    chunks = words + [chunk_text(k) for t in odd_texts() if t for k in split_chunks(t)]
    model = Counted()
    got = chunk_encoder(model)(chunks)
    assert [list(ids) for ids in got] == [
        e.ids for e in model.model.encode_batch_fast(chunks, add_special_tokens=False)]
    if name.startswith("byte"):
        assert model.texts < len(chunks) - len(words) + 20


def test_new_chunks_share_one_array():
    chunks = [" one", "two", " three\n", "", " four"]
    got = chunk_encoder(library("byte_bpe_50k.json"))(chunks)
    want = [library("byte_bpe_50k.json").encode(c, add_special_tokens=False).ids for c in chunks]
    assert got.tokens.tolist() == sum(want, []) and got.lengths.tolist() == list(map(len, want))


@pytest.mark.parametrize("lanes", [1024, 2048])
def test_blocks_of_any_number_of_lanes_decode(monkeypatch, lanes):
    tokens = np.random.default_rng(5).integers(0, 300, 300_000)
    table = rans.Frequencies.count(tokens)
    with monkeypatch.context() as patch:
        patch.setattr(rans, "LANES", lanes)
        block = rans.encode(tokens, table)
    assert (rans.decode(block, table) == tokens).all()
    assert (rans.decode(block, table, 280_000, 280_009) == tokens[280_000:280_009]).all()


def test_token_counts_equal_the_library(docs):
    got = token_counts.count_prefix_tokens(docs, read_tokenizer("word_bpe_49k.json")).select(
        "n_bytes", token_counts.total_tokens(F.col("prefix_tokens"))).collect()
    want = [(len((t or "").encode()), len(i)) for t, i in
            zip(odd_texts(), ids_of("word_bpe_49k.json"))]
    assert sorted(map(tuple, got)) == sorted(want)


def test_truncation_fits_its_budget(docs):
    counts = token_counts.count_prefix_tokens(docs, read_tokenizer("word_bpe_49k.json"))
    text = "long text " * 2000
    prefix = counts.where("n_bytes = 20000").select(
        token_counts.truncated(F.lit(text), F.col("prefix_tokens"), 7).alias("t")).first()["t"]
    assert prefix == "long text long text long text long"


def test_segment_tree_encodes_and_decodes_like_the_library(docs):
    got = bpe.encode_and_decode(docs, read_tokenizer("byte_bpe_50k.json")).collect()
    want = [(i, t or "") for t, i in zip(odd_texts(), ids_of("byte_bpe_50k.json"))]
    assert sorted((r["ids"], r["decoded"]) for r in got) == sorted(want)
    digests = bpe.round_trip_digests(docs, read_tokenizer("byte_bpe_50k.json")).collect()
    assert sorted(r["decoded_sha256"] for r in digests) == sorted(
        hashlib.sha256(t.encode()).hexdigest() for _, t in want)


@pytest.mark.parametrize("n, kinds", [(0, 5), (1, 1), (1025, 3), (300_000, 50_000)])
def test_range_coder_round_trip(n, kinds):
    tokens = (np.random.default_rng(n).zipf(1.3, n) % kinds).astype(np.int32)
    table = rans.Frequencies.from_bytes(rans.Frequencies.count(tokens).to_bytes())
    block = rans.encode(tokens, table)
    assert (rans.decode(block, table) == tokens).all()
    assert (rans.decode(block, table, n // 2, n // 2 + 9) == tokens[n // 2:n // 2 + 9]).all()
    if n > 1:
        block.crc32 ^= 1
        with pytest.raises(ValueError):
            rans.decode(block, table)


def test_token_files_hold_every_document_in_order(spark, docs, scratch):
    token_files.write_token_files(docs, f"{scratch}/t", read_tokenizer("byte_bpe_50k.json"), 2)
    got = token_files.read_token_files(spark, f"{scratch}/t").orderBy("start").collect()
    assert sorted(r["ids"] for r in got) == sorted(
        np.array([*i, 2], "<u4").tobytes() for i in ids_of("byte_bpe_50k.json"))
    place = 0
    for before, row in zip([None, *got], got):
        assert row["start"] == place and (before is None or before["doc_id"] <= row["doc_id"])
        place += row["n_tokens"]


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> int:
    rooms: list[int] = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fits = [i for i, room in enumerate(rooms) if room >= length]
            if fits:
                rooms[min(fits, key=rooms.__getitem__)] -= length
            else:
                rooms.append(capacity - length)
    return len(rooms)


def test_packing_plan_equals_best_fit_decreasing():
    draw = random.Random(5)
    for _ in range(60):
        capacity = draw.choice([1, 7, 30, 64])
        counts = {n: draw.randint(1, 30) for n in draw.sample(range(1, capacity + 1),
                                                              min(capacity, 9))}
        runs, sequences = packing.plan_packing(counts, capacity), set()
        for length, number in counts.items():
            own = sorted((r for r in runs if r.length == length), key=lambda r: r.rank)
            for run, end in zip(own, [*(r.rank for r in own[1:]), number]):
                sequences |= {run.sequence + i // run.each for i in range(end - run.rank)}
        assert len(sequences) == best_fit_decreasing(counts, capacity)


def test_packed_pieces_are_gapless_and_whole(docs):
    pieces = packing.cut_documents(docs, read_tokenizer("byte_bpe_50k.json"), 2, 64)
    packed = packing.pack(pieces.withColumn("crc", F.crc32("ids")).drop("ids"), 64).collect()
    want = []
    for ids in ids_of("byte_bpe_50k.json"):
        ids = [*ids, 2]
        cuts = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        want += [(a, b - a, zlib.crc32(np.array(ids[a:b], "<u4"))) for a, b in zip(cuts, cuts[1:])]
    assert sorted((r["start"], r["length"], r["crc"]) for r in packed) == sorted(want)
    sequences: dict = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(own))])
        assert [o for o, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 64


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    tokenizer = read_tokenizer("byte_bpe_50k.json")
    assert bpe.encode_and_decode(none, tokenizer).count() == 0
    assert packing.pack(packing.cut_documents(none, tokenizer, 2, 8).drop("ids"), 8).count() == 0


def test_repeated_words_are_looked_up_once():
    texts = ["the mill and the river and the mill", "", " the river", "the  mill", "one", "river\n the end ", "a \n"]
    keys, places, counts = distinct_chunks(texts)
    assert [keys[i] for i in places] == [k for t in texts for k in split_chunks(t)]
    assert counts.tolist() == [len(split_chunks(t)) for t in texts]
    words = [k for k in keys if isinstance(k, str)]
    assert len(words) == len(set(words))
