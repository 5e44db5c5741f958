"""Language identification by words, with back-off to shorter and shorter character n-grams.

A known word scores each language by its log frequency there.  An unseen word
falls back to its longest n-grams that are known, then to shorter ones.  A
text's language has the best mean over its words.

A text that is null or without a letter is ``und`` with score 0.  If letters
are all unknown, the languages tie and the first by name is given.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakestage.llm.batches import held, map_text, spans, text_slices, texts
from lakestage.llm.chunks import key_numbers, number_keys
from lakestage.llm.sampling import sample_by_label

LONGEST_GRAM = 5
MODEL_TEXTS = 3_000  # labelled texts per language
UNSEEN = -16.0  # natural log frequency of what a language lacks
UNKNOWN = "und"
CACHE_SCORES = 1_000_000
LETTERS = regex.compile(r"\p{L}+")
BASE = np.uint64(0x9E3779B97F4A7C15)


def _codes(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all strings in one array, and the length of each."""
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes.astype(np.uint64), np.fromiter(map(len, parts), np.int64, len(parts))


def _word_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each (non-empty) word: its code points as digits of a number."""
    codes, sizes = _codes(words)
    if not len(sizes):
        return np.empty(0, np.uint64)
    powers = np.cumprod(np.full(sizes.max(), BASE))
    return np.add.reduceat(codes * powers[spans(np.zeros_like(sizes), sizes)],
                           np.cumsum(sizes) - sizes)


@dataclass
class LanguageModel:
    """Log frequencies per language of words (length 0) and of n-grams by their length.

    ``keys`` holds the sorted hashes for each length, ``scores`` a row for each of them.
    """

    languages: list[str]
    keys: list[np.ndarray]
    scores: list[np.ndarray]

    def find(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are known, and the rows of scores of those."""
        keys = self.keys[length]
        if not len(keys):
            return np.zeros(len(hashes), bool), np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        known = keys[at] == hashes
        return known, at[known]

    def words(self, words: list[str]) -> np.ndarray:
        """Scores of each word; zeros for one without any known character."""
        out = np.zeros((len(words), len(self.languages)), np.float32)
        known, rows = self.find(0, _word_hashes(words))
        out[known] = self.scores[0][rows]
        unseen = np.flatnonzero(~known)
        codes, sizes = _codes([f" {words[i]} " for i in unseen])
        starts = np.cumsum(sizes) - sizes
        for n in range(LONGEST_GRAM, 0, -1):
            if not len(unseen):
                break
            ends = len(codes) - n + 1
            hashes = sum(codes[k:k + ends] * power
                         for k, power in enumerate(np.cumprod(np.full(n, BASE))))
            counts = np.maximum(sizes - n + 1, 0)
            known, rows = self.find(n, hashes[spans(starts, counts)])
            word = np.repeat(np.arange(len(unseen)), counts)[known]
            found = np.bincount(word, minlength=len(unseen))
            some = found > 0
            for k in range(len(self.languages)):
                total = np.bincount(word, self.scores[n][rows, k], len(unseen))
                out[unseen[some], k] = total[some] / found[some]
            unseen, starts, sizes = unseen[~some], starts[~some], sizes[~some]
        return out


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "lang") -> LanguageModel:
    """Learns from rows with a language.

    At most about ``MODEL_TEXTS`` texts per language are used, which bounds the
    model.  It keeps every word and n-gram of theirs.
    """
    rows = labelled.select(labelled[id_col].alias("id"), labelled[text_col].alias("text"),
                           labelled[label_col].alias("label")).where("label is not null")
    words = (sample_by_label(rows, "label", "id", MODEL_TEXTS)
             .select("label", F.explode(F.split(F.lower(F.regexp_replace(
                 "text", r"[^\p{L}]+", " ")), " ")).alias("entry"))
             .where("entry <> ''").groupBy("label", "entry").agg(F.count("*").alias("n")))
    padded = F.concat(F.lit(" "), "entry", F.lit(" "))
    sized = F.explode(F.sequence(F.lit(0), F.lit(LONGEST_GRAM))).alias("size")
    parts = words.select("label", "n", sized, "entry", padded.alias("padded")).select(
        "label", "n", "size", F.explode(F.when(F.col("size") == 0, F.array("entry")).when(
            F.length("padded") >= F.col("size"), F.transform(
                F.sequence(F.lit(1), F.length("padded") - F.col("size") + 1),
                lambda i: F.substring("padded", i, F.col("size"))))).alias("entry"))
    entries = parts.groupBy("label", "size", "entry").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy("label", "size"))
    table = entries.select("label", "size", "entry", F.ln(F.col("n") / total).alias("score")).toArrow()
    languages = sorted(pc.unique(table["label"]).to_pylist())
    label = pc.index_in(table["label"], pa.array(languages, table["label"].type)).to_numpy()
    size, score = table["size"].to_numpy(), table["score"].to_numpy().astype(np.float32)
    hashes = np.concatenate([np.empty(0, np.uint64), *(
        _word_hashes(batch.column("entry").to_pylist()) for batch in table.to_batches(100_000))])
    keys, scores = [], []
    for n in range(LONGEST_GRAM + 1):
        own = size == n
        found, row = np.unique(hashes[own], return_inverse=True)
        rows = np.full((len(found), len(languages)), UNSEEN, np.float32)
        rows[row, label[own]] = score[own]
        keys.append(found)
        scores.append(rows)
    return LanguageModel(languages, keys, scores)


class _Reader:
    """Scores texts with a model, keeping what it found for each space-separated chunk."""

    def __init__(self, model: LanguageModel):
        self.model, self.width = model, len(model.languages) + 1
        self._clear()

    def _clear(self) -> None:
        self.rows, self.sums = key_numbers(), np.zeros((0, self.width), np.float32)

    def _chunks(self, chunks: list[str]) -> np.ndarray:
        """Per chunk the sum of its words' scores, and the number of its words."""
        words = [LETTERS.findall(c.lower()) for c in chunks]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        chunk = np.repeat(np.arange(len(words)), counts)
        scores = self.model.words([w for own in words for w in own])
        return np.stack([*(np.bincount(chunk, s, len(words)) for s in scores.T), counts],
                        axis=1).astype(np.float32)

    def read(self, texts: list[str]) -> dict[str, pa.Array]:
        if len(self.rows) * self.width > CACHE_SCORES:
            self._clear()
        chunks = [t.split(" ") for t in texts]
        rows, new = number_keys(self.rows, [c for own in chunks for c in own])
        if new:
            self.sums = np.concatenate([self.sums, self._chunks(new)])
        starts = np.cumsum([0, *map(len, chunks)])[:-1]
        sums = np.add.reduceat(self.sums[rows], starts, axis=0, dtype=np.float64)
        n = sums[:, -1:]
        # Neighbouring words are not independent: n of them count as the square root of n.
        belief = sums[:, :-1] / np.sqrt(np.maximum(n, 1))
        best = belief.argmax(axis=1) if self.width > 1 else np.zeros(len(texts), np.int64)
        known = (n[:, 0] > 0) & (self.width > 1)
        share = 1 / np.exp(belief - belief.max(axis=1, keepdims=True, initial=-np.inf)).sum(axis=1) \
            if self.width > 1 else np.zeros(len(texts))
        names = np.array([*self.model.languages, UNKNOWN], object)
        return {"lang_pred": pa.array(names[np.where(known, best, -1)], pa.string()),
                "score": pa.array(np.where(known, share, 0.0))}


def _reader(docs: DataFrame, model: LanguageModel):
    """Gives a worker's reader of the model, which is sent once to each executor."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by MODEL_TEXTS
    name = uuid.uuid4().hex
    return lambda: held(name, lambda: _Reader(shared.value))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Per row ``id_col``, ``lang_pred`` and ``score`` (belief in that language, 0 to 1)."""
    reader = _reader(docs, model)
    return map_text(docs, id_col, text_col, "lang_pred string, score double",
                    lambda batch: reader().read(texts(batch, "text")))


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float = 0.5,
                    text_col: str = "text") -> DataFrame:
    """The rows in a language of the model, unless the belief in it is below ``least_score``.

    Adds that language as ``lang_pred`` (replacing one).
    """
    docs, reader = docs.drop("lang_pred"), _reader(docs, model)

    def run(batches):
        for part in text_slices(batches, text_col):
            found = reader().read(texts(part, text_col))
            told = pa.RecordBatch.from_arrays([*part.columns, found["lang_pred"]],
                                              [*part.schema.names, "lang_pred"])
            yield told.filter(pc.and_(pc.not_equal(found["lang_pred"], UNKNOWN),
                                      pc.greater_equal(found["score"], least_score)))

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("lang_pred", StringType())]))
