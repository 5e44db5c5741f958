"""Exact token counts at every prefix of a text, without encoding it again.

For a vocabulary of byte pairs with word ends, the tokens of any prefix of a
word end in one token only: the one that, put after the tokens of the shorter
prefix, no merge would change.  So a table over prefixes (dynamic programming)
holds each prefix's last token and its count, and grows by look-ups instead of
merges.  Counts of whole words add up along a text, which gives the count at
every space of it; truncation and budget questions read that list.

Null and empty texts have no tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.llm.batches import held, map_text, texts
from lakestage.llm.bpe import byte_letters

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
CACHE_WORDS = 1_500_000


class PrefixCounts:
    """Counts tokens of a lower-casing tokenizer whose last symbol of a word has a suffix."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer)
        self.normalize = Tokenizer.from_str(tokenizer).normalizer.normalize_str
        self.end = spec["model"]["end_of_word_suffix"]
        self.vocab = frozenset(spec["model"]["vocab"])
        self.longest = max(map(len, self.vocab))
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.rank = {(a, b): i for i, (a, b) in enumerate(merges)}
        self.letter = {b: c for c, b in byte_letters().items()}
        self.special = regex.compile("|".join(
            regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.stands: dict[tuple[str, str], bool] = {}
        self.counts: dict[str, int] = {}

    def merge(self, symbols: list[str]) -> list[str]:
        """Plain byte-pair merging; used on pairs of tokens only, each pair once."""
        while len(symbols) > 1:
            best = min(range(len(symbols) - 1),
                       key=lambda i: self.rank.get((symbols[i], symbols[i + 1]), 1 << 60))
            if (symbols[best], symbols[best + 1]) not in self.rank:
                break
            symbols[best:best + 2] = [symbols[best] + symbols[best + 1]]
        return symbols

    def fits(self, before: str, token: str) -> bool:
        """Whether ``token`` stays as it is after ``before`` (empty at a word's start)."""
        known = self.stands.get((before, token))
        if known is None:
            if len(self.stands) > 2 * CACHE_WORDS:
                self.stands.clear()
            plain = token.removesuffix(self.end)
            letters = [*before, *plain]
            if plain != token:
                letters[-1] += self.end
            known = self.merge(letters) == ([before, token] if before else [token])
            self.stands[before, token] = known
        return known

    def prefixes(self, word: str) -> list[int]:
        """Tokens of ``word[:0]``, ``word[:1]``, ... with the rest of the word to follow.

        The last entry counts the whole word, its end included.  ``word`` holds
        one printable character per byte.
        """
        last, count, n = [""], [0], len(word)
        for i in range(1, n + 1):
            end = self.end if i == n else ""
            for start in range(max(0, i - self.longest), i):
                token = word[start:i] + end
                if token in self.vocab and self.fits(last[start], token):
                    last.append(token)
                    count.append(count[start] + 1)
                    break
        return count

    def of_chunk(self, chunk: str) -> int:
        """Tokens of a text without spaces."""
        found = self.counts.get(chunk)
        if found is None:
            if len(self.counts) > CACHE_WORDS:
                self.counts.clear()
            parts = self.special.split(chunk)
            found = len(parts) - 1
            for part in parts:
                text = part.lower() if part.isascii() else self.normalize(part)
                for word in WORDS.findall(text):
                    found += self.prefixes("".join(map(self.letter.__getitem__,
                                                       word.encode())))[-1]
            self.counts[chunk] = found
        return found


def _counts(tokenizer: str) -> PrefixCounts:
    return held(("prefixes", tokenizer), lambda: PrefixCounts(tokenizer))


def count_prefix_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Per row ``id_col``, ``n_bytes`` and ``prefix_tokens``.

    ``prefix_tokens`` (array<int>) holds the token count of the text up to its
    first space, its second space, ... and its end; an empty text has ``[0]``.
    """
    def work(batch):
        of_chunk = _counts(tokenizer).of_chunk
        values, sizes, lengths = [], [0], []
        for text in texts(batch, "text"):
            own = np.cumsum(np.fromiter(map(of_chunk, text.split(" ")), np.int32))
            values.append(own)
            sizes.append(len(own))
            lengths.append(len(text.encode()))
        return {"n_bytes": pa.array(lengths, pa.int64()), "prefix_tokens": pa.ListArray.from_arrays(
            pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate(values), pa.int32()))}

    return map_text(docs, id_col, text_col, "n_bytes bigint, prefix_tokens array<int>", work)


def total_tokens(prefix_tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.element_at(prefix_tokens, -1).cast("bigint")


def fitting_words(prefix_tokens: Column, budget: int) -> Column:
    """How many space-separated parts of the text, from its start, fit ``budget`` tokens."""
    return F.size(F.filter(prefix_tokens, lambda n: n <= budget))


def truncated(text: Column, prefix_tokens: Column, budget: int) -> Column:
    """The longest start of the text, up to a space or its end, that fits ``budget`` tokens."""
    return F.call_function("substring_index", text, F.lit(" "),
                           fitting_words(prefix_tokens, budget))


def budget_groups(counts: DataFrame, budgets: Iterable[int]) -> DataFrame:
    """Per budget: rows within it, and the tokens kept if longer rows were cut at a space."""
    rows = counts.select("prefix_tokens", F.explode(F.array(*map(F.lit, budgets))).alias("budget"))
    kept = F.coalesce(F.array_max(F.filter("prefix_tokens", lambda n: n <= F.col("budget"))),
                      F.lit(0))
    return rows.groupBy("budget").agg(
        F.count_if(total_tokens(F.col("prefix_tokens")) <= F.col("budget")).alias("rows_within"),
        F.sum(kept).alias("kept_tokens"))
