"""Quality rules: a threshold table compiled into one projection of text measures.

Words are runs of characters other than ASCII white space.  Every measure is an
expression over a row's own text, so the rules need no shuffle and run in the
scan's tasks.  Null and empty texts have no words and fail.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Frequent function words of these languages: English, French, Spanish and German.
STOP_WORD_LANGUAGES = ("en", "fr", "es", "de")
STOP_WORDS = (
    "the of and to in is that it for was on are as with be at by this have from or an "
    "le la les de des du et un une en est que qui dans pour par sur au avec ce pas plus "
    "el los las del y que se por con para una su al lo como es "
    "der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch"
).split()

#: Measure, lowest and highest value that passes (null: no bound).
THRESHOLDS = (
    ("mean_word_length", 2.0, 20.0),
    ("symbols_per_word", None, 0.2),
    ("stop_word_ratio", 0.01, None),
    ("shouted_ratio", None, 0.6),
    ("duplicate_line_ratio", None, 0.5),
)


def repeated_window_words(words: Column) -> Column:
    """Words that lie in a window of eight words found at least twice in the text.

    Windows are compared by 64-bit hashes, built from hashes of halves.  Equal
    ones are neighbours once sorted, so the work grows with n log n.
    """
    def joined(hashes: Column, gap: int) -> Column:
        return _let(hashes, lambda h: F.zip_with(
            h, F.slice(h, gap + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))

    hashes = joined(joined(joined(F.transform(words, lambda w: F.xxhash64(w)), 1), 2), 4)
    return _let(hashes, lambda h: F.when(F.size(h) < WINDOW, F.lit(0)).otherwise(
        _covered(F.slice(h, 1, F.greatest(F.size(h) - WINDOW + 1, F.lit(0))))))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _covered(windows: Column) -> Column:
    def places(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(rows: Column) -> Column:
            same = lambda i, j: F.get(rows, i)["h"] == F.get(rows, j)["h"]
            flagged = F.filter(rows, lambda x, i: F.coalesce(same(i, i - 1), F.lit(False))
                               | F.coalesce(same(i, i + 1), F.lit(False)))
            return F.sort_array(F.transform(flagged, lambda x: x["i"]))

        return _let(ordered, repeated)

    def length(starts: Column) -> Column:
        return F.aggregate(
            F.zip_with(starts, F.slice(starts, 2, F.size(starts)),
                       lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda total, n: total + n)

    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0))
                .otherwise(_let(places(w), length)))


def measure_quality(docs: DataFrame, text_col: str = "text",
                    lang_col: str | None = None) -> DataFrame:
    """Adds a struct ``quality`` (replacing one): counts, ratios, ``base_failed`` and ``kept``.

    A row is kept if it passes the base rule (enough words, few repeated
    windows) and every line of ``THRESHOLDS``.  Rows whose ``lang_col`` names a
    language without stop words here need none; rows of unknown language do.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    count = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    words = F.array_remove(F.split(text, f"[{SPACE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\r\x0b\x0c"))) > 0)
    plain = F.split(F.lower(F.regexp_replace(text, f"[{SPACE}]+", " ")), " ")
    parts = docs.withColumn("quality", F.struct(
        words.alias("words"), lines.alias("lines"), count("[#*$%&|<>]").alias("n_symbols"),
        count(r"\p{Lu}").alias("capitals"), count(r"\p{L}").alias("letters"),
        F.size(F.filter(plain, lambda w: w.isin(STOP_WORDS))).alias("n_stop_words")))
    q = F.col("quality")
    counts = parts.withColumn("quality", F.struct(
        F.size(q["words"]).cast("bigint").alias("n_words"),
        F.length(F.array_join(q["words"], "")).cast("bigint").alias("word_chars"),
        q["n_symbols"].cast("bigint").alias("n_symbols"),
        (F.size(q["lines"]) - F.size(F.array_distinct(q["lines"]))).cast("bigint")
        .alias("n_dup_lines"),
        repeated_window_words(q["words"]).cast("bigint").alias("n_repeat_words"),
        F.size(q["lines"]).alias("n_lines"), q["n_stop_words"].alias("n_stop_words"),
        q["capitals"].alias("capitals"), q["letters"].alias("letters")))
    share = lambda part, whole: F.coalesce(F.try_divide(q[part], q[whole]), F.lit(0.0))
    measured = counts.withColumn("quality", q.withField(
        "mean_word_length", share("word_chars", "n_words")).withField(
        "symbols_per_word", share("n_symbols", "n_words")).withField(
        "stop_word_ratio", share("n_stop_words", "n_words")).withField(
        "shouted_ratio", share("capitals", "letters")).withField(
        "duplicate_line_ratio", share("n_dup_lines", "n_lines")).withField(
        "base_failed", (q["n_words"] < MIN_WORDS)
        | (100 * q["n_repeat_words"] > MAX_REPEAT_PERCENT * q["n_words"])))
    unlisted = F.lit(False) if lang_col is None else F.coalesce(
        ~docs[lang_col].isin(*STOP_WORD_LANGUAGES), F.lit(False))
    within = [(q[name] >= low) | unlisted if name == "stop_word_ratio" else q[name] >= low
              for name, low, _ in THRESHOLDS if low is not None]
    within += [q[name] <= high for name, _, high in THRESHOLDS if high is not None]
    return measured.withColumn("quality", q.withField(
        "kept", reduce(Column.__and__, within, ~q["base_failed"])))


def keep_quality(docs: DataFrame, text_col: str = "text", lang_col: str | None = None) -> DataFrame:
    """The rows that pass all rules, with their own columns."""
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"),
                       docs[text_col].alias("text"),
                       (F.lit(None).cast("string") if lang_col is None else docs[lang_col]).alias("lang"))
    return measure_quality(rows, lang_col="lang").where("quality.kept").select("row.*")
