"""Language, quality and duplicate operators against brute force, on made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakestage.llm import (
    embedding_links, language, line_dedup, quality_rules, quality_scores, shingle_join)

SCHEMA = "doc_id bigint, text string, quality string, parts int"
WORDS = {"en": "the and of water house river stone light".split(),
         "de": "der und von wasser haus fluss stein licht".split()}


def prose(draw: random.Random, words: list[str], n: int) -> list[str]:
    return [draw.choice(words) + draw.choice(["", "s", "er", str(draw.randint(0, 99))])
            for _ in range(n)]


def components(n: int, links: list[tuple[int, int]]) -> list[int]:
    roots = list(range(n))
    for _ in range(n):
        for a, b in links:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


@pytest.fixture(scope="module")
def corpus(spark):
    """Texts with copies and near copies; null, empty and short ones among them."""
    draw = random.Random(1)
    texts: list = [None, "", "one", "one", " \n "]
    for _ in range(25):
        words = prose(draw, WORDS["en"], 120)
        texts.append(" ".join(words))
        for _ in range(draw.choice([0, 0, 1, 4])):
            near = list(words)
            for _ in range(draw.randint(0, 4)):
                near[draw.randrange(len(near))] = "changed"
            texts.append(" ".join(near))
    return texts, spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def test_language_of_unseen_texts(spark):
    draw = random.Random(2)
    rows = [(" ".join(prose(draw, WORDS[k], 30)), k) for k in ("en", "de") for _ in range(40)]
    known = spark.createDataFrame([(i, t, k) for i, (t, k) in enumerate(rows)],
                                  "doc_id bigint, text string, lang string")
    model = language.fit_languages(known)
    tests = [("the houses of stones", "en"), ("wasserhaus und steiner", "de"), (None, "und"),
             ("12 !", "und"), ("", "und"), ("the river " * 50_000, "en")]
    frame = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(tests)],
                                  "doc_id bigint, text string, lang_pred string")
    got = language.identify(frame, model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in got] == [k for _, k in tests]
    assert all(0 <= r["score"] <= 1 for r in got)
    assert language.keep_identified(frame, model).count() == 3
    nothing = language.fit_languages(known.where("false"))
    assert {r["lang_pred"] for r in language.identify(frame, nothing).collect()} == {"und"}


def test_quality_measures_equal_a_plain_count(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choice("abc") for _ in range(n)) for n in (0, 7, 8, 9, 30, 60)]
    texts += ["x y\nx y\n\n \nx  y #|", None, "", "one two three four five six seven eight\n" * 3]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    got = quality_rules.measure_quality(frame).orderBy("doc_id").select("quality.*").collect()
    for text, row in zip(texts, got):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        covered = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_quality_filter_keeps_clashing_columns(corpus):
    kept = quality_rules.keep_quality(corpus[1])
    assert kept.columns == corpus[1].columns
    assert {r["quality"] for r in kept.collect()} <= {"x"}


def test_stop_words_are_asked_of_listed_languages_only(spark):
    draw = random.Random(7)
    russian = " ".join(draw.choice("дом река свет камень вода город".split()) for _ in range(60))
    known = spark.createDataFrame(
        [(i, " ".join(prose(draw, WORDS["en"], 30)), "en") for i in range(20)]
        + [(20 + i, russian, "ru") for i in range(20)], "doc_id bigint, text string, lang string")
    texts = spark.createDataFrame([(1, russian, "ru"), (2, "stone river water " * 2 + russian, "en"),
                                   (3, russian, None)], "doc_id bigint, text string, lang string")
    kept = quality_rules.keep_quality(texts, lang_col="lang").collect()
    assert [r["doc_id"] for r in kept] == [1]
    found = language.keep_identified(texts.where("doc_id = 3"), language.fit_languages(known))
    assert quality_rules.keep_quality(found, lang_col="lang_pred").count() == 1


def test_preferences_separate_held_out_rows():
    draw = np.random.default_rng(0)
    good = draw.random(2000) < 0.8
    values = np.column_stack([draw.normal(np.where(good, 0, 3), 1), draw.random(2000)])
    model = quality_scores.fit_preferences(values[:1000], good[:1000], 0.2)
    score = np.full(1000, model.shift)
    for column, edges, weights in zip(values[1000:].T, model.edges, model.weights):
        score += np.array(weights)[np.searchsorted(edges, column, "left")]
    chosen = 1 / (1 + np.exp(-score)) >= quality_scores.THRESHOLD
    assert (chosen == good[1000:]).mean() > 0.9


def test_preferences_come_from_every_labelled_row(spark):
    n, digits = 12_000, range(len(quality_scores.MEASURES))
    rows = spark.range(n).select(F.col("id").alias("doc_id"), F.array(*(
        F.floor(F.col("id") / 10 ** i) % 10 for i in digits)).cast("array<double>").alias("measures"))
    # Rows are rejected if their first digit is small.
    labels = rows.select("doc_id", (F.col("measures")[0] >= 2).cast("int").alias("quality"))
    model = quality_scores.learn_preferences(rows, labels, measures_col="measures")
    every = np.array([[i // 10 ** k % 10 for k in digits] for i in range(n)])
    shares = np.linspace(0, 1, quality_scores.BANDS + 1)[1:-1]
    for own, column in zip(model.edges, every.T):
        assert np.allclose(own, np.unique(np.quantile(column, shares)))
    scored = quality_scores.score_quality(rows, model, measures_col="measures").join(labels, "doc_id")
    wrong = F.col("quality") != (F.col("score") >= quality_scores.THRESHOLD).cast("int")
    assert scored.where(wrong).count() <= 1  # the threshold lies at one of the rows
    known = rows.join(labels.withColumnRenamed("quality", "label"), "doc_id").withColumnRenamed("doc_id", "id")
    pairs = quality_scores._comparisons(known, [[d + 0.5 for d in range(9)]] * len(digits)).collect()
    met = {side: {sum(d * 10 ** k for k, d in enumerate(p[side])) for p in pairs} for side in ("preferred", "rejected")}
    assert met["preferred"] == {i for i in range(n) if i % 10 >= 2}
    assert met["rejected"] == {i for i in range(n) if i % 10 < 2}


def test_similar_documents_equal_brute_force(corpus):
    texts, frame = corpus
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(i, j) for i in range(len(sets)) for j in range(i)
             if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    roots = components(len(sets), links)
    for small in (False, True):  # blocks of two rows give the same links
        limits = {"sketch_rows": 2, "text_rows": 2} if small else {}
        got = shingle_join.join_similar(frame, **limits).orderBy("doc_id").collect()
        assert [r["component_id"] for r in got] == roots
        assert [r["n_links"] for r in got] == [sum(i in x for x in links) for i in range(len(sets))]


def test_repeated_lines_go_but_the_first(spark):
    line = "a line of many words that goes on long enough to hold quite a few different shingles here"
    near = line.replace("here", "there")
    rows = [(1, f"first\n\n{line}"), (2, f"{near}\nsecond"), (3, f"first\n{line}\nthird\nthird"),
            (4, None), (None, "first"), (5, "")]
    frame = spark.createDataFrame([(i, t, "q", 1) for i, t in rows], SCHEMA)
    got = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(frame).where(
        "doc_id is not null").collect()}
    # A null id sorts first, so its row holds the first "first".
    assert got == {1: f"\n{line}", 2: "second", 3: "third", 4: None, 5: ""}


def test_variants_of_one_line_leave_one(spark):
    draw = random.Random(6)
    words = ["".join(draw.choices("bcdefgh", k=11)) for _ in range(40)]
    lines = [" ".join(words)]
    for _ in range(60):  # similar to the first line, mostly not to each other
        near = list(words)
        for k in draw.sample(range(40), 3):
            near[k] = "".join(draw.choices("klmnop", k=11))
        lines.append(" ".join(near))
    frame = spark.createDataFrame([(i, t, "q", 1) for i, t in enumerate(lines)], SCHEMA)
    for rows in (200, 7):  # blocks of seven lines leave the same line
        got = line_dedup.dedup_lines(frame, block_rows=rows).where("size(removed_lines) = 0").collect()
        assert [r["doc_id"] for r in got] == [0]


def test_lines_with_a_small_edit_are_similar(spark):
    line = "The boats left the harbour early and came back late with more fish than anyone had seen that year"
    lines = [line, line.replace("late", "lake"), "read it all", "read it all.", "read nothing"]
    frame = spark.createDataFrame([(i, t, "q", 1) for i, t in enumerate(lines)], SCHEMA)
    got = line_dedup.dedup_lines(frame).where("size(removed_lines) = 0").collect()
    assert sorted(r["doc_id"] for r in got) == [0, 2, 4]


def test_similar_lines_of_every_length_share_a_band(spark):
    draw, rows = random.Random(8), []
    edits = {"first changed": lambda t: "#" + t[1:], "one in front": lambda t: "#" + t,
             "last changed": lambda t: t[:-1] + "#", "middle changed": lambda t: t[:len(t) // 2] + "#" + t[len(t) // 2 + 1:],
             "tail cut": lambda t: t[:-max(1, len(t) // 12)]}
    for length in (12, 18, 24, 40, 60, 66, 75, 84, 120, 300):
        for _ in range(150):
            text = " ".join("".join(draw.choices("abcdefghilmnorstu", k=draw.randint(2, 9))) for _ in range(80))
            text = text[:length].strip()
            rows += [(length, name, text, edit(text)) for name, edit in edits.items()]
    frame = spark.createDataFrame(rows, "length int, edit string, a string, b string").repartition(8)
    alike = frame.where(line_dedup.jaccard(line_dedup.shingles(F.col("a")), line_dedup.shingles(F.col("b"))) >= 0.8)
    found = alike.groupBy("length", "edit").agg(F.count("*").alias("pairs"), F.avg(F.arrays_overlap(
        line_dedup.signature(F.col("a")), line_dedup.signature(F.col("b"))).cast("int")).alias("recall")).collect()
    assert len(found) > 35
    assert not [r for r in found if r["pairs"] > 40 and r["recall"] < 0.95]
    # The texts of such lines are fetched, so they are compared exactly.
    near = alike.groupBy("length", "edit").agg(F.count("*").alias("pairs"), F.avg(line_dedup.promising(
        line_dedup.smallest(F.col("a")), line_dedup.smallest(F.col("b"))).cast("int")).alias("recall")).collect()
    assert not [r for r in near if r["pairs"] > 40 and r["recall"] < 0.95]


def test_lines_with_a_phrase_in_common_are_not_fetched(spark):
    draw = random.Random(10)
    lines = [" ".join(["as a matter of fact", *("".join(draw.choices("bcdfgklmnop", k=7)) for _ in range(20))])
             for _ in range(40)]
    lines = spark.createDataFrame([(t,) for t in lines], "line string").withColumn("key", F.xxhash64("line"))
    hashes = lines.select(line_dedup.smallest(F.col("line")).alias("a"))
    pairs = hashes.join(hashes.withColumnRenamed("a", "b"), F.col("a") < F.col("b"))
    assert not pairs.where(line_dedup.promising(F.col("a"), F.col("b"))).count()
    asked = lines.limit(3)
    assert sorted(line_dedup._texts(lines, asked).collect()) == sorted(asked.select("key", "line").collect())


def test_lines_of_the_same_syllables_rarely_share_a_band(spark):
    draw, lines = random.Random(12), []
    for _ in range(3000):
        words = ("".join(draw.choices("the and ing er on st re in th ed".split(), k=draw.choice([1, 1, 2, 3])))
                 for _ in range(60))
        lines.append((" ".join(words),))
    frame = spark.createDataFrame(lines, "line string").repartition(8)
    bands = frame.select("line", F.explode(line_dedup.signature(F.col("line"))).alias("band"))
    shared = bands.join(bands.groupBy("band").count().where("count > 1"), "band")
    assert shared.select("line").distinct().count() < len(lines) / 5


def test_removed_lines_equal_brute_force(spark):
    draw, lines = random.Random(9), []
    for _ in range(40):
        text = " ".join(draw.choice("river mill stone bridge old new north".split()) + str(draw.randint(0, 99))
                        for _ in range(draw.choice([1, 2, 4, 12])))
        lines += [text, text, "x" + text, text[:-1] + "y", text.replace("1", "7")]
    draw.shuffle(lines)
    cut = [{t[i:i + 5] for i in range(len(t) - 4)} for t in lines]
    links = [(i, j) for i in range(len(lines)) for j in range(i) if lines[i] == lines[j] or (
        cut[i] and len(cut[i] & cut[j]) >= 0.8 * len(cut[i] | cut[j]))]
    kept = {i for i, root in enumerate(components(len(lines), links)) if i == root}
    frame = spark.createDataFrame([(i, t, "q", 1) for i, t in enumerate(lines)], SCHEMA)
    got = line_dedup.dedup_lines(frame).where("size(removed_lines) = 0").collect()
    assert {r["doc_id"] for r in got} == kept


@pytest.mark.parametrize("group_rows", [2_000, 1])  # one choice makes up a group, then two
def test_linked_vectors_equal_brute_force(spark, group_rows):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:20] + 0.05 * draw.normal(size=(20, 16)), base[:3]])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = embedding_links.link_embeddings(frame, group_rows=group_rows).orderBy("vec_id").collect()
    assert [r["n_links"] for r in got] == [*near.sum(axis=1), 0, 0, 0, 0, 0]
    roots = components(len(vectors), list(zip(*np.nonzero(near))))
    assert [r["component_id"] for r in got] == [*roots, 900, 901, 902, 903, 904]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert shingle_join.join_similar(none).count() == 0
    assert line_dedup.dedup_lines(none).count() == 0
    assert quality_rules.keep_quality(none).count() == 0
    labels = spark.createDataFrame([(1, None)], "doc_id bigint, quality int")
    model = quality_scores.learn_preferences(none, labels)
    assert quality_scores.score_quality(none, model).count() == 0
    assert embedding_links.link_embeddings(
        spark.createDataFrame([], "vec_id bigint, embedding array<double>")).count() == 0
