"""Quality scores learned from preferences: a Bradley-Terry model over text measures.

Each pair of a preferred and a rejected document is one comparison; logistic
loss on the difference of their features fits the weights.  Features are the
bands that a text's measures fall into, so a measure may act in any shape.  The
score quantile at the share of rejected documents becomes the threshold.

Bands, weights and threshold come from all labelled documents: each takes part
in a comparison at least, tasks add up the comparisons of every step, and only
these sums reach the driver.

Null and empty texts get the score of their measures, which are all zero.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.llm.ordered import numbered
from lakestage.llm.quality_rules import measure_quality
from lakestage.plans.workspace import new_run_folder

PAIRS = 60_000  # at least, if the labelled documents have as many
TASK_PAIRS = 50_000  # compared in one task
BANDS = 12
PENALTY = 1.0
STEPS = 12
THRESHOLD = 0.3
MEASURES = ("n_words", "mean_word_length", "symbols_per_word", "stop_word_ratio",
            "shouted_ratio", "duplicate_line_ratio", "repeat_ratio", "marks_per_word")


def measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds an array ``measures`` of ``MEASURES``."""
    measured = measure_quality(docs, text_col)
    q, words = F.col("quality"), F.greatest(F.col("quality.n_words"), F.lit(1))
    text = F.coalesce(F.col(text_col), F.lit(""))
    marks = F.length(text) - F.length(F.translate(text, "!?.,", ""))
    return measured.withColumn("measures", F.array(
        *(q[name].cast("double") for name in MEASURES[:6]), q["n_repeat_words"] / words,
        marks / words)).drop("quality")


def stored_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``id_col`` and ``measures``, written once to the shared work folder.

    Learning and scoring can both read them, so texts are measured only once.
    """
    path = new_run_folder(docs.sparkSession, "measures")
    _measured(docs, id_col, text_col, None).withColumnRenamed("id", id_col).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


@dataclass
class PreferenceModel:
    """Upper edges of each measure's bands, and the weight of every band."""

    edges: list[list[float]]
    weights: list[list[float]]
    shift: float

    def points(self, measures: Column) -> Column:
        """Sum of the weights of a text's bands, and ``shift``."""
        parts = []
        for i, (edges, weights) in enumerate(zip(self.edges, self.weights)):
            steps = [F.when(measures[i] > edge, float(b - a)).otherwise(0.0)
                     for edge, a, b in zip(edges, weights, weights[1:])]
            parts.append(reduce(add, steps, F.lit(float(weights[0]))))
        return reduce(add, parts) + self.shift

    def score(self, measures: Column) -> Column:
        """Preference from 0 to 1; ``THRESHOLD`` separates preferred from rejected."""
        return 1 / (1 + F.exp(-self.points(measures)))


def _by_measure(edges: list[list[float]], weights: np.ndarray) -> list[list[float]]:
    return [w.tolist() for w in np.split(weights, np.cumsum([len(e) + 1 for e in edges])[:-1])]


def _model(edges: list[list[float]], weights: np.ndarray, cut: float) -> PreferenceModel:
    """The model that gives ``THRESHOLD`` to texts whose weights add up to ``cut``."""
    return PreferenceModel(edges, _by_measure(edges, weights),
                           float(np.log(THRESHOLD / (1 - THRESHOLD))) - cut)


def _features(bands: np.ndarray, edges: list[list[float]]) -> np.ndarray:
    """A column for every band of every measure: 1 in those that a row falls into."""
    return np.hstack([np.eye(len(e) + 1)[bands[:, i]] for i, e in enumerate(edges)])


def _sums(difference: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope and curvature of the likelihood of comparisons, given as differences of features."""
    p = 1 / (1 + np.exp(-difference @ weights))
    return difference.T @ (1 - p), (difference * (p * (1 - p))[:, None]).T @ difference


def _fit(size: int, sums: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Weights found by Newton steps over the ``sums`` of all comparisons."""
    weights = np.zeros(size)
    for _ in range(STEPS):
        slope, curve = sums(weights)
        step = np.linalg.solve(curve + PENALTY * np.eye(size), slope - PENALTY * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_preferences(values: np.ndarray, preferred: np.ndarray, rejected_share: float,
                    seed: int = 7) -> PreferenceModel:
    """Fits a model to an array of measures, on random pairs of a preferred and another row.

    ``learn_preferences`` does the same for tables of any size.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BANDS + 1)[1:-1])).tolist()
             for column in values.T]
    x = _features(np.column_stack([np.searchsorted(e, column, "left")
                                   for e, column in zip(edges, values.T)]), edges)
    draw = np.random.default_rng(seed)
    good, bad = np.flatnonzero(preferred), np.flatnonzero(~preferred)
    difference = x[draw.choice(good, PAIRS)] - x[draw.choice(bad, PAIRS)]
    weights = _fit(x.shape[1], lambda w: _sums(difference, w))
    return _model(edges, weights, float(np.quantile(x @ weights, rejected_share)))


def _band_edges(measured: DataFrame) -> list[list[float]]:
    """Quantiles of each measure over all rows, none for a table without rows.

    They are taken of three significant digits, so a task counts few different values.
    """
    def short(value: Column) -> Column:
        scale = F.pow(F.lit(10.0), 2 - F.floor(F.log10(value)))
        return F.coalesce(F.round(value * scale) / scale, F.lit(0.0))

    shares = np.linspace(0, 1, BANDS + 1)[1:-1].tolist()
    row = measured.agg(*(F.percentile(short(F.col("measures")[i]), shares)
                         for i in range(len(MEASURES)))).first()
    return [sorted(set(edges or [])) for edges in row]


def _comparisons(measured: DataFrame, edges: list[list[float]]) -> DataFrame | None:
    """Bands of a ``preferred`` and a ``rejected`` row for each comparison; none without both.

    Rows of either label are put in random order.  Each row of the larger group meets
    the one at its own place in the other, which is gone through again and again, and
    the next ones too where there are few rows.
    """
    bands = F.array(*(reduce(add, ((F.col("measures")[i] > edge).cast("int") for edge in own), F.lit(0))
                      for i, own in enumerate(edges)))
    rows = numbered(measured.select("label", bands.alias("bands"), F.xxhash64("id").alias("draw")),
                    "label", ["draw"])
    counts = dict(rows.groupBy("label").count().collect())  # two rows at most
    if len(counts) < 2:
        return None
    few, many = sorted(counts, key=counts.get)
    names = {1: "preferred", 0: "rejected"}
    turns = min(counts[few], -(-PAIRS // counts[many]))
    left = rows.where(F.col("label") == many).select(
        F.col("bands").alias(names[many]), "place", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"))
    right = rows.where(F.col("label") == few).select(F.col("bands").alias(names[few]), F.col("place").alias("at"))
    pairs = left.withColumn("at", (F.col("place") + F.col("turn")) % counts[few]).join(right, "at")
    return pairs.select("preferred", "rejected").coalesce(-(-counts[many] * turns // TASK_PAIRS))


def _added_up(pairs: DataFrame, edges: list[list[float]], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``_sums`` over a table of comparisons."""
    size = len(weights)

    def run(batches):
        total = np.zeros(size * (size + 1))
        for batch in batches:
            good, bad = (_features(batch.column(name).flatten().to_numpy().reshape(-1, len(edges)), edges)
                         for name in ("preferred", "rejected"))
            slope, curve = _sums(good - bad, weights)
            total += np.concatenate([slope, curve.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    sums = pairs.mapInArrow(run, "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value"))
    table, total = sums.toArrow(), np.zeros(size * (size + 1))
    total[table["at"].to_numpy()] = table["value"].to_numpy()
    return total[:size], total[size:].reshape(size, size)


def learn_preferences(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                      label_col: str = "quality", text_col: str = "text",
                      measures_col: str | None = None) -> PreferenceModel:
    """Learns from all labelled documents, 1 being preferred and 0 rejected.

    ``measures_col`` names a column of ``stored_measures``, which then take the place
    of texts.  Without documents of both labels, all score alike.
    """
    known = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")).where(
        labels[label_col].isin(0, 1))
    found = _measured(docs, id_col, text_col, measures_col).join(known, "id")
    path = new_run_folder(docs.sparkSession, "preferences")
    found.write.parquet(path)
    measured = docs.sparkSession.read.schema(found.schema).parquet(path)
    edges = _band_edges(measured)
    weights = np.zeros(sum(len(e) + 1 for e in edges))
    pairs = _comparisons(measured, edges)
    if pairs is not None:
        pairs = pairs.checkpoint()
        weights = _fit(len(weights), lambda w: _added_up(pairs, edges, w))
    share = measured.agg(F.avg(1 - F.col("label"))).first()[0] or 0.0
    plain = PreferenceModel(edges, _by_measure(edges, weights), 0.0)
    # Rounded, so a task counts few different values.
    cut = measured.agg(F.percentile(F.round(plain.points(F.col("measures")), 3), share)).first()[0]
    return _model(edges, weights, cut or 0.0)


def _measured(docs: DataFrame, id_col: str, text_col: str, measures_col: str | None) -> DataFrame:
    if measures_col is not None:
        return docs.select(docs[id_col].alias("id"), docs[measures_col].alias("measures"))
    return measures(docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))).select("id", "measures")


def score_quality(docs: DataFrame, model: PreferenceModel, id_col: str = "doc_id",
                  text_col: str = "text", measures_col: str | None = None) -> DataFrame:
    """Per row ``id_col`` and ``score`` (0 to 1), from texts or a column of ``stored_measures``."""
    return _measured(docs, id_col, text_col, measures_col).select(
        F.col("id").alias(id_col), model.score(F.col("measures")).alias("score"))
