"""Spellings of labels that differ by a letter or two.

Two spellings within ``EDITS`` edits have a common form after each loses that
many characters at most.  This also holds for their first ``PREFIX`` characters,
which keeps the forms of a long label few.  Spellings that share a form are
compared; all others are further apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.functions.text import upper_text

EDITS = 2
PREFIX = 14


def label_counts(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name``, ``label`` (trimmed, upper case) and ``n``, the rows that hold it."""
    cleaned = F.explode(F.array(*(
        F.struct(F.lit(c).alias("column_name"), upper_text(c).alias("label")) for c in columns)))
    return rows.select(cleaned.alias("x")).select("x.*").where("label <> ''").groupBy(
        "column_name", "label").agg(F.count("*").alias("n"))


def shortened_forms(text: Column, edits: int = EDITS) -> Column:
    """The text and what is left of it after losing up to ``edits`` characters."""
    def one_less(form: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(form)), lambda i: F.concat(
            F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.length(form))))

    forms = F.array(text)
    for _ in range(edits):
        forms = F.array_distinct(F.concat(forms, F.flatten(F.transform(
            F.filter(forms, lambda form: F.length(form) > 0), one_less))))
    return forms


def misspelt_labels(rows: DataFrame, columns: list[str], edits: int = EDITS) -> DataFrame:
    """Pairs of different labels of a column that are at most ``edits`` edits apart.

    The label on fewer rows is the rare one; of two on equally many, the one
    that sorts first.  Labels that are null or blank after trimming are left out.
    """
    labels = label_counts(rows, columns)
    forms = labels.select("*", F.explode(shortened_forms(F.substring("label", 1, PREFIX), edits)).alias("form"))
    other = forms.select(F.col("column_name").alias("column"), F.col("form").alias("same_form"),
                         F.col("label").alias("common_label"), F.col("n").alias("common_rows"))
    rarer = (F.col("n") < F.col("common_rows")) | (
        (F.col("n") == F.col("common_rows")) & (F.col("label") < F.col("common_label")))
    close = F.abs(F.length("label") - F.length("common_label")) <= edits
    met = forms.join(other, (F.col("column_name") == F.col("column")) & (F.col("form") == F.col("same_form"))
                     & rarer & close)
    pairs = met.select("column_name", F.col("label").alias("rare_label"), "common_label",
                       F.col("n").alias("rare_rows"), "common_rows").distinct()
    return pairs.withColumn("distance", F.levenshtein("rare_label", "common_label", edits)).where(
        F.col("distance").between(1, edits))
