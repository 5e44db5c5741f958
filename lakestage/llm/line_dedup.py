"""Removes lines that repeat, word for word or nearly, across a corpus.

Equal lines are first reduced to one by hash.  A line stands for its shingles, five characters from every position.  Its
signature holds the smallest hashes of longer shingles from some positions;
neighbours among them form bands.
Lines that agree in a band, and in a third of their signatures' hashes, are
compared by the exact Jaccard similarity of their shingles: first with one line of
the band, then, where that leaves more than one component, with the lines of the
other components.  Only the texts of such lines are sent between tasks.  Large bands are cut
into blocks, and each pair of blocks is one unit of work, compared in Arrow batches.  Distributed union-find
ties similar lines together, and the first occurrence by document id and line
number stays.  Lines too short for a shingle only match word for word.

Blank lines always stay.  Null texts stay null.  Rows that share an id count as
one document: a line kept at some place stays in all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestage.llm.buckets import unit_tables
from lakestage.llm.components import connected_components

#: Shingles of this many characters, from every position, say how similar two lines are.
SHINGLE = 5
EVERY = rf"(?s)(?=(.{{{SHINGLE}}}))"
#: Longer ones go into signatures, from a part of the positions that the character before
#: chooses: the line's start, and after anything but most ASCII letters and digits.  They span
#: more than a word, as shorter ones recur in many lines that are not similar.
CHOSEN = r"(?s)(?<![b-zB-Z1-9])(?=(.{12}))"
#: Eleven hashes give ten bands of two: of lines with a few changed characters that share four
#: fifths of their shingles or more, over 99 percent have a band in common.
SMALLEST = 11
#: Shorter lines have too few of those, so their signature takes every shingle.  Similar lines
#: differ in length by a quarter at most; in that range above this length, lines have both.
SHORT = 64
#: Lines in a block: two blocks are compared in one unit of work.
BLOCK = 200
#: Size of the bitmap that tells which lines' texts are asked for.
KEY_BITS = 1 << 27


def shingles(line: Column, pattern: str = EVERY) -> Column:
    """Hashes of a line's different shingles."""
    return F.array_distinct(F.transform(F.regexp_extract_all(line, F.lit(pattern), 1),
                                        lambda s: F.xxhash64(s)))


def jaccard(left: Column, right: Column) -> Column:
    """Exact similarity of two sets of shingles."""
    sizes = F.array(F.struct(F.size(F.array_intersect(left, right)).alias("common"),
                             (F.size(left) + F.size(right)).alias("both")))
    return F.transform(sizes, lambda n: n["common"] / (n["both"] - n["common"]))[0]


def smallest(line: Column) -> Column:
    """The smallest hashes of a line's longer shingles and those of all its shingles, each in order.

    Either is empty where the line's length calls for the other alone.
    """
    none = F.array().cast("array<bigint>")

    def of(pattern: str) -> Column:
        return F.slice(F.sort_array(shingles(line, pattern)), 1, SMALLEST)

    return F.array(F.when(F.length(line) > SHORT, of(CHOSEN)).otherwise(none),
                   F.when(F.length(line) <= SHORT * 5 / 4 + SHINGLE, of(EVERY)).otherwise(none))


def bands(hashes: Column) -> Column:
    """A hash for each two neighbours in either part of ``smallest``; a lone one is a band by itself."""
    return F.array_distinct(F.flatten(F.transform(hashes, lambda h: F.slice(
        F.zip_with(h, F.slice(h, 2, SMALLEST), lambda a, b: F.xxhash64(a, b)),
        1, F.greatest(F.size(h) - 1, F.lit(1))))))


def signature(line: Column) -> Column:
    """A hash for each band; an empty array for a line too short for one."""
    return bands(smallest(line))


def promising(left: Column, right: Column) -> Column:
    """Whether two lines share a third of their ``smallest`` hashes.

    Similar lines share two thirds or more on average.  Most lines that have only
    a stock phrase in common do not, so their texts need not be fetched.
    """
    return F.exists(F.zip_with(left, right, lambda a, b: F.arrays_overlap(a, b) & (
        3 * F.size(F.array_intersect(a, b)) >= F.least(F.size(a), F.size(b)))), lambda near: near)


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line with a character other than white space: ``doc``, ``place``, ``line``, ``key``."""
    lines = docs.select(docs[id_col].alias("doc"),
                        F.posexplode(F.split(docs[text_col], "\n")).alias("place", "line"))
    return lines.where(F.col("line").rlike(r"\S")).withColumn("key", F.xxhash64("line"))


def _texts(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """``key`` and ``line`` of the lines whose keys are asked for.

    A bitmap over the keys, of 16 MB at most, keeps nearly all other lines out of the shuffle.
    """
    keys, place = keys.select("key").distinct(), F.pmod("key", F.lit(KEY_BITS))
    bits = keys.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substr("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    asked = lines.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "bucket").where(
        F.getbit(byte, (bit % 8).cast("int")) == 1)
    return asked.select("key", "line").join(keys, "key").groupBy("key").agg(F.first("line").alias("line"))


def _linked_to_first(lines: DataFrame, near: DataFrame, shared: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) of lines that are similar to the first line of a band of theirs."""
    pairs = shared.where("key <> low").select(F.col("low").alias("a"), F.col("key").alias("b")).distinct()
    pairs = (pairs.join(near.select(F.col("key").alias("a"), F.col("hashes").alias("left")), "a")
             .join(near.select(F.col("key").alias("b"), F.col("hashes").alias("right")), "b")
             .where(promising(F.col("left"), F.col("right"))).select("a", "b").checkpoint())
    texts = _texts(lines, pairs.select(F.explode(F.array("a", "b")).alias("key"))).checkpoint()
    both = (pairs.join(texts.select(F.col("key").alias("a"), F.col("line").alias("left")), "a")
            .join(texts.select(F.col("key").alias("b"), F.col("line").alias("right")), "b"))
    # Each set is made once for a pair.
    sets = F.array(F.struct(shingles(F.col("left")).alias("a"), shingles(F.col("right")).alias("b")))
    return both.where(F.transform(sets, lambda s: jaccard(s["a"], s["b"]) >= similarity)[0]).select("a", "b")


def _units(shared: DataFrame, tied: DataFrame, rows: int) -> DataFrame:
    """Lines of bands that are not yet in one component, once for each unit of work of theirs.

    The lines apart from the first line's component are compared with each other
    and with that component; its own lines need no comparison.  ``side`` is 0 for
    both sides of a unit, 1 for left and 2 for right.
    """
    first = tied.select(F.col("node").alias("low"), F.col("component").alias("main"))
    placed = (shared.join(tied.withColumnRenamed("node", "key"), "key", "left").join(first, "low", "left")
              .select("band", "key", F.coalesce("component", "key").alias("component"),
                      F.coalesce("main", "low").alias("main"))
              .withColumn("apart", F.col("component") != F.col("main")))
    # In a band of two, the lines have been compared already.
    sizes = placed.groupBy("band").agg(F.count("*").alias("n"), F.count_if("apart").alias("others")).where(
        "n > 2 and others > 0")
    few = F.col("n") <= rows
    sized = placed.join(sizes, "band").select(
        "band", "key", "component", "apart",
        F.when(few, 1).otherwise(F.ceil(F.col("others") / rows)).alias("blocks"),
        F.when(few, 0).otherwise(F.ceil((F.col("n") - F.col("others")) / rows)).alias("main_blocks"))
    spread = F.xxhash64("key", F.lit(1))
    own = F.when(F.col("apart") | (F.col("main_blocks") == 0), F.pmod(spread, "blocks")).otherwise(
        F.col("blocks") + F.pmod(spread, F.greatest("main_blocks", F.lit(1))))
    met = F.col("blocks") + F.when(F.col("apart"), F.col("main_blocks")).otherwise(0)
    dealt = sized.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    return dealt.select("key", "component", side.alias("side"), F.xxhash64(
        "band", F.least("own", "other"), F.greatest("own", "other")).alias("unit"))


def _promising_pairs(unit: pa.Table) -> np.ndarray:
    """Matrix of a unit's pairs, left by right, that are ``promising`` and not yet in one component."""
    side, component = unit.column("side").to_numpy(), unit.column("component").to_numpy()
    near = np.zeros((len(side), len(side)), bool)
    for name in ("chosen", "every"):
        hashes = unit.column(name).combine_chunks()
        sizes = hashes.value_lengths().to_numpy()
        values, codes = np.unique(hashes.flatten().to_numpy(), return_inverse=True)
        holds = np.zeros((len(side), len(values)), np.float32)
        holds[np.repeat(np.arange(len(side)), sizes), codes] = 1
        common = holds @ holds.T
        near |= (common > 0) & (3 * common >= np.minimum(sizes[:, None], sizes))
    met = np.triu(side[:, None] + side == 0, 1) | ((side[:, None] == 1) & (side == 2))
    return near & met & (component[:, None] != component)


def _with_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each unit that may be similar to one of another component."""
    found, rows = [], 0
    for unit in unit_tables(batches):
        near = _promising_pairs(unit)
        if near.any():
            found.append(unit.filter(pa.array(near.any(0) | near.any(1))))
            rows += found[-1].num_rows
        if rows > 20_000:
            yield from pa.concat_tables(found).combine_chunks().to_batches()
            found, rows = [], 0
    if found:
        yield from pa.concat_tables(found).combine_chunks().to_batches()


def _ties(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Components (a, b) that similar lines of a unit tie together.

    Lines already in one component are not compared, so a group of near copies
    takes few comparisons and gives one tie for each of its components.
    """
    for unit in unit_tables(batches):
        roots, ties = unit.column("component").to_numpy().copy(), []
        sets = [{t[i:i + SHINGLE] for i in range(len(t) - SHINGLE + 1)}
                for t in unit.column("line").to_pylist()]
        for i, j in np.argwhere(_promising_pairs(unit)).tolist():
            if roots[i] == roots[j]:
                continue
            small, large = sorted((len(sets[i]), len(sets[j])))
            if small < similarity * large:
                continue
            common = len(sets[i] & sets[j])
            if common / (small + large - common) >= similarity:
                ties.append((roots[i], roots[j]))
                roots[roots == roots[j]] = roots[i]
        if ties:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*ties)], ["a", "b"])


def similar_lines(lines: DataFrame, similarity: float, rows: int = BLOCK) -> DataFrame:
    """``node`` and ``component`` of different lines that are tied by similarity."""
    distinct = lines.select("key", smallest(F.col("line")).alias("hashes")).groupBy("key").agg(
        F.first("hashes").alias("hashes"))
    band = Window.partitionBy("band")
    members = distinct.select("key", F.explode(bands(F.col("hashes"))).alias("band")).select(
        "key", "band", F.min("key").over(band).alias("low"), F.max("key").over(band).alias("high"))
    near = members.where("low < high").groupBy("key").agg(
        F.collect_list(F.struct("band", "low")).alias("bands")).join(distinct, "key").checkpoint()
    shared = near.select("key", F.inline("bands"))
    tied = connected_components(_linked_to_first(lines, near, shared, similarity))
    hashes = near.select("key", F.col("hashes")[0].alias("chosen"), F.col("hashes")[1].alias("every"))
    units = _units(shared, tied, rows).join(hashes, "key").repartition("unit").sortWithinPartitions("unit")
    left = units.mapInArrow(_with_partner, units.schema).checkpoint()
    texts = left.join(_texts(lines, left), "key").repartition("unit").sortWithinPartitions("unit")
    ties = texts.mapInArrow(lambda batches: _ties(batches, similarity), "a bigint, b bigint")
    return connected_components(tied.select(F.col("node").alias("a"), F.col("component").alias("b"))
                                .unionByName(ties))


def dedup_lines(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                text_col: str = "text", block_rows: int = BLOCK) -> DataFrame:
    """The rows of ``docs`` with repeated lines taken out of ``text_col``.

    Adds ``removed_lines``, the places (from 0) of the lines taken out.
    """
    lines = _lines(docs, id_col, text_col)
    tied = similar_lines(lines, similarity, block_rows).select(F.col("node").alias("key"), "component")
    place = F.struct("doc", "place")
    seen = lines.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    grouped = seen.join(tied, "key", "left").withColumn("component", F.coalesce("component", "key"))
    kept = grouped.groupBy("component").agg(F.min("first").alias("kept"), F.sum("n").alias("n"))
    repeated = grouped.select("key", "component").join(kept.where("n > 1"), "component")
    removed = (lines.select("doc", "place", "key").join(repeated.select("key", "kept"), "key")
               .where(~place.eqNullSafe(F.col("kept"))).groupBy("doc")
               .agg(F.collect_set("place").alias("removed_lines")))
    # The row travels as one struct, so names of its columns cannot clash with those made here.
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"),
                       docs[id_col].alias("id"))
    joined = rows.join(removed, F.col("id").eqNullSafe(F.col("doc")), "left").withColumn(
        "parts", F.split(F.col("row")[text_col], "\n"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), "removed_lines")
    text = F.when(F.col("removed_lines").isNull(), F.col("row")[text_col]).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get(F.col("parts"), i)), "\n"))
    return joined.select(
        *((text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns),
        F.coalesce(F.array_sort("removed_lines"), F.array().cast("array<int>")).alias("removed_lines"))
