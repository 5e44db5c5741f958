"""Token files: a corpus as entropy-coded token ids, in ascending order of its document ids.

Each row of the files is a segment of whole documents with one frequency table,
shared by its independently coded blocks (``rans``).  Segments decode in
parallel, and Spark's Parquet writer commits them, so a lost executor leaves no
half-written file.  ``start`` counts the ids before a segment within its file
number; totals by file number give positions in the whole corpus.

Null and empty texts hold the end id alone.  Rows with the same id, or a null
one (these come first), stay separate documents, in no set order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestage.llm import rans
from lakestage.llm.batches import text_slices, texts
from lakestage.llm.chunks import library_tokens

SEGMENT_TOKENS = 2_000_000
BLOCK_TOKENS = 1 << 18
BLOCKS = ("array<struct<n_tokens:int,crc32:bigint,positions:binary,states:binary,words:binary>>")
SEGMENT = ("file int, segment int, start bigint, n_tokens bigint, doc_ids array<bigint>,"
           f" lengths array<int>, frequencies binary, blocks {BLOCKS}")


def with_end(tokens: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Puts ``end_id`` after every document's ids."""
    return np.insert(tokens, ends, end_id), ends + np.arange(1, len(ends) + 1)


def _segment(file: int, number: int, start: int, ids: list, lengths: list,
             tokens: np.ndarray) -> pa.RecordBatch:
    table = rans.Frequencies.count(tokens)
    blocks = [vars(rans.encode(tokens[i:i + BLOCK_TOKENS], table))
              for i in range(0, len(tokens), BLOCK_TOKENS)]
    row = {"file": file, "segment": number, "start": start, "n_tokens": len(tokens),
           "doc_ids": ids, "lengths": lengths, "frequencies": table.to_bytes(), "blocks": blocks}
    return pa.RecordBatch.from_pylist([row], schema=SEGMENT_ARROW)


SEGMENT_ARROW = pa.schema([
    ("file", pa.int32()), ("segment", pa.int32()), ("start", pa.int64()),
    ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
    ("frequencies", pa.binary()), ("blocks", pa.list_(pa.struct([
        ("n_tokens", pa.int32()), ("crc32", pa.int64()), ("positions", pa.binary()),
        ("states", pa.binary()), ("words", pa.binary())])))])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encodes every whole text, ends it with ``end_id`` and writes the files beneath ``path``."""
    def run(batches):
        file = TaskContext.get().partitionId()
        cache = library_tokens(tokenizer)
        number = start = held = 0
        ids, lengths, tokens = [], [], []
        for part in text_slices(batches, "text"):
            own, ends = with_end(*cache.encode_texts(texts(part, "text")), end_id)
            ids += part.column("id").to_pylist()
            lengths += np.diff(ends, prepend=0).tolist()
            tokens.append(own)
            held += len(own)
            if held >= SEGMENT_TOKENS:
                yield _segment(file, number, start, ids, lengths, np.concatenate(tokens))
                number, start, held = number + 1, start + held, 0
                ids, lengths, tokens = [], [], []
        if ids:
            yield _segment(file, number, start, ids, lengths, np.concatenate(tokens))

    rows = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(run, SEGMENT).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` is binary: 32-bit little-endian unsigned integers.
    """
    segments = spark.read.schema(SEGMENT).parquet(path)

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                table = rans.Frequencies.from_bytes(row["frequencies"])
                tokens = np.concatenate([rans.decode(rans.Block(**b), table)
                                         for b in row["blocks"]]).astype("<u4")
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                data = pa.Array.from_buffers(pa.binary(), len(lengths), [
                    None, pa.py_buffer(np.insert(4 * ends, 0, 0).astype(np.int32)),
                    pa.py_buffer(tokens)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file"]] * len(lengths), pa.int32()),
                     pa.array(row["doc_ids"], pa.int64()),
                     pa.array(row["start"] + ends - lengths), pa.array(lengths), data],
                    ["file", "doc_id", "within", "n_tokens", "ids"])

    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (segments.groupBy("file").agg(F.sum("n_tokens").alias("total"))  # a row per file
             .select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before")))
    docs = segments.mapInArrow(
        run, "file int, doc_id bigint, within bigint, n_tokens bigint, ids binary")
    return docs.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids")
