"""Jobs over a folder of corpus tables: each takes ``(spark, tables_dir)``.

The folder holds ``documents.parquet`` (doc_id, text, lang, source),
``embeddings.parquet`` (vec_id, embedding), ``labels.parquet`` (doc_id, quality)
and ``pages.parquet`` (page_id, url, html).  Intermediate files go beneath ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage.llm import (
    bpe, embedding_links, language, line_dedup, packing, page_text, quality_rules,
    quality_scores, shingle_join, token_counts, token_files)
from lakestage.llm.chunks import read_tokenizer
from lakestage.llm.sampling import remainder
from lakestage.plans.workspace import new_run_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
TOKEN_LIMIT = 2048
SEQUENCE_TOKENS = 1024


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    counts = token_counts.count_prefix_tokens(
        documents(spark, tables_dir), read_tokenizer(WORD_TOKENIZER))
    return (counts.select("doc_id", "n_bytes",
                          token_counts.total_tokens(F.col("prefix_tokens")).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def document_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip_digests(documents(spark, tables_dir), read_tokenizer(BYTE_TOKENIZER))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as coded token files and lists what they hold."""
    path = new_run_folder(spark, "tokens")
    token_files.write_token_files(
        documents(spark, tables_dir), path, read_tokenizer(BYTE_TOKENIZER), END_ID)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places all documents in as few sequences of 1,024 tokens as best fit finds."""
    pieces = packing.cut_documents(documents(spark, tables_dir), read_tokenizer(BYTE_TOKENIZER),
                                   END_ID, SEQUENCE_TOKENS)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
                        SEQUENCE_TOKENS)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, tables_dir)
    held_out = remainder(F.col("doc_id"), 4) == 2
    model = language.fit_languages(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"),
                                                 "lang_pred", "score")


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = quality_scores.stored_measures(documents(spark, tables_dir))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = remainder(F.col("doc_id"), 5) == 0
    model = quality_scores.learn_preferences(docs, labels.where(~held_out), measures_col="measures")
    scored = quality_scores.score_quality(docs, model, measures_col="measures")
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= quality_scores.THRESHOLD).cast("int").alias("predicted"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    measured = quality_rules.measure_quality(docs, lang_col="lang")
    return measured.select("doc_id", *(f"quality.{name}" for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept")))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of every vector to others with a cosine of 0.95 or more, and its component."""
    return embedding_links.link_embeddings(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of every document to others that share four fifths of their five-word shingles."""
    return shingle_join.join_similar(documents(spark, tables_dir))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines that it or others hold already, and their places."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return line_dedup.dedup_lines(docs)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page, without menus, adverts, comments and the like."""
    return page_text.extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
