"""Corpus jobs over the stored tables: each takes the session and the folder of the tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noiselab.llm import (archives, exact_copies, groups, infilling, language, mixing, neighbours, packing, quality,
                          similar_documents, staging, substrings, token_files, vector_codes)

PACKING_END_ID = 1
FILE_END_ID = 0
WEIGHTS = (5.0, 2.0, 1.0)
QUALITY_CUT = 0.7


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    """The tokenizer's definition, read on the driver and sent to tasks with their code."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def _fold(doc_id: Column, folds: int) -> Column:
    """A document's fold for training and testing, from its id alone."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def rotating_schedules(docs: DataFrame) -> DataFrame:
    """A weight schedule for each source: 5, 2 and 1 in turn by name, null last.

    Sources of weight 5 fade from 6 to 4 while those of weight 1 grow from 0 to
    2, so the mix becomes more varied towards the end of training.
    """
    sources = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(WEIGHTS)

    def line(first: float, last: float) -> Column:
        return F.array(*[F.struct(F.lit(float(t)).alias("time"), F.lit(w).alias("weight")) for t, w in enumerate((first, last))])

    heavy, medium, light = WEIGHTS
    schedule = F.when(turn == 0, line(heavy + 1, heavy - 1)).when(turn == 1, line(medium, medium)).otherwise(
        line(light - 1, light + 1))
    return sources.select("source", schedule.alias("schedule"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a curriculum of one and a half times the corpus takes of each document, in training order."""
    sizes = staging.written(_table(spark, root, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    return mixing.mix(sizes, rotating_schedules(sizes)).select(
        "doc_id", "size", "mix.source_size", "mix.target", "mix.taken", F.col("mix.passes.position").alias("positions"))


def predict_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, root, "documents").withColumn("held_out", _fold(F.col("doc_id"), 5) == 0)
    dictionaries = language.fit(docs.where("NOT held_out"))
    return docs.select("doc_id", "held_out", language.identify(F.col("text"), dictionaries).alias("p")).select(
        "doc_id", "held_out", "p.*")


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every document lies in sequences of 2048 tokens, with a checksum of each piece's ids."""
    docs = _table(spark, root, "documents")
    return packing.piece_checksums(packing.pack(docs, tokenizer("word_bpe_49k.json"), PACKING_END_ID))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand in passages of 35 words that recur, and a digest of the rest."""
    return substrings.remove_repeats(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def group_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_documents.similar_groups(_table(spark, root, "documents"), words=3, similarity=0.9)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def group_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have the same text but for the case of A-Z, and which of them stays."""
    docs = _table(spark, root, "documents")
    copies = exact_copies.copy_groups(docs)
    digests = docs.select("doc_id", F.sha2(exact_copies.folded(F.col("text")), 256).alias("text_sha256"))
    keep = F.coalesce("keep_id", "doc_id")
    return digests.join(copies, "doc_id", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep == F.col("doc_id")).alias("kept"), "text_sha256")


def store_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as compressed token ids, and list what the files hold."""
    path = staging.new_folder(spark, "token-files")
    token_files.write_ids(_table(spark, root, "documents"), path, tokenizer("byte_bpe_50k.json"), FILE_END_ID)
    return token_files.read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, root, "documents").withColumn("held_out", _fold(F.col("doc_id"), 4) == 2)
    labels = _table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    voters = quality.fit(docs.where("NOT held_out"), labels.where(_fold(F.col("doc_id"), 4) != 2))
    return docs.select("doc_id", "held_out", quality.score(F.col("text"), voters).alias("score")).withColumn(
        "predicted", (F.col("score") >= QUALITY_CUT).cast("int"))


def fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Half of all documents rearranged for learning to fill in their middle, with digests of both forms of the text."""
    cut = infilling.fill_in_middle(_table(spark, root, "documents"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(infilling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives, equal ones once, and list what the archives hold."""
    path = staging.new_folder(spark, "archives")
    archives.write_pages(_table(spark, root, "pages"), path)
    return archives.read_records(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def compress_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The code of every vector in 16 bytes, its error, and the error of all vectors with its label."""
    coded, codebooks = vector_codes.compress(_table(spark, root, "embeddings"))
    rows = staging.written(coded.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error").withColumns({
        "unlabelled": F.col("label").isNull(), "label": F.coalesce("label", F.lit(0)), "salt": groups.salt("vec_id")}), "vector-codes")
    label = ["unlabelled", "label"]
    errors = groups.salted_groups(rows, label, {"label_error": F.sum("error")}, {"label_error": F.sum("label_error")})
    return groups.attach(rows, errors, label).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256"))
