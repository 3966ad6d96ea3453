"""One job per operator over the corpus tables of a folder."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import (
    archive,
    cleaning,
    decontamination,
    extraction,
    infilling,
    language,
    line_dedup,
    manifest,
    packing,
    repeats,
    sharding,
    similarity_join,
    toxicity,
)
from martwright.llm.tables import materialize, read_table
from martwright.session import run_folder


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and report what each page's record holds."""
    path = run_folder(spark, "llm", "archive")
    archive.write_archive(read_table(spark, folder, "pages"), path)
    index = archive.index_archive(spark, path)
    payload = F.col("payload")
    stored = materialize(archive.read_payloads(index).select(
        F.col("page_id").alias("stored_id"), F.octet_length(payload).cast("long").alias("payload_bytes"),
        archive.payload_digest(payload).alias("read_digest")).distinct(), "archive-payloads")
    holder = F.coalesce("refers_to", "page_id").eqNullSafe(F.col("stored_id"))
    return index.join(stored, (F.col("payload_digest") == F.col("read_digest")) & holder).select(
        "page_id", "payload_bytes", F.col("read_digest").alias("payload_digest"), "record_type", "refers_to")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    judged = cleaning.judge_documents(read_table(spark, folder, "documents").select("doc_id", "text"), keep_text=False)
    return judged.select("doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols",
                         "quality.n_dup_lines", "quality.n_repeat_words", "quality.base_failed", "quality.kept")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes in training sequences of 512 to 8,192 bytes."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page and its length."""
    return extraction.extract_main_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near-equal bytes, with equal texts together."""
    return sharding.assign_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and a digest of the items found."""
    found = decontamination.find_benchmark(
        read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"),
        keep_text=False)
    items = F.col("benchmark.items")
    return found.select(
        "doc_id", "benchmark.n_words", "benchmark.n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("benchmark.n_hit") > 0).alias("contaminated"))


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without passages of three or more lines that an earlier place holds."""
    return line_dedup.remove_repeated_lines(read_table(spark, folder, "documents"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates each document is in, and how many documents it is similar to."""
    found = similarity_join.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "class_id", "n_links")


def rate_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = read_table(spark, folder, "labels").filter(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.train_on(docs, labels), keep_text=False)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in 400-byte strings that occur elsewhere too, and a digest of the rest."""
    found = repeats.find_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), keep_text=False)
    sizes = F.transform("repeats.spans", lambda s: s["stop"] - s["start"])
    removed = F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b)
    return found.select("doc_id", "repeats.n_bytes", removed.alias("n_removed"),
                        F.size("repeats.spans").cast("long").alias("n_spans"), "repeats.kept_sha256")


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of the documents, tried out on a copy in which every fifth text is in lower case."""
    docs = read_table(spark, folder, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = language.held_out(F.col("doc_id"), 0, 5)
    proofs = manifest.prove_rows(docs, "source", "doc_id", manifest.field_digest(fields),
                                 F.when(changed, manifest.field_digest([*fields[:-1], lower])))
    return proofs.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root",
                         F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified")


def make_infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for infilling, with digests of the new text and of the one restored from it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.char_length("text").cast("long").alias("n"))
    made = infilling.fill_in_middle(docs, keep_text=False)
    return made.select("doc_id", F.coalesce("n", F.lit(0)).alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(infilling.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    kept_back = language.held_out(F.col("doc_id"), 2, 4)
    prototypes = language.learn_languages(docs.filter(~kept_back))
    found = language.identify_language(docs.select("doc_id", "text"), prototypes, keep_text=False)
    return found.select("doc_id", kept_back.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")
