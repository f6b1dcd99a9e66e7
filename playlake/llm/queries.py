"""Runnable jobs over a folder of tables: each takes (spark, tables_dir) and returns its full result."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm import archive, codes, edits, language, manifest, packing, passages, quality, scoring, simhash, toxicity
from playlake.llm.arrays import fold_of
from playlake.session import stored, work_dir
from playlake.sources.tables import read_table


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (1 from a score of 0.3 up)."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = toxicity.train_toxicity(*toxicity.training_rows(docs, labels))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        (fold_of(F.col("doc_id"), 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.train_language(language.training_rows(docs))
    return language.identify_language(docs, model).select(
        "doc_id", (fold_of(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score"
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, fingerprint (16 hex digits), component_id."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, one row per piece."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), packing.default_tokenizer())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the quality rules keep it."""
    return quality.judge_quality(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and read them back: payload size and digest, record type, and the page a revisit refers to."""
    path = work_dir(spark, "archive")
    archive.write_archive(read_table(spark, tables_dir, "pages"), path)
    return archive.read_archive(spark, path).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        archive.base32_sha1(F.col("payload")).alias("payload_digest"),
        archive.header_field("WARC-Type").alias("record_type"),
        archive.header_field("Refers-To-Page").cast("long").alias("refers_to"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model and unigram scores of all documents; four fifths of them train the model."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 5) == 1
    scores = scoring.score_texts(docs, scoring.train_model(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edit-distance fingerprints of every document and of its edited version, with their likeness."""
    marks = edits.fingerprint_edits(read_table(spark, tables_dir, "documents"))
    return marks.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle manifest of all documents, and whether it notices that the text of a fifth of them is lower-cased.

    Returns doc_id, leaf, subroot, root, proof_sha256, folded_root (from the changed leaf, if any) and verified.
    """
    docs = read_table(spark, tables_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = docs.select(
        "doc_id",
        "source",
        manifest.digest_of(*fields, F.col("text")).alias("leaf"),
        F.when(fold_of(F.col("doc_id"), 5) == 0, manifest.digest_of(*fields, lowered)).alias("changed"),
    )
    proved = manifest.prove_rows(stored(leaves, "leaves"))
    folded = manifest.fold_path(F.coalesce("row.changed", "row.leaf"), F.col("path"))
    return proved.select(
        "row.doc_id", "row.leaf", "subroot", "root", manifest.path_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned quality of every document: doc_id, held_out, score, predicted (1 from a score of 0.5 up)."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = passages.train_quality(*passages.training_rows(docs, labels))
    return passages.score_quality(docs, model).select(
        "doc_id", (fold_of(F.col("doc_id"), 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-byte codes of all embeddings: vec_id, code, error, label_error, and the digest of the codebooks."""
    vectors = stored(codes.to_integers(read_table(spark, tables_dir, "embeddings"), "embedding"), "vectors")
    books = codes.fit_codebooks(vectors, "vec_id")
    coded = codes.encode(vectors, books).select("row.vec_id", "row.label", "code", "error")
    return codes.with_label_error(coded, "label").select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )
