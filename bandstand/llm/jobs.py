"""The operators applied to whole tables stored as ``<tables_dir>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandstand.llm import (
    chat_windows,
    compression_language,
    curriculum,
    main_text,
    merge_dropout,
    merkle_manifest,
    odd_sketch,
    pivot_search,
    quality_trees,
    subword_lattice,
    token_alignment,
    token_parquet,
)
from bandstand.llm.common import fold, tokenizer_file
from bandstand.session import WorkFolder, work_dir
from bandstand.sources.tables import read_table


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document under merge-dropout, and whether they decode to its text."""
    docs, model = read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model")
    return merge_dropout.encode(docs, model, verify=True)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, at 85% common word windows."""
    return odd_sketch.near_duplicates(read_table(spark, tables_dir, "documents"), percent=85)


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document, learned from four fifths of them; the rest are held out."""
    docs, learned = read_table(spark, tables_dir, "documents"), fold("doc_id") != 1
    with WorkFolder(spark, "likelihood") as work:
        model, totals = subword_lattice.learn(docs.where(learned), tokenizer_file("piece_bpe_32k.model"), work)
        found = subword_lattice.score(docs, model, totals, work)
        return found.withColumn("held_out", ~learned).checkpoint()


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, score and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return quality_trees.assess(docs, quality_trees.learn(docs, read_table(spark, tables_dir, "labels")))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them; the rest are held out."""
    docs = read_table(spark, tables_dir, "documents")
    dictionaries = compression_language.learn_dictionaries(docs.where(fold("doc_id") != 0))
    found = compression_language.identify(docs, dictionaries)
    return found.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "lang_pred", "score", "accepted")


def training_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the weighted mix takes of every document, in training order; documents not taken come last."""
    docs = read_table(spark, tables_dir, "documents")
    plan = curriculum.assign(docs, curriculum.alternating_schedule(docs))
    return plan.orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "doc_id")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the largest inner product, in steps of 1/64."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    rows = read_table(spark, tables_dir, "embeddings").where(pivot_search.usable("embedding"))
    rows = rows.select(F.col("vec_id").alias("id"), whole.alias("vector"))
    found = pivot_search.top_products(rows, rows.where("id % 20 = 0"), k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("bigint").alias("score"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document written as Parquet, then place, length and checksum of each, read back."""
    folder = work_dir(spark, "tokens")
    docs = read_table(spark, tables_dir, "documents")
    token_parquet.write_tokens(docs, folder, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_parquet.checksums(token_parquet.with_starts(spark.read.parquet(folder)))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations into windows, write them, and sum up what the written windows hold."""
    folder = work_dir(turns.sparkSession, "windows")
    chat_windows.format_windows(turns, tokenizer_file("byte_bpe_50k.json")).write.parquet(folder)
    return chat_windows.read_back(turns.sparkSession.read.parquet(folder))


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the ids of two tokenizers cover each other in every document, with a checksum of the groups."""
    docs = read_table(spark, tables_dir, "documents")
    with WorkFolder(spark, "alignment") as work:
        found = token_alignment.align_texts(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), work)
        checksum = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
        return found.withColumn("groups_sha256", checksum).drop("groups").checkpoint()


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text.extract(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def checked_manifest(docs: DataFrame, text_now: str = "text", block_height: int = merkle_manifest.BLOCK_HEIGHT) -> DataFrame:
    """A Merkle manifest of documents, one tree for each source, checked against their texts as they are now.

    The manifest covers ``text``. ``folded_root`` is where each document's witness leads from what column
    ``text_now`` holds, and ``verified`` says whether that is the manifest's root.
    """
    columns = ["doc_id", "source", "lang", "n_chars"]
    leaf = merkle_manifest.leaf_digest(*map(F.col, [*columns, "text"]))
    now = merkle_manifest.leaf_digest(*map(F.col, [*columns, text_now]))
    leaves = docs.select("doc_id", "source", leaf.alias("leaf"), now.alias("now"))
    with WorkFolder(docs.sparkSession, "manifest") as work:
        rows = merkle_manifest.build(leaves, work, tree="source", key="doc_id", block_height=block_height)
        rows = rows.withColumn("folded_root", merkle_manifest.fold(F.col("now"), F.col("steps")))
        proof = merkle_manifest.witness_digest(F.col("steps")).alias("proof_sha256")
        same = (F.col("folded_root") == F.col("root")).alias("verified")
        return rows.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", same).checkpoint()
