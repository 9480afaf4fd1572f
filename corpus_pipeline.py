"""A training corpus from raw documents: five stages, each over all that the one before has kept.

``run`` writes every stage as Parquet under the checkpoint folder and reads it back, so that a lost
executor never sends the work back to the raw documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bandstand.llm import compression_language, curriculum, merge_dropout, odd_sketch, quality_trees
from bandstand.llm.common import number_rows, tokenizer_file
from bandstand.session import WorkFolder
from bandstand.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return compression_language.keep_identified(docs, compression_language.learn_dictionaries(docs))


def check_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the counting rules or the trees learned from the labels."""
    return quality_trees.keep_good(docs, quality_trees.learn(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return odd_sketch.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out the sources to their weights, in training order."""
    return curriculum.mix(docs, curriculum.alternating_schedule(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, one row for each copy in the mix.

    The place in the training order tells copies apart, so that each is split in its own way.
    """
    place = "place"
    while place in docs.columns:
        place += "_"
    return merge_dropout.encode(number_rows(docs, place), tokenizer_file("piece_bpe_32k.model"), copy=place)


STAGES = [
    ("identify language", identify_language),
    ("check quality", check_quality),
    ("drop near duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("encode tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and give the encoded corpus.

    A stage's input is deleted once its output is written; the last output stays.
    """
    work, docs = WorkFolder(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        docs = work.stage(stage(spark, docs, sf_dir))
        if n:
            work.drop(n)
    return docs
