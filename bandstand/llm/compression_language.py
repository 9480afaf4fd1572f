"""Language identification by compression.

A text compresses best with a dictionary in its own language. Each known language gets a raw-content
zstandard dictionary of sample texts; a text's language is the one whose dictionary leaves the
fewest bytes, and the text is rejected where the runner-up comes close.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bandstand.llm.common import per_batch

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
BLOCK = 4000  # bytes compressed at a time, so that a long text keeps leaning on the dictionary
LEVEL = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "window_log": 17,
    "chain_log": 16,
    "hash_log": 16,
    "search_log": 3,
    "min_match": 4,
    "write_content_size": False,
    "write_checksum": False,
    "write_dict_id": False,
}


def letters(text: str | None) -> bytes:
    """The text's words in lower case, without digits, punctuation and markup; empty if it has no letter."""
    found = " ".join(WORD.findall((text or "").lower()))
    return found.encode() if any(map(str.isalpha, found)) else b""


def learn_dictionaries(labelled: DataFrame, per_language: int = 400, sample_chars: int = 300) -> dict[str, bytes]:
    """Dictionary content for each value of ``lang``.

    The sample is bounded: ``sample_chars`` characters of each of ``per_language`` different texts,
    drawn in the order of a hash of the text. The hash also picks the place of the characters, so that
    headers which many texts share do not fill the sample. Rows without language or text teach nothing. The
    texts are counted first, so that only about twice as many as needed are ranked.
    """
    draw = F.xxhash64("text")
    start = F.pmod(draw, F.greatest(F.length("text") - sample_chars, F.lit(0)) + 1) + 1
    known = labelled.where("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg(F.approx_count_distinct(draw).alias("n")).collect()  # one row for each language

    def take(shares: dict[str, float]) -> dict[str, list[bytes]]:
        """The first texts of each language, looked for among the given share of the hashes."""
        limits = F.create_map(*(F.lit(x) for lang, share in shares.items() for x in (lang, int(share * 2**64) - 2**63 - 1)))
        sample = known.where(draw <= limits[F.col("lang")]).select(
            "lang", F.substring("text", start.cast("int"), F.lit(sample_chars)).alias("text"), draw.alias("draw")
        )
        rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
        texts: dict[str, list[bytes]] = {}
        for row in sample.distinct().withColumn("rank", rank).where(F.col("rank") <= per_language).orderBy("lang", "rank").collect():
            texts.setdefault(row["lang"], []).append(letters(row["text"]))
        return texts

    if not sizes:
        return {}
    shares = {lang: min(1.0, 2 * per_language / max(1, n)) for lang, n in sizes}
    texts = take(shares)
    if short := {lang: 1.0 for lang, share in shares.items() if share < 1 and len(texts.get(lang, [])) < per_language}:
        texts |= take(short)
    return {lang: b" ".join(found) for lang, found in sorted(texts.items())}


class Classifier:
    def __init__(self, dictionaries: dict[str, bytes]):
        settings = zstandard.ZstdCompressionParameters(**LEVEL)
        self.compressors = {}
        for lang, content in sorted(dictionaries.items()):
            held = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(compression_params=settings)
            self.compressors[lang] = zstandard.ZstdCompressor(compression_params=settings, dict_data=held)

    def classify(self, text: str | None) -> tuple[str, float]:
        """Language and margin: the share of bytes saved against the second-best language."""
        data = letters(text)
        if not data or not self.compressors:
            return UNKNOWN, 0.0
        blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in self.compressors.items())
        second = sizes[1][0] if len(sizes) > 1 else len(data) + sizes[0][0]
        return sizes[0][1], 1 - sizes[0][0] / second


def identify(docs: DataFrame, dictionaries: dict[str, bytes], key: str = "doc_id", min_margin: float = 0.01) -> DataFrame:
    """Give ``key``, ``lang_pred``, ``score`` (the margin, 0 to 1) and ``accepted`` of every whole text.

    A NULL text, or one without a letter, gives ``und`` and 0. Ties go to the language that sorts
    first and are not accepted. One row comes out for each row of ``docs``; other columns are ignored.
    """
    slim = docs.select(key, "text")

    def make():
        classifier = Classifier(dictionaries)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [classifier.classify(t) for t in batch.column(1).to_pylist()]
            scores = pa.array([s for _, s in found], pa.float64())
            out = [batch.column(0), pa.array([lang for lang, _ in found], pa.string()), scores]
            return pa.RecordBatch.from_arrays(
                [*out, pc.greater_equal(scores, min_margin)], [key, "lang_pred", "score", "accepted"]
            )

        return apply

    kind = slim.schema[0].dataType.simpleString()
    return slim.mapInArrow(per_batch(make), f"`{key}` {kind}, lang_pred string, score double, accepted boolean")


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.01) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose language is told with at least ``min_margin``.

    Texts that are NULL or have no letter go.
    """
    at = docs.columns.index("text")

    def make():
        classifier = Classifier(dictionaries)
        return lambda batch: batch.filter(
            pa.array([classifier.classify(t)[1] >= min_margin for t in batch.column(at).to_pylist()], pa.bool_())
        )

    return docs.mapInArrow(per_batch(make), docs.schema)
