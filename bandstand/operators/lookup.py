"""Song matching and code decoding joins.

No side is broadcast by hint unless its size is bounded: the song catalog grows with the data,
so the choice between a broadcast and a sort-merge join is left to adaptive execution, which
measures the built side at run time and splits skewed partitions of popular songs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandstand.functions import whole_decimal


def first_match_table(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """(title, name, duration) -> the smallest (song_id, artist_id) among songs joined to artists."""
    cand = songs.select("song_id", "title", "artist_id", "duration").join(
        artists.select("artist_id", "name"), "artist_id"
    )
    best = cand.groupBy("title", "name", "duration").agg(
        F.min(F.struct("song_id", "artist_id")).alias("_m")
    )
    return best.select(
        F.col("title").alias("_m_title"),
        F.col("name").alias("_m_name"),
        F.col("duration").alias("_m_duration"),
        F.col("_m.song_id").alias("song_id"),
        F.col("_m.artist_id").alias("artist_id"),
    )


def first_match_lookup(plays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Attach at most one (song_id, artist_id) per play; exact title, name and duration.

    Unmatched plays keep NULL ids. The match table is unique on its key, so plays never multiply.
    """
    m = first_match_table(songs, artists)
    cond = (
        (plays["song"] == m["_m_title"])
        & (plays["artist"] == m["_m_name"])
        & (plays["length"] == m["_m_duration"])
    )
    return plays.join(m, cond, "left").drop("_m_title", "_m_name", "_m_duration")


def left_match_join(plays: DataFrame, catalog: DataFrame, whole_seconds: bool = False) -> DataFrame:
    """Join every matching catalog row to each play (several matches multiply the play).

    A catalog row matches on exact title and artist name and on duration, either exactly or
    after rounding both durations half up to whole seconds. Unmatched plays keep NULL ids.
    """
    c = catalog.select(
        F.col("title").alias("_c_title"),
        F.col("artist_name").alias("_c_artist"),
        (whole_decimal(F.col("duration")) if whole_seconds else F.col("duration")).alias("_c_dur"),
        "song_id",
        "artist_id",
    )
    p = plays.withColumn("_p_dur", whole_decimal(F.col("length")) if whole_seconds else F.col("length"))
    cond = (p["song"] == c["_c_title"]) & (p["artist"] == c["_c_artist"]) & (p["_p_dur"] == c["_c_dur"])
    return p.join(c, cond, "left").drop("_c_title", "_c_artist", "_c_dur", "_p_dur")


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows; else leave it to AQE.

    The side is persisted while it is counted, so the check does not cost a second pass over
    its inputs; a side that turns out too large is released and joined without a hint.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if kept.count() <= max_rows:
        return F.broadcast(kept)
    kept.unpersist()
    return df


def decode_codes(
    df: DataFrame,
    code_col: str,
    labels: DataFrame,
    label_name: str,
    unknown: str = "raise",
    fallback_code: str | None = None,
    max_broadcast_rows: int = 100_000,
) -> DataFrame:
    """Attach the label of ``code_col`` from a (code, label) table.

    ``unknown='raise'`` stops the job with an error naming an unknown code (NULL codes too);
    ``unknown='fallback'`` gives unknown codes the label of ``fallback_code``.
    Code lists are small, so the label table is broadcast after a row-count check.
    """
    lab = labels.select(F.col("code").alias("_code"), F.col("label").alias("_label")).dropDuplicates(["_code"])
    lab = bounded_broadcast(lab, max_broadcast_rows)
    j = df.join(lab, df[code_col] == lab["_code"], "left")
    if unknown == "raise":
        # The check is a filter, so it also runs in a job that never reads the label.
        message = F.concat(F.lit(f"unknown {code_col} code: "), F.coalesce(F.col(code_col).cast("string"), F.lit("NULL")))
        known = F.when(F.col("_code").isNull(), F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
        return j.where(known).withColumn(label_name, F.col("_label")).drop("_code", "_label")
    if unknown == "fallback":
        # Unmatched rows look up the fallback code in the same small, broadcast label table.
        fb = lab.select(F.col("_code").alias("_fb_code"), F.col("_label").alias("_fb_label"))
        j = j.join(fb, F.when(F.col("_code").isNull(), F.lit(fallback_code)) == fb["_fb_code"], "left")
        out = F.coalesce(F.col("_label"), F.col("_fb_label"))
        return j.withColumn(label_name, out).drop("_code", "_label", "_fb_code", "_fb_label")
    raise ValueError("unknown must be 'raise' or 'fallback'")
