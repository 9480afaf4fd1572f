"""Reports on the event log: events without repeats, level histories, weekly charts, catalog gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bandstand.functions.time import epoch_millis
from bandstand.operators.lookup import first_match_lookup
from bandstand.plans import star

PLACE = ["file_name", "line_no"]


def event_log_once(events: DataFrame) -> DataFrame:
    """One row per event that agrees in all logged fields, with its first place and number of deliveries."""
    logged = [c for c in events.columns if c not in PLACE]
    once = events.groupBy(*logged).agg(F.min(F.struct(*PLACE)).alias("first"), F.count(F.lit(1)).alias("deliveries"))
    filed = F.regexp_extract("first.file_name", r"(\d{4}-\d{2}-\d{2})", 1).try_cast("date")
    late = F.date_diff(filed, F.to_date(epoch_millis(F.col("ts"))))
    return once.select("first.file_name", "first.line_no", *logged, "deliveries", late.alias("days_late"))


def user_level_history(events: DataFrame) -> DataFrame:
    """One row per unbroken run of plays of a user on one level, with the time that it began and ended.

    Runs are found inside each day first, so that a user with most of the log comes down to a few rows a day.
    """
    plays = star.plays(events).withColumn("user_id", star.user_id()).where("user_id is not null")
    order = F.struct("ts", "sessionId", "itemInSession", *PLACE)
    at = plays.groupBy("user_id", "ts").agg(F.max_by("level", order).alias("level")).withColumn("day", F.expr("ts div 86400000"))

    def changes(rows: DataFrame, *within: str) -> DataFrame:
        before = F.lag(F.struct("level")).over(Window.partitionBy(*within).orderBy("ts"))
        return rows.withColumn("before", before).where("before is null or not before.level <=> level").drop("before")

    runs = changes(changes(at, "user_id", "day"), "user_id")
    until = F.lead("ts").over(Window.partitionBy("user_id").orderBy("ts"))
    return runs.withColumn("until", until).select(
        "user_id", epoch_millis(F.col("ts")).alias("valid_from"), epoch_millis(F.col("until")).alias("valid_to"), "level"
    )


def weekly_artist_chart(events: DataFrame) -> DataFrame:
    """Artists ranked by listeners, then plays, in each week from Monday, with the rank of the week before."""
    plays = star.plays(events).where("artist is not null")
    week = F.to_date(F.date_trunc("week", F.to_date(epoch_millis(F.col("ts"))).cast("timestamp_ntz"))).alias("week_start")
    counted = plays.groupBy(week, F.col("artist").alias("artist_name")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(F.nullif("userId", F.lit(""))).alias("listeners")
    )
    rank = F.rank().over(Window.partitionBy("week_start").orderBy(F.desc("listeners"), F.desc("plays")))
    ranked = counted.withColumn("chart_rank", rank.cast("bigint"))
    last = ranked.select(F.date_add("week_start", 7).alias("week_start"), "artist_name", F.col("chart_rank").alias("previous_rank"))
    return ranked.join(last, ["week_start", "artist_name"], "left")


def catalog_gap_report(events: DataFrame, song_files: DataFrame) -> DataFrame:
    """Played songs without a catalog match, why there is none, and how many plays that concerns."""
    songs, artists = star.songs_first_per_id(song_files), star.artists_first_per_id(song_files)
    missed = first_match_lookup(star.plays(events).select("artist", "song", "length"), songs, artists).where("song_id is null")
    missed = missed.groupBy("artist", "song", "length").agg(F.count(F.lit(1)).alias("n"))
    catalog = songs.join(artists, "artist_id").select("title", "name", "duration").distinct()
    titles = catalog.select(F.col("title").alias("known_title")).distinct()
    same = (F.col("song") == F.col("title")) & (F.col("artist") == F.col("name"))
    near = missed.join(catalog, same, "left").groupBy("artist", "song", "length", "n").agg(
        F.count("title").alias("found"), F.min(F.abs(F.col("length") - F.col("duration"))).alias("gap")
    )
    reason = F.when(F.col("found") > 0, "duration").when(F.col("known_title").isNotNull(), "artist").otherwise("title")
    near = near.join(titles, F.col("song") == F.col("known_title"), "left").withColumn("reason", reason)
    return near.groupBy(F.col("artist").alias("artist_name"), F.col("song").alias("song_title"), "reason").agg(
        F.sum("n").alias("plays"), F.min("gap").alias("nearest_gap")
    )


FEEDBACK = {"thumbs_up": "Thumbs Up", "thumbs_down": "Thumbs Down", "playlist_adds": "Add to Playlist"}


def song_feedback(events: DataFrame) -> DataFrame:
    """Plays, thumbs and playlist additions per song played.

    The log names no song with a thumb or an addition, so it counts for the last play before it in its session.
    What comes before a session's first play is left out. Repeated deliveries count once.
    """
    once = event_log_once(events).where(F.col("page").isin("NextSong", *FEEDBACK.values()))
    so_far = Window.partitionBy("sessionId").orderBy("itemInSession", "ts", *PLACE)
    play = F.when(F.col("page") == "NextSong", F.struct("artist", "song"))
    credited = once.select("page", F.last(play, ignorenulls=True).over(so_far).alias("play")).where("play is not null")
    counts = {"plays": "NextSong", **FEEDBACK}
    return credited.groupBy(F.col("play.artist").alias("artist_name"), F.col("play.song").alias("song_title")).agg(
        *(F.count_if(F.col("page") == page).alias(name) for name, page in counts.items())
    )


def listener_retention(events: DataFrame) -> DataFrame:
    """How many listeners who started in each week play again in each later week; weeks start on Monday, in UTC."""
    week = F.to_date(F.date_trunc("week", F.to_date(epoch_millis(F.col("ts"))).cast("timestamp_ntz"))).alias("week_start")
    weeks = star.plays(events).select(star.user_id().alias("user_id"), week).where("user_id is not null").distinct()
    first = F.min("week_start").over(Window.partitionBy("user_id")).alias("cohort_week")
    counted = weeks.select("week_start", first).groupBy("cohort_week", "week_start").agg(F.count(F.lit(1)).alias("listeners"))
    size = F.max(F.when(F.col("week_start") == F.col("cohort_week"), F.col("listeners"))).over(Window.partitionBy("cohort_week"))
    counted = counted.withColumn("cohort_size", size)
    return counted.select("cohort_week", "week_start", "cohort_size", "listeners", (F.col("listeners") / F.col("cohort_size")).alias("retention"))
