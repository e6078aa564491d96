"""Jobs over a music service's activity log: lookup tables, daily series and log checks.

The log has one row per client event.  A *play* is an event on the
``NextSong`` page.  Every job here is a DataFrame plan over the whole log;
keyed lookups are written as range-clustered, sorted Parquet so a reader can
fetch one key by min/max skipping.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablekit.functions.time import from_epoch_ms, is_weekend
from tablekit.operators.quality import null_profile
from tablekit.operators.relational import count_distinct_rows, pick_row
from tablekit.session import new_run_dir, stored_path
from tablekit.sources.files import read_delimited, write_csv
from tablekit.sources.stored import lookup, read_stored, store
from tablekit.sources.tables import read_table

LOG = logging.getLogger(__name__)
PLAY_PAGE = "NextSong"


def plays(log: DataFrame, with_artist: bool = False, with_user: bool = False) -> DataFrame:
    """Play events; optionally only those naming an artist or a user."""
    cond = F.col("page") == PLAY_PAGE
    if with_artist:
        cond = cond & F.col("artist").isNotNull() & (F.col("artist") != "")
    if with_user:
        cond = cond & F.col("userId").isNotNull()
    return log.filter(cond)


def start_time(log_ts: str = "ts") -> Column:
    return from_epoch_ms(log_ts)


# ---------------------------------------------------------------- lookup tables


def session_item_table(log: DataFrame) -> DataFrame:
    """Artist, song and length per (session, item); the last write by ts, user, song wins."""
    p = plays(log, with_artist=True).select(
        F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
        "ts", "userId", "song", "artist", "length")
    chosen = pick_row(p, ["session_id", "item_in_session"], ["ts", "userId", "song"], keep="last")
    return chosen.select("session_id", "item_in_session", "artist", "song", "length")


def session_item_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed table: what was played at a session's item position."""
    table = session_item_table(read_table(spark, data_dir, "play_log"))
    return store(table, stored_path(spark, data_dir, "session_item"), keys=["session_id", "item_in_session"])


def session_item_point_lookup(spark: SparkSession, data_dir: str, session_id: int = 338, item_in_session: int = 4) -> DataFrame:
    """What was played at one item position of one session, read back from the stored lookup table.

    The table is built first if none is stored for this data folder.  How many files were opened is logged.
    """
    path = stored_path(spark, data_dir, "session_item")
    if read_stored(spark, path) is None:
        session_item_lookup(spark, data_dir)
    found = lookup(spark, path, session_id=session_id, item_in_session=item_in_session)
    LOG.info("session %s, item %s: read %s of %s stored files", session_id, item_in_session, found.files_read, found.files_stored)
    return found.rows


def user_session_table(log: DataFrame) -> DataFrame:
    """Songs of a user's session in item order, with the user's name."""
    p = plays(log, with_artist=True, with_user=True).select(
        F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), "ts", "song", "artist",
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"))
    chosen = pick_row(p, ["user_id", "session_id", "item_in_session"], ["ts", "song"], keep="last")
    return chosen.select("user_id", "session_id", "item_in_session", "artist", "song",
                         "first_name", "last_name")


def user_session_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed table: a user's session, track by track."""
    table = user_session_table(read_table(spark, data_dir, "play_log"))
    return store(table, stored_path(spark, data_dir, "user_session"), keys=["user_id", "session_id", "item_in_session"])


def song_listener_table(log: DataFrame) -> DataFrame:
    """Every user who played a title, named as on their latest play of it."""
    p = plays(log, with_artist=True, with_user=True).filter(F.col("song").isNotNull()).select(
        "song", F.col("userId").alias("user_id"), "ts", "sessionId", "itemInSession",
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"))
    chosen = pick_row(p, ["song", "user_id"], ["ts", "sessionId", "itemInSession"], keep="last")
    return chosen.select("song", "user_id", "first_name", "last_name")


def song_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed table: listeners of a song title."""
    table = song_listener_table(read_table(spark, data_dir, "play_log"))
    return store(table, stored_path(spark, data_dir, "song_listeners"), keys=["song", "user_id"])


CONSOLIDATED_COLUMNS = ["artist", "firstName", "gender", "itemInSession", "lastName", "length",
                        "level", "location", "sessionId", "song", "userId"]
CONSOLIDATED_SCHEMA = (
    "artist string, firstName string, gender string, itemInSession int, lastName string, "
    "length double, level string, location string, sessionId bigint, song string, userId bigint"
)


def play_log_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quoted CSV file of the events that name an artist, eleven columns, read back typed.

    The single file is what downstream loaders expect; all other steps run in parallel.
    """
    log = read_table(spark, data_dir, "play_log")
    rows = log.filter(F.col("artist").isNotNull() & (F.col("artist") != "")).select(*CONSOLIDATED_COLUMNS)
    path = new_run_dir(spark, "play_log_csv")
    write_csv(rows, path, quote_all=True, single_file=True)
    return read_delimited(spark, path, schema=CONSOLIDATED_SCHEMA, multi_line=True)


# ---------------------------------------------------------------- series and summaries


def daily_plays_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free against paid plays per day, their 10-row trailing means and their correlation.

    The log is reduced to one row per day first; the windows then run over that
    small daily table only.
    """
    log = read_table(spark, data_dir, "play_log")
    daily = (
        plays(log)
        .groupBy(F.to_date(start_time()).alias("day"))
        .agg(F.count_if(F.col("level") == "free").alias("free_plays"),
             F.count_if(F.col("level") == "paid").alias("paid_plays"))
    )
    trailing = Window.orderBy("day").rowsBetween(-9, 0)
    whole = Window.partitionBy()
    return daily.select(
        "day", "free_plays", "paid_plays",
        F.avg("free_plays").over(trailing).alias("free_ma10"),
        F.avg("paid_plays").over(trailing).alias("paid_ma10"),
        F.try_divide(
            F.regr_sxy("paid_plays", "free_plays").over(whole),
            F.sqrt(F.regr_sxx("paid_plays", "free_plays").over(whole)
                   * F.regr_syy("paid_plays", "free_plays").over(whole)),
        ).alias("corr"),
    )


def weekend_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, active days, listeners and mean length on weekend days against weekdays."""
    log = read_table(spark, data_dir, "play_log")
    p = plays(log).select(F.to_date(start_time()).alias("day"), "userId", "length")
    return (
        p.groupBy(is_weekend("day").alias("weekend"))
        .agg(F.count_distinct("day").alias("days"), F.count(F.lit(1)).alias("plays"),
             F.count_distinct("userId").alias("listeners"), F.avg("length").alias("mean_length"))
        .withColumn("plays_per_day", F.col("plays") / F.col("days"))
    )


SESSION_QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]


def session_length_quantiles_approx(spark: SparkSession, data_dir: str,
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of plays per session, by the session's latest level.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    1/accuracy), so no group's values are ever gathered in one place.
    """
    log = read_table(spark, data_dir, "play_log")
    sessions = (
        log.filter(F.col("userId").isNotNull())
        .groupBy("userId", "sessionId")
        .agg(F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
             F.max(F.struct("ts", "itemInSession", "level")).getField("level").alias("level"))
        .filter(F.col("plays") > 0)
    )
    qs = F.array(*[F.lit(q) for q in SESSION_QUANTILES])
    per_level = sessions.groupBy("level").agg(
        F.percentile_approx("plays", qs, accuracy).alias("values"),
        F.count(F.lit(1)).alias("sessions"),
    )
    return per_level.select(
        "level", F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))), "sessions"
    ).select("level", F.col("q").cast("double").alias("q"), F.col("value").cast("bigint").alias("value"),
             "sessions")


# ---------------------------------------------------------------- log checks


def play_log_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event keys that arrive more than once, with how many distinct versions they carry."""
    log = read_table(spark, data_dir, "play_log").filter(F.col("userId").isNotNull())
    keys = ["userId", "sessionId", "itemInSession"]
    report = count_distinct_rows(log, keys).filter(F.col("copies") > 1)
    return report.select(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
                         F.col("itemInSession").alias("item_in_session"), "copies", "versions")


def play_log_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per log column, overall and among events without a user."""
    log = read_table(spark, data_dir, "play_log")
    return null_profile(log, condition_null="userId", condition_name="nulls_when_user_null")


def level_changes(log: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Each subscription-level change of each user, in time order.

    Exact repeats are removed first.  The previous row is found in two steps so
    that a very active user is never one window partition: rows are grouped by
    user and time bucket (one minute by default), ``lag`` runs inside each
    bucket, and each bucket's first row is compared with the last row of the
    user's previous active bucket, found on the small per-(user, bucket)
    summary.
    """
    rows = (
        log.filter(F.col("userId").isNotNull())
        .select("userId", "ts", "sessionId", "itemInSession", "level").distinct()
        .withColumn("_bucket", F.floor(F.col("ts") / bucket_ms))
    )
    order = ["ts", "sessionId", "itemInSession", "level"]
    in_bucket = Window.partitionBy("userId", "_bucket").orderBy(*order)
    rows = rows.withColumn("_prev", F.lag("level").over(in_bucket)).withColumn(
        "_first", F.row_number().over(in_bucket) == 1)
    bucket_last = rows.groupBy("userId", "_bucket").agg(
        F.max(F.struct(*order)).getField("level").alias("_last_level"))
    prev_bucket = bucket_last.select(
        "userId", "_bucket",
        F.lag("_last_level").over(Window.partitionBy("userId").orderBy("_bucket")).alias("_prev_bucket_level"))
    joined = rows.join(prev_bucket, ["userId", "_bucket"], "left")
    prev = F.when(F.col("_first"), F.col("_prev_bucket_level")).otherwise(F.col("_prev"))
    return (
        joined.withColumn("from_level", prev)
        .filter(F.col("from_level").isNotNull() & (F.col("from_level") != F.col("level")))
        .select(F.col("userId").alias("user_id"), start_time().alias("changed_at"),
                "from_level", F.col("level").alias("to_level"))
    )


def user_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who moved between free and paid, one row per change."""
    return level_changes(read_table(spark, data_dir, "play_log"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PLAYS_WITH_ARTIST = "page = 'NextSong' AND artist IS NOT NULL AND artist <> ''"

SESSION_ITEM_LOOKUP_SQL = f"""
SELECT session_id, item_in_session, artist, song, length FROM (
  SELECT sessionId AS session_id, itemInSession AS item_in_session, artist, song, length,
         row_number() OVER (PARTITION BY sessionId, itemInSession
                            ORDER BY ts DESC, userId DESC NULLS LAST, song DESC NULLS LAST,
                                     artist DESC, length DESC NULLS LAST) AS rn
  FROM play_log WHERE {_PLAYS_WITH_ARTIST}) WHERE rn = 1
"""

USER_SESSION_TRACKS_SQL = f"""
SELECT user_id, session_id, item_in_session, artist, song, first_name, last_name FROM (
  SELECT userId AS user_id, sessionId AS session_id, itemInSession AS item_in_session, artist, song,
         firstName AS first_name, lastName AS last_name,
         row_number() OVER (PARTITION BY userId, sessionId, itemInSession
                            ORDER BY ts DESC, song DESC NULLS LAST, artist DESC, firstName DESC NULLS LAST,
                                     lastName DESC NULLS LAST) AS rn
  FROM play_log WHERE {_PLAYS_WITH_ARTIST} AND userId IS NOT NULL) WHERE rn = 1
"""

SONG_LISTENERS_SQL = f"""
SELECT song, user_id, first_name, last_name FROM (
  SELECT song, userId AS user_id, firstName AS first_name, lastName AS last_name,
         row_number() OVER (PARTITION BY song, userId
                            ORDER BY ts DESC, sessionId DESC, itemInSession DESC, firstName DESC NULLS LAST,
                                     lastName DESC NULLS LAST) AS rn
  FROM play_log WHERE {_PLAYS_WITH_ARTIST} AND userId IS NOT NULL AND song IS NOT NULL) WHERE rn = 1
"""

PLAY_LOG_CONSOLIDATED_SQL = """
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
FROM play_log WHERE artist IS NOT NULL AND artist <> ''
"""

DAILY_PLAYS_COMPARE_SQL = """
WITH d AS (
  SELECT CAST(epoch_ms(ts) AS DATE) AS day,
         count(*) FILTER (WHERE level = 'free') AS free_plays,
         count(*) FILTER (WHERE level = 'paid') AS paid_plays
  FROM play_log WHERE page = 'NextSong' GROUP BY 1)
SELECT day, free_plays, paid_plays,
       avg(free_plays) OVER w AS free_ma10, avg(paid_plays) OVER w AS paid_ma10,
       CASE WHEN var_pop(free_plays) OVER () = 0 OR var_pop(paid_plays) OVER () = 0 THEN NULL
            ELSE corr(free_plays, paid_plays) OVER () END AS corr
FROM d WINDOW w AS (ORDER BY day ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

WEEKEND_ACTIVITY_SQL = """
WITH p AS (SELECT CAST(epoch_ms(ts) AS DATE) AS day, userId, length FROM play_log WHERE page = 'NextSong')
SELECT isodow(day) >= 6 AS weekend, count(DISTINCT day) AS days, count(*) AS plays,
       count(DISTINCT userId) AS listeners, avg(length) AS mean_length,
       count(*) / count(DISTINCT day) AS plays_per_day
FROM p GROUP BY 1
"""

PLAY_LOG_DUPLICATE_REPORT_SQL = """
WITH r AS (SELECT * FROM play_log WHERE userId IS NOT NULL),
g AS (SELECT *, count(*) AS c FROM r GROUP BY ALL)
SELECT userId AS user_id, sessionId AS session_id, itemInSession AS item_in_session,
       sum(c)::BIGINT AS copies, count(*) AS versions
FROM g GROUP BY 1, 2, 3 HAVING sum(c) > 1
"""

USER_LEVEL_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT userId, ts, sessionId, itemInSession, level FROM play_log WHERE userId IS NOT NULL),
l AS (SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level) AS prev FROM r)
SELECT userId AS user_id, date_trunc('second', epoch_ms(ts)) AS changed_at, prev AS from_level, level AS to_level
FROM l WHERE prev IS NOT NULL AND prev <> level
"""
