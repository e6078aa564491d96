"""Turnstile counters: rows of up to seven readings become single readings, and running totals become traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablekit.operators.reshape import unstack_groups
from tablekit.sources.tables import read_table

COUNTER = ["booth", "unit", "device"]
FIELDS = ["date", "time", "event", "entries", "exits"]
GROUPS = 7


def readings(wide: DataFrame) -> DataFrame:
    """One row per reading: the counter's three ids and the reading's five fields; missing readings give none."""
    groups = [[f"{field}_{n}" for field in FIELDS] for n in range(1, GROUPS + 1)]
    return unstack_groups(wide, COUNTER, groups, FIELDS).select(*COUNTER, *FIELDS)


def turnstile_unstack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading of the turnstile rows on a row of its own."""
    return readings(read_table(spark, data_dir, "turnstile_rows"))


def daily_traffic(single: DataFrame) -> DataFrame:
    """Counters read, and people who entered and left, by unit and day.

    A counter's increase since its reading before belongs to the day of the later one.  A total that falls was reset
    and adds nothing.  Readings without a valid moment or a total do not count; several at one moment are one.
    """
    moment = F.try_to_timestamp(F.concat_ws(" ", F.coalesce("date", F.lit("-")), F.coalesce("time", F.lit("-"))), F.lit("MM-dd-yy HH:mm:ss"))
    totals = single.where("entries IS NOT NULL AND exits IS NOT NULL").withColumn("moment", moment).where("moment IS NOT NULL").groupBy(
        *COUNTER, "moment").agg(F.max("entries").alias("entries"), F.max("exits").alias("exits"))
    before = Window.partitionBy(*COUNTER).orderBy("moment")
    gained = {c: F.greatest(F.col(c) - F.coalesce(F.lag(c).over(before), F.col(c)), F.lit(0)) for c in ("entries", "exits")}
    return totals.select(*COUNTER, F.to_date("moment").alias("day"), *[v.alias(c) for c, v in gained.items()]).groupBy("unit", "day").agg(
        F.count_distinct("booth", "device").alias("devices"), F.sum("entries").alias("entries"), F.sum("exits").alias("exits"))


def turnstile_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """People entering and leaving per unit and day."""
    return daily_traffic(turnstile_unstack(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

TURNSTILE_UNSTACK_SQL = " UNION ALL ".join(
    f"SELECT booth, unit, device, {', '.join(f'{f}_{n} AS {f}' for f in FIELDS)} FROM turnstile_rows "
    f"WHERE coalesce({', '.join(f'CAST({f}_{n} AS VARCHAR)' for f in FIELDS)}) IS NOT NULL" for n in range(1, GROUPS + 1))

TURNSTILE_DAILY_TRAFFIC_SQL = f"""
WITH r AS (SELECT *, try_strptime(date || ' ' || time, '%m-%d-%y %H:%M:%S') AS moment FROM ({TURNSTILE_UNSTACK_SQL})),
t AS (SELECT booth, unit, device, moment, max(entries) AS entries, max(exits) AS exits FROM r
      WHERE moment IS NOT NULL AND entries IS NOT NULL AND exits IS NOT NULL GROUP BY ALL),
g AS (SELECT *, greatest(entries - lag(entries, 1, entries) OVER w, 0) AS came, greatest(exits - lag(exits, 1, exits) OVER w, 0) AS went
      FROM t WINDOW w AS (PARTITION BY booth, unit, device ORDER BY moment))
SELECT unit, CAST(moment AS DATE) AS day, count(DISTINCT (booth, device)) AS devices, CAST(sum(came) AS BIGINT) AS entries,
       CAST(sum(went) AS BIGINT) AS exits FROM g GROUP BY ALL
"""
