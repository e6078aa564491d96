"""Incremental load of the songplays fact from log files as they land.

A file-source stream reads the landing folder with the declared log schema,
a few files per micro-batch (in arrival order).  Each micro-batch is resolved
against the catalog exactly as the full load does, loses the plays whose key
(user, session, item) is already stored, and is written to a folder of its
own.  The first arrival of a key therefore wins, late rows are accepted, and a
load with a new checkpoint can continue a filled target.

A batch that was stopped anywhere before its commit runs again on restart: it
replaces its own folder, whatever that holds, and is compared with all other
folders only, so a restart neither loses nor repeats rows.  Stored keys are
read as three columns, within the session range of the batch.
"""

from __future__ import annotations

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.relational import add_sequence
from tablekit.plans.music import PLAY_PAGE
from tablekit.plans.warehouse import FACT_COLUMNS, PLAY_KEY, fact_candidates, one_play_per_key
from tablekit.session import materialize
from tablekit.sources.schemas import schema_of
from tablekit.sources.tables import read_if_exists

FACT_SCHEMA = ("songplay_id bigint, start_time timestamp_ntz, user_id bigint, level string, song_id string, "
               "artist_id string, session_id bigint, item_in_session int, location string, user_agent string")


def _write_batch(batch: DataFrame, batch_id: int, load_id: str, catalog: DataFrame, target: str) -> None:
    """Write the plays of one batch whose keys no other batch has stored; ids go on from the highest stored one."""
    chosen = materialize(one_play_per_key(fact_candidates(batch, catalog)))
    low, high = chosen.agg(F.min("session_id"), F.max("session_id")).first()
    last_id = 0
    stored = read_if_exists(batch.sparkSession, target)
    if stored is not None and low is not None:
        others = stored.filter((F.col("load") != load_id) | (F.col("batch") != batch_id))
        last_id = others.agg(F.max("songplay_id")).first()[0] or 0
        known = others.filter(F.col("session_id").between(low, high)).select(*PLAY_KEY)
        chosen = chosen.join(known, PLAY_KEY, "left_anti")
    numbered = add_sequence(chosen, ["start_time", *PLAY_KEY], name="_seq")
    (numbered.withColumn("songplay_id", F.col("_seq") + F.lit(last_id)).select(*FACT_COLUMNS)
     .write.mode("overwrite").parquet(f"{target}/load={load_id}/batch={batch_id}"))


def load_songplays_incrementally(spark: SparkSession, landing_dir: str, catalog: DataFrame,
                                 target: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Stream every file now in ``landing_dir`` into the fact at ``target``; return the fact.

    Run it again later (same ``checkpoint``) to pick up files that arrived since.
    """
    stream = (
        spark.readStream.schema(schema_of("play_log"))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    new_plays = stream.filter((F.col("page") == PLAY_PAGE) & F.col("userId").isNotNull())
    load_id: Future[str] = Future()
    query = (
        new_plays.writeStream.foreachBatch(
            lambda df, batch_id: _write_batch(df, batch_id, load_id.result(), catalog, target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    load_id.set_result(f"q-{query.id}")  # stays the same for all restarts from one checkpoint
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    out = read_if_exists(spark, target)
    if out is None:
        return spark.createDataFrame([], FACT_SCHEMA)
    return out.select(*FACT_COLUMNS)
