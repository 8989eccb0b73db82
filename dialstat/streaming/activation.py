"""Real activation dates kept current while plan-history rows stream in.

A late period can join two ownership runs or split one, so an answer follows
from all periods of its number. It doesn't take their rows, though: per number
and start date, a few counts and the last end say all that matters, and those
of new periods simply add to those before. Each micro-batch adds its counts to
this summary and renews the answers of the numbers that it has periods of. Both
tables hold one row per key and survive restarts; a batch that runs again
replaces what its first run added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialstat.operators.ownership import KEY, START_COUNTS, activation_of_counts, added_counts, start_counts
from dialstat.sources.keyed import KeyedTable, latest
from dialstat.sources.schemas import HISTORY
from dialstat.streaming.calls import run_now


def read_history_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Plan-history Parquet files as a stream, under the declared schema."""
    return spark.readStream.schema(HISTORY).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def summaries(spark: SparkSession, state_path: str) -> KeyedTable:
    return KeyedTable(spark, f"{state_path}/summaries", START_COUNTS, added_counts)


def answers(spark: SparkSession, state_path: str) -> KeyedTable:
    return KeyedTable(spark, f"{state_path}/answers", f"{KEY} string, real_activation_date date", latest([KEY]))


def stream_real_activation_date(spark: SparkSession, history_path: str, state_path: str, checkpoint: str) -> DataFrame:
    """Consume new history files, update touched numbers, return current answers."""

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        added = start_counts(batch)
        summaries(session, state_path).add(added, batch_id)
        touched = summaries(session, state_path).read().join(batch.select(KEY).distinct(), KEY, "left_semi")
        answers(session, state_path).add(activation_of_counts(touched), batch_id)

    run_now(read_history_stream(spark, history_path).writeStream.foreachBatch(update), checkpoint)
    return answers(spark, state_path).read()
