"""Continuous envelope ingest.

Each micro-batch of messages runs the batch ingest steps
(:func:`pulsegrid.sources.store.ingest_batch`) through ``foreachBatch``:
decode once, quarantine rejects, keep the first arrival per key, skip keys
already stored, append.  There is no watermark: a late item is never
dropped.  Per-batch folders are named by batch id, so a batch replayed after
a failure finishes its own work and stores nothing twice.

Retention follows receipt times, not the clock: a table's first valid item
starts a run, and so does the first one received more than 24 hours after the
last run.  A run takes expired rows out of the store's files; later arrivals that
are older than the last cutoff are not stored either.  When messages come in the
order of receipt, neither micro-batches nor restarts change what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsegrid.functions.sequence import MICROS_PER_DAY, threshold_chain
from pulsegrid.schemas import STORED_TELEMETRY
from pulsegrid.sources import store as ST

#: One row per table and retention run seen by a micro-batch; times in microseconds since 1970.
_RUNS = "table_name string, ran_at long, cutoff long, batch_id long"


def retention_runs(spark: SparkSession, work: str, before: int | None = None) -> DataFrame:
    """The last retention run of each table, up to the micro-batch ``before``."""
    path = f"{work}/retention"
    runs = spark.read.schema(_RUNS).parquet(path) if ST.path_exists(spark, path) else spark.createDataFrame([], _RUNS)
    runs = runs if before is None else runs.filter(F.col("batch_id") < before)
    return runs.groupBy("table_name").agg(F.max("ran_at").alias("ran_at"), F.max_by("cutoff", "ran_at").alias("cutoff"))


def due_runs(items: DataFrame, last: DataFrame, policy: DataFrame) -> DataFrame:
    """Each table's last run after ``items`` (``table_name, received_at``) were received."""
    received = items.select("table_name", F.unix_micros("received_at").alias("t")).distinct()
    later = (received.join(policy.select("table_name"), "table_name", "left_semi").join(last, "table_name", "left")
             .filter(F.col("ran_at").isNull() | (F.col("t") > F.col("ran_at"))).select("table_name", "t"))
    runs = threshold_chain(later.unionByName(last.select("table_name", F.col("ran_at").alias("t"))),
                           ["table_name"], "t", MICROS_PER_DAY, chunk_width=MICROS_PER_DAY)
    return (runs.groupBy("table_name").agg(F.max("t").alias("ran_at")).join(policy, "table_name")
            .select("table_name", "ran_at", (F.col("ran_at") - F.col("keep_days") * MICROS_PER_DAY).alias("cutoff")))


def ingest_micro_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store: str,
                       work: str, policy: DataFrame) -> DataFrame:
    """Ingest one micro-batch and apply due retention; returns its new rows."""
    def cutoffs_of(staged: DataFrame) -> dict[str, int]:
        valid = staged.filter("reason IS NULL").select(F.col("store_table").alias("table_name"), "received_at")
        due = due_runs(valid, retention_runs(spark, work, batch_id), policy)
        due.write.mode("overwrite").parquet(f"{work}/retention/batch_id={batch_id}")
        return {r.table_name: r.cutoff for r in retention_runs(spark, work, batch_id + 1).collect()}

    cutoffs: dict[str, int] = {}
    rows = ST.ingest_batch(spark, batch, store, f"{work}/batches/{batch_id}",
                           f"{work}/quarantine/batch_id={batch_id}",
                           cutoffs_of=lambda staged: cutoffs.update(cutoffs_of(staged)) or cutoffs)
    ST.expire(spark, store, cutoffs)
    return rows


def start_ingest(messages: DataFrame, store: str, work: str, checkpoint: str,
                 policy: DataFrame, available_now: bool = True) -> StreamingQuery:
    """Start continuous ingest of a message stream into the store."""
    spark = messages.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        ingest_micro_batch(spark, batch, batch_id, store, work, policy)

    writer = messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def appended_rows(spark: SparkSession, work: str) -> DataFrame:
    """All rows appended by the stream so far (every batch's new rows), also those expired since."""
    return spark.read.schema(STORED_TELEMETRY).parquet(f"{work}/batches/*/rows")


def stored_days(spark: SparkSession, store: str, work: str) -> DataFrame:
    """What the store holds per table and day: the table's ``cutoff``, ``rows`` and distinct ``series``."""
    cutoffs = retention_runs(spark, work).select("table_name", F.timestamp_micros("cutoff").alias("cutoff"))
    held = ST.read_store(spark, store).groupBy("table_name", "event_day").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("data_type").alias("series"))
    return held.join(cutoffs, "table_name", "left").select("table_name", "event_day", "cutoff", "rows", "series")
