"""The partitioned telemetry store.

Rows live in Parquet under ``<root>/table_name=<t>/event_day=<d>/`` with
columns ``event_date, data_type, data, metrics``.  The layout gives partition
pruning on table and day; files are written sorted by time so Parquet
min/max statistics prune inside a day.

Writes append new files.  Rewrites (compaction, expiry) write the new content
of the partitions they change to a staging folder inside the store, and only
when that is complete swap it in, partition by partition; whoever reads the
store's path then reads the new files.  A swap that was interrupted is finished
by the next write.  The old files are moved to ``_retired`` and left there for
the store's keeper to delete.

Expired rows leave the store's tables, but their keys stay in ``_expired_keys``,
so a message that is delivered again after its rows expired is not stored again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.payload import numeric_metrics
from pulsegrid.operators import ingest as I
from pulsegrid.operators.ingest import KEY, first_per_key, new_keys_only, store_table_name, touched_days
from pulsegrid.schemas import STORED_TELEMETRY

PARTITIONS = ("table_name", "event_day")
#: Rows per output file when rewriting a store.
ROWS_PER_FILE = 2_000_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a folder, making the folder that it moves to."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise RuntimeError(f"could not rename {src} to {dst}")


def to_store_rows(df: DataFrame, extra: tuple[Column, ...] = ()) -> DataFrame:
    """Shape telemetry rows for the store: stored table name, numeric
    ``metrics`` from ``data`` when absent, ``event_day`` from ``event_date``."""
    cols = df.columns
    metrics = F.col("metrics") if "metrics" in cols else numeric_metrics(F.col("data"))
    data = F.col("data") if "data" in cols else F.to_json(F.col("metrics"))
    return df.select(store_table_name(F.col("table_name")).alias("table_name"),
                     F.col("event_date"), F.col("data_type"), data.alias("data"),
                     metrics.alias("metrics"), F.to_date("event_date").alias("event_day"), *extra)


def write_rows(df: DataFrame, root: str, mode: str = "append") -> None:
    """Write store rows under ``root``, partitioned by table and day.

    Rows are range-partitioned on (table, day, time) first, so each store
    partition is written by one task (or a few, for a large day) as sorted
    files, instead of every task writing a small file into every partition.
    """
    # An explicit number of tasks keeps adaptive execution from folding a small
    # batch that spans many days into one task that opens every file in turn.
    n = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // ROWS_PER_FILE))
    finish_swaps(df.sparkSession, root)
    (df.select(*[f.name for f in STORED_TELEMETRY.fields])
     .repartitionByRange(n, *PARTITIONS, "event_date")
     .sortWithinPartitions(*PARTITIONS, "event_date")
     .write.mode(mode).partitionBy(*PARTITIONS).parquet(root))


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """The whole store as a DataFrame (columns of ``STORED_TELEMETRY``)."""
    return (spark.read.schema(STORED_TELEMETRY).option("basePath", root).parquet(root)
            .select(*[f.name for f in STORED_TELEMETRY.fields]))


def routed_write(telemetry: DataFrame, root: str) -> DataFrame:
    """Write each row under the table it names (``x.sqlite`` is ``x``),
    creating tables on first write.  Returns rows written per table and day."""
    rows = to_store_rows(telemetry)
    write_rows(rows, root)
    return rows.groupBy(*PARTITIONS).agg(F.count(F.lit(1)).alias("n_rows"))


def table_scan(spark: SparkSession, root: str, table: str, lo, hi) -> DataFrame:
    """Rows of one stored table with ``lo <= event_date < hi``.

    The day predicate is stated on the partition column so Spark lists only
    the folders of that table and those days.
    """
    lo_c, hi_c = F.to_timestamp(F.lit(lo)), F.to_timestamp(F.lit(hi))
    return (read_store(spark, root)
            .filter((F.col("table_name") == table)
                    & (F.col("event_day") >= F.to_date(lo_c)) & (F.col("event_day") <= F.to_date(hi_c))
                    & (F.col("event_date") >= lo_c) & (F.col("event_date") < hi_c)))


def scan_telemetry_table(telemetry: DataFrame, table: str, lo, hi) -> DataFrame:
    """:func:`table_scan` over a telemetry DataFrame with the same columns."""
    lo_c, hi_c = F.to_timestamp(F.lit(lo)), F.to_timestamp(F.lit(hi))
    return telemetry.filter((F.col("table_name") == table)
                            & (F.col("event_day") >= F.to_date(lo_c))
                            & (F.col("event_day") <= F.to_date(hi_c))
                            & (F.col("event_date") >= lo_c) & (F.col("event_date") < hi_c))


def append_new(spark: SparkSession, rows: DataFrame, root: str, batch_dir: str) -> DataFrame:
    """Append already de-duplicated rows: write them once to ``batch_dir``,
    then add that batch to the store, and return the batch as written."""
    rows.select(*[f.name for f in STORED_TELEMETRY.fields]).write.mode("errorifexists").parquet(batch_dir)
    batch = spark.read.schema(STORED_TELEMETRY).parquet(batch_dir)
    write_rows(batch, root)
    return batch


def keyed_append(spark: SparkSession, new: DataFrame, existing: DataFrame | None, root: str,
                 batch_dir: str, order: Column) -> DataFrame:
    """Append ``new`` so each store key is stored once, first write winning.

    Keys already in the store or in ``existing`` are skipped; among new rows sharing a key
    the smallest ``order`` wins.  Returns the rows appended.
    """
    shaped = to_store_rows(new, (order.alias("__order"),))
    firsts = first_per_key(shaped, "__order")
    fresh = firsts
    if existing is not None or path_exists(spark, root):  # a new store holds no key yet
        fresh = new_keys_only(firsts, known_keys(spark, root, existing), touched_days(shaped))
    return append_new(spark, fresh.select(*[f.name for f in STORED_TELEMETRY.fields]), root,
                      batch_dir)


def known_keys(spark: SparkSession, root: str, existing: DataFrame | None = None) -> DataFrame:
    """Keys of all rows that are or were in the store, and of ``existing``."""
    keys = [spark.createDataFrame([], _KEY_SCHEMA)]
    if path_exists(spark, root):
        finish_swaps(spark, root)
        keys.append(read_store(spark, root).select(*KEY, "event_day"))
    if path_exists(spark, root + EXPIRED_KEYS):
        keys.append(spark.read.schema(_KEY_SCHEMA).option("basePath", root + EXPIRED_KEYS).parquet(root + EXPIRED_KEYS)
                    .select(*KEY, "event_day"))
    if existing is not None:
        keys.append(existing.select(*KEY, "event_day"))
    return reduce(DataFrame.unionByName, keys)


def ingest_batch(spark: SparkSession, messages: DataFrame, root: str, batch_dir: str,
                 quarantine_dir: str, existing: DataFrame | None = None,
                 cutoffs_of: Callable[[DataFrame], dict[str, int]] | None = None,
                 stage: Callable[[DataFrame], DataFrame] = I.staged_items) -> DataFrame:
    """Ingest one batch of messages into the store at ``root``.

    1. Parse every body once and write all items with their reject reason
       to ``batch_dir/items`` (this cuts the lineage: later steps read the
       written table, so nothing is parsed twice and a lost executor does
       not replay the parse).
    2. Write the rejects to ``quarantine_dir`` partitioned by reason.
    3. Keep the first arrival per store key, drop keys already stored (only
       the partitions the batch touches are read), write the new rows to
       ``batch_dir/rows`` and append them to the store.

    Running the same batch again is safe: when ``batch_dir/rows`` is
    complete it is reused, and only its rows whose keys are still missing
    from the store are appended, so an interrupted append is finished and
    nothing is stored twice.  Returns the batch's new rows.

    ``existing`` adds rows stored elsewhere (for example an older store
    that this one extends) to the keys checked.  ``cutoffs_of`` gets the parsed
    items and returns the time per table (microseconds since 1970) before which rows are expired: new
    rows older than that leave only their key.  ``stage`` parses the messages by the
    rules of the store.
    """
    items_dir, rows_dir = batch_dir + "/items", batch_dir + "/rows"
    fields = [f.name for f in STORED_TELEMETRY.fields]
    replayed = path_exists(spark, rows_dir + "/_SUCCESS")
    if not replayed:
        stage(messages).write.mode("overwrite").parquet(items_dir)
    staged = spark.read.parquet(items_dir)
    if not replayed:
        I.rejects_of(staged).write.mode("overwrite").partitionBy("reason").parquet(quarantine_dir)
        candidates = I.candidates_of(staged)
        fresh = new_keys_only(first_per_key(candidates), known_keys(spark, root, existing), touched_days(candidates))
        fresh.select(*fields).write.mode("overwrite").parquet(rows_dir)
    batch = spark.read.schema(STORED_TELEMETRY).parquet(rows_dir)
    missing = new_keys_only(batch, known_keys(spark, root), touched_days(batch)) if replayed else batch
    cutoffs = cutoffs_of(staged) if cutoffs_of else {}
    if cutoffs:
        _keep_keys(missing.filter(expired(cutoffs)), root)
        missing = missing.filter(~expired(cutoffs))
    write_rows(missing, root)
    return batch


# -- expiry ---------------------------------------------------------------------

EXPIRED_KEYS = "/_expired_keys"
_KEY_SCHEMA = "table_name string, event_date timestamp, data_type string, event_day date"


def expired(cutoffs: dict[str, int]) -> Column:
    """True for rows before their table's cutoff; tables without one keep all rows.

    The tables and days are literals, so a scan of the store skips all others.
    """
    gone = F.lit(False)
    for table, cutoff in cutoffs.items():
        at = F.timestamp_micros(F.lit(cutoff))
        gone = gone | ((F.col("table_name") == table) & (F.col("event_day") <= F.to_date(at)) & (F.col("event_date") < at))
    return gone


def _reached(cutoffs: dict[str, int]) -> Column:
    """True for the partitions that may hold rows before their table's cutoff."""
    return reduce(Column.__or__, [(F.col("table_name") == table) & (F.col("event_day") <= F.to_date(F.timestamp_micros(F.lit(cutoff))))
                                  for table, cutoff in cutoffs.items()], F.lit(False))


def _keep_keys(rows: DataFrame, root: str) -> None:
    rows.select(*KEY, "event_day").repartition(*PARTITIONS).write.mode("append").partitionBy(*PARTITIONS).parquet(root + EXPIRED_KEYS)


def expire(spark: SparkSession, root: str, cutoffs: dict[str, int]) -> None:
    """Take rows before their table's cutoff out of the store's files.

    Days that are wholly expired go, the day of the cutoff is rewritten, and
    nothing else is read or touched.  ``cutoffs`` are microseconds since 1970.
    """
    finish_swaps(spark, root)
    stored, gone = read_store(spark, root), expired(cutoffs)
    partitions = _partition_folders(stored.filter(_reached(cutoffs)), gone)
    if not partitions:
        return
    _keep_keys(stored.filter(gone), root)
    # Only partitions that keep rows are read again, so a wholly expired day costs no second look.
    kept = [p for p in partitions if p.rows]
    days = reduce(Column.__or__, [(F.col("table_name") == p.table_name) & (F.col("event_day") == p.event_day) for p in kept], F.lit(False))
    swap_partitions(spark, root, partitions, stored.filter(days & ~gone))


def retention(telemetry: DataFrame, policy: DataFrame, as_of, default_days: int | None = None
              ) -> DataFrame:
    """Drop rows strictly older than ``as_of`` minus their table's keep days.

    Tables without a policy keep every row unless ``default_days`` is given.
    """
    as_of_c = F.to_timestamp(F.lit(as_of)) if isinstance(as_of, str) else F.lit(as_of)
    days = F.col("keep_days") if default_days is None else F.coalesce(F.col("keep_days"),
                                                                      F.lit(default_days))
    cutoff = as_of_c - F.make_dt_interval(days)
    joined = telemetry.join(policy.select("table_name", "keep_days"), on="table_name", how="left")
    kept = joined.filter(days.isNull() | (F.col("event_date") >= cutoff))
    return kept.select(*telemetry.columns)


def cutoffs(policy: DataFrame, as_of) -> DataFrame:
    """Cutoff time per table: ``as_of`` minus the table's keep days."""
    as_of_c = F.to_timestamp(F.lit(as_of)) if isinstance(as_of, str) else F.lit(as_of)
    return policy.select("table_name", (as_of_c - F.make_dt_interval(F.col("keep_days"))).alias("cutoff"))


# -- rewriting partitions ---------------------------------------------------------

STAGING, RETIRED = "/_staging", "/_retired"


def _partition_folders(stored: DataFrame, gone: Column | None = None) -> list[Row]:
    """The partitions of stored rows: table, day, ``folder`` in the store, and how many ``rows`` they keep.

    With ``gone``, which tells the rows to take out, only partitions that lose some are listed.
    """
    per_file = stored.groupBy(*PARTITIONS, F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.lit(False) if gone is None else gone).alias("gone"))
    folder = F.regexp_extract("file", "(table_name=[^/]*/event_day=[^/]*)/[^/]*$", 1)
    found = per_file.groupBy(*PARTITIONS, folder.alias("folder")).agg(F.sum(F.col("rows") - F.col("gone")).alias("rows"), F.sum("gone").alias("gone"))
    if gone is not None:
        found = found.filter("gone > 0")
    decode = stored.sparkSession.sparkContext._jvm.java.net.URI
    return [Row(table_name=r.table_name, event_day=r.event_day, folder=decode(r.folder).getPath(), rows=r.rows) for r in found.collect()]


def swap_partitions(spark: SparkSession, root: str, partitions: list[Row], rows: DataFrame,
                    rows_per_file: int = ROWS_PER_FILE) -> None:
    """Replace the content of ``partitions`` by ``rows``, the rows that they keep.

    ``rows`` are written in large files sorted by time.
    """
    run = f"/{uuid.uuid4().hex[:12]}"
    staging = root + STAGING + run
    tasks = max(1, -(-sum(p.rows for p in partitions) // rows_per_file))
    (rows.select(*[f.name for f in STORED_TELEMETRY.fields])
     .repartitionByRange(tasks, *PARTITIONS, "event_date").sortWithinPartitions(*PARTITIONS, "event_date")
     .write.option("maxRecordsPerFile", rows_per_file).partitionBy(*PARTITIONS).parquet(staging + "/rows"))
    spark.createDataFrame([(p.folder,) for p in partitions], "folder string").coalesce(1).write.parquet(staging + "/folders")
    _finish_swap(spark, root, run)


def finish_swaps(spark: SparkSession, root: str) -> None:
    """Finish swaps that were interrupted after their new files were complete."""
    fs, staging = _fs(spark, root + STAGING)
    if fs.exists(staging):
        for status in fs.listStatus(staging):
            run = "/" + status.getPath().getName()
            if path_exists(spark, root + STAGING + run + "/folders/_SUCCESS") and not path_exists(spark, root + RETIRED + run + "/done"):
                _finish_swap(spark, root, run)


def _finish_swap(spark: SparkSession, root: str, run: str) -> None:
    """Move each old partition away and its new files in; steps already done are skipped."""
    staged, retired = root + STAGING + run + "/rows/", root + RETIRED + run + "/"
    for row in spark.read.schema("folder string").parquet(root + STAGING + run + "/folders").collect():
        if not path_exists(spark, retired + row.folder) and path_exists(spark, f"{root}/{row.folder}"):
            rename(spark, f"{root}/{row.folder}", retired + row.folder)
        if path_exists(spark, staged + row.folder):
            rename(spark, staged + row.folder, f"{root}/{row.folder}")
    fs, done = _fs(spark, retired + "done")
    fs.create(done).close()
    spark.catalog.refreshByPath(root)


def file_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and files per stored partition, from Spark's file metadata."""
    files = (spark.read.schema(STORED_TELEMETRY).option("basePath", root).parquet(root)
             .select(*PARTITIONS, F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_size").alias("file_size")).distinct())
    return files.groupBy(*PARTITIONS).agg(F.sum("file_size").alias("bytes"),
                                          F.count(F.lit(1)).cast("int").alias("files"))


def compact(spark: SparkSession, root: str, table: str | None = None, days: list | None = None) -> DataFrame:
    """Rewrite a store's partitions into few large time-sorted files, in place.

    ``table`` and ``days`` limit the rewrite to those partitions.  Reports rows,
    files and bytes per partition.
    """
    chosen = F.lit(True)
    if table is not None:
        chosen = chosen & (F.col("table_name") == table)
    if days is not None:
        chosen = chosen & F.col("event_day").isin(*[F.lit(d).cast("date") for d in days])
    finish_swaps(spark, root)
    before = _measured(file_sizes(spark, root).filter(chosen)).withColumnRenamed("bytes", "bytes_before").drop("files")
    stored = read_store(spark, root).filter(chosen)
    swap_partitions(spark, root, _partition_folders(stored), stored)
    after = file_sizes(spark, root).filter(chosen).withColumnsRenamed({"bytes": "bytes_after", "files": "files_after"})
    counts = read_store(spark, root).filter(chosen).groupBy(*PARTITIONS).agg(F.count(F.lit(1)).alias("rows"))
    return (counts.join(after, on=list(PARTITIONS)).join(before, on=list(PARTITIONS), how="left")
            .select(*PARTITIONS, "rows", "files_after", "bytes_before", "bytes_after"))


def _measured(report: DataFrame) -> DataFrame:
    """``report`` as it is now, kept while the files it describes are replaced."""
    return report.sparkSession.createDataFrame(report.toArrow(), report.schema)


def retention_sweep(spark: SparkSession, root: str, policy: DataFrame, as_of) -> DataFrame:
    """Expire rows by policy and compact what is left, in place.

    Wholly expired days go, boundary days are rewritten with their remaining
    rows, and the rest are compacted.  Reports rows and bytes before and after
    per table.
    """
    def sizes(when: str) -> DataFrame:
        rows = read_store(spark, root).groupBy("table_name").agg(F.count(F.lit(1)).alias(f"rows_{when}"))
        return rows.join(file_sizes(spark, root).groupBy("table_name").agg(F.sum("bytes").alias(f"bytes_{when}")), "table_name", "left")

    finish_swaps(spark, root)
    before = _measured(sizes("before"))
    limits = cutoffs(policy, as_of)
    expire(spark, root, {r.table_name: r.us for r in limits.select("table_name", F.unix_micros("cutoff").alias("us")).collect()})
    stored = read_store(spark, root)
    swap_partitions(spark, root, _partition_folders(stored), stored)
    return (before.join(sizes("after"), "table_name", "left").join(limits, "table_name", "left")
            .select("table_name", "cutoff", "rows_before", F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"),
                    "bytes_before", F.coalesce("bytes_after", F.lit(0)).cast("long").alias("bytes_after")))
