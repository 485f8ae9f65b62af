"""Streaming ingest of deliveries into a current-cells table, with conflicts quarantined.

The stream itself keeps no state. Each micro-batch is reduced to one entry per row_id: the row of
the latest load time, and load time and digest of every distinct row. These entries are merged with
those the cell log already holds for the same row_ids. Merging takes maxima and unions, so the result
depends only on which rows arrived, not on their order, batching or repeats: an earlier version never
replaces a later one, however late it is read. A row_id is current when it has one digest at its
latest load time.

``foreachBatch`` appends the merged entries to the cell log, partitioned by batch id and series
bucket. Each write is a separate attempt folder that counts once complete, and readers take one
committed attempt per batch, so a batch replayed after a restart is never counted twice and nothing
is overwritten; a reader interested in a few series reads only their buckets. The current table is
the latest log entry per row_id; conflicting row_ids sit in it flagged, which is the quarantine,
until a later version arrives. What was seen lies in files alone, so the executors' memory doesn't
grow with the number of cells.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfill.functions.columns import row_digest
from panelfill.sources.cells import normalise_measures
from panelfill.sources.sinks import SERIES_BUCKET, series_bucket
from panelfill.sources.tables import OBSERVED_SCHEMA
from panelfill.spec import DEFAULT, PanelSpec, whole

BATCH = "batch_id"
CELL_LOG = "cell_log"
TIME = "loaded_at"
SEEN = "seen"  # load time and digest of each distinct row of a cell

BatchHandler = Callable[[DataFrame, int], None]


def delivery_stream(spark: SparkSession, source_dir: str, pattern: str = "*.parquet",
                    schema: T.StructType = OBSERVED_SCHEMA, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of delivered rows read from the parquet files of ``source_dir`` with an explicit schema."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _entries(deliveries: DataFrame, spec: PanelSpec) -> DataFrame:
    """Each delivered row as a log entry of its own."""
    obs = normalise_measures(deliveries, spec)
    row = row_digest([c for c in obs.columns if c != spec.key])
    return obs.withColumn(SEEN, F.array(F.struct(F.col(TIME).alias("t"), row.alias("row")))).withColumn("conflict", F.lit(False))


def merge_entries(entries: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """One entry per row_id: a row of its latest load time, all distinct rows seen, and ``conflict``."""
    latest_first = Window.partitionBy(spec.key).orderBy(F.col(TIME).desc())
    seen = F.array_distinct(F.flatten(F.collect_set(SEEN).over(whole(latest_first))))
    merged = entries.withColumns({"_place": F.row_number().over(latest_first), SEEN: seen}).where("_place = 1").drop("_place")
    at_last = F.filter(SEEN, lambda s: s["t"] == F.col(TIME))
    return merged.withColumn("conflict", F.size(at_last) > 1)


ATTEMPT = "attempt"


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def write_batch(df: DataFrame, path: str, batch_id: int, spec: PanelSpec | None = None) -> str:
    """Appends one micro-batch's rows to a log as a new attempt of partition ``batch_id``; returns its folder.

    Every attempt goes to its own folder and counts once its ``_SUCCESS`` marker exists; a batch
    replayed after a restart writes another attempt with the same rows, and readers take one
    committed attempt per batch. Nothing is overwritten or deleted. With ``spec`` the rows are
    also partitioned by series bucket, so readers interested in a few series read only those.
    """
    target = f"{path}/{BATCH}={int(batch_id)}/{ATTEMPT}=a{uuid.uuid4().hex}"
    out = df.drop(BATCH)
    if spec is None:
        writer = out.write
    else:  # without gathering the buckets first, every task would write a file for each of them
        writer = out.withColumn(SERIES_BUCKET, series_bucket(spec)).hint("rebalance", SERIES_BUCKET).write.partitionBy(SERIES_BUCKET)
    writer.mode("errorifexists").parquet(target)
    return target


def committed_attempts(spark: SparkSession, path: str, after: int | None = None) -> list[str]:
    """One committed attempt per batch of a log (the first by name), for batches after ``after``."""
    fs, root, jvm = file_system(spark, path)
    if not fs.exists(root):
        return []
    chosen = []
    for batch_dir in fs.listStatus(root):
        name = batch_dir.getPath().getName()
        if not name.startswith(f"{BATCH}="):
            continue
        if after is not None and int(name.split("=", 1)[1]) <= after:
            continue
        done = sorted(a.getPath().getName().split("=", 1)[1] for a in fs.listStatus(batch_dir.getPath())
                      if fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")))
        if done:
            chosen.append(done[0])
    return chosen


def touched_buckets(changed: DataFrame, spec: PanelSpec = DEFAULT) -> list[int]:
    """The series buckets a micro-batch touched: at most the bucket count, so collecting is safe."""
    return sorted(r[0] for r in changed.select(series_bucket(spec).alias("b")).distinct().collect())


SNAPSHOTS = "_snapshots"
SCHEMA = "_schema"


def _newest_snapshot(spark: SparkSession, path: str) -> tuple[int, str] | None:
    fs, root, jvm = file_system(spark, f"{path}{SNAPSHOTS}")
    if not fs.exists(root):
        return None
    done = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            done.append((int(name.split("=", 1)[1].split("-", 1)[0]), name))
    return max(done) if done else None


def _log_parts(spark: SparkSession, path: str, buckets: list[int] | None, schema: T.StructType | None = None) -> tuple[DataFrame, int]:
    """Committed log entries newer than the newest snapshot, plus that snapshot at its batch id; and how many batches these are.

    A log partitioned by series bucket has no file that would tell the columns while it holds no rows:
    they come from ``schema`` or from the empty table beside the log.
    """
    reader = spark.read
    fs, beside, _ = file_system(spark, f"{path}{SCHEMA}")
    if schema is None and fs.exists(beside):
        schema = spark.read.parquet(f"{path}{SCHEMA}").schema
    if schema is not None:
        folders = [T.StructField(BATCH, T.LongType()), T.StructField(ATTEMPT, T.StringType()),
                   T.StructField(SERIES_BUCKET, T.IntegerType())]
        reader = reader.schema(T.StructType([*schema.fields, *folders]))
    snap = _newest_snapshot(spark, path)
    attempts = committed_attempts(spark, path, after=snap[0] if snap else None)
    parts = []
    if snap is not None:
        parts.append(spark.read.parquet(f"{path}{SNAPSHOTS}/{snap[1]}").withColumn(BATCH, F.lit(snap[0]).cast("long")))
    if attempts or not parts:
        log = reader.parquet(path).where(F.col(ATTEMPT).isin(attempts)).drop(ATTEMPT)
        parts.append(log.withColumn(BATCH, F.col(BATCH).cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if buckets is not None:
        out = out.where(F.col(SERIES_BUCKET).isin(buckets))
    return out.drop(SERIES_BUCKET) if SERIES_BUCKET in out.columns else out, len(attempts) + (snap is not None)


def compact_log(spark: SparkSession, path: str, keys: list[str], spec: PanelSpec | None = None) -> int:
    """Writes the latest entry per key as a snapshot; later reads skip every older batch.

    The snapshot folder is named by the newest batch it covers plus a unique suffix and only
    counts once complete, so a compaction that fails midway leaves readers on the previous state.
    Returns that batch id, or -1 if the log holds no rows, in which case nothing is written.
    """
    # Only finished batches count: one that broke off is written again under its own id.
    upto = _log_parts(spark, path, None)[0].agg(F.max(BATCH)).first()[0]
    if upto is None:
        return -1
    latest = read_latest(spark, path, keys)
    out = latest.withColumn(SERIES_BUCKET, series_bucket(spec)) if spec is not None else latest
    writer = out.write.partitionBy(SERIES_BUCKET) if spec is not None else out.write
    writer.mode("errorifexists").parquet(f"{path}{SNAPSHOTS}/upto={upto}-{uuid.uuid4().hex}")
    return upto


def read_latest(spark: SparkSession, path: str, keys: list[str], buckets: list[int] | None = None,
                schema: T.StructType | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """The entry of the highest batch id per key of a batch-partitioned log.

    ``buckets`` restricts the read to those series-bucket folders of a bucketed log, ``columns`` to
    those besides the keys. Batches older than the newest snapshot (see ``compact_log``) are not read.
    ``schema`` is for logs that may hold no rows yet. A batch holds a key once.
    """
    log, batches = _log_parts(spark, path, buckets, schema)
    rest = [c for c in log.columns if c not in keys and c != BATCH and (columns is None or c in columns)]
    if batches == 1:
        return log.select(*keys, *rest)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*rest), BATCH).alias("_l"))
    return latest.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in rest])


def read_current_cells(spark: SparkSession, out_dir: str, spec: PanelSpec = DEFAULT,
                       buckets: list[int] | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Current cells: one row per row_id whose latest load time holds a single distinct row.

    A cell keeps its series, so its versions all sit in one series bucket; ``buckets`` reads
    only those folders. ``columns`` names those wanted besides the key.
    """
    wanted = None if columns is None else [*columns, "conflict"]
    cells = read_latest(spark, f"{out_dir}/{CELL_LOG}", [spec.key], buckets, columns=wanted)
    cells = cells.where(~F.col("conflict")).drop("conflict")
    return cells.withColumn("versions", F.size(SEEN).cast("long")).drop(SEEN) if columns is None else cells


def read_quarantine(spark: SparkSession, out_dir: str, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Row_ids whose latest load time holds conflicting rows, with that time and their versions."""
    cells = read_latest(spark, f"{out_dir}/{CELL_LOG}", [spec.key])
    return cells.where(F.col("conflict")).select(spec.key, TIME, F.size(SEEN).cast("long").alias("versions"))


def run_ingest(spark: SparkSession, deliveries: DataFrame, out_dir: str, checkpoint_dir: str,
               handlers: list[BatchHandler] = (), spec: PanelSpec = DEFAULT, available_now: bool = True,
               processing_time: str | None = None):
    """Starts the ingest query; returns the running ``StreamingQuery``.

    ``handlers`` run inside each micro-batch after the cell log is written, with the batch's
    changed cells and the batch id; they must be idempotent per batch id as well.
    """
    log_path = f"{out_dir}/{CELL_LOG}"
    columns = merge_entries(_entries(deliveries, spec), spec).schema
    spark.createDataFrame([], columns).write.mode("ignore").parquet(f"{log_path}{SCHEMA}")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        entries = _entries(batch, spec)
        if committed_attempts(spark, log_path):
            earlier = read_latest(batch.sparkSession, log_path, [spec.key])
            entries = entries.unionByName(earlier.join(batch.select(spec.key), spec.key, "left_semi"))
        written = write_batch(merge_entries(entries, spec), log_path, batch_id, spec)
        changed = spark.read.schema(columns).parquet(written)
        for handle in handlers:
            handle(changed, batch_id)

    writer = deliveries.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
