"""Structured Streaming intake of incident reports and follow-up actions.

Each stream de-duplicates its keys in Spark's state store (copies of a report
may arrive at any time later, so the key set is kept without a watermark; the
RocksDB state store keeps it on disk), and hands every micro-batch to a
``foreachBatch`` function that works on it with the batch operators.

Exactly once: a micro-batch that is replayed after a failure is written to
the same ``batch=<id>`` folder, replacing its earlier attempt, and tables that
are rewritten per batch record the id of the batch they include, so a replay
of an applied batch changes nothing. Progress lives in the query's checkpoint
folder, which must be on storage shared by the cluster.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions import rules
from ..functions.exprs import exact_percentile
from ..operators import duplicates, lifecycle, linking
from ..operators.joins import spread_join
from ..plans import pipeline
from ..session import STATE_STORE
from ..sources import tables
from ..sources.buckets import numbers, range_bucket
from ..sources.schemas import ACTION_COLUMNS, INCIDENT_COLUMNS, RAW_ACTIONS, RAW_INCIDENTS

#: Clean incident columns produced at intake (duplicate marks come later).
INTAKE_COLUMNS = [c for c in INCIDENT_COLUMNS
                  if c not in ("suspected_duplicate", "duplicate_of_incident_id")]


# --- sources and batch logs -------------------------------------------------------


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path`` (a folder, or a single file) in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if tables.is_directory(spark, path):
        return reader.parquet(path)
    parent, _, leaf = path.rstrip("/").rpartition("/")
    # A one-character class turns the file name into a pattern, which the file
    # source accepts where it would reject a plain file path.
    return reader.option("basePath", parent).parquet(f"{parent}/{leaf[:-1]}[{leaf[-1]}]")


class BatchLog:
    """An append-only table with one folder per micro-batch.

    Writing batch ``n`` again replaces only folder ``batch=n``, which makes a
    replayed micro-batch idempotent. :meth:`read` returns the rows with their
    ``batch`` number.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            f"{self.root}/batch={batch_id}")

    def read(self, upto: int | None = None) -> DataFrame:
        full = StructType(self.schema.fields).add("batch", "long")
        if not tables.is_directory(self.spark, self.root):
            return self.spark.createDataFrame([], full)
        df = self.spark.read.schema(full).parquet(self.root)
        return df if upto is None else df.filter(F.col("batch") <= upto)


class RangeLog(BatchLog):
    """A batch log in ranges of ``width`` neighbouring ids, for reading only near given ids.

    Ids are given out in order, so a micro-batch writes to few ranges, and what it has
    to read again does not grow with the number of batches before it.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str, width: int = 1 << 20):
        super().__init__(spark, root, schema)
        self.key, self.place = key, range_bucket(width, F.col(key))

    def write(self, df: DataFrame, batch_id: int) -> None:
        (df.select(*self.schema.fieldNames(), self.place.alias("near"), F.lit(batch_id).alias("batch"))
         .write.partitionBy("near", "batch").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(self.root))

    def near(self, ids: DataFrame, upto: int) -> DataFrame:
        """Rows up to batch ``upto`` in the ranges that the keys of ``ids`` lie in."""
        held = set(tables.subfolders(self.spark, self.root, "near"))
        folders = [f"{self.root}/near={k}" for k in numbers(ids, self.place) if str(k) in held]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        full = StructType([*self.schema.fields]).add("near", "integer").add("batch", "long")
        return (self.spark.read.schema(full).option("basePath", self.root).parquet(*folders)
                .filter(F.col("batch") <= upto).select(*self.schema.fieldNames()))


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         trigger_once: bool = True, name: str | None = None):
    # Keys are kept for good, so they belong on disk and not in the executors' memory.
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _fields(df: DataFrame, names) -> StructType:
    return StructType([df.schema[n] for n in names])


# --- incident intake -----------------------------------------------------------------


def incident_intake(spark: SparkSession, raw_path: str, patients_v2: DataFrame,
                    locations: DataFrame, sink: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream that cleans reports and appends each incident once to ``sink``.

    Returns the running :class:`~pyspark.sql.streaming.StreamingQuery`.
    """
    rows = pipeline.incident_rows(file_stream(spark, raw_path, RAW_INCIDENTS,
                                              max_files_per_trigger))
    fresh = rows.dropDuplicates(["incident_id"])
    log = None

    def handle(batch: DataFrame, batch_id: int) -> None:
        nonlocal log
        linked = pipeline.link_incidents(batch, patients_v2, locations).select(*INTAKE_COLUMNS)
        if log is None:
            log = BatchLog(spark, sink, _fields(linked, INTAKE_COLUMNS))
        log.write(linked, batch_id)

    return _run(fresh, handle, checkpoint, available_now, "incident_intake")


def read_intake(spark: SparkSession, sink: str) -> DataFrame:
    """The clean incidents appended so far by :func:`incident_intake`."""
    if not tables.is_directory(spark, sink):
        raise FileNotFoundError(sink)
    return spark.read.parquet(sink).drop("batch").select(*INTAKE_COLUMNS)


# --- daily volume and spike alerts -------------------------------------------------------


def _apply_daily(spark: SparkSession, batch: DataFrame, batch_id: int, store: str) -> DataFrame:
    """Add this batch's new incidents to the stored day counts, once.

    The day-count table has one row per event day, which the calendar bounds,
    so it is rewritten as a whole per batch and committed together with the
    batch id. Returns the day counts changed by this batch, also when it is replayed:
    what follows from them may not have been written the first time.
    """
    # Stored first: a replayed batch has to be read too, or its state is not committed.
    delta = tables.stored_rows(
        batch.filter(F.col("event_ts").isNotNull())
        .groupBy(F.to_date("event_ts").alias("incident_date"))
        .agg(F.count("*").alias("delta")), "daily_volume")
    tag = tables.current_tag(spark, store, "daily_volume")
    if tag and int(tag) >= batch_id:
        return tables.read_table(spark, store, "daily_volume").join(
            delta.select("incident_date"), "incident_date")
    if tag:
        old = tables.read_table(spark, store, "daily_volume")
    else:
        old = spark.createDataFrame([], "incident_date date, incident_count long")
    new = (
        old.join(delta, "incident_date", "full")
        .select("incident_date",
                (F.coalesce("incident_count", F.lit(0)) + F.coalesce("delta", F.lit(0)))
                .cast("long").alias("incident_count"))
    )
    tables.write_table(new.coalesce(1), store, "daily_volume", tag=str(batch_id))
    current = tables.read_table(spark, store, "daily_volume")
    return current.join(delta.select("incident_date"), "incident_date")


def daily_volume_stream(spark: SparkSession, raw_path: str, store: str, checkpoint: str,
                        alerts: str | None = None, q: float = 0.95,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep per-day incident counts current while reports stream in.

    Late reports update the count of their own (possibly old) day; copies count
    once. With ``alerts``, each batch also appends an alert for every day it
    pushed above the ``q`` percentile of all day counts known at that point.
    """
    rows = pipeline.incident_rows(file_stream(spark, raw_path, RAW_INCIDENTS,
                                              max_files_per_trigger))
    fresh = rows.select("incident_id", "event_ts").dropDuplicates(["incident_id"])
    alert_log = None
    if alerts:
        alert_log = BatchLog(spark, alerts, StructType.fromDDL(
            "incident_date date, incident_count long, threshold double, raised_at timestamp"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = _apply_daily(spark, batch, batch_id, store)
        if alert_log is None:
            return
        # One row per event day: the threshold is a window over a table the
        # calendar bounds, then matched to the days this batch changed.
        days = tables.read_table(spark, store, "daily_volume").withColumn(
            "threshold", exact_percentile("incident_count", q, window=Window.partitionBy()))
        raised = (
            days.join(changed.select("incident_date"), "incident_date")
            .filter(F.col("incident_count") > F.col("threshold"))
            .withColumn("raised_at", F.current_timestamp())
        )
        alert_log.write(raised, batch_id)

    return _run(fresh, handle, checkpoint, available_now, "daily_volume")


def read_daily_volume(spark: SparkSession, store: str) -> DataFrame:
    return tables.read_table(spark, store, "daily_volume").orderBy("incident_date")


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    log = BatchLog(spark, alerts, StructType.fromDDL(
        "incident_date date, incident_count long, threshold double, raised_at timestamp"))
    return log.read().withColumnRenamed("batch", "batch_id").orderBy("batch_id", "incident_date")


# --- action intake with late incidents ----------------------------------------------------


def action_intake(spark: SparkSession, raw_actions_path: str, raw_incidents_path: str,
                  sink: str, checkpoint: str,
                  as_of: str | _dt.date | None = rules.DEFAULT_AS_OF,
                  max_files_per_trigger: int | None = None, available_now: bool = True):
    """Clean actions as they stream in, keeping orphan flags right for late incidents.

    Both inputs are read by one query (a union of the two streams), so each
    micro-batch first records its new incident ids, then flags its new actions
    against the ids known so far, and finally clears the flag of earlier orphans
    whose incident has just arrived. Nothing can slip between two independent
    queries. Orphans that name an incident wait in a list by incident id; ids and
    list are read only near the ids of the micro-batch.
    """
    acts = pipeline.action_rows(file_stream(spark, raw_actions_path, RAW_ACTIONS,
                                            max_files_per_trigger), as_of)
    incs = file_stream(spark, raw_incidents_path, RAW_INCIDENTS, max_files_per_trigger)
    action_cols = [c for c in ACTION_COLUMNS if c != "orphan_flag"]
    unified = (
        acts.select(F.lit("action").alias("kind"), F.col("action_id").alias("key"), *action_cols)
        .unionByName(
            incs.select(F.lit("incident").alias("kind"), F.col("incident_id").alias("key"),
                        F.col("incident_id")),
            allowMissingColumns=True)
        .dropDuplicates(["kind", "key"])
    )
    root = sink.rstrip("/")
    ids = RangeLog(spark, f"{root}/_incident_ids", StructType.fromDDL("incident_id long"), "incident_id")
    state = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        arrived = batch.filter(F.col("kind") == "incident").select("incident_id")
        ids.write(arrived, batch_id)
        actions = batch.filter(F.col("kind") == "action").select(*action_cols)
        named = actions.select("incident_id").filter(F.col("incident_id").isNotNull())
        flagged = lifecycle.flag_orphans(actions, ids.near(named, batch_id)).select(*ACTION_COLUMNS)
        if not state:
            fields = _fields(flagged, ACTION_COLUMNS)
            state["actions"] = BatchLog(spark, f"{root}/actions", fields)
            state["waiting"] = RangeLog(spark, f"{root}/_waiting", fields, "incident_id")
        # An incident arrives once, so an orphan is cleared once and may stay in the list.
        cleared = (
            state["waiting"].near(arrived, batch_id - 1).join(arrived, "incident_id", "left_semi")
            .withColumn("orphan_flag", F.lit(False)).select(*ACTION_COLUMNS))
        state["actions"].write(flagged.unionByName(cleared), batch_id)
        state["waiting"].write(flagged.filter("orphan_flag and incident_id is not null"), batch_id)
        batch.unpersist()

    return _run(unified, handle, checkpoint, available_now, "action_intake")


def read_actions(spark: SparkSession, sink: str) -> DataFrame:
    """Current clean actions of :func:`action_intake`: the latest row of each action."""
    path = f"{sink.rstrip('/')}/actions"
    df = spark.read.parquet(path)
    last = df.groupBy("action_id").agg(F.max("batch").alias("batch"))
    return df.join(last, ["action_id", "batch"]).select(*ACTION_COLUMNS)


# --- duplicate marking ------------------------------------------------------------------------

_KEY_COLUMNS = ["incident_id", "patient_id", "location_id", "category", "event_ts"]
#: Typed keys from which missing patient and location ids are filled.
_TYPED_KEYS = ["patient_key_raw", "location_raw"]


def duplicate_marking(spark: SparkSession, raw_path: str, patients_v2: DataFrame,
                      locations: DataFrame, sink: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Mark suspected duplicates as reports stream in.

    The stored per-incident keys (patient, location, category, event time) are
    the per-patient state. For every patient that receives a new incident in a
    micro-batch, the marks of all of that patient's incidents are recomputed
    with the batch operator and appended; an incident's current mark is its
    latest one. Marks only depend on incidents of the same patient, so other
    patients keep theirs.
    """
    rows = pipeline.incident_rows(file_stream(spark, raw_path, RAW_INCIDENTS,
                                              max_files_per_trigger))
    fresh = rows.select(*_KEY_COLUMNS, *_TYPED_KEYS).dropDuplicates(["incident_id"])
    root = sink.rstrip("/")
    state = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        linked = linking.backfill_location(
            linking.backfill_patient(batch, patients_v2), locations).select(*_KEY_COLUMNS)
        if "keys" not in state:
            state["keys"] = BatchLog(spark, f"{root}/keys", _fields(linked, _KEY_COLUMNS))
            state["marks"] = BatchLog(spark, f"{root}/marks", StructType.fromDDL(
                "incident_id long, suspected_duplicate boolean, duplicate_of_incident_id long"))
        keys, marks = state["keys"], state["marks"]
        keys.write(linked, batch_id)
        touched = (
            keys.read(upto=batch_id).filter(F.col("batch") == batch_id)
            .select("patient_id").filter(F.col("patient_id").isNotNull()).distinct()
        )
        scope = spread_join(keys.read(upto=batch_id).drop("batch"), touched, "patient_id", "left_semi")
        marks.write(duplicates.mark_duplicates(scope), batch_id)

    return _run(fresh, handle, checkpoint, available_now, "duplicate_marking")


def read_marks(spark: SparkSession, sink: str) -> DataFrame:
    """Current marks of every incident seen by :func:`duplicate_marking`."""
    root = sink.rstrip("/")
    keys = spark.read.parquet(f"{root}/keys").select("incident_id").distinct()
    if tables.is_directory(spark, f"{root}/marks"):
        m = spark.read.parquet(f"{root}/marks")
        w = m.groupBy("incident_id").agg(F.max("batch").alias("batch"))
        latest = m.join(w, ["incident_id", "batch"]).drop("batch")
    else:
        latest = spark.createDataFrame(
            [], "incident_id long, suspected_duplicate boolean, duplicate_of_incident_id long")
    return (
        keys.join(latest, "incident_id", "left")
        .select("incident_id",
                F.coalesce("suspected_duplicate", F.lit(False)).alias("suspected_duplicate"),
                "duplicate_of_incident_id")
    )
