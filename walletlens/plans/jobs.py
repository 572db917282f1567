"""Jobs that write tables: the validated payment table and its quarantine,
the stored RFM profile and its monthly snapshots, incremental merging of
payment deliveries, and the standard report run.

Every job is idempotent: rerunning it over the same inputs replaces what it
wrote before (whole folders, or single partitions with dynamic partition
overwrite) and never appends duplicates.  Output folders default to
``<output root>/walletlens/<input folder name and hash>/<job>``; see
``walletlens.sources.storage`` for the root.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from walletlens.operators import rfm
from walletlens.operators.prepare import stack_exports
from walletlens.operators.quality import REQUIRED_KEYS, latest_versions
from walletlens.plans.rfm import AS_OF, card_successes, snapshot_profiles
from walletlens.sources.payments import EXPORT_YEARS, PAYMENT_COLUMNS, PAYMENT_SCHEMA, load_tables
from walletlens.sources.storage import materialize, output_root


def job_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Default output folder of ``job`` for the tables in ``data_dir``: other paths have other folders."""
    path = data_dir.rstrip("/")
    tag = f"{os.path.basename(path) or 'warehouse'}-{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    return f"{output_root(spark)}/walletlens/{tag}/{job}"


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Replace exactly the partitions present in ``df``; others stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def _checksum(*columns: str):
    """Order-independent checksum of the rows of an aggregation."""
    return F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).cast("string")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# --- validated payment table ------------------------------------------------


def missing_keys_reason():
    """Names of the NULL required keys, comma-joined in column order."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_KEYS])


def _all_keys_present():
    cond = F.lit(True)
    for c in REQUIRED_KEYS:
        cond = cond & F.col(c).isNotNull()
    return cond


def build_payment_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load both exports into one validated, de-duplicated table partitioned by
    transaction year and month; rows missing a required key go to quarantine.

    Validity is a property of the row, so the key filter runs before the
    whole-row ``distinct`` and each output shuffles only its own rows. The whole
    table is replaced, and each month has as many files as its size asks for.
    """
    out = output_dir or job_dir(spark, data_dir, "payments")
    t = load_tables(spark, data_dir)
    valid = (
        stack_exports(*t.exports)
        .where(_all_keys_present())
        .distinct()
        .withColumns(
            {
                "txn_year": F.year("transaction_time").cast("int"),
                "txn_month": F.month("transaction_time").cast("int"),
            }
        )
    )
    balanced = valid.hint("rebalance", "txn_year", "txn_month")
    balanced.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("txn_year", "txn_month").parquet(out)
    write_quarantine(spark, data_dir, f"{out}_quarantine")
    return spark.read.schema(valid.schema).parquet(out)


def invalid_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return (
        stack_exports(*t.exports)
        .where(~_all_keys_present())
        .distinct()
        .withColumn("reason", missing_keys_reason())
    )


def write_quarantine(spark: SparkSession, data_dir: str, path: str) -> None:
    invalid_payments(spark, data_dir).write.mode("overwrite").parquet(path)


def quarantine_invalid_payments(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Distinct rows rejected for a missing required key, with the reason."""
    path = output_dir or job_dir(spark, data_dir, "payments_quarantine")
    write_quarantine(spark, data_dir, path)
    return spark.read.parquet(path).select(*PAYMENT_COLUMNS, "reason")


# --- stored RFM profiles ----------------------------------------------------

SNAPSHOT = "as_of date, customer_id bigint, recency int, frequency bigint, monetary decimal(38,1), rfm_score string, segment string"


def customer_rfm_profile(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, output_dir: str | None = None
) -> DataFrame:
    """Write the RFM profile as of ``as_of`` into its own ``as_of`` partition
    (a rerun replaces that partition) and return the stored rows."""
    out = output_dir or job_dir(spark, data_dir, "customer_rfm_profile")
    metrics = materialize(rfm.rfm_metrics(card_successes(load_tables(spark, data_dir)), as_of))
    profile = rfm.rfm_profile(metrics).select(*rfm.PROFILE_COLUMNS).withColumn("as_of", F.lit(as_of))
    overwrite_partitions(profile, out, "as_of")
    return spark.read.schema(profile.schema).parquet(out).where(F.col("as_of") == F.lit(as_of))


def rfm_monthly_snapshots(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = dt.date(2019, 1, 31),
    last: dt.date = dt.date(2020, 12, 31),
    snapshots_per_job: int = 6,
    output_dir: str | None = None,
) -> DataFrame:
    """RFM score and segment of every customer at each month end.

    Each group of ``snapshots_per_job`` month ends is written as its own
    ``as_of`` partitions, so a restart skips the snapshots already stored for the
    same payments; other payments have an ``input`` partition of their own.
    Payments are first reduced to one row per customer and day and kept in
    the checkpoint folder; every group reads that instead of the exports.
    """
    daily = materialize(
        card_successes(load_tables(spark, data_dir))
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.to_date("transaction_time").alias("_day"))
        .agg(F.sum(F.col("charged_amount").cast("decimal(20,1)")).alias("charged_amount"))
        .select("customer_id", F.col("_day").cast("timestamp_ntz").alias("transaction_time"), "charged_amount")
    )
    rows, checksum = daily.agg(F.count("*"), _checksum(*daily.columns)).first()
    out = f"{output_dir or job_dir(spark, data_dir, 'rfm_monthly_snapshots')}/input={rows}_{checksum}"
    wanted = rfm.month_ends(first, last)
    stored = _read_or_none(spark, out)
    done = set()
    if stored is not None:
        done = {r["as_of"] for r in stored.select(F.col("as_of").cast("date").alias("as_of")).distinct().collect()}
    pending = [d for d in wanted if d not in done]
    if pending:
        for start in range(0, len(pending), snapshots_per_job):
            group = pending[start : start + snapshots_per_job]
            profiles = snapshot_profiles(daily, group).select(
                "as_of", "customer_id", "recency", "frequency", "monetary", "rfm_score", "segment"
            )
            overwrite_partitions(profiles.hint("rebalance", "as_of"), out, "as_of")
    stored = spark.read.schema(SNAPSHOT).parquet(out).where(F.col("as_of").isin(wanted))
    return stored.select("as_of", "customer_id", "recency", "frequency", "monetary", "rfm_score", "segment")


# --- incremental merge of deliveries ----------------------------------------


def _batch_key(unit: str):
    """Load period of a row as text: ``yyyy-MM-dd`` or ``yyyy-MM``."""
    return F.date_format(F.col("loaded_at"), "yyyy-MM-dd" if unit == "day" else "yyyy-MM")


def _batch_range(key: str, unit: str):
    """``loaded_at`` bounds of a batch, as a predicate the Parquet scan can use."""
    if unit == "day":
        start = dt.date.fromisoformat(key)
        end = start + dt.timedelta(days=1)
    else:
        start = dt.date.fromisoformat(f"{key}-01")
        end = dt.date(start.year + start.month // 12, start.month % 12 + 1, 1)
    lo = F.to_timestamp_ntz(F.lit(f"{start.isoformat()} 00:00:00"))
    hi = F.to_timestamp_ntz(F.lit(f"{end.isoformat()} 00:00:00"))
    return (F.col("loaded_at") >= lo) & (F.col("loaded_at") < hi)


def merge_payment_loads(
    spark: SparkSession,
    data_dir: str,
    batch_unit: str = "month",
    output_dir: str | None = None,
    compact_after: int = 12,
) -> DataFrame:
    """Upsert deliveries, in load order and one load period at a time, into a
    current-state table keyed by ``transaction_id``.

    Each batch stores the latest version of each id it delivers in its own
    ``batch`` partition (a rerun of a batch overwrites just that partition),
    then appends the batch key and a checksum of its deliveries to a commit
    log.  A restart merges every load period whose deliveries aren't those last
    committed, so deliveries that land late in an old period are merged too.
    A delivery that was corrected or withdrawn in the exports leaves the current
    state: if its period is already part of a compacted base, the next base is
    built from all stored batches instead of the last base.
    The current state is the latest
    version per id over the committed batches: merge-on-read, so a batch
    never rewrites data of other batches.

    Once ``compact_after`` committed batches have piled up past the last
    compacted state, the current state is written once more as a compacted
    base (``compacted/<name>``) and recorded in a compaction log.
    Reads then take that base plus the few batches committed after it, so
    the cost of a read stays bounded however long the table has been
    loading.  Batches older than the base are no longer read; removing them
    is left to the table's retention policy.
    """
    base = output_dir or job_dir(spark, data_dir, "merge_payment_loads")
    target, log = f"{base}/target", f"{base}/commits"
    t = load_tables(spark, data_dir)
    deliveries = stack_exports(*t.exports).where(F.col("transaction_id").isNotNull())
    committed = _committed(spark, log)
    # One row per load period: bounded by the calendar, not by the data.
    periods = _file_checksums(spark, [f"{data_dir.rstrip('/')}/{name}.parquet" for name in EXPORT_YEARS], f"{base}/files", batch_unit)
    found = {r["batch"]: r["checksum"] for r in periods.groupBy("batch").agg(F.sum("part").cast("string").alias("checksum")).collect()}
    withdrawn = {key: None for key, checksum in committed.items() if checksum and key not in found}
    _, pending = _pending_batches(spark, base)
    uncompacted = set() if pending is None else {r["batch"] for r in pending.collect()}
    for key, checksum in sorted((found | withdrawn).items()):
        if committed.get(key) == checksum:
            continue
        if checksum:
            batch = latest_versions(deliveries.where(_batch_range(key, batch_unit))).withColumn("batch", F.lit(key))
            overwrite_partitions(batch, target, "batch")
        entry = spark.createDataFrame([(key, checksum, dt.datetime.now())], "batch string, checksum string, committed_at timestamp")
        entry.write.mode("append").parquet(log)
        if committed.get(key) and key not in uncompacted:
            _compact(spark, base, afresh=True)
        elif compact_after and _batches_since_compaction(spark, base) >= compact_after:
            _compact(spark, base)
    return _current_state(spark, base)


FILE_CHECKSUMS = "file_path string, file_size bigint, file_modification_time timestamp, unit string, batch string, part decimal(38,0)"


def _file_checksums(spark: SparkSession, exports: list[str], table: str, batch_unit: str) -> DataFrame:
    """Checksum of every load period's deliveries in each file of ``exports``.

    They are kept under ``table``, so a run reads only files that are new or changed
    since. A file without deliveries has a row without a period.
    """
    version = ["file_path", "file_size", "file_modification_time"]
    # Lists the files without reading them. ``file_path`` is encoded as an address, ``path`` isn't.
    files = spark.read.format("binaryFile").load(exports).select("path", *[f"_metadata.{c}" for c in version])
    known = _read_or_none(spark, table)
    known = spark.createDataFrame([], FILE_CHECKSUMS) if known is None else known.where(F.col("unit") == batch_unit)
    unread = files.join(known, version, "left_anti").persist()
    paths = [r["path"] for r in unread.collect()]
    if paths:
        rows = spark.read.schema(PAYMENT_SCHEMA).parquet(*paths).where("transaction_id is not null")
        parts = rows.groupBy(F.col("_metadata.file_path").alias("file_path"), _batch_key(batch_unit).alias("batch")).agg(
            F.sum(F.xxhash64(*PAYMENT_COLUMNS).cast("decimal(38,0)")).cast("decimal(38,0)").alias("part")
        )
        unread.join(parts, "file_path", "left").select(*version, F.lit(batch_unit).alias("unit"), "batch", "part").write.mode("append").parquet(table)
    unread.unpersist()
    stored = spark.read.schema(FILE_CHECKSUMS).parquet(table) if paths else known
    return stored.where((F.col("unit") == batch_unit) & F.col("batch").isNotNull()).join(files, version, "left_semi")


def _committed(spark: SparkSession, log: str) -> dict[str, str]:
    """Checksum of each load period as last committed."""
    entries = _read_or_none(spark, log)
    if entries is None:
        return {}
    newest = entries.groupBy("batch").agg(F.max(F.struct("committed_at", "checksum"))["checksum"].alias("checksum"))
    return {r["batch"]: r["checksum"] for r in newest.collect()}


def _pending_batches(spark: SparkSession, base: str) -> tuple[str | None, DataFrame | None]:
    """Name of the newest compacted base and the keys of batches committed since, without withdrawn ones."""
    compactions = _read_or_none(spark, f"{base}/compactions")
    name, since = compactions.agg(F.max_by("name", "compacted_at"), F.max("compacted_at")).first() if compactions is not None else (None, None)
    committed = _read_or_none(spark, f"{base}/commits")
    if committed is None:
        return name, None
    if since is not None:
        committed = committed.where(F.col("committed_at") > F.lit(since))
    return name, _live(committed)


def _live(entries: DataFrame) -> DataFrame:
    """Keys of the batches whose last commit holds deliveries."""
    last = entries.groupBy("batch").agg(F.max(F.struct("committed_at", "checksum"))["checksum"].alias("checksum"))
    return last.where("checksum is not null").select("batch")


def _batches_since_compaction(spark: SparkSession, base: str) -> int:
    _, keys = _pending_batches(spark, base)
    return 0 if keys is None else keys.count()


def _current_state(spark: SparkSession, base: str, afresh: bool = False) -> DataFrame:
    """Latest version per id: the compacted base plus the committed batches
    after it, or all committed batches (``afresh``).  The batch keys are one row per load period, so the semi-join
    broadcasts a calendar-sized table."""
    name, keys = (None, _live(spark.read.parquet(f"{base}/commits"))) if afresh else _pending_batches(spark, base)
    parts = []
    if name is not None:
        parts.append(spark.read.parquet(f"{base}/compacted/{name}").select(*PAYMENT_COLUMNS))
    if keys is not None:
        stored = spark.read.schema(T.StructType([*PAYMENT_SCHEMA.fields, T.StructField("batch", T.StringType())])).parquet(f"{base}/target")
        parts.append(stored.join(F.broadcast(keys), "batch", "left_semi").select(*PAYMENT_COLUMNS))
    if not parts:
        return spark.createDataFrame([], PAYMENT_SCHEMA).select(*PAYMENT_COLUMNS)
    state = parts[0]
    for part in parts[1:]:
        state = state.unionByName(part)
    return _merged(state)


#: Ids delivered in several batches that are sent to every task; with more of them, all rows are shuffled.
MOST_REPEATED_IDS = 5_000_000


def _merged(state: DataFrame) -> DataFrame:
    """Latest version per id. Most ids stand in one batch only: their rows stay where they are, and only the others are shuffled."""
    repeated = materialize(state.groupBy("transaction_id").count().where("count > 1").select("transaction_id"))
    if repeated.count() > MOST_REPEATED_IDS:
        return latest_versions(state)
    single = state.join(F.broadcast(repeated), "transaction_id", "left_anti").select(*PAYMENT_COLUMNS)
    return single.unionByName(latest_versions(state.join(F.broadcast(repeated), "transaction_id", "left_semi").select(*PAYMENT_COLUMNS)))


def _compact(spark: SparkSession, base: str, afresh: bool = False) -> None:
    """Write the current state as the new base, then log it; a crash before
    the log entry leaves the old base in use."""
    name = uuid4().hex
    _current_state(spark, base, afresh).write.parquet(f"{base}/compacted/{name}")
    entry = spark.createDataFrame([(name, dt.datetime.now())], "name string, compacted_at timestamp")
    entry.write.mode("append").parquet(f"{base}/compactions")
