"""Write jobs: idempotent reruns, quarantine split, incremental merge,
snapshot restarts and the report run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from oracle import duckdb_frame
from walletlens.operators.prepare import union_transactions
from walletlens.operators.quality import latest_versions
from walletlens.plans import jobs, quality, reference_sql
from walletlens.sources.payments import PAYMENT_COLUMNS, PAYMENT_SCHEMA, load_tables


def test_payment_table_rerun_and_quarantine_cover_the_distinct_rows(spark, odd, scratch_dir):
    out = f"{scratch_dir}/payments"
    first = jobs.build_payment_table(spark, odd, out).count()
    table = jobs.build_payment_table(spark, odd, out)
    assert table.count() == first
    quarantine = spark.read.parquet(f"{out}_quarantine")
    everything = union_transactions(*load_tables(spark, odd).exports)
    loaded = table.select(*PAYMENT_COLUMNS).unionByName(quarantine.select(*PAYMENT_COLUMNS))
    assert loaded.count() == everything.count()
    assert loaded.exceptAll(everything).count() == 0 and everything.exceptAll(loaded).count() == 0
    assert quarantine.where(F.col("reason") == "").count() == 0


def test_merging_shuffles_only_ids_of_several_batches(spark, monkeypatch):
    at = dt.datetime(2019, 1, 1)
    row = lambda i, day: (i, 7, 1, 1, at, 100, "web", None, at + dt.timedelta(days=day))
    state = spark.createDataFrame([row(1, 0), row(2, 0), row(2, 40), row(3, 40)], PAYMENT_SCHEMA)
    compared = []
    monkeypatch.setattr(jobs, "latest_versions", lambda rows: compared.append(rows.count()) or latest_versions(rows))
    merged = jobs._merged(state)
    assert sorted((r["transaction_id"], r["loaded_at"].month) for r in merged.collect()) == [(1, 1), (2, 2), (3, 2)]
    assert compared == [2]


def test_merge_equals_latest_version_and_resumes(spark, odd, scratch_dir):
    merged = jobs.merge_payment_loads(spark, odd, output_dir=scratch_dir)
    latest = quality.latest_payment_version(spark, odd)
    assert merged.count() == latest.count() == merged.select("transaction_id").distinct().count()
    keys = ["transaction_id", "loaded_at"]
    assert merged.select(*keys).exceptAll(latest.select(*keys)).count() == 0
    commits = spark.read.parquet(f"{scratch_dir}/commits").count()
    again = jobs.merge_payment_loads(spark, odd, output_dir=scratch_dir)
    assert spark.read.parquet(f"{scratch_dir}/commits").count() == commits
    assert again.count() == merged.count()


def test_merge_with_compaction_keeps_the_latest_versions(spark, odd, scratch_dir):
    merged = jobs.merge_payment_loads(spark, odd, output_dir=scratch_dir, compact_after=2)
    latest = quality.latest_payment_version(spark, odd)
    keys = ["transaction_id", "loaded_at"]
    assert merged.count() == latest.count()
    assert merged.select(*keys).exceptAll(latest.select(*keys)).count() == 0
    assert spark.read.parquet(f"{scratch_dir}/compactions").count() >= 1
    again = jobs.merge_payment_loads(spark, odd, output_dir=scratch_dir, compact_after=2)
    assert again.select(*keys).exceptAll(merged.select(*keys)).count() == 0


def test_snapshots_restart_skips_completed_months(spark, small, scratch_dir):
    jobs.rfm_monthly_snapshots(spark, small, last=dt.date(2019, 6, 30), output_dir=scratch_dir)
    stored = spark.read.parquet(scratch_dir)
    written_first = {r[0] for r in stored.select(F.input_file_name()).distinct().collect()}
    full = jobs.rfm_monthly_snapshots(spark, small, output_dir=scratch_dir)
    expected = duckdb_frame(reference_sql("rfm_monthly_snapshots"), small)
    assert full.count() == len(expected)
    after = spark.read.parquet(scratch_dir).where(F.col("as_of") <= F.lit(dt.date(2019, 6, 30)))
    assert {r[0] for r in after.select(F.input_file_name()).distinct().collect()} <= written_first


def test_profile_rerun_replaces_its_partition(spark, small, scratch_dir):
    a = jobs.customer_rfm_profile(spark, small, output_dir=scratch_dir).count()
    b = jobs.customer_rfm_profile(spark, small, output_dir=scratch_dir).count()
    other = jobs.customer_rfm_profile(spark, small, as_of=dt.date(2019, 12, 31), output_dir=scratch_dir).count()
    assert a == b and other > 0
    assert spark.read.parquet(scratch_dir).count() == a + other


def _deliver(spark, folder, rows):
    """Write made-up deliveries (id, day loaded, amount) as the export of 2019; that of 2020 is empty."""
    full = [(i, 1, 1, 1, dt.datetime(2019, 1, 1), amount, None, None, dt.datetime.fromisoformat(day)) for i, day, amount in rows]
    for name, part in (("payments_2019", full), ("payments_2020", [])):
        spark.createDataFrame(part, PAYMENT_SCHEMA).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    for name in ("scenario_dim", "status_dim"):
        spark.range(0).select(F.lit(1).cast("long" if name[1] == "c" else "int").alias(f"{name[:-4]}_id")).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_corrected_and_withdrawn_deliveries_leave_a_compacted_base(spark, scratch_dir):
    folder, out = f"{scratch_dir}/in", f"{scratch_dir}/out"

    def merged(rows):
        _deliver(spark, folder, rows)
        found = jobs.merge_payment_loads(spark, folder, output_dir=out, compact_after=2)
        return sorted((r["transaction_id"], r["charged_amount"]) for r in found.collect())

    rows = [(1, "2019-01-05", 10), (1, "2019-02-05", 11), (2, "2019-02-06", 20), (3, "2019-03-01", 30)]
    assert merged(rows) == [(1, 11), (2, 20), (3, 30)]
    assert merged([rows[0], (2, "2019-02-06", 21), rows[3]]) == [(1, 10), (2, 21), (3, 30)]
    assert merged([rows[0], rows[3]]) == [(1, 10), (3, 30)]
    assert merged(rows) == [(1, 11), (2, 20), (3, 30)]


def test_a_merge_reads_only_new_and_changed_files(spark, scratch_dir):
    data, out = f"{scratch_dir}/a b", f"{scratch_dir}/out"
    _deliver(spark, data, [(1, "2019-01-05", 10), (2, "2019-02-05", 20)])
    jobs.merge_payment_loads(spark, data, output_dir=out)
    read = spark.read.parquet(f"{out}/files").count()
    jobs.merge_payment_loads(spark, data, output_dir=out)
    assert spark.read.parquet(f"{out}/files").count() == read
    full = [(3, 1, 1, 1, dt.datetime(2019, 1, 1), 30, None, None, dt.datetime(2019, 2, 6))]
    spark.createDataFrame(full, PAYMENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{data}/payments_2020.parquet")
    state = jobs.merge_payment_loads(spark, data, output_dir=out)
    assert {(r["transaction_id"], r["charged_amount"]) for r in state.collect()} == {(1, 10), (2, 20), (3, 30)}
    assert spark.read.parquet(f"{out}/files").count() > read
    assert spark.read.parquet(f"{out}/commits").groupBy("batch").count().where("count > 1").first()["batch"] == "2019-02"
