"""Jobs whose input changes between runs, and reports under another time zone.

The payments are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from walletlens.operators.quality import late_arrivals
from walletlens.plans import jobs, quality
from walletlens.sources.payments import PAYMENT_COLUMNS, PAYMENT_SCHEMA


def _folder(spark, source, path, rows):
    """A warehouse folder with ``rows`` (id, customer, paid, loaded) as the first export."""
    full = [(i, c, 1, 1, paid, 10, "web", None, loaded) for i, c, paid, loaded in rows]
    spark.createDataFrame(full, PAYMENT_SCHEMA).write.mode("overwrite").parquet(f"{path}/payments_2019.parquet")
    spark.createDataFrame([], PAYMENT_SCHEMA).write.mode("overwrite").parquet(f"{path}/payments_2020.parquet")
    for name in ("scenario_dim", "status_dim"):
        spark.read.parquet(f"{source}/{name}.parquet").write.mode("overwrite").parquet(f"{path}/{name}.parquet")
    return path


def test_deliveries_landing_in_a_merged_month_are_merged(spark, small, scratch_dir):
    day = dt.datetime(2019, 1, 20)
    rows = [(1, 1, day, day), (2, 1, day, dt.datetime(2019, 3, 1))]
    for compact_after in (0, 1):
        out, data = f"{scratch_dir}/out{compact_after}", f"{scratch_dir}/in{compact_after}"
        assert jobs.merge_payment_loads(spark, _folder(spark, small, data, rows), output_dir=out, compact_after=compact_after).count() == 2
        _folder(spark, small, data, [*rows, (3, 2, day, dt.datetime(2019, 1, 21))])
        merged = jobs.merge_payment_loads(spark, data, output_dir=out, compact_after=compact_after)
        latest = quality.latest_payment_version(spark, data)
        assert sorted(r["transaction_id"] for r in merged.collect()) == sorted(r["transaction_id"] for r in latest.collect()) == [1, 2, 3]


def test_tables_hold_only_rows_of_their_own_input(spark, small, scratch_dir):
    january, march = dt.datetime(2019, 1, 20), dt.datetime(2019, 3, 20)
    one = _folder(spark, small, f"{scratch_dir}/a/w", [(1, 1, january, january), (2, 2, march, march)])
    two = _folder(spark, small, f"{scratch_dir}/b/w", [(9, 9, march, march)])
    assert jobs.job_dir(spark, one, "payments") != jobs.job_dir(spark, two, "payments")
    out = f"{scratch_dir}/payments"
    assert jobs.build_payment_table(spark, one, out).count() == 2
    assert [r["transaction_id"] for r in jobs.build_payment_table(spark, two, out).select(*PAYMENT_COLUMNS).collect()] == [9]


def test_delay_is_the_wall_clock_difference_in_any_time_zone(spark):
    paid, loaded = dt.datetime(2019, 3, 10, 1), dt.datetime(2019, 3, 11, 1)
    rows = spark.createDataFrame([(paid, loaded)], "transaction_time timestamp_ntz, loaded_at timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert late_arrivals(rows).select(F.col("max_delay_seconds")).first()[0] == 86_400
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
