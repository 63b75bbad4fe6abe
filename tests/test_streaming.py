"""Streams pass each row once, in few batches and with state files for no more partitions than there are cores."""

from __future__ import annotations

import datetime
import os

from cohortkit import schemas
from cohortkit.streaming import events


def test_small_files_share_a_batch_and_state_fits_the_cores(spark, scratch_dir):
    folder, out, checkpoint = (f"{scratch_dir}/{name}" for name in ("arrivals", "out", "checkpoint"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for delivery in (range(60), range(40, 90)):  # the second one repeats some rows
        rows = spark.createDataFrame([(i, 1, 2, None, None, None) for i in delivery], schemas.CONDITION_OCCURRENCE)
        rows.repartition(5).write.mode("append").parquet(folder)
        spark.conf.set("spark.sql.shuffle.partitions", "40")
        try:
            found = events.event_dedup(spark, folder, out, checkpoint, max_bytes=1 << 20)
            assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(r[0] for r in found.collect()) == list(range(90))
    assert sorted(n for n in os.listdir(f"{checkpoint}/offsets") if n.isdigit()) == ["0", "1"]
    assert len([n for n in os.listdir(f"{checkpoint}/state/0") if n.isdigit()]) <= spark.sparkContext.defaultParallelism


def test_state_lies_on_disk_and_the_session_keeps_its_settings(spark, scratch_dir):
    spark = spark.newSession()  # the shared one may have been given settings by another test
    folder, checkpoint = f"{scratch_dir}/arrivals", f"{scratch_dir}/checkpoint"
    spark.createDataFrame([(i % 70, 1, 2, None, None, None) for i in range(100)], schemas.CONDITION_OCCURRENCE).write.parquet(folder)
    found = events.event_dedup(spark, folder, f"{scratch_dir}/out", checkpoint)
    assert found.count() == 70
    names = [n for _, _, held in os.walk(f"{checkpoint}/state/0") for n in held]
    assert any(n.endswith((".changelog", ".zip")) for n in names) and not any(n.endswith((".delta", ".snapshot")) for n in names)
    assert all(spark.conf.get(k, None) is None for k in events.STATE_ON_DISK)


def test_daily_counts_keep_their_state_on_disk(spark, scratch_dir):
    folders = {d: f"{scratch_dir}/{d}" for d in events.TABLE_SCHEMA}
    day = datetime.datetime(2020, 3, 1, 12, tzinfo=datetime.timezone.utc)
    for delivery in (range(30), range(20, 50)):  # the second one repeats some rows
        for domain, schema in events.TABLE_SCHEMA.items():
            times = [f.dataType.typeName() == "timestamp" for f in schema]
            spark.createDataFrame([[i, 1, 2, *(day if t else None for t in times[3:])] for i in delivery], schema).write.mode("append").parquet(folders[domain])
        found = events.daily_event_counts(spark, folders, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    assert {(r.domain, r.day, r.n_events) for r in found.collect()} == {(d, day.date(), 50) for d in folders}
    names = [n for _, _, held in os.walk(f"{scratch_dir}/checkpoint/state") for n in held]
    assert any(n.endswith((".changelog", ".zip")) for n in names) and not any(n.endswith((".delta", ".snapshot")) for n in names)
