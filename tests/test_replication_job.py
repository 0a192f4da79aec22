"""Tests for the replication job: a pure-Python reference implementation, crash recovery and changing sources."""

from collections import Counter
from dataclasses import replace
from datetime import timedelta
from itertools import count

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, raise_error, when

from casemirror.defaults import REFERENCE_TIME
from casemirror.files import Folder
from casemirror.replication.control import ControlTables
from casemirror.replication.job import Replication, ReplicationError
from casemirror.sources.store import TableStore
from tests.support import (
    to_multiset,
    sanitize_record,
    read_records,
    rows,
    create_source_df,
)

HOUR = timedelta(hours=1)


def simulate_replication(folder, entry):
    """Compute the expected replication result for one table in pure Python."""
    name = entry["from_table"].lower()
    source = [sanitize_record(record) for record in read_records(folder, name)]
    target = read_records(folder, "tox_results_copy") if name == "tox_results" else None
    audits = [
        a
        for a in read_records(folder, "audits")
        if (a["table_name"] or "").lower() == name and a["dte"]
    ]
    table_log = [
        e
        for e in read_records(folder, "copy_log")
        if e["table_name"].lower() == entry["to_table"].lower()
    ]
    load_times = [e["copy_datetime"] for e in table_log if e["copy_rows"] > 0]

    strategies, deleted, loaded = [], 0, 0
    while len(strategies) < 6 and (not strategies or len(source) != len(target)):
        strategies.append(
            "keyed"
            if len(strategies) >= 2
            else get_expected_strategy(entry, source, target, load_times)
        )
        target = target or []
        source_counts, target_counts = (
            Counter(record["id"] for record in records) for records in (source, target)
        )
        reload_keys = set()
        if strategies[-1] == "full":
            reload_keys = {*source_counts, *target_counts}
        elif strategies[-1] == "keyed":
            reload_keys = {
                key
                for key in (*source_counts, *target_counts)
                if source_counts[key] != target_counts[key]
            }
        elif strategies[-1] == "changed":
            cutoff = max(load_times).replace(minute=0, second=0) - 11 * HOUR
            reload_keys = {
                audit["table_id"] for audit in audits if audit["dte"] >= cutoff
            } - {None}
        retained = [record for record in target if record["id"] not in reload_keys]
        inserted = [record for record in source if record["id"] in reload_keys]
        deleted, loaded, target = (
            deleted + len(target) - len(retained),
            loaded + len(inserted),
            retained + inserted,
        )
        load_times += [REFERENCE_TIME] if inserted else []
        entry = entry | {"to_rows": len(target), "last_update_datetime": REFERENCE_TIME}

    source_by_id = {record["id"]: record for record in source}
    stale_count = sum(record != source_by_id.get(record["id"]) for record in target)
    return (
        entry["to_table"],
        ",".join(strategies),
        deleted,
        loaded,
        len(source),
        len(target),
        stale_count,
    )


def get_expected_strategy(entry, source, target, load_times):
    age = (
        REFERENCE_TIME - entry["last_update_datetime"]
        if entry["last_update_datetime"]
        else timedelta.max
    )
    if target is None or age > timedelta(days=30) or not entry["to_rows"]:
        return "full"
    if entry["replace_table"] and (age > 6 * HOUR or len(source) != len(target)):
        return "full"
    if entry["replace_updated"]:
        return "changed" if load_times else "full"
    return "keyed" if entry["replace_keys"] else "skip"


def create_small_job(spark, store, source, *names, **flags):
    """Create a job over id-only tables, with each target seeded with ids 0 to 2 and last loaded a day ago."""
    control = ControlTables(store)
    entry = {
        "from_schema": "dbo",
        "to_rows": 3,
        "last_update_datetime": REFERENCE_TIME - HOUR,
        **flags,
    }
    control.manifest.replace(
        create_source_df(
            spark,
            "table_list",
            *[entry | {"to_table": n, "from_table": n} for n in names]
        )
    )
    log_entries = [
        {
            "table_name": name,
            "copy_rows": 3,
            "copy_datetime": REFERENCE_TIME - 24 * HOUR,
        }
        for name in names
    ]
    control.log.table.replace(create_source_df(spark, "copy_log", *log_entries))
    for name in names:
        store.table(name).replace(spark.range(3))
    return Replication({"dbo": source}, store, control, clock=lambda: REFERENCE_TIME)


def get_logged_row_counts(job):
    return dict(
        rows(job.control.log.read().groupBy("table_name").agg(F.sum("copy_rows")))
    )


def test_empty_target_check_uses_manifest_row_count(spark, store):
    manifest_counts = {"emptied": 3, "zero": 0, "uncounted": None}
    job = create_small_job(
        spark,
        store,
        dict.fromkeys(manifest_counts, spark.range(3)),
        *manifest_counts,
        replace_keys=True
    )
    to_rows = coalesce(
        *[
            when(col("to_table") == name, row_count)
            for name, row_count in manifest_counts.items()
        ]
    )
    job.control.manifest.rewrite(
        lambda manifest: manifest.withColumn("to_rows", to_rows.cast("bigint"))
    )
    store.table("emptied").replace(spark.range(0))
    steps = [
        (step.to_table, step.strategy, step.rows_deleted, step.rows_loaded)
        for step in job.run().steps
    ]
    assert steps == [
        ("emptied", "keyed", 0, 3),
        ("uncounted", "full", 3, 3),
        ("zero", "full", 3, 3),
    ]


class SimulatedCrash(BaseException):
    """Simulated process termination that bypasses `except Exception` handlers."""


@pytest.mark.parametrize("writes_before_the_stop", range(4))
def test_run_recovers_from_crash_at_any_write(
    spark, store, monkeypatch, writes_before_the_stop
):
    job = create_small_job(
        spark,
        store,
        {"a": spark.range(2, 9), "b": spark.range(1)},
        "a",
        "b",
        replace_keys=True,
    )
    create_text = Folder.create_text
    write_counter = count()

    def create_text_or_crash(folder, name, text):
        if next(write_counter) >= writes_before_the_stop:
            raise SimulatedCrash
        create_text(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "create_text", create_text_or_crash)
        job.run()
    assert to_multiset(store.table("a").read()) in (
        to_multiset(spark.range(3)),
        to_multiset(spark.range(2, 9)),
    )

    reopened_store = TableStore(spark, store.path)
    replace(job, store=reopened_store, control=ControlTables(reopened_store)).run()
    assert to_multiset(store.table("a").read()) == to_multiset(spark.range(2, 9))
    assert (
        get_logged_row_counts(job)
        == dict(rows(job.control.manifest.read().select("to_table", "to_rows")))
        == {"a": 7, "b": 1}
    )


def test_table_failure_does_not_block_other_tables(spark, store):
    failing_df = spark.range(5).withColumn(
        "id", when(col("id") == 4, raise_error("lost")).otherwise(col("id"))
    )
    source = {"good": spark.range(4), "broken": failing_df}
    job = create_small_job(
        spark, store, source, "good", "broken", "gone", replace_table=True
    )
    with pytest.raises(ReplicationError) as exc_info:
        job.run()
    assert set(exc_info.value.failures) == {"broken", "gone"}
    assert get_logged_row_counts(job) == {"good": 4, "broken": 3, "gone": 3}
    manifest_df = job.control.manifest.read().select(
        "to_table", "last_update_datetime", "copy_start_datetime"
    )
    assert to_multiset(manifest_df) == to_multiset(
        [
            ("good", REFERENCE_TIME, REFERENCE_TIME),
            ("broken", REFERENCE_TIME - HOUR, None),
            ("gone", REFERENCE_TIME - HOUR, None),
        ]
    )


class GrowingSource(dict):
    """A source whose table `a` gains a row on each write to its target, up to `limit` rows."""

    def __init__(self, store, limit):
        super().__init__()
        self.store, self.limit = store, limit

    def __missing__(self, name):
        return self.store.spark.range(
            min(self.limit, 3 + self.store.table("a").latest().number)
        )


def test_additional_passes_catch_up_with_growing_source(spark, store):
    hours = count()
    job = create_small_job(
        spark, store, GrowingSource(store, limit=6), "a", replace_keys=True
    )
    report = replace(job, clock=lambda: REFERENCE_TIME + next(hours) * HOUR).run()
    assert [(step.from_rows, step.to_rows) for step in report.steps] == [
        (5, 4),
        (6, 5),
        (6, 6),
    ]
    assert report.still_differing == []
    timestamps_df = job.control.manifest.read().select(
        "copy_start_datetime", "last_update_datetime"
    )
    assert rows(timestamps_df) == [(REFERENCE_TIME, REFERENCE_TIME + 3 * HOUR)]
    assert rows(job.control.log.read().agg(F.max("copy_datetime"))) == [
        (REFERENCE_TIME,)
    ]


def test_reports_row_count_mismatch_after_six_passes(spark, store):
    report = create_small_job(
        spark, store, GrowingSource(store, limit=99), "a", replace_keys=True
    ).run()
    assert len(report.steps) == 6 and report.still_differing == ["a"]


def test_lookback_window_captures_late_arriving_audits(spark, store):
    def create_audits_df(*changes):
        return create_source_df(
            spark,
            "audits",
            *[
                {"id": n, "table_name": "a", "table_id": n, "dte": ts}
                for n, ts in changes
            ]
        )

    source = {
        "a": spark.range(4),
        "audits": create_audits_df((3, REFERENCE_TIME - HOUR)),
    }
    job = create_small_job(spark, store, source, "a", replace_updated=True)
    job.run()
    source.update(
        a=spark.range(1, 5),
        audits=create_audits_df(
            (0, REFERENCE_TIME - 11 * HOUR), (4, REFERENCE_TIME - 11 * HOUR)
        ),
    )
    report = replace(job, clock=lambda: REFERENCE_TIME + HOUR).run()
    assert [
        (step.strategy, step.rows_deleted, step.rows_loaded) for step in report.steps
    ] == [("changed", 1, 1)]
    assert to_multiset(store.table("a").read()) == to_multiset(source["a"])


def test_converts_csv_target_to_parquet(spark, store):
    job = create_small_job(spark, store, {"a": spark.range(4)}, "a", replace_keys=True)
    store.table("a").replace(spark.range(3), file_format="csv")
    job.run()
    assert store.table(
        "a"
    ).contents().file_format == "parquet" and get_logged_row_counts(job) == {"a": 4}


def test_rejects_duplicate_targets(spark, store):
    with pytest.raises(ValueError, match="more than once: a"):
        create_small_job(spark, store, {}, "a", "A").run()
