"""Tests for streaming jobs with mid-batch failures, late-arriving data and duplicate rows."""

from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from casemirror.defaults import REFERENCE_TIME
from casemirror.files import Folder
from casemirror.replication.control import ControlTables
from casemirror.sources.upkeep import compact
from casemirror.streaming.batches import Schedule, read_inbox
from casemirror.streaming.copies import follow_audits
from casemirror.streaming.intake import alert_on_keywords, ingest_lab_results
from casemirror.streaming.queries import stream_new_keyword_cases
from casemirror.streaming.replay import replay
from casemirror.streaming.summaries import (
    EDIT_BURSTS,
    HOURLY_CHANGES,
    SUMMARIES,
    maintain_summaries,
)
from tests.support import (
    to_multiset,
    connect_duckdb,
    rows,
    create_source_df,
    create_source_tables,
)

START = datetime(2022, 3, 13)


def at(hours):
    return START + timedelta(hours=hours)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a helper that runs a job on one micro-batch, injecting a failure and restarting after each commit."""
    create_text = Folder.create_text

    def create_text_then_fail(folder, name, text):
        create_text(folder, name, text)
        if spark.streams.active:
            raise OSError("stopped after a write")

    def run_batch(job, table_name, *records):
        df = create_source_df(spark, table_name, *records)
        df.write.mode("append").parquet(str(tmp_path / "inbox"))
        stream = read_inbox(spark, str(tmp_path / "inbox"), df.schema)
        for restarts in range(4):
            try:
                job(stream, Schedule(str(tmp_path / "progress"))).awaitTermination()
                return restarts
            except StreamingQueryException as error:
                assert "stopped after a write" in str(error)
        raise AssertionError("The batch was written again after every restart")

    monkeypatch.setattr(Folder, "create_text", create_text_then_fail)
    return run_batch


def test_replay_delivers_each_row_once_across_three_batches(spark):
    batches = {}

    def start_query(stream, schedule):
        return schedule.start(
            stream, lambda batch: batches.update({batch.number: rows(batch.rows)})
        )

    replay(spark.range(0, 10, 1, 2), start_query)
    assert list(batches) == [0, 1, 2]
    assert to_multiset(
        [row for batch in batches.values() for row in batch]
    ) == to_multiset(spark.range(10))


def test_late_audit_merges_bursts_and_duplicates_are_ignored(store, feed):
    table = store.table("bursts")
    job = partial(
        maintain_summaries, history=store.table("history"), tables={EDIT_BURSTS: table}
    )
    changes = enumerate([("a", 0), ("a", 12), ("a", 6), ("b", 1)])
    first, second, late, other_case = (
        {"id": n, "case_number": case, "dte": at(hour)} for n, (case, hour) in changes
    )

    assert feed(job, "audits", first, second, second, other_case) == 2
    assert to_multiset(table.read()) == to_multiset(
        [("a", at(0), at(0), 1), ("a", at(12), at(12), 1), ("b", at(1), at(1), 1)]
    )
    feed(job, "audits", late, first)
    feed(job, "audits", other_case)
    assert to_multiset(table.read()) == to_multiset(
        [("a", at(0), at(12), 3), ("b", at(1), at(1), 1)]
    )


@pytest.mark.parametrize("name", SUMMARIES)
def test_small_batch_upserts_only_affected_summary_keys(spark, store, feed, name):
    def create_audit(audit_id, record_id, hour):
        return {
            "id": audit_id,
            "table_name": "T",
            "table_id": record_id,
            "case_number": f"22-{record_id}",
            "dte": at(hour),
        }

    summary = SUMMARIES[name]
    table = store.table(name)
    job = partial(
        maintain_summaries, history=store.table("history"), tables={summary: table}
    )
    initial_audits = [create_audit(n, n, n) for n in range(40)]
    new_audits = [create_audit(41, 7, 7.5), create_audit(42, 99, 99), {"id": 43}]
    feed(job, "audits", *initial_audits)
    feed(job, "audits", *new_audits, initial_audits[3])

    assert (table.latest().deleted, table.latest().loaded) == (1, 2)
    assert to_multiset(table.read()) == to_multiset(
        summary.combine(
            summary.partial(
                create_source_df(spark, "audits", *initial_audits, *new_audits)
            )
        )
    )


def test_new_summary_is_backfilled_from_compacted_history(store, feed):
    history, bursts, hourly_changes = (
        store.table(name) for name in ("history", "bursts", "hours")
    )
    audits = [{"id": n, "case_number": "a", "dte": at(n / 10)} for n in range(3)]
    for audit in audits[:2]:
        feed(
            partial(maintain_summaries, history=history, tables={EDIT_BURSTS: bursts}),
            "audits",
            audit,
        )
    assert compact(history, max_folders=1)

    summary_tables = {EDIT_BURSTS: bursts, HOURLY_CHANGES: hourly_changes}
    feed(
        partial(maintain_summaries, history=history, tables=summary_tables),
        "audits",
        *audits,
    )
    assert rows(bursts.read()) == [("a", at(0), at(0.2), 3)]
    assert rows(hourly_changes.read()) == [(None, at(0), 3, 0)]


def test_stream_id_is_stable_until_checkpoint_is_reset(spark, tmp_path):
    schedule = Schedule(str(tmp_path / "progress"))
    batches = []

    def run_batch():
        spark.range(1).write.mode("append").parquet(str(tmp_path / "inbox"))
        stream = read_inbox(spark, str(tmp_path / "inbox"), "id bigint")
        schedule.start(stream, batches.append).awaitTermination()

    run_batch()
    run_batch()
    (tmp_path / "progress").rename(tmp_path / "earlier progress")
    run_batch()
    assert [batch.number for batch in batches] == [0, 1, 0]
    assert batches[0].stream == batches[1].stream != batches[2].stream


def test_interval_trigger_keeps_processing_new_files(spark, tmp_path):
    inbox, batch_sizes = tmp_path / "inbox", []
    inbox.mkdir()
    schedule = Schedule(str(tmp_path / "progress"), "100 milliseconds")
    query = schedule.start(
        read_inbox(spark, str(inbox), "id bigint"),
        lambda batch: batch_sizes.append(batch.rows.count()),
    )
    try:
        for size in (2, 3):
            spark.range(0, size, 1, 1).write.mode("append").parquet(str(inbox))
            # Call twice: the first call may return based on an inbox listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert batch_sizes == [2, 3]


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    spark.range(0, 9, 1, 3).write.parquet(str(tmp_path / "inbox"))
    stream = read_inbox(spark, str(tmp_path / "inbox"), "id bigint", batch_bytes=1)
    batch_sizes = []
    query = Schedule(str(tmp_path / "progress")).start(
        stream, lambda batch: batch_sizes.append(batch.rows.count())
    )
    query.awaitTermination()
    assert batch_sizes == [3, 3, 3]


def test_change_batches_are_applied_and_logged_exactly_once(spark, store, feed):
    target = store.table("t")
    log = ControlTables(store).log
    source = {"t": spark.range(1, 9)}
    [base_layer] = target.replace(spark.range(3)).contents.layers
    log.table.create(log.read().schema)
    job = partial(
        follow_audits,
        source=source,
        table="t",
        target=target,
        log=log,
        clock=lambda: REFERENCE_TIME,
    )

    assert (
        feed(
            job,
            "audits",
            *[{"id": n, "table_name": "T", "table_id": n} for n in (0, 1, 5, 6)],
        )
        == 2
    )
    feed(job, "audits", {"id": 9, "table_name": "other", "table_id": 7})
    assert (
        to_multiset(target.read()) == to_multiset([(1,), (2,), (5,), (6,)])
        and target.contents().layers[0] == base_layer
    )
    assert to_multiset(log.read()) == to_multiset(
        [("t", -2, REFERENCE_TIME), ("t", 3, REFERENCE_TIME), ("t", 0, REFERENCE_TIME)]
    )


def test_lab_results_are_accepted_or_quarantined_exactly_once(spark, store, feed):
    accepted = store.table("accepted")
    quarantine = store.table("quarantine")
    source = create_source_tables(
        spark, cases=[{"id": 0, "case_num": "22-1"}, {"id": 1}]
    )
    job = partial(
        ingest_lab_results, source=source, accepted=accepted, quarantine=quarantine
    )
    result_case_ids = enumerate([0, 1, 7, None])
    results = [
        {"id": n, "case_id": case_id, "result_text": "2", "is_deleted": False}
        for n, case_id in result_case_ids
    ]

    assert feed(job, "tox_results", *results[::2], {"id": 9, "case_id": 0}) == 2
    feed(job, "tox_results", *results[1::2])
    assert to_multiset(
        accepted.read().select("id", "case_num", "quant_result")
    ) == to_multiset([(0, "22-1", 2.0), (1, None, 2.0)])
    assert to_multiset(quarantine.read().select("id")) == to_multiset([(2,), (3,)])


def test_lab_result_is_not_lost_when_case_arrives_between_failure_and_restart(
    spark, store, feed
):
    accepted = store.table("accepted")
    quarantine = store.table("quarantine")

    def start_job(*args):
        source = create_source_tables(
            spark,
            cases=[{"id": case_id} for case_id in range(1 + accepted.row_count())],
        )
        return ingest_lab_results(
            *args, source=source, accepted=accepted, quarantine=quarantine
        )

    feed(
        start_job,
        "tox_results",
        *[{"id": n, "case_id": n, "is_deleted": False} for n in range(2)],
    )
    stored_rows = [
        rows(table.read().select("id", "quarantined"))
        for table in (accepted, quarantine)
    ]
    assert stored_rows == [[(0, False)], [(1, True)]]


def test_alerts_are_deduplicated_by_case_number_across_batches(spark, store, feed):
    alerts = store.table("alerts")
    case_numbers = ["22-1", None, "22-1", None, "22-2"]
    source = create_source_tables(
        spark,
        cases=[
            {"id": n, "case_num": c, "certificate_id": n}
            for n, c in enumerate(case_numbers)
        ],
    )
    job = partial(alert_on_keywords, source=source, terms=["heat"], alerts=alerts)
    # The hold notes are synthetic.
    certificates = [{"id": n, "cause_hold_other": "Heat exposure?"} for n in range(6)]

    feed(job, "death_certificates", *certificates[2:4])
    feed(job, "death_certificates", *certificates)
    assert to_multiset(alerts.read()) == to_multiset(
        [("22-1", 2), (None, 3), ("22-2", 4)]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_certificate_replay_alerts_once_per_matching_case_number(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    reference_sql = """
        SELECT coalesce(case_num, c_case_num), list(certificate_id)
        FROM cases c JOIN death_certificates d ON d.id = c.certificate_id
        WHERE cause_hold_other ILIKE '%cov%' AND cause_hold_other ILIKE '%vac%' GROUP BY 1
    """
    certificates_by_case = dict(connect_duckdb(folder).sql(reference_sql).fetchall())
    alerts = rows(stream_new_keyword_cases(spark, folder))
    assert to_multiset([(case_num,) for case_num, _ in alerts]) == to_multiset(
        [(case_num,) for case_num in certificates_by_case]
    )
    assert all(
        certificate_id in certificates_by_case[case_num]
        for case_num, certificate_id in alerts
    )
