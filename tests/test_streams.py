"""Streams that stop between writing a batch and committing it, and late landings."""

from datetime import datetime

import pytest

from boardwalk import schemas
from boardwalk.streaming import jobs
from boardwalk.streaming.common import STATE_PARTITIONS, CommitLog

POSTING = '{"id": 5000000001, "title": "Engineer"}'


def _land(spark, folder, *responses):
    """One landed file per (id, run, slug, day, status); made up for the test."""
    for n, (rid, run, slug, day, status) in enumerate(responses):
        at = datetime(2024, 12, day)
        body = f'{{"jobs": [{POSTING}]}}' if status == 200 else ""
        row = {"response_id": rid, "run_id": run, "board_pos": 1, "slug": slug, "page": 0, "fetched_at": at,
               "landed_at": at, "status": status, "body": body, "error": None}
        spark.createDataFrame([tuple(row[f.name] for f in schemas.BOARD_RESPONSES)], schemas.BOARD_RESPONSES).coalesce(
            1).write.mode("append").parquet(folder)


def _stop_once(monkeypatch):
    """Make the first commit fail, as if the job had been stopped before it."""
    commit = CommitLog.commit

    def stopped(*args):
        monkeypatch.setattr(CommitLog, "commit", commit)
        raise RuntimeError("stopped")

    monkeypatch.setattr(CommitLog, "commit", stopped)


def test_restart_counts_each_response_once(spark, tmp_path, monkeypatch):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _land(spark, landing, (1, "A", "x", 2, 200), (2, "A", "y", 2, 500))
    _stop_once(monkeypatch)
    with pytest.raises(Exception, match="stopped"):
        jobs.daily_sightings_stream(spark, landing, work)
    rows = jobs.daily_sightings_stream(spark, landing, work).collect()
    assert sorted((r.slug, r.n_responses, r.n_failed, r.n_sightings) for r in rows) == [("x", 1, 0, 1), ("y", 1, 1, 0)]


def test_restart_quarantines_each_response_once(spark, tmp_path, monkeypatch):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _land(spark, landing, (1, "A", "x", 2, 500), (2, "A", "y", 2, 200))
    boards = spark.createDataFrame([(1, "x", "X")], schemas.BOARDS)
    store = spark.createDataFrame([], schemas.JOB_STORE)
    _stop_once(monkeypatch)
    with pytest.raises(Exception, match="stopped"):
        jobs.ingest_stream(spark, landing, boards, store, work)
    assert [r.job_key for r in jobs.ingest_stream(spark, landing, boards, store, work).collect()] == ["y:5000000001"]
    assert [r.response_id for r in jobs.quarantined_responses(spark, work).collect()] == [1]


def test_late_landing_of_another_board_reorders_alerts(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _land(spark, landing, (1, "A", "x", 5, 500), (2, "B", "x", 9, 500))
    assert [tuple(r) for r in jobs.board_error_stream(spark, landing, work).collect()] == [("x", "B", "A")]
    _land(spark, landing, (3, "B", "y", 1, 200))
    assert [tuple(r) for r in jobs.board_error_stream(spark, landing, work).collect()] == [("x", "A", "B")]


def test_backlog_of_small_files_is_one_batch(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _land(spark, landing, *[(n, "AB"[n // 4], "xy"[n % 2], 2 + n, 500) for n in range(8)])
    assert [tuple(r) for r in jobs.board_error_stream(spark, landing, work).orderBy("slug").collect()] == [
        ("x", "B", "A"), ("y", "B", "A")]
    assert len(CommitLog(spark, f"{work}/commits").paths()) == 1


def test_results_do_not_depend_on_batches(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, landing, (1, "A", "x", 2, 500), (2, "A", "y", 3, 200), (1, "A", "x", 2, 500), (3, "B", "x", 5, 500))
    boards = spark.createDataFrame([(1, "x", "X")], schemas.BOARDS)
    store = spark.createDataFrame([], schemas.JOB_STORE)
    for name, job in {
        "errors": lambda work, size: jobs.board_error_stream(spark, landing, work, batch_bytes=size),
        "daily": lambda work, size: jobs.daily_sightings_stream(spark, landing, work, batch_bytes=size),
        "ingest": lambda work, size: jobs.ingest_stream(spark, landing, boards, store, work, batch_bytes=size),
    }.items():
        one, many = (job(str(tmp_path / f"{name}-{size}"), size).collect() for size in (1 << 20, 1))
        assert one and sorted(one) == sorted(many)
        assert len(CommitLog(spark, str(tmp_path / f"{name}-1/commits")).paths()) > 1


@pytest.mark.parametrize("name", ["daily", "ingest"])
def test_each_batch_is_deduplicated_once(spark, tmp_path, monkeypatch, name):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _land(spark, landing, (1, "A", "x", 2, 500), (2, "A", "y", 3, 200), (3, "B", "x", 5, 200))
    passed, distinct = spark.sparkContext.accumulator(0), jobs.distinct_landings

    def counted(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(jobs, "distinct_landings", lambda stream: distinct(stream).mapInArrow(counted, schemas.BOARD_RESPONSES))
    if name == "daily":
        assert jobs.daily_sightings_stream(spark, landing, work).count() == 3
    else:
        boards, store = spark.createDataFrame([(1, "x", "X")], schemas.BOARDS), spark.createDataFrame([], schemas.JOB_STORE)
        assert jobs.ingest_stream(spark, landing, boards, store, work).count() == 2
    assert passed.value == 3


def test_state_has_few_partitions(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), tmp_path / "work"
    _land(spark, landing, (1, "A", "x", 2, 200), (1, "A", "x", 2, 200), (2, "A", "y", 2, 200))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 60)
    try:
        rows = jobs.dedupe_landed_responses(spark, landing, str(work)).collect()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(r.response_id for r in rows) == [1, 2]
    assert len([p for p in (work / "checkpoint" / "state" / "0").iterdir() if p.name.isdigit()]) == STATE_PARTITIONS
