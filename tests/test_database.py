"""Tests for chunked JDBC loads into an embedded, process-local database."""

from dataclasses import replace

import pytest
from farelake.runtime import session_settings
from farelake.sinks.database import JDBC_URL_KEY, ChunkedTable, Database
from tests.builders import collect_values


@pytest.fixture
def rows(spark):
    return spark.range(45).toDF("index")


@pytest.fixture
def target(spark, rows) -> ChunkedTable:
    table = ChunkedTable(
        replace(Database.of_session(spark), connections=2), "trips", chunk_rows=10
    )
    table.recreate(rows)
    return table


def test_restart_loads_only_incomplete_chunks(target, rows, monkeypatch):
    original_send = ChunkedTable.send

    def fail_during_chunk_three(self, rows, chunks):
        original_send(self, rows.filter("index < 35"), chunks)
        if 3 in chunks:
            raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(ChunkedTable, "send", fail_during_chunk_three)
        target.load(rows)
    assert (
        target.completed_chunks() == {(0, 10), (1, 10), (2, 10)}
        and target.read().count() == 35
    )
    assert target.load(rows) == [3, 4]
    assert target.load(rows) == []
    assert collect_values(target.read(), "index") == list(range(45))


def test_restart_with_larger_chunk_size_loads_all_rows(target, rows):
    target.load(rows.filter("index < 30"))
    assert replace(target, chunk_rows=20).load(rows) == [1, 2]
    assert collect_values(target.read(), "index") == list(range(45))


def test_reloads_chunk_duplicated_by_task_retry(target, rows, monkeypatch):
    original_send = ChunkedTable.send
    chunks_to_duplicate = [1]

    def send_with_duplicate_chunk(self, rows, chunks):
        original_send(self, rows, chunks)
        if chunks_to_duplicate:
            self.database.write(
                rows.filter(f"index div 10 = {chunks_to_duplicate.pop()}"),
                self.name,
                "append",
            )

    monkeypatch.setattr(ChunkedTable, "send", send_with_duplicate_chunk)
    assert target.load(rows) == [0, 1, 2, 3, 4, 1]
    assert collect_values(target.read(), "index") == list(range(45))


def test_duplicated_partial_chunk_is_not_treated_as_complete(target, rows):
    for _ in range(2):
        target.database.write(rows.filter("index < 5"), target.name, "append")
    assert target.load(rows) == [0, 1, 2, 3, 4]
    assert collect_values(target.read(), "index") == list(range(45))


def test_spark_job_count_does_not_grow_with_chunk_count(spark, target, rows):
    def count_load_jobs(chunk_rows: int) -> int:
        table = replace(target, chunk_rows=chunk_rows)
        table.recreate(rows)
        spark.sparkContext.setJobGroup(f"chunks of {chunk_rows}", "load")
        table.load(rows)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert collect_values(table.read(), "index") == list(range(45))
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                f"chunks of {chunk_rows}"
            )
        )

    assert 0 < count_load_jobs(1) <= count_load_jobs(23)


def test_load_with_index_gap_raises_and_records_only_complete_chunks(target, rows):
    with pytest.raises(RuntimeError, match="wrong size"):
        target.load(rows.filter("index <> 5"))
    assert target.completed_chunks() == {(1, 10), (2, 10), (3, 10)}


def test_jdbc_url_is_read_from_session_config_and_repr_hides_password(spark):
    # Dummy credentials.
    url = "jdbc:postgresql://db.invalid/trips?password=not-a-real-one"
    with session_settings(spark, {JDBC_URL_KEY: url}):
        database = Database.of_session(spark)
    assert database.url == url and "not-a-real-one" not in repr(
        ChunkedTable(database, "trips")
    )
