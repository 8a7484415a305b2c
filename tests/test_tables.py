from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import time_at, make_df
from tests.comparing import collect_records
from touchtrail.schemas import STRING, TIMESTAMP, make_schema
from touchtrail.sources import tables
from touchtrail.sources.files import Journal
from touchtrail.sources.tables import TableLayout, Table, find_unreferenced_folders

SCHEMA = make_schema(id=STRING, time=TIMESTAMP)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(
        spark, str(tmp_path), TableLayout(SCHEMA, time="time", sort_by=("id",))
    )


def rows(table: Table, **days: int):
    return make_df(
        table.spark,
        SCHEMA,
        [{"id": row_id, "time": time_at(days=day)} for row_id, day in days.items()],
    )


def ids(df) -> list[str]:
    return sorted(row["id"] for row in collect_records(df))


def test_draft_is_not_visible_until_published(table):
    assert table.read().dtypes == [("id", "string"), ("time", "timestamp_ntz")]
    table.overwrite(rows(table, old=0))
    draft = table.current().emptied().adding(rows(table, new=0))
    assert ids(table.read()) == ["old"]
    draft.publish(why="test")
    assert (ids(table.read()), table.current().notes) == (["new"], {"why": "test"})
    assert ids(table.version(1).rows) == ["old"]


def test_second_concurrent_writer_is_rejected(table):
    first_draft, second_draft = (
        table.current().adding(rows(table, **{row_id: 0}))
        for row_id in ("first", "second")
    )
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()
    assert ids(table.read()) == ["first"]


def test_replacing_rewrites_only_partitions_with_deleted_rows(table):
    before = table.overwrite(rows(table, a=0, b=1, c=1, d=2))
    after = before.replacing(
        stale=rows(table, b=1, d=2), fresh=rows(table, b=3), keys=["id"]
    )
    assert ids(after.rows) == ["a", "b", "c"]
    assert after.periods == {date(2024, 5, day) for day in (1, 2, 4)}
    assert after.not_in(before).periods == {date(2024, 5, 2), date(2024, 5, 4)}


def test_table_supports_writes_with_different_bucket_counts(
    spark, tmp_path, monkeypatch
):
    table = Table(
        spark, str(tmp_path), TableLayout(SCHEMA, time="time", bucket_by="id")
    )
    snapshot = table.current()
    for prefix, tasks_per_bucket in {"a": 8, "b": 4, "c": 1}.items():
        monkeypatch.setattr(tables, "TASKS_PER_BUCKET", tasks_per_bucket)
        snapshot = snapshot.adding(
            rows(table, **{f"{prefix}{i}": 0 for i in range(60)})
        )
    assert (
        len(snapshot.folders),
        len(snapshot.holding(rows(table, a0=0)).folders),
    ) == (1 + 2 + 8, 3)
    assert (
        snapshot.holding(rows(table, a0=0).select("time")).folders == snapshot.folders
    )
    assert len(snapshot.holding(rows(table, a0=5).select("id")).folders) == 3
    updated_snapshot = snapshot.replacing(
        rows(table, a0=0, b0=0, c0=0), rows(table), ["id"]
    )
    assert set(ids(snapshot.rows)) - set(ids(updated_snapshot.rows)) == {
        "a0",
        "b0",
        "c0",
    }


def test_write_evaluates_input_once(spark, table):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda row_id: call_count.add(1) or row_id
    ).asNondeterministic()
    table.overwrite(rows(table, a=0, b=1, c=1).withColumn("id", counting_udf("id")))
    assert call_count.value == 3


def test_date_range_selects_overlapping_weekly_partitions(spark, tmp_path):
    weekly_table = Table(
        spark, str(tmp_path), TableLayout(SCHEMA, time="time", period="week")
    )
    snapshot = weekly_table.overwrite(rows(weekly_table, a=-7, b=0, c=7))
    assert ids(snapshot.between(date(2024, 5, 5), date(2024, 5, 5)).rows) == ["b"]
    assert ids(snapshot.between(date(2024, 5, 6)).rows) == ["c"]


def test_draft_compaction_skips_large_folders(table):
    base_snapshot = table.overwrite(rows(table, **{f"row{i}": 0 for i in range(500)}))
    fragmented = base_snapshot.adding(rows(table, a=0)).adding(rows(table, b=0))
    compacted = fragmented.compacted(most_folders=2)
    assert (len(compacted.folders), compacted.folders[0]) == (
        2,
        base_snapshot.folders[0],
    )
    assert ids(compacted.rows) == ids(fragmented.rows)
    assert fragmented.compacted(most_folders=3) is fragmented


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(table):
    table.overwrite(rows(table, a=0, b=1)).adding(rows(table, c=1)).publish()
    table.compact()
    assert (ids(table.read()), len(table.current().folders)) == (["a", "b", "c"], 2)
    assert find_unreferenced_folders(table.spark, table.path, keep_versions=2) == []
    unreferenced = [
        Path(folder)
        for folder in find_unreferenced_folders(
            table.spark, table.path, keep_versions=1
        )
    ]
    assert [(folder.name, folder.exists()) for folder in unreferenced] == [
        ("day=2024-05-02", True)
    ] * 2


def test_table_handles_far_future_timestamps(table):
    far_future_df = rows(table, a=0).withColumn(
        "time", F.expr("TIMESTAMP_NTZ '+55000-01-01 00:00:00'")
    )
    snapshot = table.overwrite(far_future_df)
    assert snapshot.holding(far_future_df).between(date(2024, 1, 1)).rows.count() == 1


def test_journal_finds_latest_record(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    for record_number in range(10):
        assert journal.last_number() == record_number
        journal.add(record_number + 1, {"text": "\u00e9"})
    assert journal.read(10) == {"text": "\u00e9"}
