"""Test warehouse releases: snapshot isolation for readers and which files each change rewrites."""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from starmill.warehouse.store import ConcurrentLoadError, Table, Warehouse
from tests.comparison import assert_rows_equal
from tests.samples import create_df

NOTES = Table(
    "Notes",
    {"text": "string", "author": "string", "year": "int"},
    partition_by=("year",),
    optional=("author",),
)


def create_notes_df(spark, *rows):
    return create_df(spark, "year int, text string", rows)


def read_note_texts(release) -> list[str]:
    return sorted(row.text for row in release.read(NOTES).collect())


def test_changes_are_visible_only_after_publish_and_old_releases_remain_readable(
    spark, warehouse
):
    with warehouse.update() as draft:
        assert draft.append(NOTES, create_notes_df(spark, (2024, "a"))) == 1
        assert (read_note_texts(draft), read_note_texts(warehouse)) == (["a"], [])
    with warehouse.update() as draft:
        draft.replace(
            NOTES, draft.read(NOTES).selectExpr("upper(text) AS text", "year")
        )
    assert_rows_equal(Warehouse(spark, warehouse.root).read(NOTES), [("A", None, 2024)])
    assert read_note_texts(warehouse.release(1)) == ["a"]


def test_failed_update_is_not_published_and_its_folders_are_listed_as_unused(
    spark, warehouse
):
    with pytest.raises(KeyError), warehouse.update() as failed_draft:
        failed_draft.append(NOTES, create_notes_df(spark, (2024, "lost")))
        raise KeyError
    assert (warehouse.current().number, warehouse.unused_folders()) == (0, [])
    with warehouse.update() as draft:
        draft.append(NOTES, create_notes_df(spark, (2024, "kept")))
    assert read_note_texts(warehouse) == ["kept"]
    assert warehouse.unused_folders() == [
        warehouse.path(f"Notes/{failed_draft.folders['Notes'][0]}")
    ]


def test_publishing_stale_draft_raises_concurrent_load_error(spark, warehouse):
    first_draft = warehouse.draft()
    second_draft = Warehouse(spark, warehouse.root).draft()
    first_draft.publish()
    with pytest.raises(ConcurrentLoadError):
        second_draft.publish()


def test_exactly_one_concurrent_publish_succeeds(spark, warehouse):
    barrier = threading.Barrier(4)

    def try_publish(job_id: int) -> int | None:
        draft = Warehouse(spark, warehouse.root).draft()
        draft.marks["job"] = job_id
        barrier.wait()
        try:
            draft.publish()
        except ConcurrentLoadError:
            return None
        return job_id

    with ThreadPoolExecutor(barrier.parties) as pool:
        for _ in range(25):
            successful_jobs = [
                job_id
                for job_id in pool.map(try_publish, range(barrier.parties))
                if job_id is not None
            ]
            assert successful_jobs == [warehouse.current().marks["job"]]


def test_updates_and_compaction_rewrite_only_affected_partitions(spark, warehouse):
    def get_partition_files(year: int) -> set[str]:
        return {
            path
            for path in warehouse.read(NOTES).inputFiles()
            if f"year={year}" in path
        }

    with warehouse.update() as draft:
        draft.append(
            NOTES,
            create_notes_df(spark, (2023, "a"), (2024, "b"), (2024, "c"), (2025, "d")),
        )
        draft.append(NOTES, create_notes_df(spark, (2025, "e")))
    original_2023_files = get_partition_files(2023)
    with warehouse.update() as draft:
        draft.append(
            NOTES,
            draft.take_out(NOTES, lambda df: df.filter("text = 'b'")).filter(
                "text <> 'b'"
            ),
        )
        draft.compact(NOTES)
    assert read_note_texts(warehouse) == ["a", "c", "d", "e"]
    assert get_partition_files(2023) == original_2023_files
    assert len(get_partition_files(2025)) == 1

    first_load_dir, second_load_dir = (
        warehouse.path(f"Notes/{folder}")
        for folder in warehouse.release(1).folders["Notes"]
    )
    assert set(warehouse.unused_folders()) == {
        f"{first_load_dir}/year=2024",
        f"{first_load_dir}/year=2025",
        second_load_dir,
    }
    assert warehouse.unused_folders(releases_kept=2) == []


def test_compaction_skips_large_folders(spark, warehouse):
    table = Table("Numbers", {"id": "bigint"})
    with warehouse.update() as draft:
        for row_count in (100_000, 1, 2):
            draft.append(table, spark.range(row_count))
        large_folder = draft.folders[table.name][0]
        draft.compact(table, small_bytes=50_000)
    assert draft.folders[table.name][:-1] == [large_folder]
    assert warehouse.read(table).count() == 100_003
