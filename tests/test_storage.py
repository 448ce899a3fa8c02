"""Tests for table storage and crash recovery, the fix store, and scratch directories."""

from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from stormlake.concurrency import run_concurrently
from stormlake.sources import storage
from stormlake.sources.batch_log import BatchLog
from stormlake.sources.fix_store import FixStore
from stormlake.sources.ledger import PathTree
from stormlake.sources.stored import Batch, Table
from tests.builders import HOUR, START, make_dataframe, make_report
from tests.comparison import assert_same_rows, collect_rows

ROWS = "id int, part string"


def part_files(table: Table, partition: str) -> set[Path]:
    return set(Path(table.path, partition).glob("*.parquet"))


@contextmanager
def interrupt_after_renames(renames: int, monkeypatch):
    """Allow `renames` renames, then raise KeyboardInterrupt on the next and assert that the block is interrupted."""
    original_move = storage.move
    remaining_renames = iter(range(renames))

    def move_or_interrupt(*args):
        if next(remaining_renames, None) is None:
            raise KeyboardInterrupt
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "move", move_or_interrupt)
        yield


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), ROWS, ("part",))
    table.replace(make_dataframe(spark, ROWS, [(1, "a"), (2, "a"), (3, "b")]))
    return table


@pytest.mark.parametrize("adaptive", ["true", "false"])
@pytest.mark.parametrize("rebalance", [True, False])
def test_failed_write_leaves_table_unchanged(
    spark, configure, table, adaptive, rebalance
):
    configure("spark.sql.adaptive.enabled", adaptive)
    table = replace(table, rebalance=rebalance)
    failing_df = spark.range(0, 90, 1, 3).selectExpr(
        "int(id)", "if(id < 80, 'a', raise_error('broken input')) AS part"
    )
    for operation in (
        table.replace,
        lambda df: table.merge(df.select("id").limit(1), df),
    ):
        with pytest.raises(Exception, match="broken input"):
            operation(failing_df)
        assert_same_rows(table.read(), [(1, "a"), (2, "a"), (3, "b")])


def test_merge_writes_once_and_drops_empty_partitions(spark, table, monkeypatch):
    special_chars = "a/b %+é"
    writes = []
    original_write = Table._write
    table.replace(
        make_dataframe(spark, ROWS, [(1, "a"), (2, special_chars), (3, None)])
    )
    monkeypatch.setattr(
        Table, "_write", lambda self, df: writes.append(original_write(self, df))
    )
    table.merge(
        make_dataframe(spark, "id int", [(2,), (3,)]),
        make_dataframe(spark, ROWS, [(4, "a")]),
    )
    assert_same_rows(table.read(), [(1, "a"), (4, "a")])
    assert len(writes) == 1 and [
        path.name for path in Path(table.path).glob("part=*")
    ] == ["part=a"]


def test_replace_archives_previous_version(spark, table):
    table.replace(make_dataframe(spark, ROWS, []))
    (archive_dir,) = Path(f"{table.path}.replaced").iterdir()
    assert (
        table.read().count() == 0
        and replace(table, path=str(archive_dir)).read().count() == 3
    )


def test_merge_rewrites_only_affected_partitions(spark, table):
    original_files = part_files(table, "part=b")
    table.merge(
        make_dataframe(spark, "id int", [(1,)]), make_dataframe(spark, ROWS, [(4, "c")])
    )
    assert_same_rows(table.read(), [(2, "a"), (3, "b"), (4, "c")])
    assert part_files(table, "part=b") == original_files


@pytest.mark.parametrize("renames", range(6))
def test_merge_interrupted_during_commit_loses_no_rows(
    spark, table, monkeypatch, renames
):
    deletes_df = make_dataframe(spark, "id int", [(2,), (3,)])
    inserts_df = make_dataframe(spark, ROWS, [(2, "a"), (3, "a")])
    with interrupt_after_renames(renames, monkeypatch):
        table.merge(deletes_df, inserts_df)
    assert_same_rows(table.read(), [(1, "a"), (2, "a"), (3, "a" if renames else "b")])
    table.merge(deletes_df, inserts_df)
    assert_same_rows(table.read(), [(1, "a"), (2, "a"), (3, "a")])


@pytest.mark.parametrize("renames", range(1, 3))
def test_replace_interrupted_during_commit_reads_new_version(
    spark, table, monkeypatch, renames
):
    with interrupt_after_renames(renames, monkeypatch):
        table.replace(make_dataframe(spark, ROWS, [(4, "c")]))
    assert table.exists() and collect_rows(table.read()) == [(4, "c")]


def test_compaction_skips_compact_partitions_and_is_idempotent(spark, table):
    new_rows = [(7, None)] * 2 + [(8, "same")] * 25
    for _ in range(2):
        table.append(make_dataframe(spark, ROWS, [(1, "a"), *new_rows]))
    original_files = part_files(table, "part=b")
    assert (
        table.compact(max_file_rows=10) == 3
        and part_files(table, "part=b") == original_files
    )
    assert_same_rows(table.read(), [(1, "a")] * 3 + [(2, "a"), (3, "b")] + new_rows * 2)
    rows_per_file = [
        (part, row_count) for part, _, row_count in collect_rows(table.file_rows())
    ]
    skewed_row_counts = [
        row_count for part, row_count in rows_per_file if part == "same"
    ]
    assert 5 <= len(skewed_row_counts) <= 9 and max(skewed_row_counts) <= 10
    assert_same_rows(
        [entry for entry in rows_per_file if entry[0] != "same"],
        [("a", 4), ("b", 1), (None, 4)],
    )
    files = set(Path(table.path).rglob("*.parquet"))
    assert len(files) == len(rows_per_file) and table.compact(max_file_rows=10) == 0
    assert set(Path(table.path).rglob("*.parquet")) == files


def test_compaction_handles_missing_and_unpartitioned_tables(spark, tmp_path):
    table = Table(spark, str(tmp_path / "flat"), ROWS)
    assert table.compact() == 0 and collect_rows(table.file_rows()) == []
    for row_id in range(3):
        table.append(make_dataframe(spark, ROWS, [(row_id, "a")]))
    assert table.compact() == 1 and [
        row_count for _, row_count in collect_rows(table.file_rows())
    ] == [3]


@pytest.mark.parametrize("renames", range(7))
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, table, monkeypatch, renames
):
    new_rows = [(4, "a"), (5, "b"), (6, "c/ %*")]
    table.append(make_dataframe(spark, ROWS, new_rows))
    with interrupt_after_renames(renames, monkeypatch):
        table.compact()
    assert_same_rows(table.read(), [(1, "a"), (2, "a"), (3, "b"), *new_rows])
    table.compact()
    assert sorted(row_count for *_, row_count in collect_rows(table.file_rows())) == [
        1,
        2,
        3,
    ]


def test_merge_only_appends_files_to_partitions_without_deletes(spark, table):
    original_files = part_files(table, "part=b")
    table.merge(
        make_dataframe(spark, "id int", [(1,)]), make_dataframe(spark, ROWS, [(4, "b")])
    )
    assert_same_rows(table.read(), [(2, "a"), (3, "b"), (4, "b")])
    assert part_files(table, "part=b") > original_files


@pytest.mark.parametrize("partition_by", [("part",), ()])
@pytest.mark.parametrize("renames", range(4))
def test_batch_retried_after_interruption_is_appended_exactly_once(
    spark, tmp_path, monkeypatch, partition_by, renames
):
    table = Table(spark, str(tmp_path / "table"), ROWS, partition_by, rebalance=False)
    table.append(make_dataframe(spark, ROWS, [(1, "a")]), Batch("feed", 0))
    new_rows = [(2, "a"), (3, "c")]
    batch_df = spark.range(2, 4, 1, 2).selectExpr(
        "int(id)", "if(id = 2, 'a', 'c') AS part"
    )
    with interrupt_after_renames(renames, monkeypatch):
        table.append(batch_df, Batch("feed", 1))
    assert_same_rows(table.read(), [(1, "a"), *(new_rows if renames else [])])
    monkeypatch.setattr(storage, "_written", PathTree())
    assert table.append(batch_df, Batch("feed", 1)) == (renames == 0)
    assert_same_rows(spark.read.parquet(table.path), [(1, "a"), *new_rows])


def test_batch_deduplication_survives_compact_merge_and_replace(spark, table):
    df = make_dataframe(spark, ROWS, [(4, "a")])
    assert table.append(df, Batch("feed", 7))
    for operation in (
        table.compact,
        partial(table.merge, df, df),
        partial(table.replace, df),
    ):
        operation()
        assert not table.append(df, Batch("feed", 7))
    assert table.append(df, Batch("other feed", 0)) and table.read().count() == 2


def test_append_and_compact_are_thread_safe(spark, table):
    appends = [
        partial(table.append, make_dataframe(spark, ROWS, [(n, "a")]))
        for n in (4, 5, 6)
    ]
    run_concurrently(spark, appends[0], table.compact, *appends[1:], table.compact)
    assert sorted(row_id for row_id, _ in collect_rows(table.read())) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_retention_respects_min_age_and_version_count(spark, table):
    for version in range(4):
        table.replace(make_dataframe(spark, ROWS, [(version, "a")]))
    assert len(table.replaced()) == 4 and table.expire(min_age=HOUR) == ([], [])
    expiry = table.expire(keep=2)
    assert len(expiry.removed) == 2 and not expiry.left
    assert not any(Path(path).exists() for path in expiry.removed)
    versions = [replace(table, path=path) for path in (table.path, *table.replaced())]
    assert [collect_rows(version.read()) for version in versions] == [
        [(3, "a")],
        [(2, "a")],
        [(1, "a")],
    ]
    with pytest.raises(ValueError, match="negative"):
        table.expire(keep=-1)


def test_retention_reports_but_does_not_delete_files_from_other_writers(
    spark, table, monkeypatch, tmp_path
):
    df = make_dataframe(spark, ROWS, [(4, "a")])
    table.stage(df)
    existing_files = {file.name for file in tmp_path.rglob("*.parquet")}
    monkeypatch.setattr(storage, "_written", PathTree())
    table.replace(df)
    Path(table.path, "part=a", "_notes.txt").write_text("put here by hand")
    table.replace(df)
    table.replace(df)
    owned_dir, modified_dir, preexisting_dir = table.replaced()
    expiry = table.expire()
    assert expiry.removed == [owned_dir] and expiry.left[1:] == [
        modified_dir,
        preexisting_dir,
    ]
    assert Path(expiry.left[0]).parent.name == storage.UNUSED
    assert existing_files | {"_notes.txt"} <= {
        file.name for file in tmp_path.rglob("*")
    }


def test_batch_log_keeps_directory_count_small_as_batches_accumulate(
    spark, tmp_path, monkeypatch
):
    log = BatchLog(spark, str(tmp_path), "id bigint", fan_in=3)
    for batch_id in range(15):
        if batch_id == 2:
            monkeypatch.setattr(storage, "_written", PathTree())
        log.write(batch_id, spark.range(batch_id, batch_id + 1, 1, 1))
    dir_names = {path.name for path in tmp_path.iterdir()}
    assert dir_names == {"0-8", "9-11", "12-14", "12-12", "13-13", "14-14", "_unused"}
    assert len(list(Path(log.unused).iterdir())) == 2
    assert_same_rows(log.read(), [(batch_id, batch_id) for batch_id in range(15)])


def test_batch_log_reads_each_committed_batch_once(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), ROWS)
    assert collect_rows(log.read()) == []
    for batch_id, row_id in ((0, 1), (1, 2), (1, 3)):
        log.write(batch_id, make_dataframe(spark, ROWS, [(row_id, "a")]))
    log.stage(2, make_dataframe(spark, ROWS, [(4, "a")]))
    assert_same_rows(log.read(), [(1, "a", 0), (3, "a", 1)])
    assert collect_rows(log.read(before=1)) == [(1, "a", 0)]


def test_batch_log_supports_tiered_compaction_and_batch_replay(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), ROWS, fan_in=2)
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        log.write(batch_id, make_dataframe(spark, ROWS, [(batch_id, "a")]))
    assert log.spans() == [(0, 3), (4, 5), (6, 6)]
    assert_same_rows(log.read(), [(batch_id, "a", batch_id) for batch_id in range(7)])


def test_fix_store_applies_out_of_order_corrections_and_quarantines_invalid_reports(
    spark, tmp_path
):
    originals = [
        make_report(1, 1, START),
        make_report(2, 1, START + 6 * HOUR),
        make_report(3, None, START),
    ]
    corrections = [
        make_report(4, 1, START, max_wind_knots=-99),
        make_report(5, 1, START, time="2400"),
    ]
    store = FixStore(spark, str(tmp_path))
    for batch_id, batch in enumerate((corrections, originals, originals)):
        store.apply(batch_id, make_dataframe(spark, "storm_reports", batch))
    assert_same_rows(
        store.fixes().select("report_id", "max_wind_knots"), [(4, None), (2, 70)]
    )
    quarantined_df = store.quarantined().select("report_id", "reason")
    assert_same_rows(quarantined_df, [(3, "no_storm"), (5, "invalid_time")])


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert storage.create_scratch_dir(spark, "test").startswith(checkpoint_dir)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.create_scratch_dir(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )
