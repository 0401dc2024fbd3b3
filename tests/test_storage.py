from pathlib import Path
from types import SimpleNamespace

import pytest

from tallypoint.operators.frames import rows_to_df
from tallypoint.settings import session_defaults
from tallypoint.storage import tables
from tallypoint.storage.commits import CommitLog
from tallypoint.storage.scratch import new_scratch_folder, get_scratch_root
from tests.support import assert_rows, recorded_work

COUNTS_SCHEMA = "key string, n bigint"


def make_counts_table(log):
    return tables.AppendOnlyTable(log, "counts", COUNTS_SCHEMA, merge={"n": "sum"})


def test_reopened_log_restores_latest_state(spark, store):
    log = CommitLog(spark, store)
    for step in range(1, 10):
        log.commit(step=step, **({"kept": 0.1} if step == 1 else {}))
        reopened = CommitLog(spark, store)
        assert (reopened.version, reopened.state) == (step, {"step": step, "kept": 0.1})


def test_concurrent_writer_is_rejected(spark, store):
    first = CommitLog(spark, store)
    second = CommitLog(spark, store)
    first.commit(writer=1)
    with pytest.raises(FileExistsError):
        second.commit(writer=2)
    assert CommitLog(spark, store).state == {"writer": 1}


def test_mismatched_settings_are_rejected(spark, store):
    log = CommitLog(spark, store)
    log.require_settings(k=3)
    log.commit()
    with pytest.raises(ValueError, match="holds results for"):
        CommitLog(spark, store).require_settings(k=4)


def test_data_is_not_visible_until_committed(spark, store):
    log = CommitLog(spark, store)
    change = make_counts_table(log).add(rows_to_df(spark, [("a", 1)], COUNTS_SCHEMA))
    assert_rows(make_counts_table(CommitLog(spark, store)).read(), [])
    assert len(log.unused_folders()) == 1
    log.commit(change)
    assert_rows(make_counts_table(CommitLog(spark, store)).read(), [("a", 1)])
    assert not log.unused_folders()


def test_append_does_not_read_or_rewrite_existing_data(spark, store):
    log, folders = CommitLog(spark, store), []
    for _ in range(20):
        with recorded_work(spark) as metrics:
            log.commit(
                make_counts_table(log).add(
                    rows_to_df(spark, [("0", 1), (None, 2)], COUNTS_SCHEMA)
                )
            )
        assert (
            "Scan parquet" not in metrics.plans and log.state["counts"][:-1] == folders
        )
        folders = log.state["counts"]
    assert sorted(folders) == log.data.names()
    assert_rows(make_counts_table(log).read(), [("0", 20), (None, 40)])


def test_only_superseded_folders_of_the_same_run_are_deleted(spark, store):
    df = rows_to_df(spark, [("a", 1)], COUNTS_SCHEMA)
    previous_log = CommitLog(spark, store)
    previous_log.commit(make_counts_table(previous_log).add(df))
    log = CommitLog(spark, store)
    for _ in range(2):
        log.commit(
            make_counts_table(log).replace(make_counts_table(log).read().union(df))
        )
    assert len(log.unused_folders()) == 2
    for _ in range(10):
        log.commit()
    unused = [Path(folder).name for folder in log.unused_folders()]
    assert unused == previous_log.state["counts"]
    assert_rows(make_counts_table(log).read(), [("a", 3)])


def test_partition_overwrite_removes_all_old_rows(spark, store):
    log = CommitLog(spark, store)
    schema = "x int, outer_key int, inner_key int"
    table = tables.PartitionedTable(log, "rows", schema, ["outer_key", "inner_key"])
    assert_rows(table.read(), [])
    initial_df = rows_to_df(spark, [(1, 1, 1), (2, 1, 2), (3, 2, 1), (4, 3, 1)], schema)
    log.commit(table.replace(initial_df))
    log.commit(table.replace(rows_to_df(spark, [(5, 1, 1)], schema), values=[3]))
    assert_rows(table.read(), [(5, 1, 1), (3, 2, 1)])


def test_scratch_folder_is_created_under_root_and_cleaned_up(spark):
    with new_scratch_folder(spark, "test") as folder:
        (folder / "note").publish_text("é")
        assert (folder / "note").read_text() == "é"
        assert str(folder).startswith(get_scratch_root(spark))
    assert not folder.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_session_default_persists_until_last_context_exits(spark):
    config_key = "spark.tallypoint.example"
    first, second = (session_defaults(spark, {config_key: "on"}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "on"
    assert spark.conf.get(config_key, None) is None
