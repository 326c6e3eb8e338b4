"""Tests for scratch directories, broadcast joins and repartitioning of small scans."""

import math
import threading
from types import SimpleNamespace

import pytest

from paysift import runtime
from paysift.operators.ranking import block_offsets
from tests.compare import get_physical_plan, collect_sorted_rows


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    """Return a stub SparkSession with no checkpoint directory set."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    configured_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )

    assert runtime.shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(make_stub_session("yarn", {}))


def test_local_session_reuses_its_shared_folder():
    session = make_stub_session("local[2]", {})

    assert runtime.shared_folder(session) == runtime.shared_folder(session)


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first_dir, second_dir = (runtime.scratch_folder(spark, "test") for _ in range(2))

    assert first_dir != second_dir
    assert first_dir.startswith(runtime.shared_folder(spark))


@pytest.mark.parametrize(
    ("row_bytes", "join"), [(8, "BroadcastHashJoin"), (1 << 20, "SortMergeJoin")]
)
def test_only_small_dataframes_are_broadcast(spark, row_bytes, join):
    right_df = runtime.broadcast_if_small(spark.range(100), row_bytes=row_bytes)

    assert join in get_physical_plan(spark.range(1_000).join(right_df, "id"))


@pytest.mark.parametrize(("n_files", "shuffled"), [(1, True), (16, False)])
def test_only_scans_with_too_few_partitions_are_repartitioned(
    spark, output, n_files, shuffled
):
    spark.range(0, 160, numPartitions=n_files).write.parquet(output)

    assert (
        "Exchange"
        in get_physical_plan(runtime.repartition_if_needed(spark.read.parquet(output)))
    ) == shuffled


@pytest.mark.parametrize("at_most", [300, math.inf])
def test_block_offsets_follow_key_order_for_any_size_bound(spark, at_most):
    df = spark.range(300).selectExpr("string(id) AS name", "id % 4 AS size")

    blocks = collect_sorted_rows(block_offsets(df, "name", "size", at_most))

    end_offsets = [offset + size for _, size, offset in blocks]
    assert [offset for _, _, offset in blocks] == [0, *end_offsets[:-1]]


def test_jobs_exceeding_cache_capacity_run_sequentially(spark):
    thread_ids = runtime.run_in_parallel(
        spark, lambda _: threading.get_ident(), range(6), 1 << 50
    )

    assert len(set(thread_ids)) == 1
