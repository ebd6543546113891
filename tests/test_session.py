"""Check that checkpoints use shared storage and that the caller's session config is restored."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest

from swipewatch.session import run_concurrently, preferring
from swipewatch.sources.workspace import (
    CHECKPOINT_DIR,
    WAREHOUSE_DIR,
    materialize,
    output_folder,
    shared_dir,
)


def test_checkpoints_and_output_use_configured_directories(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    df = materialize(spark.range(5))
    assert df.count() == 5
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert output_folder(spark, "job").startswith(spark.conf.get(WAREHOUSE_DIR))
    assert output_folder(spark, "job") != output_folder(spark, "job")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_raises_on_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_preferred_config_respects_explicit_settings_and_reverts_on_exit(spark):
    session = spark.newSession()
    explicit_key = "spark.sql.files.maxRecordsPerFile"
    unset_key = "spark.sql.files.openCostInBytes"
    session.conf.set(explicit_key, "7")
    with preferring(session, {explicit_key: "1", unset_key: "1"}):
        assert (session.conf.get(explicit_key), session.conf.get(unset_key)) == (
            "7",
            "1",
        )
    assert (session.conf.get(explicit_key), session.conf.get(unset_key, None)) == (
        "7",
        None,
    )


def test_preferred_config_applies_until_last_overlapping_context_exits(spark):
    session = spark.newSession()
    key = "spark.sql.files.openCostInBytes"
    with ExitStack() as first_context:
        first_context.enter_context(preferring(session, {key: "1"}))
        with preferring(session, {key: "1"}):
            first_context.close()
            assert session.conf.get(key) == "1"
    assert session.conf.get(key, None) is None


def test_run_concurrently_preserves_result_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
