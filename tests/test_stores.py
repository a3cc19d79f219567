"""Test that stored tables expose only committed batches and handle replays idempotently."""

import pytest

from reachwise.frames import create_local_dataframe
from reachwise.sources.stores import SnapshotTable, UpsertTable
from tests.support import InjectedFailure, fail_before_commit

SCHEMA = "key string, value int"


def rows(spark, **values):
    return create_local_dataframe(
        spark, [{"key": k, "value": v} for k, v in values.items()], SCHEMA
    )


def test_upserts_are_idempotent_with_bounded_read_amplification(spark, tmp_path):
    table = UpsertTable(spark, f"{tmp_path}/t", SCHEMA, ["key"], max_batches=3)
    expected = {}
    for batch_id, key in enumerate("abcabdab"):
        expected[key] = None if batch_id == 4 else batch_id
        for _ in range(2):
            table.upsert(batch_id, rows(spark, **{key: expected[key]}))
        assert dict(table.current().collect()) == expected
        assert (
            len({path.rsplit("/", 1)[0] for path in table.current().inputFiles()}) <= 3
        )


def test_uncommitted_snapshot_is_ignored(spark, tmp_path):
    table = SnapshotTable(spark, f"{tmp_path}/t", SCHEMA)
    assert table.latest().isEmpty()
    for batch_id in range(5):
        table.write(batch_id, rows(spark, a=batch_id))
    with fail_before_commit("slot"), pytest.raises(InjectedFailure):
        table.write(5, rows(spark, a=5))
    assert table.latest().collect() == [("a", 4)]
    assert table.latest(before=4).collect() == [("a", 3)]
