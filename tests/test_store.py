from types import SimpleNamespace

import pytest

from dealcast.errors import MissingInputError
from dealcast.runtime import scratch_folder, get_checkpoint_dir, create_local_df
from dealcast.sources.store import StoredTable
from dealcast.sources.tables import read_table
from tests.comparing import assert_rows


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    numbers_df = spark.range(0, 4, 1, 2)
    failing_df = numbers_df.selectExpr("if(id = 3, raise_error('stop'), id) AS id")
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df)
    with pytest.raises(MissingInputError):
        read_table(spark, str(tmp_path), "numbers")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df)
    assert_rows(read_table(spark, str(tmp_path), "numbers"), [(0,), (1,)])


def test_upserts_deletes_and_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("dealcast.sources.store.MAX_PATCHES", 3)
    table = StoredTable(spark, str(tmp_path), ["k"])
    batches = [
        ([(1, "a", False), (None, "b", False), (9, None, True)], {1: "a", None: "b"}),
        ([(None, "c", False), (2, "d", False)], {1: "a", None: "c", 2: "d"}),
        ([(1, None, True)], {None: "c", 2: "d"}),
        ([(1, None, False)], {1: None, None: "c", 2: "d"}),
    ]
    for batch_id, (changes, expected) in enumerate(batches):
        table.upsert(
            create_local_df(spark, changes, "k int, v string, _deleted boolean"),
            str(batch_id),
        )
        assert_rows(read_table(spark, str(tmp_path), "letters"), expected.items())
        assert table.built_from(str(batch_id))
    assert len(table.versions()) == 1
    assert len(table.superseded()) == 4


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_folder(spark, "leads")


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
