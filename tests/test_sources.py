import csv
import json
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from refrainery.execution import checkpoint, get_shared_dir
from refrainery.plans import catalog
from refrainery.sources import store as store_module
from refrainery.sources.folders import RunFolder, publish
from refrainery.sources.store import ChangeSet, TableSpec, TableStore
from tests.support import (
    assert_rows,
    create_df,
    collect_sorted_rows,
    settings,
    write_tables,
)

COUNT_SCHEMA = "name string, count bigint"


def stop_midway(path):
    Path(path).mkdir(parents=True)
    Path(path, "part-0").write_text("half")
    raise InterruptedError


def test_checkpoint_writes_to_configured_dir(spark):
    checkpoint(spark.range(3))
    assert list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*"))


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_publish_is_atomic_and_never_overwrites(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    with pytest.raises(InterruptedError):
        publish(spark, output_dir, stop_midway)
    assert not Path(output_dir).exists()
    publish(spark, output_dir, spark.range(2).write.parquet)
    with pytest.raises(FileExistsError):
        publish(spark, output_dir, spark.range(5).write.parquet)
    assert spark.read.parquet(output_dir).count() == 2


def test_run_folder_rejects_changed_settings_or_inputs(spark, tmp_path):
    input_path = tmp_path / "input.txt"
    run_dir = f"{tmp_path}/run"
    input_path.write_text("one")
    for _ in range(2):
        RunFolder(spark, run_dir, [str(input_path)], {"size": 1})
    with pytest.raises(ValueError, match="other inputs or settings"):
        RunFolder(spark, run_dir, [str(input_path)], {"size": 2})
    input_path.write_text("longer")
    with pytest.raises(ValueError, match="other inputs or settings"):
        RunFolder(spark, run_dir, [str(input_path)], {"size": 1})


def test_csv_round_trip_preserves_nul_characters(spark, tmp_path):
    songs = [
        (i, "t", "a", "".join(lyric))
        for i, lyric in enumerate(product('\x00\n",\\a', repeat=4))
    ]
    result = catalog.catalog_csv_round_trip(spark, write_tables(tmp_path, songs=songs))
    assert_rows(result.select("song_id", "name", "artist", "lyric"), songs)


@pytest.mark.parametrize("rewrite_share, folders", [(0, [3, 4]), (1000, [0, 3, 4])])
def test_store_applies_upserts_and_deletes_across_compactions(
    spark, tmp_path, monkeypatch, rewrite_share, folders
):
    monkeypatch.setattr(store_module, "MOST_CHANGE_FOLDERS", 2)
    monkeypatch.setattr(store_module, "REWRITE_SHARE", rewrite_share)
    store, expected = (
        TableStore(spark, str(tmp_path), {"counts": TableSpec(COUNT_SCHEMA, ["name"])}),
        {},
    )
    assert_rows(store.read("counts"), [])
    for deltas in [
        {"a": 1, None: 2},
        {"b": 1, None: -2},
        {None: 5, "b": 1},
        {"a": -1},
        {"a": 4, "b": -2},
    ]:
        store.upsert(
            {
                "counts": store.adding(
                    "counts", create_df(spark, COUNT_SCHEMA, deltas.items())
                )
            }
        )
        expected |= {
            name: expected.get(name, 0) + delta for name, delta in deltas.items()
        }
        assert_rows(
            store.read("counts"),
            [(name, count) for name, count in expected.items() if count],
        )
    manifest = json.loads((tmp_path / "v00000004/_tables.json").read_text())
    assert manifest == {"counts": [f"v{version:08d}/counts" for version in folders]}


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    store = TableStore(
        spark, str(tmp_path), {name: TableSpec(COUNT_SCHEMA, ["name"]) for name in "xy"}
    )
    old_df = create_df(spark, COUNT_SCHEMA, [("a", 1)])
    new_df = create_df(spark, COUNT_SCHEMA, [("a", 2)])
    store.replace({"x": old_df, "y": old_df})
    failing_df = spark.range(1).selectExpr(
        "'a' AS name", "bigint(raise_error('stopped')) AS count"
    )
    with pytest.raises(Exception, match="stopped"):
        store.upsert({"x": ChangeSet(new_df), "y": ChangeSet(failing_df)})
    assert (
        collect_sorted_rows(store.read("x"))
        == collect_sorted_rows(store.read("y"))
        == [("a", 1)]
    )


def test_song_and_credit_upserts_are_idempotent(spark, awkward_dir, tmp_path):
    songs = collect_sorted_rows(
        catalog.upsert_songs(spark, awkward_dir, str(tmp_path)).drop("action")
    )
    credits = collect_sorted_rows(
        catalog.upsert_credits(spark, awkward_dir, str(tmp_path))
    )
    assert (
        collect_sorted_rows(
            catalog.upsert_songs(spark, awkward_dir, str(tmp_path)).drop("action")
        )
        == songs
    )
    assert (
        collect_sorted_rows(catalog.upsert_credits(spark, awkward_dir, str(tmp_path)))
        == credits
    )
