import csv
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from claimwright.errors import DataQualityError, MissingInputError
from claimwright.operators.dedup import dedup_latest
from claimwright.operators.execution import materialize
from claimwright.operators.shaping import create_local_df
from claimwright.plans import ingest
from claimwright.schemas import PROVIDERS
from claimwright.session import get_shared_dir
from claimwright.sources.changelog import ChangeLogTable
from claimwright.sources.deliveries import LandingZone, read_inferred
from claimwright.sources.documents import read_documents
from claimwright.sources.tables import read_raw_tables
from claimwright.sources.workspace import Workspace
from tests.support import force_large_table_paths, load, rows, write_tables


def test_error_lists_all_missing_tables(spark, odd_dir, tmp_path):
    write_tables(
        tmp_path, claims=load(odd_dir, "claims"), diagnoses=load(odd_dir, "diagnoses")
    )
    with pytest.raises(MissingInputError, match="providers, procedure_costs"):
        read_raw_tables(spark, tmp_path)


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_dir(spark).removeprefix("file:") in path for path in files
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_schema_evolution_modes(spark, workspace):
    initial_df = create_local_df(spark, [(1, "x")], "a int, b string")
    new_df = create_local_df(spark, [(2, True)], "a int, c boolean")
    workspace.save_table("things", initial_df)
    with pytest.raises(DataQualityError, match="columns c"):
        workspace.save_table("things", new_df, "keep")
    merged_df = workspace.save_table("things", new_df, "merge")
    assert [row.asDict() for row in merged_df.collect()] == [
        {"a": 2, "c": True, "b": None}
    ]
    assert workspace.save_table("things", new_df, "replace").columns == ["a", "c"]


def test_tables_persist_across_catalogs_and_incomplete_writes_are_ignored(
    spark, tmp_path
):
    root = tmp_path / "team's work space"
    Workspace(spark, root).save_table("things", spark.range(2))
    reopened_workspace = Workspace(spark, root, database="another_catalog")
    assert rows(reopened_workspace.table("things")) == [(0,), (1,)]
    (root / "tables" / "broken").mkdir()
    with pytest.raises(MissingInputError, match="broken"):
        reopened_workspace.table("broken")


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_folder_overwrite_drops_stale_partitions(spark, tmp_path, file_format):
    workspace = Workspace(spark, tmp_path, file_format=file_format)
    df = create_local_df(spark, [(0, "x"), (1, "y")], "flag int, name string")
    workspace.save_folder("things", df, ["flag"])
    assert rows(workspace.save_folder("things", df.where("flag = 1"), ["flag"])) == [
        (1, "y")
    ]


def test_csv_export_round_trips(spark, workspace):
    name = ' Quill, "Ada" '
    export_dir = workspace.export_csv(
        "names", create_local_df(spark, [(name, 1)], "name string, n int")
    )
    [path] = Path(export_dir.removeprefix("file:")).glob("*.csv")
    assert list(csv.reader(path.read_text().splitlines())) == [
        ["name", "n"],
        [name, "1"],
    ]


def test_existing_landing_dir_is_read_in_place(spark, tmp_path):
    landing_dir = tmp_path / "landing_files" / "providers"
    landing_dir.mkdir(parents=True)
    (landing_dir / "roster 1+2.csv").write_text(
        "provider_id,a,b,c\nP1,Dr Ada,Skin,Hill\n"
    )
    providers_df = ingest.ingest_providers_typed(spark, str(tmp_path))
    assert rows(providers_df) == [
        ("P1", "Dr Ada", "Skin", "Hill", "roster 1+2.csv", "bronze", False)
    ]
    assert (
        LandingZone.open(spark, str(tmp_path))
        .timed_lines(PROVIDERS)
        .first()
        .ingestion_time
    )
    assert {
        row.dataset for row in ingest.ingest_inferred_tables(spark, tmp_path).collect()
    } == {"providers"}


def test_schema_inference_scans_all_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "whole,huge,number,day,mixed,none\n"
        "1,1,1,2025-01-31,2025-01-31,\n"
        f"-2,{10**30},2.0,,2025-01-31 00:00,\n"
    )
    dtypes = [
        dtype
        for _, dtype in read_inferred(spark, str(tmp_path)).drop("source_file").dtypes
    ]
    assert dtypes == ["bigint", "decimal(38,0)", "double", "date", "string", "string"]


def test_reingestion_is_idempotent_and_keeps_existing_columns(
    spark, odd_dir, workspace
):
    workspace.save_table(
        "inferred_claims", create_local_df(spark, [["x"]], "legacy string")
    )
    first_run = rows(ingest.ingest_inferred_tables(spark, odd_dir, workspace))
    assert rows(ingest.ingest_inferred_tables(spark, odd_dir, workspace)) == first_run
    claims_df = workspace.table("inferred_claims")
    assert claims_df.columns[-3:] == ["ingestion_time", "source_file", "legacy"]
    assert claims_df.where("legacy IS NOT NULL OR ingestion_time IS NULL").isEmpty()


def test_read_documents_requires_txt_file(spark, tmp_path):
    (tmp_path / "old.bak").write_text("ignored")
    with pytest.raises(MissingInputError, match=".txt"):
        read_documents(spark, str(tmp_path))
    (tmp_path / "rules.txt").write_text("régie\n\nrule", encoding="utf-8")
    assert rows(read_documents(spark, str(tmp_path))) == [
        ("rules.txt", "régie\n\nrule")
    ]


def test_change_log_ignores_replayed_batches_and_incomplete_writes(
    spark, workspace, tmp_path
):
    def make_batch(*records):
        return create_local_df(spark, records, "key string, version int")

    keep_latest = partial(dedup_latest, keys=["key"], time="version")
    table = ChangeLogTable(workspace, "log", F.col("key"), keep_latest, max_folders=2)
    table.upsert(make_batch(("a", 1), ("b", 1)), 0)
    table.upsert(make_batch(("a", 9)), 0)
    write_tables(
        tmp_path / "workspace/log/changes/1",
        half_written=make_batch(("x", 7)).toArrow(),
    )
    initial_df = table.read()
    assert table.version() == 0

    table.upsert(make_batch(("a", 2)), 1)
    table.upsert(make_batch(("c", 1)), 2)
    assert all("/snapshot/2/" in path for path in table.read().inputFiles())
    table.upsert(make_batch(("b", 3)), 3)
    assert rows(table.read()) == [("a", 2), ("b", 3), ("c", 1)]
    with force_large_table_paths(spark):
        assert rows(table.read()) == [("a", 2), ("b", 3), ("c", 1)]
    assert rows(initial_df) == [("a", 1), ("b", 1)]
