"""Test the output that jobs publish to target directories, including on failures and reruns."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from skyledger import Store
from skyledger.cli import discover_jobs, main
from skyledger.jobs import analytics, changes, reconciliation
from skyledger.jobs.sql import get_job_sql
from skyledger.plans.staging import discard, scratch_space, shared_folder, stage
from skyledger.sources.folders import Folder
from tests.support.airline import TABLES
from tests.support.tables import (
    assert_same_rows,
    read_published_rows,
    collect_rows,
    run_sql,
    text_order,
    collect_sorted_tuples,
    write_data_dir,
)


def test_publish_overwrites_appends_or_retains_tables(spark, target):
    store = Store(spark, target)
    first_version = store.publish(
        {name: spark.range(1) for name in ("replaced", "grown", "kept")}
    )
    for start in range(1, 6):
        df = spark.range(start, start + 1)
        store.publish({"replaced": df}, append={"grown": df})
    latest_version = Store(spark, target).current()
    assert latest_version.number == 6
    assert collect_sorted_tuples(latest_version.read("replaced")) == [(5,)]
    assert collect_sorted_tuples(latest_version.read("grown")) == [
        (n,) for n in range(6)
    ]
    assert (
        collect_sorted_tuples(latest_version.read("kept"))
        == collect_sorted_tuples(first_version.read("replaced"))
        == [(0,)]
    )


def test_failed_write_publishes_nothing(spark, target):
    store = Store(spark, target)
    store.publish({"good": spark.range(1), "bad": spark.range(1)})
    failing_df = spark.range(3).selectExpr(
        "if(id = 2, raise_error('disk lost'), id) AS id"
    )
    with pytest.raises(Exception, match="disk lost"):
        store.publish({"good": spark.range(5), "bad": failing_df})
    assert store.current().read("good").count() == 1
    assert store.publish({"good": spark.range(5), "bad": spark.range(5)}).number == 2


def test_existing_commit_is_never_overwritten(spark, target):
    folder = Folder(spark, target)
    folder.create_text("commit", "é")
    with pytest.raises(FileExistsError):
        folder.create_text("commit", "other")
    assert folder.read_text("commit") == "é"


@pytest.mark.parametrize("inside", ["", "/", "/tickets.parquet"])
def test_job_rejects_target_inside_input_directory(spark, messy_dir, inside):
    with pytest.raises(ValueError, match="write into the input"):
        changes.purge_free_tickets(spark, messy_dir, messy_dir + inside)


def test_scratch_space_drops_only_its_own_tables(spark):
    outer_df = stage(spark.range(2))
    with scratch_space(spark) as scratch_dir:
        inner_df = stage(spark.range(3))
        assert inner_df.count() == 3
        assert all(Path(scratch_dir).name in file for file in inner_df.inputFiles())
    assert shared_folder(spark) in scratch_dir
    assert not Path(scratch_dir.removeprefix("file:")).exists()
    assert outer_df.count() == 2


def test_only_staged_tables_can_be_discarded(spark):
    staged_df = stage(spark.range(2))
    staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file:")).parent
    discard(spark.read.parquet(str(staging_dir)))
    assert staged_df.count() == 2
    discard(staged_df)
    assert not staging_dir.exists()


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_reconciliation_rerun_overwrites_all_results(
    spark, sample_dir, messy_dir, target
):
    reconciliation.reconcile_snapshots(spark, sample_dir, target)
    reconciliation.reconcile_snapshots(spark, messy_dir, target)
    version = Store(spark, target).current()
    assert len(version.paths) == 6
    for name in version.paths:
        query = get_job_sql("reconcile_snapshots" if name == "score_summary" else name)
        assert_same_rows(
            read_published_rows(version, name), run_sql(messy_dir, query).to_pylist()
        )


@pytest.mark.usefixtures("many_partitions")
def test_manifest_files_are_sorted_by_line_number(spark, messy_dir, target):
    row_count = analytics.export_passenger_manifest(spark, messy_dir, target).count()
    version = Store(spark, target).current()
    assert len(version.read("manifest").inputFiles()) > 1
    line_numbers = [
        row["line_number"] for row in read_published_rows(version, "manifest")
    ]
    assert line_numbers == list(range(1, row_count + 1))


@pytest.mark.usefixtures("many_partitions")
def test_traceable_differences_are_sorted(spark, messy_dir):
    rows = reconciliation.traceable_differences(spark, messy_dir).collect()
    sort_keys = [
        (text_order(row.case_label or ""), row.step_id, row.fingerprint) for row in rows
    ]
    assert sort_keys == sorted(sort_keys)
    assert rows[0].case_label is None


def test_cli_shows_or_saves_result(spark, messy_dir, tmp_path, target, capsys):
    main(["bucket_coverage", "--data-dir", messy_dir])
    assert "num_steps" in capsys.readouterr().out

    output_path = str(tmp_path / "saved")
    main(
        [
            "purge_free_tickets",
            "--data-dir",
            messy_dir,
            "--target",
            target,
            "--save",
            output_path,
        ]
    )
    effects = read_published_rows(Store(spark, target).current(), "effects")
    assert_same_rows(collect_rows(spark.read.parquet(output_path)), effects)


def test_cli_parses_numeric_and_list_options(spark, tmp_path):
    def run_job(job, *options):
        main([job, "--data-dir", input_dir, "--save", str(tmp_path / job), *options])
        return collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / job)), "flight_id"
        )

    input_dir = write_data_dir(tmp_path / "airline", TABLES)
    assert run_job("next_flight_actions", "--k", "1") == [("K_1",)]
    search_options = (
        "--route-patterns",
        "LO%",
        "north",
        "--min-speed",
        "300",
        "--latest",
        "90000",
    )
    assert run_job("search_flights", *search_options) == [("K_2",), ("K_3",)]


def test_job_with_target_cleans_up_staged_tables(spark, messy_dir, target):
    def list_staged_paths():
        return set(Path(shared_folder(spark).removeprefix("file:")).glob("skyledger-*"))

    paths_before = list_staged_paths()
    analytics.linked_flight_groups(spark, messy_dir, target)
    assert list_staged_paths() == paths_before


def test_cli_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in discover_jobs().items()
    )
