"""Run change jobs in sequence and capture database snapshots between them."""

from collections.abc import Sequence
from dataclasses import dataclass
from inspect import getmodule

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from skyledger.jobs import changes
from skyledger.jobs.targets import resolve_target_store
from skyledger.operators.snapshots import capture, differences
from skyledger.plans.joins import union_by_name
from skyledger.plans.staging import scratch_space, stage
from skyledger.sources.database import Database, get_table_paths
from skyledger.sources.literals import literal_table
from skyledger.sources.store import Store


@dataclass(frozen=True)
class Capture:
    """Specifies which `datasets` to snapshot as `step_id` once `after` jobs have run."""

    step_id: int
    after: int
    datasets: tuple[int, ...]

    @classmethod
    def parse(cls, text: str) -> "Capture":
        """Parse a command-line argument in the format STEP:AFTER:DATASET,DATASET."""
        step_id, after, datasets = text.split(":")
        return cls(int(step_id), int(after), tuple(map(int, datasets.split(","))))


SINGLE_LEG_JOBS = (
    "board_passengers",
    "take_off_flights",
    "land_flights",
    "disembark_passengers",
)
SINGLE_LEG_CAPTURES = (Capture(600, 2, (14, 21)), Capture(601, 4, (14, 15, 17, 21)))


def run_change_scenario(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests_dir: str | None = None,
    jobs: Sequence[str] = SINGLE_LEG_JOBS,
    captures: Sequence[Capture] = SINGLE_LEG_CAPTURES,
) -> DataFrame:
    """Run change jobs in sequence and return the rows added or removed in each capture.

    Job n publishes its state and outcomes to `target`/n-name, which is the next job's input.
    The target root receives `changes` and `snapshot_rows`, which holds the captures with the
    initial state as their baseline. On the command line, a capture is STEP:AFTER:DATASET,DATASET.
    """
    if unknown_jobs := [
        name for name in jobs if getmodule(vars(changes).get(name)) is not changes
    ]:
        raise ValueError(f"no such change job: {', '.join(unknown_jobs)}")
    if not captures or not all(0 <= spec.after <= len(jobs) for spec in captures):
        raise ValueError(f"name at least one capture, each after 0 to {len(jobs)} jobs")
    store = resolve_target_store(spark, data_dir, target)
    state_dirs = [
        _pin_inputs(spark, data_dir, requests_dir, f"{store.location}/0-start")
    ]
    for job_number, name in enumerate(jobs, start=1):
        state_dirs.append(f"{store.location}/{job_number}-{name}")
        getattr(changes, name)(spark, state_dirs[-2], target=state_dirs[-1])

    def capture_snapshot(spec: Capture, side: str) -> DataFrame:
        db = Database.open(spark, state_dirs[spec.after])
        return capture.snapshot(db, spec.step_id, side, spec.datasets)

    capture_keys = {
        (spec.step_id, dataset) for spec in captures for dataset in spec.datasets
    }
    baseline = Capture(0, 0, tuple({dataset for _, dataset in capture_keys}))
    with scratch_space(spark):
        snapshot_dfs = [
            capture_snapshot(baseline, "expected"),
            *[capture_snapshot(spec, "actual") for spec in captures],
        ]
        snapshots_df = stage(union_by_name(snapshot_dfs))
        capture_keys_df = broadcast(
            literal_table(spark, capture_keys, "step_id bigint, dataset int")
        )
        tables = {
            "snapshot_rows": snapshots_df,
            "changes": differences.snapshot_changes(snapshots_df, capture_keys_df),
        }
        return store.publish(tables).read("changes")


def _pin_inputs(
    spark: SparkSession, data_dir: str, requests_dir: str | None, location: str
) -> str:
    """Return a data directory linking the current state and requests, unaffected by later publishes."""
    db = Database.open(spark, data_dir)
    table_paths = get_table_paths(spark, requests_dir or data_dir)
    Store(spark, location).publish(
        db.all_stored(), link={"requests": table_paths["requests"]}
    )
    return location
