import os
from pathlib import Path

import pytest

from tests import awkward_data
from vacantia.operators.skew import ROWS_PER_TASK_SETTING
from vacantia.scratch import unique_name
from vacantia.session import build_session, temporary_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a non-UTC zone with DST, as results must not depend on the time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.ui.showConsoleProgress": "false",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder(tmp_path_factory):
    """Return a path resolver for shared datasets and the generated ``awkward`` and ``empty``."""
    generated_dirs = {
        name: tmp_path_factory.mktemp(name) for name in ("awkward", "empty")
    }
    awkward_data.write_tables(generated_dirs["awkward"])
    awkward_data.write_tables(generated_dirs["empty"], empty=True)

    def resolve_data_dir(name):
        if name not in generated_dirs and "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
            )
        path = generated_dirs.get(name) or Path(os.environ["TEST_DATA_DIR"]) / name
        if name == "odd" and not path.exists():
            pytest.skip("The optional data set 'odd' is not installed.")
        return str(path)

    return resolve_data_dir


@pytest.fixture(params=["one task", "spread out"])
def either_path(request, spark):
    """Run a test twice: normally, and with a low rows-per-task limit to trigger skew handling."""
    rows_per_task = "1000000" if request.param == "one task" else "25"
    with temporary_settings(spark, {ROWS_PER_TASK_SETTING: rows_per_task}):
        yield


@pytest.fixture
def stages_of(spark):
    """Return a function that runs an action and collects Spark's metrics for each of its stages."""
    sc = spark.sparkContext

    def collect_stage_metrics(action):
        job_group = unique_name("counted")
        tracker = sc.statusTracker()
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        return [
            sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            for stage_id in stage_ids
        ]

    return collect_stage_metrics


@pytest.fixture
def executed_plans(spark):
    """Return a function that runs an action and captures its SQL physical plans as one string."""
    store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        count = store.executionsCount()
        return store.executionsList(count - 1, 1).head().executionId() if count else -1

    def capture_plans(action):
        first_id = get_last_execution_id() + 1
        with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
            action()
        executions = (
            store.execution(i) for i in range(first_id, get_last_execution_id() + 1)
        )
        return "\n".join(
            e.get().physicalPlanDescription() for e in executions if e.isDefined()
        )

    return capture_plans
