import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    EMPTY_TABLES,
    FORCE_SHUFFLE_CONF,
    assert_scalable_plan,
    get_physical_plan,
    write_tables,
)
from tillmark import Warehouse, build_session
from tillmark.files import Folder
from tillmark.schemas import STORED_TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.tillmark.buckets": "3",
            "spark.driver.memory": "4g",
            # On tables this small, the optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
                " -XX:+UseParallelGC -XX:+UseTransparentHugePages"
                " -Djdk.lang.Process.launchMechanism=VFORK"
            ),
            # Without its native library, Hadoop spawns a process for every file it creates.
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            # Share one class loader across sessions so they reuse Spark's generated code.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Limit UI history: retaining tens of thousands of jobs is slow and unnecessary.
            "spark.sql.ui.retainedExecutions": "20",
            "spark.ui.retainedJobs": "50",
            "spark.ui.retainedStages": "50",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with DST to verify that results do not depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def spread_out(configure):
    configure(FORCE_SHUFFLE_CONF)


@pytest.fixture(scope="module")
def scalable_plans_only(spark):
    """Fail a test if any DataFrame it writes or collects has a non-scalable physical plan."""
    df_class = type(spark.range(0))

    def with_plan_check(method):
        def wrapper(df, *args):
            assert_scalable_plan(df)
            return method(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(with_plan_check(df_class.write.fget)))
        patch.setattr(df_class, "collect", with_plan_check(df_class.collect))
        patch.setattr(df_class, "toArrow", with_plan_check(df_class.toArrow))
        yield


@pytest.fixture
def written_plans(spark, monkeypatch, configure):
    """Capture the physical plan of every write in the test, including intermediate tables."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    df_class, plans = type(spark.range(0)), []
    get_writer = df_class.write.fget

    def record_plan(df):
        plans.append(get_physical_plan(df))
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(record_plan))
    return plans


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in STORED_TABLES}
    )


@pytest.fixture
def warehouse_of(spark, tmp_path):
    """Return a factory that builds a warehouse from the given tables; all others are empty."""

    def make_warehouse(**tables):
        source_dir = write_tables(tmp_path / "source", **EMPTY_TABLES | tables)
        return Warehouse(spark, tmp_path / "warehouse", source_dir)

    return make_warehouse


@pytest.fixture
def awkward_warehouse(spark, tmp_path, awkward_dir):
    return Warehouse(spark, tmp_path / "warehouse", awkward_dir)


@pytest.fixture
def stopped_before_commit(monkeypatch):
    """Return a context manager that fails a job after it writes files but before it commits."""

    @contextmanager
    def fail_before_commit():
        def raise_interrupted(*_):
            raise InterruptedError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Folder, "create_text", raise_interrupted)
            yield

    return fail_before_commit
