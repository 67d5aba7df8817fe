import os

import pytest
from pyspark.sql import SparkSession

from tests.building import make_reading, write_tables
from tests.comparing import collect_sorted_rows
from tests.odd_tables import generate_edge_case_tables


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession in a time zone with daylight saving, to expose any time zone dependence."""
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .config("spark.driver.memory", "4g")
        # Tests run many tiny queries, for which the JVM's optimising JIT compiler costs more time than it saves.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to the smallest dataset: thirty sensors during the morning rush hour."""
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to a dataset with enough readings to evaluate a model."""
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Path to the largest dataset."""
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Path to a dataset of edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Path to a dataset of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def run(spark, tmp_path):
    """Helper that runs a job on counting sensor readings (tuples) and any other tables, returning sorted rows."""

    def run_job(job, pzs_rows: list[tuple], **tables) -> list[tuple]:
        return collect_sorted_rows(
            job(
                spark,
                write_tables(
                    tmp_path,
                    pzs_readings=[make_reading(*row) for row in pzs_rows],
                    **tables,
                ),
            )
        )

    return run_job


@pytest.fixture
def csv_run(tmp_path) -> dict:
    """Job arguments for sensor 182 on small CSV inputs. Sensor 999 has no position; rainfall is missing for 01:00."""
    files = {
        "readings": [
            "182,2014-01-01 01:00:00,2,a,b,c,40",
            "182,2014-01-01 00:00:00,3,a,b,c,50",
            "182,2014-01-01 00:01:00,4,a,b,c,0",
            "182,2014-01-01 00:14:59,1,a,b,c,61",
            "182,2014-01-01 00:15:00,0,a,b,c,-1",
            "182,,5,a,b,c,90",
            "183,2014-01-01 00:00:00,9,a,b,c,70",
            "999,2014-01-01 00:00:00,9,a,b,c,70",
        ],
        "positions": ["182,52.5,13.4", "183,52.6,13.5"],
        "temperature": [
            "Datum,Wert,x",
            "2014-01-01 00:00:00,1.5,1",
            "2014-01-01 01:00:00,1.0,1",
        ],
        "rainfall": [
            "x,Wert,Datum",
            "1,0.2,2014-01-01 00:00:00",
            "1,0.0,2014-01-01 02:00:00",
        ],
    }
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    paths = {f"{name}_path": str(tmp_path / f"{name}.csv") for name in files}
    return paths | {
        "sensor_type": "PZS",
        "target": str(tmp_path / "out"),
        "interval_minutes": 15,
        "sensor_id": 182,
    }
