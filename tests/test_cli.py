import pytest

from roadloom.catalog import STREAM_JOBS, TABLE_JOBS
from roadloom.cli import main
from tests.building import make_reading, write_table
from tests.comparing import read_folder_lines, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


def build_features_command(csv_run: dict) -> list[str]:
    arg_names = (
        "readings_path",
        "sensor_type",
        "target",
        "interval_minutes",
        "positions_path",
        "temperature_path",
    )
    return [
        "features",
        *(str(csv_run[name]) for name in (*arg_names, "rainfall_path", "sensor_id")),
    ]


def test_features_command_also_writes_libsvm_output(csv_run, tmp_path):
    main(
        [*build_features_command(csv_run), "--strict", "--libsvm", "--jam-limit", "45"]
    )
    assert len(read_folder_lines(tmp_path / "out/sensor_PZS_182")) == 3
    assert read_folder_lines(tmp_path / "out/sensor_PZS_182.libsvm")[2] == (
        "1 1:182 2:1388538000000 3:2.0 4:40.0 7:52.5 8:13.4 9:7"
    )


def test_invalid_argument_exits_with_error_message(csv_run, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(build_features_command(csv_run | {"interval_minutes": 60}))
    assert "interval in minutes" in capsys.readouterr().err


def test_archive_prints_manifest(csv_run, tmp_path, capsys):
    main(
        [
            "archive",
            csv_run["readings_path"],
            csv_run["readings_path"],
            str(tmp_path / "archive"),
        ]
    )
    assert "|PZS        |2014-01-01|7       |3      |28  " in capsys.readouterr().out


def test_run_writes_output_tables_and_result(spark, odd_dir, tmp_path):
    main(
        [
            "run",
            "reading_lines_load",
            odd_dir,
            f"--output={tmp_path}/lines",
            f"--result={tmp_path}/result",
        ]
    )
    assert list(tmp_path.glob("lines/data/*/destination=quarantine"))
    assert spark.read.parquet(f"{tmp_path}/result").count() > 0


def test_run_rejects_output_option_unused_by_job(odd_dir, tmp_path):
    with pytest.raises(SystemExit):
        main(["run", "sensor_ids", odd_dir, f"--output={tmp_path}"])


def test_settings_are_passed_to_job_as_typed_values(spark, odd_dir, tmp_path):
    main(
        [
            "run",
            "multi_interval_features",
            odd_dir,
            "--set=intervals=5,30",
            f"--result={tmp_path}/result",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result").select("interval_minutes").distinct()
    ) == [(5,), (30,)]


@pytest.mark.parametrize("setting", ["training_end=soon", "training_start=2014-10-01"])
def test_run_rejects_invalid_setting(odd_dir, setting):
    with pytest.raises(SystemExit, match="2"):
        main(["run", "speed_forecast", odd_dir, f"--set={setting}"])


def test_stream_processes_inbox_with_trained_model(odd_dir, tmp_path, capsys):
    write_table(
        tmp_path / "inbox/aba_readings/1.parquet",
        "aba_readings",
        [make_reading(182, "2014-11-01 08:01", 0, 61.5)],
    )
    main(["train-live", odd_dir, f"{tmp_path}/model"])
    main(
        [
            "stream",
            "speed_forecast",
            f"{tmp_path}/inbox",
            f"{tmp_path}/job",
            f"--model={tmp_path}/model",
        ]
    )
    assert "|182      |2014-11-01 08:00:00|61.5 " in capsys.readouterr().out


def test_list_describes_every_job(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(TABLE_JOBS) + len(
        STREAM_JOBS
    )
