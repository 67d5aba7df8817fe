"""End-to-end tests for the feature job, from CSV input to text output, on data small enough to verify by hand."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id

from roadloom.features.table import build_features, build_features_per_interval
from roadloom.plans.feature_job import run_feature_job
from roadloom.session import setting
from roadloom.sources.csv_files import (
    CsvOptions,
    read_positions,
    read_readings,
    read_weather_series,
    report_malformed_readings,
)
from tests.building import positions, readings, weather
from tests.comparing import read_folder_lines, collect_sorted_rows, snapshot_mtimes

SENSOR_182_LINES = [
    "182,2014-01-01 00:00:00.0,8,55.5,0.2,1.5,52.5,13.4,20",
    "182,2014-01-01 00:15:00.0,0,0.0,0.2,1.5,52.5,13.4,7",
    "182,2014-01-01 01:00:00.0,2,40.0,null,null,52.5,13.4,7",
]


def test_writes_features_for_single_counting_sensor(spark, csv_run, tmp_path, capsys):
    features_df = run_feature_job(spark, **csv_run)
    assert read_folder_lines(tmp_path / "out/sensor_PZS_182") == SENSOR_182_LINES
    assert collect_sorted_rows(features_df)[2] == (
        182,
        "2014-01-01 01:00:00",
        2,
        40.0,
        None,
        None,
        52.5,
        13.4,
        7,
    )
    assert "|182      |2014-01-01 00:15:00|" in capsys.readouterr().out


def test_speed_only_sensor_has_zero_vehicle_count(spark, csv_run, tmp_path):
    features_df = run_feature_job(spark, **csv_run | {"sensor_type": "aba"})
    assert (
        read_folder_lines(tmp_path / "out/sensor_ABA_182")[0]
        == "182,2014-01-01 00:00:00.0,0.0,55.5,0.2,1.5,52.5,13.4,20"
    )
    assert dict(features_df.dtypes)["registration"] == "double"


def test_network_output_is_sorted_by_time_and_sensor_and_requires_positions(
    spark, csv_run, tmp_path
):
    run_feature_job(spark, **csv_run | {"sensor_id": None})
    sensor_183_line = "183,2014-01-01 00:00:00.0,9,70.0,0.2,1.5,52.6,13.5,7"
    assert read_folder_lines(tmp_path / "out/network_PZS") == [
        SENSOR_182_LINES[0],
        sensor_183_line,
        *SENSOR_182_LINES[1:],
    ]


def test_sensor_without_readings_produces_empty_output(spark, csv_run, tmp_path):
    assert run_feature_job(spark, **csv_run | {"sensor_id": 184}).count() == 0
    assert (tmp_path / "out/sensor_PZS_184/_SUCCESS").exists()


def test_existing_output_is_not_overwritten(spark, csv_run, tmp_path):
    run_feature_job(spark, **csv_run)
    mtimes_before = snapshot_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        run_feature_job(spark, **csv_run | {"interval_minutes": 5})
    assert snapshot_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    "change, refusal",
    [
        ({"sensor_type": "XYZ"}, ValueError),
        ({"interval_minutes": 0}, ValueError),
        ({"interval_minutes": 60}, ValueError),
        ({"sensor_id": 181}, ValueError),
        ({"sensor_id": 1223}, ValueError),
        ({"target": ""}, ValueError),
        ({"readings_path": "/no/such/file"}, FileNotFoundError),
        ({"rainfall_path": ""}, FileNotFoundError),
    ],
)
def test_rejects_invalid_arguments_before_writing(
    spark, csv_run, tmp_path, change, refusal
):
    with pytest.raises(refusal):
        run_feature_job(spark, **csv_run | change)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("intervals", [(), (15, 60)])
def test_rejects_invalid_interval_lists(spark, intervals):
    with pytest.raises(ValueError):
        build_features_per_interval(
            readings(spark, []), positions(spark, []), weather(spark), intervals
        )


@pytest.mark.parametrize(
    "temperatures, expected",
    [
        ([1.5], [(7, 50.0, 1.5, 13)]),
        ([1.0, 1.5], [(7, 50.0, 1.0, 13), (7, 50.0, 1.5, 13)]),
        ([1.5, 1.5], [(14, 50.0, 1.5, 27)]),
    ],
    ids=["one", "different ones add a row", "equal ones inflate"],
)
def test_weather_join_fans_out_on_rows_in_same_hour(spark, temperatures, expected):
    timestamps = ["2014-01-01 00:00", "2014-01-01 00:30"]
    features_df = build_features(
        readings(
            spark, [(1, "2014-01-01 00:00", 3, 50.0), (1, "2014-01-01 00:01", 4, 0.0)]
        ),
        positions(spark, [(1, 52.5, 13.4)]),
        weather(spark, zip(timestamps, temperatures), zip(timestamps, [0.2, 0.2])),
    )
    assert (
        collect_sorted_rows(
            features_df.select(
                "registration", "velocity", "temperature", "completeness"
            )
        )
        == expected
    )


def test_malformed_value_is_null_by_default_and_raises_in_strict_mode(spark, tmp_path):
    path = tmp_path / "readings.csv"
    # Synthetic data: the second line has a malformed timestamp.
    path.write_text(
        '182,2014-01-01 00:00:00.5,3,,,"a,""b""",50,extra\n182,yesterday,4,,,,60\n'
    )
    assert collect_sorted_rows(read_readings(spark, str(path), "PZS")) == [
        ("PZS", 182, None, 4, 60.0),
        ("PZS", 182, "2014-01-01 00:00:00.500000", 3, 50.0),
    ]
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_readings(spark, str(path), "PZS", CsvOptions(strict=True)).collect()


def test_positions_allow_multiline_notes_while_readings_stay_splittable(
    spark, tmp_path
):
    path = tmp_path / "positions.csv"
    path.write_text('182,52.5,13.4,"north\n183,1,2"\n')
    assert collect_sorted_rows(read_positions(spark, str(path))) == [(182, 52.5, 13.4)]
    path.write_text("182,2014-01-01 00:00:00,3,a,b,c,50\n" * 100)
    with setting(spark, "spark.sql.files.maxPartitionBytes", 1_000):
        assert (
            read_readings(spark, str(path), "PZS")
            .select(spark_partition_id())
            .distinct()
            .count()
            > 1
        )


def test_strict_positions_allow_extra_fields_but_reject_malformed_values(
    spark, tmp_path
):
    path = tmp_path / "positions.csv"
    strict_options = CsvOptions(strict=True)
    path.write_text("182,52.5,13.4\n183,,13.5,note,more")
    assert collect_sorted_rows(read_positions(spark, str(path), strict_options)) == [
        (182, 52.5, 13.4),
        (183, None, 13.5),
    ]
    path.write_text("182,north,13.4")
    assert collect_sorted_rows(read_positions(spark, str(path))) == [(182, None, 13.4)]
    with pytest.raises(Exception, match="malformed latitude"):
        read_positions(spark, str(path), strict_options).collect()


def test_reports_readings_split_by_embedded_newline(spark, tmp_path, caplog):
    path = tmp_path / "readings.csv"
    multiline_options = CsvOptions(strict=True, multiline=["readings"])
    path.write_text(
        '182,2014-01-01 00:00:00,3,a,b,"torn\napart",50\n183,2014-01-01 00:00:00,3,a,b,"x ""y""",60'
    )
    report_malformed_readings(spark, str(path))
    assert "2 lines" in caplog.text
    with pytest.raises(ValueError, match="unclosed quote"):
        report_malformed_readings(spark, str(path), CsvOptions(strict=True))
    report_malformed_readings(spark, str(path), multiline_options)
    assert collect_sorted_rows(
        read_readings(spark, str(path), "PZS", multiline_options).select("velocity")
    ) == [(50.0,), (60.0,)]


def test_weather_header_requires_both_columns(spark, tmp_path):
    path = tmp_path / "weather.csv"
    path.write_text("Datum,Value\n2014-01-01 00:00:00,1\n")
    with pytest.raises(ValueError, match="lacks Wert"):
        read_weather_series(spark, str(path))
