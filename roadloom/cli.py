"""Command-line interface. Use ``roadloom list`` for available jobs and ``roadloom <command> --help`` for usage."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from roadloom.catalog import STREAM_JOBS, TABLE_JOBS
from roadloom.domain import JAM_SPEED_THRESHOLD, validate_jam_limit
from roadloom.features.table import PREVIEW_ROWS
from roadloom.models.learning import TRAINING_END
from roadloom.models.live_speed import train_live_model
from roadloom.plans.archive import ReadingsArchive
from roadloom.plans.feature_job import output_name, run_feature_job
from roadloom.plans.libsvm import write_libsvm
from roadloom.session import get_session
from roadloom.sources.csv_files import INPUTS, CsvOptions
from roadloom.sources.tables import Tables
from roadloom.streaming.forecast import LiveSpeedForecast
from roadloom.streaming.inbox import Inbox
from roadloom.streaming.segments import LiveFeatures

_NO_DEFAULT = (None, inspect.Parameter.empty)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On invalid arguments, print an error and exit with status 2."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.error(str(error))


def _run_features_command(options: Namespace) -> None:
    """Build features from CSV readings, positions and weather for one or all sensors and write them as text."""
    validate_jam_limit(options.jam_limit)
    features_df = run_feature_job(
        get_session(),
        options.readings,
        options.sensor_type,
        options.target,
        options.interval_minutes,
        options.positions,
        options.temperature,
        options.rainfall,
        options.sensor_id,
        preview_rows=options.preview,
        csv=CsvOptions(options.strict, options.multiline),
    )
    if options.libsvm:
        name = output_name(options.sensor_type, options.sensor_id)
        write_libsvm(features_df, f"{options.target}/{name}", options.jam_limit)


def _run_archive_command(options: Namespace) -> None:
    """Add whole days of CSV readings to the typed archive and show its manifest."""
    archive = ReadingsArchive(get_session(), options.target)
    archive.store_csv(
        options.pzs, options.aba, CsvOptions(options.strict, options.multiline)
    )
    archive.manifest().orderBy("day", "sensor_type", ascending=False).show(
        truncate=False
    )


def _run_batch_command(options: Namespace) -> None:
    """Run a batch job on a folder of input tables."""
    job = TABLE_JOBS[options.job]
    job_kwargs = dict(_parse_setting(job, setting) for setting in options.set)
    if options.output:
        if "output" not in inspect.signature(job).parameters:
            raise ValueError(
                f"{options.job} stores nothing of its own; use --result to keep its rows"
            )
        job_kwargs["output"] = options.output
    result_df = job(get_session(), options.tables, **job_kwargs)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(truncate=False)


def _run_train_live_command(options: Namespace) -> None:
    """Train and save the model used by the speed_forecast stream."""
    train_live_model(
        Tables(get_session(), options.tables).aba, options.model, options.until
    )


def _run_stream_command(options: Namespace) -> None:
    """Start or resume a streaming job. Without --every, process the available data, show the result and exit."""
    job_class = STREAM_JOBS[options.job]
    job_kwargs = dict(_parse_setting(job_class, setting) for setting in options.set)
    spark = get_session()
    if job_class is LiveFeatures:
        job_kwargs |= {"tables": Tables(spark, _get_required_option(options, "tables"))}
    elif job_class is LiveSpeedForecast:
        job_kwargs |= {"model_path": _get_required_option(options, "model")}
    job = job_class(spark, options.root, **job_kwargs)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job.start(
        Inbox(spark, options.inbox, options.max_files), **trigger
    ).awaitTermination()
    job.result().show(truncate=False)


def _run_list_command(_options: Namespace) -> None:
    """List the batch and streaming jobs with their descriptions and the settings that --set can override."""
    for command, jobs in (("run", TABLE_JOBS), ("stream", STREAM_JOBS)):
        for name, job in jobs.items():
            settings = "".join(f" [{setting}]" for setting in _get_job_defaults(job))
            print(f"{command} {name}{settings}: {inspect.getdoc(job).splitlines()[0]}")


def _get_job_defaults(job: Callable) -> dict[str, object]:
    """Return a job's default parameter values by name, excluding defaults of ``None``."""
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default not in _NO_DEFAULT
    }


def _parse_setting(job: Callable, setting: str) -> tuple[str, object]:
    name, _, value = setting.partition("=")
    defaults = _get_job_defaults(job)
    if name not in defaults:
        raise ValueError(
            f"there is no setting {name!r}; this job has: {', '.join(defaults) or 'none'}"
        )
    return name, _parse_as_default_type(defaults[name], value)


def _parse_as_default_type(default: object, text: str) -> object:
    if isinstance(default, tuple):
        return tuple(
            _parse_as_default_type(default[0], part) for part in text.split(",")
        )
    return (
        type(default).fromisoformat(text)
        if isinstance(default, date)
        else type(default)(text)
    )


def _get_required_option(options: Namespace, name: str) -> str:
    if not getattr(options, name):
        raise ValueError(f"{options.job} needs --{name}")
    return getattr(options, name)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="roadloom", description="Prepare road-sensor data for traffic forecasting."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, *parents: ArgumentParser) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    csv = ArgumentParser(add_help=False)
    csv.add_argument(
        "--strict",
        action="store_true",
        help="fail on a value that doesn't parse, instead of using null",
    )
    csv.add_argument(
        "--multiline",
        action="append",
        choices=INPUTS,
        default=list(CsvOptions().multiline),
        help="allow line breaks in the quoted fields of this input; those of the positions always may have them",
    )

    settings = ArgumentParser(add_help=False)
    settings.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting of the job; lists take commas",
    )

    features = add_command("features", _run_features_command, csv)
    features.add_argument(
        "readings", help="CSV readings: a file, a folder or a wildcard pattern"
    )
    features.add_argument("sensor_type", help="PZS or ABA")
    features.add_argument(
        "target", help="the folder in which the output folder is made"
    )
    features.add_argument(
        "interval_minutes", type=int, help="the length of a time segment, 1 to 59"
    )
    features.add_argument("positions", help="CSV positions")
    features.add_argument("temperature", help="CSV with the columns Datum and Wert")
    features.add_argument("rainfall", help="CSV with the columns Datum and Wert")
    features.add_argument(
        "sensor_id", type=int, nargs="?", help="182 to 1222; without it, all sensors"
    )
    features.add_argument(
        "--preview",
        type=int,
        default=PREVIEW_ROWS,
        metavar="ROWS",
        help="rows to print",
    )
    features.add_argument(
        "--libsvm",
        action="store_true",
        help="also write the rows as LIBSVM text with a jam label",
    )
    features.add_argument(
        "--jam-limit",
        type=float,
        default=JAM_SPEED_THRESHOLD,
        help="km/h below which that label is 1",
    )

    archive = add_command("archive", _run_archive_command, csv)
    archive.add_argument("pzs", help="CSV readings of the counting sensors")
    archive.add_argument("aba", help="CSV readings of the speed-only sensors")
    archive.add_argument("target", help="the archive's folder")

    run = add_command("run", _run_batch_command, settings)
    run.add_argument("job", choices=TABLE_JOBS, metavar="job")
    run.add_argument("tables", help="the folder of the input tables")
    run.add_argument(
        "--output",
        help="where a job keeps its tables, exports or model; otherwise they are temporary",
    )
    run.add_argument(
        "--result",
        help="a new Parquet folder for the job's rows; otherwise the first are printed",
    )

    train_live = add_command("train-live", _run_train_live_command)
    train_live.add_argument("tables", help="the folder of the input tables")
    train_live.add_argument("model", help="a new folder for the model")
    train_live.add_argument(
        "--until",
        type=datetime.fromisoformat,
        default=TRAINING_END,
        help="end of the training",
    )

    stream = add_command("stream", _run_stream_command, settings)
    stream.add_argument("job", choices=STREAM_JOBS, metavar="job")
    stream.add_argument(
        "inbox",
        help="the folder with one subfolder of Parquet deliveries per input table",
    )
    stream.add_argument(
        "root", help="the folder for the job's tables and saved progress"
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '15 minutes' or the like",
    )
    stream.add_argument(
        "--max-files", type=int, help="the most files to take into one batch"
    )
    stream.add_argument(
        "--tables",
        help="for segment_features: the folder with the positions and the weather",
    )
    stream.add_argument(
        "--model", help="for speed_forecast: the folder that train-live wrote"
    )

    add_command("list", _run_list_command)
    return parser
