"""Run the flight delay jobs from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from offblock.plans import adhoc, batch
from offblock.plans.airports import AIRPORT_ZONES
from offblock.plans.catalog import JOBS
from offblock.plans.joined import join_year_by_year
from offblock.plans.warehouse import WAREHOUSE_DIR_KEY, Warehouse
from offblock.session import build_session
from offblock.sources import schemas
from offblock.streaming import flights, weather
from offblock.streaming.live import LiveTable, read_parquet_stream

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, job in JOBS.items():
            options = (
                f" [{', '.join(_get_job_parameters(name))}]"
                if _get_job_parameters(name)
                else ""
            )
            print(f"{name:32}{job.__doc__.splitlines()[0]}{options}")
        return
    if arguments.command == "run":
        for name in dict(arguments.set).keys() - _get_job_parameters(arguments.job):
            parser.error(
                f"{arguments.job} has no parameter {name}; the list command shows those it has"
            )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("offblock").setLevel(logging.INFO)
    spark_conf = {WAREHOUSE_DIR_KEY: arguments.warehouse} if arguments.warehouse else {}
    spark = build_session(arguments.master, spark_conf)
    result = arguments.run(Warehouse(spark, arguments.data_dir), arguments)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(MAX_DISPLAY_ROWS)


def _run_job(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    return JOBS[arguments.job](
        warehouse.spark, arguments.data_dir, **dict(arguments.set)
    )


def _get_job_parameters(job: str) -> list[str]:
    return list(inspect.signature(JOBS[job]).parameters)[2:]


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse a NAME=VALUE job parameter. The value is read as JSON, falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _run_stages(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    return batch.run_stages(warehouse, arguments.rebuild_from, arguments.stop_after)


def _run_yearly_join(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    output_dir = f"{warehouse.folder}/joined_by_year"
    return join_year_by_year(
        warehouse.spark, arguments.data_dir, output_dir, arguments.redo
    )


def _run_sql(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    return adhoc.run_query(warehouse, arguments.statement, arguments.tables)


def _run_stream(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    table = _build_live_table(warehouse, arguments.table, arguments.inbox)
    if arguments.every:
        table.follow(arguments.every).awaitTermination()
    return table.catch_up()


def _build_live_table(warehouse: Warehouse, name: str, inbox: str) -> LiveTable:
    table_dir = f"{warehouse.folder}/{name}"
    flight_stream = read_parquet_stream(
        warehouse.spark, f"{inbox}/flights", schemas.FLIGHTS
    )
    if name == "labelled_flights":
        return flights.labelled_flights(flight_stream, table_dir)
    if name == "daily_outcomes":
        return flights.daily_outcomes(flight_stream, table_dir)
    if name == "aircraft_status":
        return flights.aircraft_status(
            flight_stream, warehouse.table(AIRPORT_ZONES), table_dir
        )
    weather_stream = read_parquet_stream(
        warehouse.spark, f"{inbox}/weather", schemas.WEATHER
    )
    return weather.flight_weather(flight_stream, weather_stream, warehouse, table_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="offblock", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    def add_command(
        name: str, description: str, handler, resumable: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("data_dir", help="folder of the raw tables")
        subparser.add_argument(
            "--warehouse", required=resumable, help="folder of the stored tables"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result as Parquet"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.set_defaults(run=handler)
        return subparser

    run_parser = add_command("run", "run one job", _run_job)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="see the list command"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, as JSON or plain text; may be repeated",
    )

    stages_parser = add_command(
        "stages", "build or resume all stage tables", _run_stages, resumable=True
    )
    stages_parser.add_argument("--rebuild-from", choices=batch.STEPS)
    stages_parser.add_argument("--stop-after", choices=batch.STEPS)

    years_parser = add_command(
        "years",
        "join flights and weather year by year",
        _run_yearly_join,
        resumable=True,
    )
    years_parser.add_argument("--redo", type=int, nargs="+", default=[], metavar="YEAR")

    sql_parser = add_command("sql", "run a SQL query over named tables", _run_sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--tables", nargs="+", required=True)

    stream_parser = add_command(
        "stream",
        "keep a table current from arriving files",
        _run_stream,
        resumable=True,
    )
    stream_parser.add_argument(
        "table",
        choices=[
            "labelled_flights",
            "daily_outcomes",
            "aircraft_status",
            "flight_weather",
        ],
    )
    stream_parser.add_argument(
        "inbox", help="folder whose flights/ and weather/ receive Parquet files"
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '5 minutes'"
    )
    return parser
