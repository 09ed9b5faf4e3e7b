"""Resumable batch pipeline from the raw tables to the analysis table."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from offblock.concurrency import map_concurrently
from offblock.plans.clean import CLEAN, packed_features
from offblock.plans.features import ANALYSIS
from offblock.plans.flights import FLIGHTS
from offblock.plans.joined import JOINED, packed_joined
from offblock.plans.warehouse import Stage, Warehouse
from offblock.plans.weather import WEATHER
from offblock.sources.files import allocate_scratch_folder
from offblock.sources.tables import create_literal_table


class Step(NamedTuple):
    """A pipeline stage and the transform that formats its job's output."""

    stage: Stage
    present: Callable[[DataFrame], DataFrame] = lambda df: df


STEPS = {
    "ingest_flights": Step(FLIGHTS),
    "ingest_weather": Step(WEATHER),
    "build_joined_table": Step(JOINED, packed_joined),
    "build_clean_table": Step(CLEAN, packed_features),
    "build_analysis_table": Step(ANALYSIS, packed_features),
}


def run_stages(
    warehouse: Warehouse, rebuild_from: str | None = None, stop_after: str | None = None
) -> DataFrame:
    """Run the steps in order, skipping completed ones, and return one summary row per step.

    ``rebuild_from`` invalidates that step's table and all later ones up front, so that a
    run that fails midway cannot leave a stale table marked as current.
    """
    step_names = list(STEPS)
    for name in filter(None, (rebuild_from, stop_after)):
        if name not in STEPS:
            raise ValueError(
                f"unknown stage {name!r}; choose from {', '.join(step_names)}"
            )
    map_concurrently(warehouse.spark, warehouse.raw, sorted(ANALYSIS.raw_inputs))
    if rebuild_from:
        for name in step_names[step_names.index(rebuild_from) :]:
            warehouse.stored(STEPS[name].stage.name).invalidate()

    summary_rows = []
    for stage_number, (name, step) in enumerate(STEPS.items(), start=1):
        reused = warehouse.receipt(step.stage, recheck=True) is not None
        output_df = step.present(warehouse.table(step.stage))
        summary_rows.append(
            {
                "stage": name,
                "stage_number": stage_number,
                "row_count": warehouse.receipt(step.stage).rows,
                "column_count": len(output_df.columns),
                "reused": reused,
            }
        )
        if name == stop_after:
            break
    schema = "stage string, stage_number int, row_count bigint, column_count int, reused boolean"
    return create_literal_table(warehouse.spark, summary_rows, schema)


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: run in an empty folder, stop after the join, then resume to completion."""
    folder = allocate_scratch_folder(spark, "stages")
    run_stages(Warehouse(spark, data_dir, folder), stop_after="build_joined_table")
    return run_stages(Warehouse(spark, data_dir, folder))
