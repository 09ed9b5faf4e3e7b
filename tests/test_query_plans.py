"""Physical plan properties that determine whether a job scales."""

import re

import pytest

from offblock.plans.catalog import JOBS
from offblock.plans.clean import CLEAN
from offblock.plans.features import analysis_rows, model_rows, with_recent_weather
from offblock.plans.flights import FLIGHTS
from offblock.plans.training import load_training_sets
from offblock.plans.warehouse import Warehouse
from offblock.plans.weather import WEATHER

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "SinglePartition",
)


def capture_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("finish", [model_rows, analysis_rows])
def test_end_to_end_plan_uses_only_scalable_operators(
    spark, odd_dir, tmp_path, capsys, finish
):
    plan = capture_query_plan(
        finish(Warehouse(spark, odd_dir, str(tmp_path)).view(CLEAN)), capsys
    )
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


def test_weather_uses_predicate_pushdown_and_partial_deduplication_before_shuffle(
    spark, odd_dir, tmp_path, capsys
):
    plan = capture_query_plan(
        Warehouse(spark, odd_dir, str(tmp_path)).view(WEATHER), capsys
    )
    assert "EqualTo(source,7)" in plan and "rem:string" not in plan
    assert "row_number(), 1, Partial" in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_deduplication_allows_column_pruning(spark, odd_dir, tmp_path, capsys):
    plan = capture_query_plan(
        Warehouse(spark, odd_dir, str(tmp_path)).view(FLIGHTS).select("origin"), capsys
    )
    assert "ReadSchema: struct<flight_id:bigint,origin:string>" in plan
    assert "row_number(), 1, Partial" in plan


def test_split_prunes_year_partitions(spark, odd_dir, capsys):
    plan = capture_query_plan(
        load_training_sets(Warehouse(spark, odd_dir)).validation, capsys
    )
    assert re.search(r"PartitionFilters: .*year#\d+ < 2020", plan)


@pytest.mark.parametrize("fill", [with_recent_weather, analysis_rows])
def test_full_flight_rows_are_shuffled_once_for_origin_and_destination_weather(
    spark, odd_dir, capsys, fill
):
    plan = capture_query_plan(
        fill(Warehouse(spark, odd_dir).table(CLEAN).where("year IS NOT NULL")), capsys
    )
    shuffle_inputs = re.findall(r"\(\d+\) Exchange\nInput (.*)", plan)
    assert sum("origin_city_name" in columns for columns in shuffle_inputs) == 1


def test_baselines_score_both_splits_in_one_scan(spark, odd_dir, capsys):
    plan = capture_query_plan(JOBS["baseline_comparison"](spark, odd_dir), capsys)
    assert len(re.findall(r"\(\d+\) Scan parquet", plan)) == 1
