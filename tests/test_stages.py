"""Tests for stored pipeline stages: resuming, rebuilding, auditing and data leakage prevention."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, percentile_approx, unix_seconds, when

from offblock import cli
from offblock.plans import batch
from offblock.plans.catalog import JOBS
from offblock.plans.clean import CLEAN
from offblock.plans.features import ANALYSIS, model_rows
from offblock.plans.flights import DEPARTURE, FLIGHTS
from offblock.plans.joined import JOINED, join_years, joined_flights
from offblock.plans.warehouse import AuditError, Warehouse
from offblock.sources.tables import MissingColumnsError
from tests import odd_tables
from tests.comparison import assert_same_rows


def list_parquet_files(folder) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def test_run_stages_resumes_and_rebuilds(spark, odd_dir, tmp_path):
    warehouse = Warehouse(spark, odd_dir, str(tmp_path))

    def run_and_get_reuse_flags(**kwargs):
        return [row.reused for row in batch.run_stages(warehouse, **kwargs).collect()]

    assert run_and_get_reuse_flags(stop_after="build_joined_table") == [False] * 3
    list_parquet_files(tmp_path / JOINED.name).pop().write_bytes(b"")
    assert run_and_get_reuse_flags() == [True, True, False, False, False]
    assert run_and_get_reuse_flags(
        rebuild_from="build_clean_table", stop_after="build_clean_table"
    ) == [True] * 3 + [False]
    assert run_and_get_reuse_flags() == [True] * 4 + [False]
    assert_same_rows(
        warehouse.table(ANALYSIS), Warehouse(spark, odd_dir).table(ANALYSIS)
    )


def test_all_inputs_are_validated_before_first_stage(spark, odd_dir, tmp_path):
    warehouse = Warehouse(
        spark, odd_dir, str(tmp_path), {"stations": f"{odd_dir}/zones.parquet"}
    )
    with pytest.raises(MissingColumnsError, match="neighbor_call"):
        batch.run_stages(warehouse)
    assert not list_parquet_files(tmp_path)


def test_stage_is_rebuilt_when_raw_files_change(spark, tmp_path):
    for count in (1, 3):
        data_dir = odd_tables.write(
            tmp_path, {"flights": [{"flight_id": n} for n in range(count)]}
        )
        assert Warehouse(spark, data_dir).table(FLIGHTS).count() == count


def test_view_matches_stored_table_without_materializing_flights(
    spark, odd_dir, tmp_path
):
    warehouse = Warehouse(spark, odd_dir, str(tmp_path))
    assert_same_rows(warehouse.view(CLEAN), Warehouse(spark, odd_dir).table(CLEAN))
    assert warehouse.receipt(FLIGHTS) is None


def test_join_fan_out_fails_audit(spark, odd_dir):
    def join_with_duplicates(flights, hourly_weather, *lookups):
        return joined_flights(flights, hourly_weather.union(hourly_weather), *lookups)

    stage = replace(JOINED, name="careless", build=join_with_duplicates)
    warehouse = Warehouse(spark, odd_dir)
    with pytest.raises(AuditError):
        warehouse.rebuild(stage)
    assert warehouse.receipt(stage) is None


def test_small_table_has_one_file_per_year_and_stays_readable_after_rebuild(
    spark, odd_dir, tmp_path
):
    overpartitioned_stage = replace(
        FLIGHTS, build=lambda df: FLIGHTS.build(df).repartition(32)
    )
    warehouse = Warehouse(spark, odd_dir, str(tmp_path))
    original_df = warehouse.table(overpartitioned_stage)
    assert (
        len(list_parquet_files(tmp_path))
        == original_df.select("year").distinct().count()
    )
    assert_same_rows(warehouse.rebuild(overpartitioned_stage), original_df)


def test_yearly_joins_match_joined_table_and_rebuild_independently(
    spark, odd_dir, tmp_path
):
    warehouse = Warehouse(spark, odd_dir)
    join_years(warehouse, str(tmp_path))
    original_files = list_parquet_files(tmp_path)
    all_years_df = join_years(warehouse, str(tmp_path), redo=[2019])
    assert {
        path.parents[1].name for path in original_files ^ list_parquet_files(tmp_path)
    } == {"2019"}
    assert_same_rows(all_years_df, warehouse.table(JOINED))


def test_model_features_do_not_leak_current_or_future_outcomes(spark, odd_dir):
    clean_df = Warehouse(spark, odd_dir).table(CLEAN)
    departure_ts = unix_seconds(DEPARTURE)
    cutoff = clean_df.agg(percentile_approx(departure_ts, 0.5)).first()[0]
    outcomes = ("dep_delay_15", "cancelled")
    flipped = {
        name: when(departure_ts == cutoff, 1 - col(name)).otherwise(col(name))
        for name in outcomes
    }
    as_of_df = model_rows(clean_df.where(departure_ts <= cutoff).withColumns(flipped))
    assert_same_rows(
        as_of_df.drop(*outcomes),
        model_rows(clean_df).where(departure_ts <= cutoff).drop(*outcomes),
    )


def test_cli_list_run_and_sql_commands(spark, odd_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    cli.main(["run", odd_dir, "nearest_station", "--output", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(odd_tables.STATIONS)
    cli.main(["sql", odd_dir, "SELECT count(*) FROM clean", "--tables", "clean"])
    assert "900" in capsys.readouterr().out
