"""Tests for reading inputs and storing tables."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from offblock.operators import joins
from offblock.plans.airports import REJECTED_LINES, ingest_airport_csv
from offblock.plans.warehouse import Stage, Warehouse
from offblock.sources import files, schemas, upserts
from offblock.sources.files import CHECKPOINT_DIR_KEY, get_application_folder
from offblock.sources.stored import StoredTable, discard, interim_tables, materialize
from offblock.sources.tables import (
    MissingColumnsError,
    create_literal_table,
    read_table,
    run_sql,
)
from offblock.sources.upserts import UpsertTable
from tests import odd_tables
from tests.comparison import assert_same_rows


def test_read_table_accepts_files_directories_and_globs(spark, tmp_path):
    for line_id in (1, 2):
        odd_tables.write_table(
            tmp_path / f"{line_id}.parquet", "airport_lines", [{"line_id": line_id}]
        )
    counts = {"1.parquet": 1, "": 2, "[2-9].parquet": 1}
    assert {
        p: read_table(spark, f"{tmp_path}/{p}", schemas.AIRPORT_LINES).count()
        for p in counts
    } == counts


def test_read_table_reports_missing_columns(spark, odd_dir):
    with pytest.raises(MissingColumnsError, match="model_name, score"):
        read_table(spark, f"{odd_dir}/flights.parquet", schemas.PREDICTIONS)


def test_csv_ingestion_matches_lines_table_ingestion(spark, odd_dir, tmp_path):
    lines = [row["line"] for row in odd_tables.build()["airport_lines"]]
    (tmp_path / "first.csv").write_text("\n".join(lines[:5]), encoding="utf-8")
    (tmp_path / "second.csv").write_text("\r\n".join(lines[5:]), encoding="utf-8")
    parsed_df = ingest_airport_csv(spark, odd_dir, csv_path=str(tmp_path))

    rejected_df = Warehouse(spark, odd_dir).stored(REJECTED_LINES).read()
    assert {row.line for row in rejected_df.collect()} == set(lines[-6:])
    assert_same_rows(
        parsed_df.drop("line_id"), ingest_airport_csv(spark, odd_dir).drop("line_id")
    )
    expected = (
        "1",
        "NA",
        " padded ",
        'a, "quoted" name',
        "007",
        None,
        "back\\slash",
        "Ōsaka",
        '"',
        None,
    )
    assert parsed_df.where("id = '1'").first()[1:11] == expected


def test_run_sql_resolves_dataframes_by_name_without_leaking_views(spark):
    statement = "WITH big AS (SELECT id FROM numbers WHERE id > 2) SELECT '{x}', sum(id) FROM big; "
    assert run_sql(spark, statement, {"numbers": spark.range(5)}).collect() == [
        ("{x}", 7)
    ]
    assert not spark.catalog.tableExists("numbers")


def test_write_overwrites_all_existing_partitions(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/table")
    for start in (0, 5):
        table.write(
            spark.range(start, start + 2).selectExpr("id AS part", "id"),
            partition_by=["part"],
        )
    assert sorted(table.read().collect()) == [(5, 5), (6, 6)]


def test_failed_audit_leaves_previous_version_readable(spark, tmp_path):
    def fail_audit(_df):
        raise RuntimeError("refused")

    table = StoredTable(spark, f"{tmp_path}/table")
    with pytest.raises(RuntimeError, match="refused"):
        table.write(spark.range(1), audit=fail_audit)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(3))
    with pytest.raises(RuntimeError, match="refused"):
        table.write(spark.range(5), audit=fail_audit)
    assert table.read().count() == 3


def test_version_cleanup_retains_recent_and_unowned_versions(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/table")
    unowned_path = tmp_path / "table" / table.write(spark.range(1)).version
    files._owned_folders.remove(str(unowned_path))
    version_dfs = [
        table.read(table.write(spark.range(num_rows))) for num_rows in range(2, 7)
    ]
    assert [df.count() for df in version_dfs[-3:]] == [4, 5, 6]
    assert (
        unowned_path.exists() and len(list(unowned_path.parent.glob("version-*"))) == 4
    )


@pytest.mark.parametrize("pattern", ["*/*.parquet", "_receipt-1.json"])
def test_truncated_file_invalidates_table(spark, tmp_path, pattern):
    table = StoredTable(spark, f"{tmp_path}/table")
    table.write(spark.range(3))
    file_path = next(Path(table.path).glob(pattern))
    file_path.write_bytes(file_path.read_bytes()[:20])
    assert table.receipt(recheck=True) is None


JANUARY = date(1970, 1, 1)
MARCH = date(1970, 3, 2)


def add(table: UpsertTable, batch: int, counts: dict) -> None:
    rows = [{"day": day, "n": n} for day, n in counts.items()]
    updates_df = create_literal_table(table.spark, rows, "day date, n long")
    table.merge(
        batch, updates_df, lambda df: df.groupBy("day").agg(F.sum("n").alias("n"))
    )


@pytest.fixture
def totals(spark, tmp_path):
    table = UpsertTable(spark, f"{tmp_path}/totals", ["day"], col("day"))
    add(table, 0, {JANUARY: 1, MARCH: 1})
    add(table, 1, {MARCH: 2})
    return table


def test_upsert_is_incremental_and_idempotent(spark, totals):
    add(totals, 1, {MARCH: 2})
    assert dict(totals.read().collect()) == {JANUARY: 1, MARCH: 3}
    assert [spark.read.parquet(folder).count() for folder in totals.live_folders()] == [
        2,
        1,
    ]


def test_upsert_can_be_retried_after_interrupted_commit(totals):
    Path(totals.path, "_state-1.json").write_text('{"period_days": 30, "bat')
    assert dict(totals.read().collect()) == {JANUARY: 1, MARCH: 1}
    add(totals, 1, {MARCH: 2})
    assert dict(totals.read().collect()) == {JANUARY: 1, MARCH: 3}


def test_upsert_table_preserves_original_period_length(spark, totals):
    add(
        UpsertTable(spark, totals.path, ["day"], col("day"), period_days=7),
        2,
        {MARCH: 1},
    )
    assert totals.read().where("day = '1970-03-02'").collect() == [(MARCH, 4)]


def test_compaction_skips_large_layer_and_removes_superseded_layers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "COMPACTED_LAYERS", 2)
    table = UpsertTable(spark, str(tmp_path), ["day"], col("day"))
    table.upsert(
        0, spark.range(20_000).selectExpr("date_from_unix_date(id) AS day", "id AS n")
    )
    (large_layer,), seen_layers = table.live_folders(), set()
    for batch in range(1, 5):
        add(table, batch, {JANUARY: 1})
        seen_layers |= set(tmp_path.glob("layer-*"))
    assert (
        table.read().count() == 20_000
        and table.read().where("day = '1970-01-01'").first().n == 4
    )
    assert table.live_folders()[0] == large_layer and len(table.live_folders()) == 2
    assert len(seen_layers) == 8 and len(list(tmp_path.glob("layer-*"))) == 4


def test_only_small_lookups_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    for num_rows, strategy in {10: "BroadcastHashJoin", 11: "SortMergeJoin"}.items():
        joined_df = spark.range(100).join(
            joins.checked_lookup(spark.range(num_rows)), "id"
        )
        assert strategy in joined_df._jdf.queryExecution().executedPlan().toString()
        assert joined_df.count() == num_rows


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        applicationId="app",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_application_folder_requires_shared_storage_on_cluster():
    cluster_session = make_fake_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    assert get_application_folder(cluster_session) == "hdfs:///shared/offblock/app"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_application_folder(make_fake_session("yarn", {}))
    local_session = make_fake_session("local[2]", {})
    assert get_application_folder(local_session) == get_application_folder(
        local_session
    )


@pytest.fixture
def new_working_tables(spark):
    """Return a function that lists the name prefixes of interim tables the test has left on disk."""
    folder = Path(get_application_folder(spark).removeprefix("file:"))
    existing_paths = set(folder.glob("*"))
    return lambda: sorted(
        path.name.rpartition("-")[0] for path in set(folder.glob("*")) - existing_paths
    )


def test_interim_tables_are_deleted_unless_retained(spark, new_working_tables):
    existing_df = materialize(spark.range(3), "earlier")
    with interim_tables(spark) as retain_outer:
        with interim_tables(spark) as retain_inner:
            step_df = retain_inner(
                materialize(
                    existing_df.join(joins.checked_lookup(existing_df), "id"), "step"
                )
            )
        assert new_working_tables() == ["earlier", "step"]
        result_df = retain_outer(materialize(step_df, "result"))
    assert new_working_tables() == ["earlier", "result"]
    discard(existing_df)
    assert new_working_tables() == ["result"] and result_df.count() == 3


def test_cleanup_after_failure_deletes_only_interim_tables(
    spark, tmp_path, new_working_tables
):
    spark.range(3).write.parquet(f"{tmp_path}/input")
    input_df = spark.read.parquet(f"{tmp_path}/input")
    with pytest.raises(KeyError), interim_tables(spark):
        materialize(input_df, "step")
        discard(input_df)
    assert new_working_tables() == [] and input_df.count() == 3


def test_stage_cleans_up_interim_tables(spark, odd_dir, tmp_path, new_working_tables):
    warehouse = Warehouse(spark, odd_dir, str(tmp_path))
    stage = Stage("copy", joins.checked_lookup, ("airports",), lookup=True)
    assert warehouse.table(stage).count() == warehouse.raw("airports").count()
    assert new_working_tables() == []
