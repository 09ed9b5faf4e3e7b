"""Test that intermediate tables store only data that is expensive to recompute."""

from offblock import domain
from offblock.plans import conditions
from offblock.sources.stored import materialize


def test_imputation_materializes_only_compressed_weather_and_keys(
    spark, monkeypatch, odd_dir
):
    tables = []

    def materialize_spy(*args, **kwargs):
        tables.append(materialize(*args, **kwargs))
        return tables[-1]

    monkeypatch.setattr(conditions, "materialize", materialize_spy)
    imputed = conditions.impute_weather_by_model(spark, odd_dir)
    (table,) = tables
    assert table.columns == [
        "flight_id",
        "year",
        "side",
        "airport",
        "second",
        *domain.WEATHER_FEATURES,
    ]
    assert all(path.endswith(".zstd.parquet") for path in table.inputFiles())
    assert imputed.count() == table.count() > 0
