"""Incremental upserts into plain Parquet, where each numbered batch writes only its changed rows."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    floor,
    lit,
    octet_length,
    unix_date,
)
from pyspark.sql.types import StructType

from offblock.operators.cleaning import first_per_key
from offblock.operators.joins import broadcast_if_small
from offblock.operators.layout import union_all
from offblock.sources.files import (
    SharedPath,
    remove_owned_folder,
    allocate_unique_folder,
)

PERIOD_DAYS = 30
NO_BATCH = -1
# Compact once there are this many recent layers, none much larger than all newer ones combined.
COMPACTED_LAYERS = 8


@dataclass(frozen=True)
class _TableSnapshot:
    """Table state after a batch. ``layers`` maps layer names to sizes in bytes, oldest first."""

    period_days: int
    batch: int = NO_BATCH
    label: int = NO_BATCH
    slot: int = 1
    schema: dict | None = None
    layers: dict[str, int] = field(default_factory=dict)


class UpsertTable:
    """A merge-on-read table where each batch adds a layer that supersedes rows with the same ``keys``.

    Without keys, the table is append-only. Layers are clustered by periods of ``day`` so lookups can
    skip irrelevant periods, and size-tiered compaction keeps write amplification low.

    A layer is committed once a state file references it. Commits alternate between two state files,
    so the last complete snapshot stays readable after a crash. Replays of committed batches are
    skipped, which makes ``foreachBatch`` exactly-once. Concurrent writers are not supported.

    Layers replaced by compaction are retained for active readers until the next compaction, which
    deletes those written by this process. To clean up layers from earlier runs, see ``live_folders``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        day: Column | None = None,
        period_days: int = PERIOD_DAYS,
    ):
        self.spark = spark
        self.path = path
        self._keys = list(keys)
        self._day = lit(None).cast("date") if day is None else day
        self._initial = _TableSnapshot(period_days)
        self._slots = [
            SharedPath(spark, f"{path}/_state-{slot}.json") for slot in (0, 1)
        ]
        self._compacted: list[str] = []

    def upsert(self, batch: int, rows: DataFrame, label: int = NO_BATCH) -> None:
        """Upsert ``rows``, which must be unique per key. ``label`` is a caller-defined progress marker."""
        snapshot = self._state()
        if batch <= snapshot.batch:
            return
        layers = snapshot.layers | self._write(snapshot, rows)
        schema = rows.schema.jsonValue()
        snapshot = self._commit(
            replace(snapshot, batch=batch, label=label, schema=schema, layers=layers)
        )
        layers_to_compact = _select_layers_to_compact(snapshot.layers)
        if len(layers_to_compact) >= COMPACTED_LAYERS:
            self._compact(snapshot, layers_to_compact)

    def merge(
        self,
        batch: int,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Union the changes with the existing rows for their keys, apply ``merge_fn`` and upsert the result."""
        if batch > self.last_batch():
            existing_df = self.matching(changes_df.select(*self._keys), like=changes_df)
            self.upsert(batch, merge_fn(changes_df.unionByName(existing_df)))

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        snapshot = self._state()
        if not snapshot.schema:
            raise FileNotFoundError(f"no batch has been merged into {self.path}")
        return self._current(snapshot, list(snapshot.layers))

    def matching(self, keys_df: DataFrame, like: DataFrame) -> DataFrame:
        """Semi-join the current rows to ``keys_df`` on all its columns and select the columns of ``like``.

        The join columns must be sufficient to compute ``day`` and must be immutable for each table key.
        """
        snapshot = self._state()
        if not snapshot.schema:
            return like.limit(0)
        row_bytes = sum(
            coalesce(octet_length(column.cast("string")), lit(0)) for column in keys_df
        )
        aggregates = count("*"), F.sum(row_bytes), collect_set(self._period(snapshot))
        row_count, size_bytes, periods = keys_df.agg(*aggregates).first()
        lookup_df = broadcast_if_small(keys_df.distinct(), row_count, size_bytes or 0)

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return rows.where(col("period").isin(periods)).join(
                lookup_df, keys_df.columns, "semi"
            )

        return self._current(snapshot, list(snapshot.layers), filter_by_keys).select(
            *like.columns
        )

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or ``NO_BATCH``."""
        return self._state().batch

    def last_label(self) -> int:
        """Return the label of the last committed batch, or ``NO_BATCH``."""
        return self._state().label

    def live_folders(self) -> list[str]:
        """List the layer folders referenced by the current snapshot.

        A retention job may delete the others when no batch is running and no reader is using them.
        """
        return [f"{self.path}/{name}" for name in self._state().layers]

    def _compact(self, snapshot: _TableSnapshot, layer_names: list[str]) -> None:
        retained_layers = {
            name: size
            for name, size in snapshot.layers.items()
            if name not in layer_names
        }
        new_snapshot = replace(
            snapshot,
            layers=retained_layers
            | self._write(snapshot, self._current(snapshot, layer_names), ["period"]),
        )
        # Commit twice: neither state file may reference the old layers when they are deleted.
        self._commit(self._commit(new_snapshot))
        for name in self._compacted:
            remove_owned_folder(self.spark, f"{self.path}/{name}")
        self._compacted = layer_names

    def _write(
        self,
        snapshot: _TableSnapshot,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> dict[str, int]:
        layer_path = allocate_unique_folder(self.path, "layer")
        clustered_df = rows.withColumn("period", self._period(snapshot)).hint(
            "rebalance", "period"
        )
        clustered_df.sortWithinPartitions("period").write.parquet(
            layer_path, partitionBy=list(partition_by)
        )
        return {
            layer_path.rpartition("/")[2]: SharedPath(
                self.spark, layer_path
            ).footprint()[1]
        }

    def _commit(self, snapshot: _TableSnapshot) -> _TableSnapshot:
        snapshot = replace(snapshot, slot=1 - snapshot.slot)
        self._slots[snapshot.slot].write_json(asdict(snapshot))
        return snapshot

    def _state(self) -> _TableSnapshot:
        snapshots = [
            _TableSnapshot(**fields)
            for state_file in self._slots
            if (fields := state_file.read_json())
        ]
        return max(
            snapshots, key=lambda snapshot: snapshot.batch, default=self._initial
        )

    def _period(self, snapshot: _TableSnapshot) -> Column:
        """Return each row's period index. Null dates map to period 0, which starts on 1970-01-01."""
        return coalesce(
            floor(unix_date(self._day) / snapshot.period_days), lit(0)
        ).cast("int")

    def _current(
        self,
        snapshot: _TableSnapshot,
        layers: list[str],
        filter_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(snapshot.schema).add("period", "integer")
        )
        df = filter_fn(
            union_all(
                reader.parquet(f"{self.path}/{name}").withColumn("_age", lit(age))
                for age, name in enumerate(reversed(layers))
            )
        )
        if self._keys and len(layers) > 1:
            df = first_per_key(df, self._keys, ["_age"])
        return df.drop("period", "_age")


def _select_layers_to_compact(layers: dict[str, int]) -> list[str]:
    """Select the newest layers, stopping before one that is over twice the size of all newer ones combined."""
    selected_layers, total_size = [], 0
    for name, size in reversed(layers.items()):
        if selected_layers and size > 2 * total_size:
            break
        selected_layers = [name, *selected_layers]
        total_size = total_size + size
    return selected_layers
