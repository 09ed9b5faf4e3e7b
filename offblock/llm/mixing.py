"""Mix sources according to target weights using capped water-filling.

Uses only built-in Spark functions, so no Python runs on the executors. Sources are never collected
to the driver, so this scales to high-cardinality sources, such as one per website.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
)

from offblock.functions.chance import deterministic_uniform
from offblock.llm.frames import (
    make_temp_column_name,
    sanitize_text,
    word_count,
    working_table,
)
from offblock.operators.joins import join_null_safe, checked_lookup
from offblock.operators.ordering import with_running_total
from offblock.sources.tables import create_literal_table


@dataclass(frozen=True)
class Mixture:
    """A data mixture that splits a budget of ``epochs`` times the corpus word count by ``source``.

    ``weights`` is either a mapping from source to weight (unlisted sources get zero) or a sequence
    assigned round-robin to sources in code point order, nulls last. Each source is capped at
    ``max_epochs`` epochs. Excess budget is redistributed proportionally to the other sources, or
    left unused if all are capped.

    Each document is included once per full epoch of its source. For the fractional epoch, documents
    are sampled in a seeded random order until the target is met, to within half a document.

    Null is a valid source, and null text has zero words. Duplicate rows are counted individually
    but sampled together. Rows with a null id use their text as the sampling key.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    epochs: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.epochs, self.max_epochs) < 0:
            raise ValueError(
                "a mixture needs weights, and neither weights nor epochs may be negative"
            )

    def allocate(self, docs: DataFrame) -> DataFrame:
        """Return each row's word count (``size``), number of ``copies`` and words contributed (``taken``).

        ``source_size``, ``weight`` and ``target`` describe the row's ``source``.
        """
        doc_sizes = self._sized(docs)
        copies = _copy_count(col("draw"), col("whole"), col("cutoff"))
        return join_null_safe(doc_sizes, self._plan(doc_sizes), ["source"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * copies).alias("taken"),
            copies.alias("copies"),
            "source",
            "weight",
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return each row once per copy assigned by ``allocate``, with a zero-based ``epoch`` column."""
        plan_col = make_temp_column_name(docs, "plan")
        plan = self._plan(self._sized(docs)).select(
            struct("source", "whole", "cutoff").alias(plan_col)
        )
        copies = _copy_count(
            self._draw(), col(plan_col)["whole"], col(plan_col)["cutoff"]
        )
        epochs = when(copies > 0, sequence(lit(0), copies - 1))
        docs_with_plan = docs.join(
            plan, col("source").cast("string").eqNullSafe(col(plan_col)["source"])
        )
        return docs_with_plan.withColumn("epoch", explode(epochs)).drop(plan_col)

    def _draw(self) -> Column:
        return deterministic_uniform(
            coalesce(col("doc_id").cast("string"), sanitize_text()), self.seed, "mix"
        )

    def _sized(self, docs: DataFrame) -> DataFrame:
        size = word_count(sanitize_text()).alias("size")
        random_value = self._draw().alias("draw")
        return working_table(
            docs.select("doc_id", col("source").cast("string"), size, random_value),
            "sizes",
        )

    def _plan(self, doc_sizes: DataFrame) -> DataFrame:
        """Compute each source's full epoch count (``whole``) and the sampling ``cutoff`` for an extra copy."""
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias("rows")
        )
        sources = working_table(self._with_weights(source_sizes), "sources")
        budget = self.epochs * (sources.agg(F.sum("source_size")).first()[0] or 0)
        full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        targets = water_fill(sources, budget, self.max_epochs).withColumn(
            "whole", full_epochs
        )
        quota = col("target") - col("whole") * col("source_size")
        quotas = targets.select("source", "rows", quota.alias("quota")).where(
            col("quota") > 0
        )
        return checked_lookup(
            join_null_safe(
                targets,
                _compute_sampling_cutoffs(doc_sizes, checked_lookup(quotas)),
                ["source"],
                "left",
            )
        )

    def _with_weights(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            rows = [
                {"source": source, "weight": float(weight)}
                for source, weight in self.weights.items()
            ]
            weight_lookup = create_literal_table(
                sources.sparkSession, rows, "source string, weight double"
            )
            return join_null_safe(sources, weight_lookup, ["source"], "left").fillna(
                0.0, "weight"
            )
        with_sort_key = sources.withColumn(
            "order", struct(col("source").isNull().alias("last"), "source")
        )
        partitioned = with_sort_key.repartitionByRange("order").withColumn(
            "slice", spark_partition_id()
        )
        with_unit_count = working_table(partitioned, "sources").withColumn(
            "one", lit(1)
        )
        ranked = with_running_total(with_unit_count, "one", "order", "slice")
        weight_array = array(*[lit(float(weight)) for weight in self.weights])
        weight_index = (col("before") % len(self.weights)).cast("int")
        return ranked.select(
            *sources.columns, weight_array[weight_index].alias("weight")
        )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target``: each source's weighted share of the budget, capped at ``source_size * max_epochs``.

    Each iteration clamps the sources that have reached their cap and raises the water level for the
    rest, until no new source is capped. Only three aggregates per iteration are sent to the driver.
    """
    cap = col("source_size") * float(max_epochs)
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = col("weight") * level >= cap
        n_capped, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, col("weight") * level))
        level = max(level, (budget - capped_total) / uncapped_weight)
        prev_n_capped = n_capped


def _compute_sampling_cutoffs(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return each source's highest ``draw`` whose running total at the document midpoint is below quota.

    The running total for a source with n rows is split into sqrt(n) buckets, so each sort handles
    only about sqrt(n) rows.
    """
    sizes_by_draw = (
        join_null_safe(doc_sizes, quotas, ["source"])
        .groupBy(
            "source", "quota", floor(col("draw") * sqrt("rows")).alias("slice"), "draw"
        )
        .agg(F.sum("size").alias("size"))
    )
    return (
        with_running_total(sizes_by_draw, "size", "draw", "slice", keys=["source"])
        .where(col("before") + col("size") / 2 < col("quota"))
        .groupBy("source")
        .agg(F.max("draw").alias("cutoff"))
    )


def _copy_count(random_value: Column, whole: Column, cutoff: Column) -> Column:
    return whole + when(random_value <= cutoff, 1).otherwise(0)
