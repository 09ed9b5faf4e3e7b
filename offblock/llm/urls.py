"""Apply URL allow and block rules with a sort-merge range join.

Reversing the domain labels maps a host and all its subdomains to one key interval: ``com.example.``
up to ``com.example/``. Rules and URLs are sorted together by this join key, and a single sweep keeps
the active rules on a stack. Keys are salted and range-partitioned into roughly equal sizes, so a
skewed host can span partitions. Each rule is replicated to every partition its interval overlaps.
"""

from bisect import bisect_left
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    shiftrightunsigned,
    split,
    struct,
    translate,
    xxhash64,
)

from offblock.llm.batches import sliced_udf
from offblock.llm.frames import column_names_except, shuffle_partitions, sanitize_text

ALLOW, BLOCK = "allow", "block"

_RESULT_COLUMNS = ("host", "path", "rule", "verdict")
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SAMPLE_PER_RANGE = 50


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _lower(regexp_extract(url, _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return regexp_extract(url, _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best-matching ``rule`` and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains
    by path prefix. The longest rule takes precedence, then the one with the longer host, then
    ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. A rule with a null path matches
    every path, and one without a host or verdict is ignored. Duplicate pages are preserved. All columns
    of ``pages`` are shuffled, so select only those you need. A task keeps only the rules for the
    current host and its parent domains in memory.
    """
    host = url_host(sanitize_text("url"))
    urls = pages.select(
        _key(host).alias("key"),
        shiftrightunsigned(xxhash64("page_id", "url"), 1).alias("salt"),
        host.alias("host"),
        url_path(sanitize_text("url")).alias("path"),
        struct("*").alias("page"),
    )
    rule_intervals = (
        rules.select(
            _lower(sanitize_text("host")).alias("host"),
            sanitize_text("path").alias("path"),
            "verdict",
        )
        .where((col("host") != "") & col("verdict").isNotNull())
        .distinct()
        .withColumns({"key": _key(col("host")), "salt": lit(-1).cast("long")})
    )
    range_bounds = _sample_range_bounds(
        urls.select("key", "salt").union(rule_intervals.select("key", "salt"))
    )

    def get_partition_ids(keys: pa.Array, salts: pa.Array) -> pa.Array:
        salted_keys = zip(keys.to_pylist(), salts.to_pylist(), strict=True)
        return pa.array(
            [bisect_left(range_bounds, salted_key) for salted_key in salted_keys],
            pa.int32(),
        )

    partition_id_udf = sliced_udf(get_partition_ids, "int")
    interval_end = regexp_replace("key", r"\.\z", "/")
    rule_partitions = sequence(
        partition_id_udf("key", "salt"), partition_id_udf(interval_end, "salt")
    )
    urls_and_rules = (
        urls.withColumn("range", partition_id_udf("key", "salt"))
        .unionByName(
            rule_intervals.withColumn("range", explode(rule_partitions)),
            allowMissingColumns=True,
        )
        .repartitionById(len(range_bounds) + 1, "range")
        .sortWithinPartitions("range", "key", "salt")
    )
    null_columns = [lit(None).cast("string").alias(name) for name in _RESULT_COLUMNS]
    joined = urls_and_rules.mapInArrow(
        _match_sorted_urls, urls_and_rules.select("page", *null_columns).schema
    )
    page_columns = [
        col("page")[name].alias(name)
        for name in column_names_except(pages, _RESULT_COLUMNS)
    ]
    verdict = coalesce("verdict", lit(default)).alias("verdict")
    return joined.select(*page_columns, "host", "path", "rule", verdict)


def _lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _sample_range_bounds(salted_keys: DataFrame) -> list[tuple[str, int]]:
    """Sample bounds for one key range per shuffle partition. The bounds do not affect the join result."""
    num_ranges = shuffle_partitions(salted_keys)
    fraction = min(1.0, num_ranges * _SAMPLE_PER_RANGE / max(salted_keys.count(), 1))
    sample = sorted(map(tuple, salted_keys.sample(fraction, seed=0).collect()))
    return sorted(
        {sample[len(sample) * i // num_ranges] for i in range(1, num_ranges) if sample}
    )


class _HostRules:
    """The rules for one host, matched with one lookup per distinct path prefix length."""

    def __init__(self, place: int, key: str, host: str):
        self._place = place
        self._key = key
        self._host = host
        self._verdicts: dict[str, str] = {}
        self._lengths: set[int] = set()

    def covers(self, place: int, key: str) -> bool:
        return place == self._place and key.startswith(self._key)

    def is_for(self, key: str) -> bool:
        return key == self._key

    def add(self, path: str, verdict: str) -> None:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"the rule {self._host}{path} has the unknown verdict {verdict!r}"
            )
        if self._verdicts.get(path) != BLOCK:
            self._verdicts[path] = verdict
        self._lengths.add(len(path))

    def fitting(self, path: str) -> list[tuple[str, str]]:
        prefixes = (path[:length] for length in self._lengths if length <= len(path))
        return [
            (self._host + prefix, self._verdicts[prefix])
            for prefix in prefixes
            if prefix in self._verdicts
        ]


def _match_sorted_urls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match URLs to rules in a single pass over key-sorted rows. Rows with a non-null verdict are rules."""
    stack: list[_HostRules] = []
    for batch in batches:
        best_matches = []
        columns = [
            batch[name].to_pylist()
            for name in ("range", "key", "host", "path", "verdict")
        ]
        for partition_id, key, host, path, verdict in zip(*columns, strict=True):
            while stack and not stack[-1].covers(partition_id, key):
                stack.pop()
            if verdict is None:
                matches = [
                    match
                    for host_rules in reversed(stack)
                    for match in host_rules.fitting(path)
                ]
                best_matches.append(
                    max(matches, key=lambda match: len(match[0]), default=(None, None))
                )
                continue
            if not (stack and stack[-1].is_for(key)):
                stack.append(_HostRules(partition_id, key, host))
            stack[-1].add(path, verdict)
        yield (
            batch.filter(batch["verdict"].is_null())
            .select(["page", "host", "path"])
            .append_column(
                "rule", pa.array([rule for rule, _ in best_matches], pa.string())
            )
            .append_column(
                "verdict",
                pa.array([verdict for _, verdict in best_matches], pa.string()),
            )
        )
