"""Small test corpora and shared helpers. All texts are synthetic, including the Unicode edge cases."""

import random
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offblock.sources.files import get_application_folder

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "Two words",
    " padded\tby\x0bevery\x0ckind\rof\nspace ",
    "no\u00a0break\u2003and\x1cother\x85spaces \u00a0 \u3000 end",
    "ÉCOLE école İstanbul ΟΔΟΣ straße e\u0301 \u0301 ﬁn",
    "日本語のテキスト 😀👩‍👩‍👧 \U0010ffff \x00 nul",
    "It's they're I'LL don't 'quoted' 1234.50, a.b,c",
    "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> <|endoftext|><|endoftext|>",
)

# Names that collide with the operators' output or temporary columns, or that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *"key found found_ node root bucket hash rule kept ids size plan epoch slice assessment salt".split(),
    *(
        "N_WORDS",
        "host",
        "page",
        "range",
        "removed",
        "fingerprint",
        "n_lines",
        "a.b",
        "back`tick",
    ),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def generate_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def generate_sentence(rng: random.Random, num_words: int) -> str:
    return " ".join(generate_words(rng, num_words)) + "."


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    rows = list(rows)
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        3
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def assert_preserves_conflicting_columns(
    result: DataFrame, replaced: Iterable[str] = ()
) -> None:
    """Assert that column names are unique and only the `replaced` input columns were overwritten."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    preserved = {
        name for name, value in result.first().asDict().items() if value == "mine"
    }
    assert preserved == set(CONFLICTING_COLUMN_NAMES) - set(replaced)


@contextmanager
def working_tables_left(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the name prefixes of new intermediate tables still on disk."""
    app_dir = Path(get_application_folder(spark).removeprefix("file:"))
    remaining_tables = []
    existing_dirs = set(app_dir.glob("*/"))
    yield remaining_tables
    remaining_tables += sorted(
        path.name.rpartition("-")[0] for path in set(app_dir.glob("*/")) - existing_dirs
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_in_duckdb(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(name)
        return conn.sql(query).to_arrow_table()
