"""Small test corpora. All text is synthetic."""

import random
from importlib import resources

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for temporary or output columns.
CONFLICTING_COLUMNS = [
    "id",
    "group",
    "member",
    "range",
    "_range",
    "row",
    "rank",
    "digest",
    "found",
    "overlap",
    "kept",
    "bytes",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two WORDS",
    "ünï çödé 漢字 😀",
    "\x00\x01",
    "a" * 3000,
    "again " * 700,
]


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def brute_force_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def run_reference_sql(name: str, **tables: DataFrame) -> pa.Table:
    """Run the named query from the package's `sql` directory against the given tables in DuckDB."""
    with duckdb.connect() as connection:
        for table_name, df in tables.items():
            connection.register(table_name, df.toArrow())
        return pa.table(
            connection.sql(
                (resources.files("playlake.llm") / "sql" / f"{name}.sql").read_text(
                    "utf-8"
                )
            )
        )
