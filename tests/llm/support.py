"""Helpers for building small test corpora. All texts are synthetic."""

import random
import tracemalloc
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "id key row size count copies digest label score spans kept start end ids draw target threshold epochs "
    "component_id n_links vector part lines licenses payload original _salt a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One  two",
    "naïve ΟΔΟΣ 漢字 🙂 x y",
    "nul\x00byte\r\n",
    "▁ ▁▁x",
    "a" * 700,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of ``n_words`` random words that rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] += str(seed)
    return " ".join(words)


def corpus(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)``, adding conflicting columns."""
    full_rows = [
        (doc_id, text, None, *(source or [None]), text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return table(spark, full_rows, DOCUMENTS_SCHEMA)


def table(spark, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Build a DataFrame from ``rows`` and ``schema_ddl``, then append the ``CONFLICTING_COLUMN_NAMES`` columns."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
    return df.select(
        "*", *[F.lit("other").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy while running ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to its degree and the smallest ID in its connected component."""
    neighbors = {node: set() for node in ids}
    for left, right in edges:
        neighbors[left].add(right)
        neighbors[right].add(left)
    component_ids = {}
    for root in sorted(neighbors):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return {node: (len(neighbors[node]), component_ids[node]) for node in neighbors}
