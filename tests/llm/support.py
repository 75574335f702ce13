"""Synthetic text, edge cases and helpers for testing operators against plain Python references."""

import random
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridsheaf.plans.projections import create_local_df
from tests.support.session import get_data_folder

# Extra input columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "spans",
    "score",
    "ids",
    "kept",
    "keep_id",
    "start",
    "fingerprint",
    "count",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "né 😀 文\x00 \ufeffz",
    "x" * 20_000,
    "ab " * 20_000,
]

_SYLLABLES = (
    "an be ci do el fu ga hi ja ko lu me no pa qui ro su ta ve wo ñe ül".split()
)


def prose(seed: int, n_words: int) -> str:
    """Generate ``n_words`` words of one to four random syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_changes: int) -> str:
    """Return the text with ``n_changes`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_parts: int = 3
) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows with ``n_parts`` partitions.

    A placeholder column is added for each name in ``CONFLICTING_COLUMN_NAMES``.
    """
    df = create_local_df(spark, rows, "doc_id bigint, text string").repartition(n_parts)
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect column values into a dict keyed by ``doc_id``, using tuples for multiple columns."""
    rows = df.select("doc_id", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def load_sample_texts(dataset: str = "sf0.001") -> dict[int, str]:
    """Load the texts of a sample corpus, keyed by ``doc_id``."""
    table = pq.read_table(f"{get_data_folder(dataset)}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def brute_force_components(
    items: Mapping[int, object], are_linked: Callable[..., bool]
) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component by comparing all pairs."""
    component_ids = {key: key for key in items}
    for a, b in combinations(items, 2):
        if component_ids[a] != component_ids[b] and are_linked(items[a], items[b]):
            min_id, max_id = sorted([component_ids[a], component_ids[b]])
            component_ids = {
                key: min_id if value == max_id else value
                for key, value in component_ids.items()
            }
    return component_ids
