"""Near-duplicate detection using the Jaccard similarity of word shingles.

SuperMinHash signatures are split into LSH bands, documents that match in a band are verified on
their full shingle sets, and verified links are merged into connected components. Only the texts of
candidates are shuffled.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsheaf.llm.frames import (
    select_id_and_text,
    deduplicate_by_id,
    sanitize_text,
    with_kernel_columns,
    exclude_ids,
)
from gridsheaf.llm.kernels.superminhash import (
    SKETCH_SCHEMA,
    link_by_overlap,
    shingle_batches,
    sketch_batches,
)
from gridsheaf.llm.linking import TILE_BYTES, connected_groups
from gridsheaf.plans.joins import (
    join_with_prefilter,
    materialize_lookup,
    hint_join_by_size,
)
from gridsheaf.plans.projections import named
from gridsheaf.plans.scratch import checkpoint, scratch_scope, write_scratch_table


@dataclass(frozen=True)
class Similarity:
    """Configuration for near-duplicate matching and candidate generation.

    Texts are split on ASCII whitespace, with A to Z lowercased. A document's shingle set holds its
    distinct n-grams of ``shingle_words`` words; a shorter document becomes a single shingle.
    Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.

    Attributes:
        threshold: the minimum Jaccard similarity. Pairs below it are never linked directly.
        band_rows: signature values per band. Higher values reduce false-positive candidates but
            require more bands; use 8 for billions of documents.
        miss_rate: the probability that two documents exactly at the threshold share no band. It
            drops sharply above the threshold.
        tile_bytes: the approximate size of the text a task compares at once.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 0
    tile_bytes: int = TILE_BYTES

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_rows, self.tile_bytes) < 1:
            raise ValueError("shingle_words, band_rows and tile_bytes must be positive")
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")

    @property
    def n_bands(self) -> int:
        """The minimum number of bands needed to satisfy ``miss_rate``."""
        band_miss_rate = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )


def near_copies(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns the id, ``n_shingles``, ``component_id`` and ``kept`` for each document. A component is
    identified by its minimum id, and that document is kept.

    Rows with a null id, a null text or no words are never linked. Long texts are not truncated.
    Rows that share an id are treated as one document. Other columns are ignored. Empty input
    produces an empty result.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    sketch = partial(
        sketch_batches,
        n_words=similarity.shingle_words,
        n_bands=similarity.n_bands,
        band_rows=similarity.band_rows,
        seed=similarity.seed,
    )
    threshold = Fraction(similarity.threshold).limit_denominator(1_000_000)
    verify = partial(
        link_by_overlap, n_words=similarity.shingle_words, threshold=threshold
    )
    prune = partial(
        _prune_candidates, n_words=similarity.shingle_words, threshold=threshold
    )
    with scratch_scope(docs.sparkSession) as scope:
        with_sketches = with_kernel_columns(
            texts, sanitize_text("text"), sketch, SKETCH_SCHEMA
        )
        with_sizes = with_sketches.selectExpr(
            "* EXCEPT (text)", "octet_length(text) AS n_bytes"
        )
        sketches = write_scratch_table(with_sizes, "sketches")
        valid_sketches = sketches.where("n_shingles > 0 AND id IS NOT NULL")
        components = connected_groups(
            valid_sketches, texts, verify, similarity.tile_bytes, prune
        )
        result = sketches.join(hint_join_by_size(components), "id", "left").select(
            F.col("id").alias(id_column),
            "n_shingles",
            F.expr("coalesce(component, id) AS component_id"),
            F.expr("coalesce(component = id, true) AS kept"),
        )
        return scope.keep(result, "near-copies")


def drop_near_copies(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row, with all input columns, for each document that :func:`near_copies` keeps."""
    duplicates = near_copies(docs, similarity, id_column, text_column).where("NOT kept")
    deduplicated = deduplicate_by_id(docs, id_column, text_column)
    return exclude_ids(deduplicated, id_column, duplicates.select(id_column))


def _prune_candidates(
    members: DataFrame, texts: DataFrame, n_words: int, threshold: Fraction
) -> DataFrame:
    """Keep the candidates that share enough shingles with other components to form a link.

    A shingle found in no other component adds to every union but to no intersection. A match also
    cannot have fewer shingles than the smallest document in the candidate set. Together these give
    a guaranteed upper bound on Jaccard similarity, not an estimate.
    """
    docs = join_with_prefilter(
        texts, checkpoint(members.select("id", "component").distinct()), "id"
    )
    kernel = partial(shingle_batches, n_words=n_words)
    shingles = with_kernel_columns(
        docs, sanitize_text("text"), kernel, "shingles array<bigint>"
    )
    shingles = checkpoint(shingles.drop("text"))
    aggregations = named(
        is_private="min(component) = max(component)", ids="array(min(id), max(id))"
    )
    private_shingles = (
        shingles.selectExpr("id", "component", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(*aggregations)
        .where("is_private")
        .selectExpr("explode(array_distinct(ids)) AS id", "0 AS size", "1 AS n_private")
    )
    sizes = (
        private_shingles.union(shingles.selectExpr("id", "size(shingles)", "0"))
        .groupBy("id")
        .agg(*named(size="sum(size)", n_shared="sum(size) - sum(n_private)"))
    )
    with_sizes = checkpoint(members.join(materialize_lookup(sizes), "id"))
    min_sizes = materialize_lookup(
        with_sizes.groupBy("pivot").agg(*named(smallest="min(size)"))
    )
    min_union_size = "(size + greatest(smallest - n_shared, 0))"
    can_match = f"n_shared * {threshold.denominator} >= {min_union_size} * {threshold.numerator}"
    return with_sizes.join(min_sizes, "pivot").where(can_match).select(*members.columns)
