"""Cluster bucketed candidates into verified near-duplicates without enumerating pairs.

Documents are compared in size-bounded batches called *tiles*. A task verifies a tile using its full
texts, merges matches with union-find, and emits at most one link per document. Any two documents
that share a bucket either share a tile or are already known to be connected, so no bucket is capped.

1. The minimum id in a bucket is its *pivot*. All documents that share a bucket with a pivot form
   its *candidate set* and are compared in one tile. Oversized sets are split across several tiles,
   each of which also includes the pivot, the shortest candidate and a sampled one. This resolves
   small buckets, and large sets of near-duplicates of a single text, in linear time.
2. In oversized sets that still span several components, documents that provably have no further
   links are pruned. This resolves sets that only share a template, also in linear time.
3. The remaining documents are partitioned into blocks. Any two blocks that share a candidate set
   form a tile, unless both belong to the same component.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsheaf.llm.frames import sanitize_text
from gridsheaf.operators.graphs import connected_components
from gridsheaf.plans.joins import (
    join_with_prefilter,
    materialize_lookup,
    hint_join_by_size,
)
from gridsheaf.plans.projections import has_rows, named
from gridsheaf.plans.scratch import checkpoint

# Takes a tile's texts and component ids, and returns the minimum component id reachable from each.
Verifier = Callable[[pa.Array, np.ndarray], np.ndarray]
# Takes rows of ``pivot``, ``id`` and ``component``, and the texts. It may drop the rows of
# documents that cannot be linked to any other component in that pivot's candidate set.
Pruner = Callable[[DataFrame, DataFrame], DataFrame]

TILE_BYTES = 2 << 20

# Per-document overhead added to the text size, which also bounds the documents per tile.
_TILE_MEMBER_BYTES = 4 << 10
# When candidates overflow one tile, smaller tiles cost less overall and reduce skew.
_LARGE_BUCKET_LOAD = 0.125


def connected_groups(
    sketches: DataFrame,
    texts: DataFrame,
    verify: Verifier,
    tile_bytes: int = TILE_BYTES,
    prune: Pruner | None = None,
) -> DataFrame:
    """Return the ``id`` and ``component`` (minimum reachable id) of every linked document.

    Args:
        sketches: a materialized DataFrame of ``id``, ``n_bytes``, ``bands`` (bucket keys) and
            ``digest``. Documents with the same digest are linked and represented by the minimum id.
        texts: a DataFrame of ``id`` and ``text``.
    """
    duplicates = _filter_shared_keys(sketches.select("id", "digest"), "digest").where(
        "id != pivot"
    )
    duplicates = checkpoint(duplicates.selectExpr("id", "pivot AS component"))
    deduplicated = sketches.join(
        hint_join_by_size(duplicates.select("id")), "id", "left_anti"
    )
    banded = deduplicated.selectExpr(
        "id",
        f"(n_bytes + {_TILE_MEMBER_BYTES}) / {tile_bytes:d} AS load",
        "explode(bands) AS bucket",
    )
    non_pivots = (
        _filter_shared_keys(banded, "bucket")
        .where("id != pivot")
        .select("pivot", "id", "load")
    )
    candidates = checkpoint(non_pivots.distinct(), free_shuffles=True)

    assignments, oversized = _assign_pivot_tiles(candidates)
    links = _verify_links(assignments, texts, verify)
    if has_rows(oversized):
        links = checkpoint(_find_components(links))
        members = join_with_prefilter(candidates, oversized, "pivot").join(
            hint_join_by_size(links), "id", "left"
        )
        members = members.withColumn("component", F.coalesce("component", "id"))
        unresolved = _filter_mixed_buckets(members)
        if prune is not None and has_rows(unresolved):
            unresolved = _filter_mixed_buckets(prune(unresolved, texts))
        if has_rows(unresolved):
            links = links.union(
                _verify_links(_tiles_of_blocks(unresolved), texts, verify)
            )
    return checkpoint(_find_components(links.union(duplicates)))


def _filter_shared_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows with a duplicate key, adding the minimum id per key as ``pivot``."""
    key_counts = rows.groupBy(key).agg(*named(pivot="min(id)", n="count(*)"))
    return join_with_prefilter(
        rows, checkpoint(key_counts.where("n > 1").drop("n"), free_shuffles=True), key
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links).toDF("id", "component")


def _assign_pivot_tiles(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the tile assignments for step 1 and the pivots that need more than one tile."""
    aggregations = named(
        n_tiles=f"IF(sum(load) <= 1, 1, ceil(sum(load) / {_LARGE_BUCKET_LOAD}))",
        shortest="min_by(id, load)",
        typical="min_by(id, xxhash64(id))",
    )
    pivots = checkpoint(candidates.groupBy("pivot").agg(*aggregations))
    assignments = candidates.join(hint_join_by_size(pivots), "pivot").selectExpr(
        "pivot", "id", "pmod(xxhash64(id), n_tiles) AS tile_no"
    )
    replicated = pivots.selectExpr(
        "pivot",
        "explode(IF(n_tiles > 1, array(pivot, shortest, typical), array(pivot))) AS id",
        "explode(sequence(0, n_tiles - 1)) AS tile_no",
    )
    assignments = assignments.union(replicated).selectExpr(
        "pivot AS tile", "tile_no", "id", "id AS component"
    )
    return assignments, pivots.where("n_tiles > 1").select("pivot")


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    members = checkpoint(members)
    pivots = members.groupBy("pivot").agg(
        *named(is_mixed="min(component) < max(component)")
    )
    mixed_pivots = materialize_lookup(pivots.where("is_mixed").select("pivot"))
    return checkpoint(members.join(mixed_pivots, "pivot", "left_semi"))


def _tiles_of_blocks(members: DataFrame) -> DataFrame:
    """Return the tile assignments for step 3.

    A component too large for one tile gets dedicated blocks. Other documents are blocked by their
    minimum pivot, so a pair is compared once regardless of how many buckets it shares.
    """
    docs = members.groupBy("id", "component", "load").agg(*named(home="min(pivot)"))
    sizes = docs.groupBy("component").agg(*named(is_large="sum(load) > 1"))
    docs = checkpoint(
        docs.join(materialize_lookup(sizes), "component").selectExpr(
            "id",
            "load",
            "struct(is_large, IF(is_large, component, home) AS name) AS family",
        )
    )
    block_counts = docs.groupBy("family").agg(*named(n_blocks="ceil(sum(load))"))
    blocks = docs.join(materialize_lookup(block_counts), "family").selectExpr(
        "id",
        "xxhash64(family, pmod(xxhash64(id), n_blocks)) AS block",
        "IF(family.is_large, family.name, NULL) AS large_group",
    )
    block_members = checkpoint(members.join(materialize_lookup(blocks), "id"))
    pivot_blocks = block_members.selectExpr(
        "pivot", "block AS other", "large_group AS other_group"
    ).distinct()
    return (
        block_members.join(materialize_lookup(pivot_blocks), "pivot")
        .where("coalesce(large_group != other_group, true)")
        .selectExpr("least(block, other)", "greatest(block, other)", "id", "component")
        .toDF("tile", "tile_no", "id", "component")
        .distinct()
    )


def _verify_links(
    assignments: DataFrame, texts: DataFrame, verify: Verifier
) -> DataFrame:
    """Compare the documents in each tile and return the verified links between components."""

    def link_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        links = {}
        for _, tile in groupby(rows, itemgetter(0, 1)):
            _, _, components, tile_texts = zip(*tile)
            merged = verify(
                pa.array(tile_texts, pa.string()), np.array(components)
            ).tolist()
            links.update(
                {link: None for link in zip(components, merged) if link[0] != link[1]}
            )
            if len(links) >= 10_000:
                yield pa.record_batch(list(zip(*links)), ["id", "component"])
                links = {}
        if links:
            yield pa.record_batch(list(zip(*links)), ["id", "component"])

    tile_docs = join_with_prefilter(texts, checkpoint(assignments), "id").select(
        "tile", "tile_no", "component", sanitize_text("text").alias("text")
    )
    by_tile = tile_docs.repartition("tile", "tile_no").sortWithinPartitions(
        "tile", "tile_no"
    )
    verified_links = by_tile.mapInArrow(link_tiles, "id bigint, component bigint")
    return checkpoint(verified_links, free_shuffles=True)
