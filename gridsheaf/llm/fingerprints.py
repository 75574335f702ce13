"""Locality-sensitive fingerprints and near-duplicate grouping by edit distance.

Shared random walks over the characters embed edit distance into Hamming distance. A fingerprint
samples each walk across its full length. LSH bands of the sampled bytes generate candidate pairs,
but walks are slow to resynchronise after a long insertion. Grouping must have no false negatives,
so it generates candidates from q-grams, at least one of which must survive the edits, and verifies
them with the exact edit distance.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsheaf.llm.frames import select_id_and_text, sanitize_text, with_kernel_columns
from gridsheaf.llm.kernels.arrays import random_bits
from gridsheaf.llm.kernels.edit_pieces import (
    QGRAMS_SCHEMA,
    bucket_batches,
    piece_batches,
)
from gridsheaf.llm.kernels.edit_walks import fingerprint_batches, link_by_edits
from gridsheaf.llm.linking import connected_groups
from gridsheaf.plans.joins import hint_join_by_size
from gridsheaf.plans.projections import named
from gridsheaf.plans.scratch import (
    WIDE_ROW_OPTIONS,
    checkpoint,
    scratch_scope,
    write_scratch_table,
)

# Keep tiles small because edit distances are computed pairwise.
_TILE_BYTES = 256 << 10


@dataclass(frozen=True)
class EditEmbedding:
    """Random walk and sampling settings. Fingerprints are comparable only if their settings match.

    Attributes:
        n_walks: number of independent walks. One may fail to resynchronise after an edit, but
            it is unlikely that all will.
        n_samples: fingerprint bytes per walk.
        n_bands: LSH bands per walk.
        band_samples: bytes per band.
    """

    n_walks: int = 4
    n_samples: int = 32
    n_bands: int = 8
    band_samples: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.n_walks, self.n_bands) < 1
            or not 0 < self.band_samples <= self.n_samples
        ):
            raise ValueError(
                "counts must be positive, and a band no longer than a walk's samples"
            )

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the fraction of matching bytes: 1 for equal texts, near 0 for unrelated ones."""

        def count_match(acc: Column, pos: Column) -> Column:
            return acc + (F.substring(left, pos, 1) == F.substring(right, pos, 1)).cast(
                "int"
            )

        size = self.n_walks * self.n_samples
        return (
            F.aggregate(F.sequence(F.lit(1), F.lit(size)), F.lit(0), count_match) / size
        )

    def bands(self, fingerprint_column: str) -> Column:
        """Return the LSH band keys, each a hash of randomly selected bytes from one walk."""
        sort_keys = random_bits(self.seed, self.n_walks, self.n_bands, self.n_samples)
        walk_starts = np.arange(self.n_walks)[:, None, None] * self.n_samples + 1
        positions = np.concatenate(
            walk_starts + sort_keys.argsort()[..., : self.band_samples]
        )
        bands_sql = ", ".join(
            f"array({', '.join(map(str, band))})" for band in positions.tolist()
        )
        samples_sql = f"transform(band, at -> substring(`{fingerprint_column}`, at, 1))"
        return F.expr(
            f"transform(array({bands_sql}), (band, i) -> xxhash64(i, {samples_sql}))"
        )


def with_fingerprint(
    docs: DataFrame,
    embedding: EditEmbedding = EditEmbedding(),
    text_column: str = "text",
    name: str = "fingerprint",
) -> DataFrame:
    """Add or replace a binary column with the fingerprint of each text, without a shuffle.

    Equal texts have equal fingerprints, and null is treated as empty. Samples span the full text,
    however long. All rows are preserved, including duplicates. Empty input produces an empty result.
    """
    kernel = partial(
        fingerprint_batches,
        n_walks=embedding.n_walks,
        n_samples=embedding.n_samples,
        seed=embedding.seed,
    )
    text = sanitize_text(text_column)
    return with_kernel_columns(
        docs, text, kernel, "fingerprint binary", fingerprint=name
    )


def edit_groups(
    docs: DataFrame,
    edit_share: float = 0.01,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicates and return each document's id, ``component_id`` and ``kept``.

    Two documents are linked if and only if their edit distance is at most ``edit_share`` times the
    longer one's character count, so equal texts (including null and empty) are always linked.
    ``component_id`` is the lowest id in the connected component. A higher ``edit_share`` requires
    more comparisons between unrelated texts. Rows that share an id count as one document, and rows
    with a null id are never linked. Other columns are ignored. Empty input produces an empty result.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    texts_with_id = texts.where("id IS NOT NULL")
    qgram_kernel = partial(piece_batches, edit_share=edit_share)
    qgrams = with_kernel_columns(
        texts_with_id, sanitize_text("text"), qgram_kernel, QGRAMS_SCHEMA
    ).select(
        "id",
        F.octet_length(sanitize_text("text")).alias("n_bytes"),
        F.unhex(F.sha2(sanitize_text("text"), 256)).alias("digest"),
        "n_chars",
        "keys",
        "starts",
    )
    verify = partial(link_by_edits, edit_share=edit_share)
    with scratch_scope(docs.sparkSession):
        with scratch_scope(docs.sparkSession) as scope:
            stored_qgrams = write_scratch_table(qgrams, "pieces", **WIDE_ROW_OPTIONS)
            sketches = scope.keep(
                _with_qgram_buckets(stored_qgrams, edit_share), "sketches"
            )
        components = connected_groups(sketches, texts, verify, _TILE_BYTES)
    joined = texts.select("id").join(hint_join_by_size(components), "id", "left")
    return joined.select(
        F.col("id").alias(id_column),
        F.expr("coalesce(component, id) AS component_id"),
        F.expr("coalesce(component = id, true) AS kept"),
    )


def _with_qgram_buckets(qgrams: DataFrame, edit_share: float) -> DataFrame:
    """Build sketches whose ``bands`` are the bucket keys of each text's rarest q-grams."""
    qgram_keys = qgrams.selectExpr("explode(array_distinct(keys)) AS key")
    doc_freqs = qgram_keys.groupBy("key").agg(*named(n="count(*)")).where("n > 1")
    shared = (
        qgrams.selectExpr("id", "posexplode(keys) AS (place, key)")
        .join(checkpoint(doc_freqs, free_shuffles=True).hint("merge"), "key")
        .groupBy("id")
        .agg(*named(shared="collect_list(struct(place, n))"))
    )
    with_freqs = qgrams.join(
        checkpoint(shared, free_shuffles=True).hint("merge"), "id", "left"
    )
    kernel_input = F.struct("n_chars", "keys", "starts", "shared")
    bucket_kernel = partial(bucket_batches, edit_share=edit_share)
    bucketed = with_kernel_columns(
        with_freqs, kernel_input, bucket_kernel, "buckets array<bigint>"
    )
    return bucketed.selectExpr("id", "n_bytes", "digest", "buckets AS bands")
