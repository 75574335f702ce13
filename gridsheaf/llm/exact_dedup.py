"""Exact deduplication by MSD radix partitioning. Equality is based on bytes, never on hashes.

All documents start in one group. Each pass splits every group by the next radix *digit*, a chunk of
bytes. Singleton groups are unique documents, and groups whose texts are fully consumed are exact
duplicates. Most documents are unique within the first chunk, so their remaining text is never
shuffled. The chunk width grows with each pass, so even very long duplicates need few passes.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsheaf.llm.frames import select_id_and_text, deduplicate_by_id, exclude_ids
from gridsheaf.operators.groups import with_group_totals
from gridsheaf.plans.joins import join_with_prefilter, hint_join_by_size
from gridsheaf.plans.projections import has_rows
from gridsheaf.plans.scratch import (
    WIDE_ROW_OPTIONS,
    checkpoint,
    scratch_scope,
    write_scratch_table,
)

_CHUNK_GROWTH_FACTOR = 16
_MAX_CHUNK_WIDTH = 1 << 20
# The salt range scales with sqrt(group size), keeping both the size and number of subgroups small.
_SALT = "pmod(xxhash64(id), ceil(sqrt(group_size / 64)))"


def exact_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    first_digit: int = 64,
    digest_column: str | None = None,
) -> DataFrame:
    """Group exact duplicates and return each document's id, ``keep_id``, ``group_size``, ``kept``.

    Texts are compared byte for byte over their full length, with null treated as empty. The
    document with the highest id in each group is kept. Rows that share an id count as one document,
    and each row with a null id forms its own group. Other columns are ignored. Empty input produces
    an empty result.

    Args:
        first_digit: number of bytes compared in the first pass. Does not affect the result.
        digest_column: name of an optional output column containing the SHA-256 of each text.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    digests = texts.selectExpr("id", "sha2(coalesce(text, ''), 256) AS digest")
    joined = digests.join(
        hint_join_by_size(_find_duplicates(texts, first_digit)), "id", "left"
    )
    return joined.select(
        F.col("id").alias(id_column),
        F.expr("coalesce(keep_id, id) AS keep_id"),
        F.expr("coalesce(group_size, 1) AS group_size"),
        F.expr("coalesce(keep_id = id, true) AS kept"),
        *([F.col("digest").alias(digest_column)] if digest_column else []),
    )


def drop_exact_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    first_digit: int = 64,
) -> DataFrame:
    """Return one row, with all its columns, for each document kept by :func:`exact_copies`."""
    duplicates = _find_duplicates(
        select_id_and_text(docs, id_column, text_column), first_digit
    )
    ids_to_drop = duplicates.where("id != keep_id").select("id")
    return exclude_ids(
        deduplicate_by_id(docs, id_column, text_column), id_column, ids_to_drop
    )


def _find_duplicates(texts: DataFrame, width: int) -> DataFrame:
    """Return ``id``, ``keep_id`` and ``group_size`` for documents that have exact duplicates."""
    if width < 1:
        raise ValueError(f"a digit needs at least one byte, not {width}")
    remaining = texts.where("id IS NOT NULL").selectExpr(
        "id", "binary(coalesce(text, '')) AS rest"
    )
    prefixes = checkpoint(
        remaining.selectExpr("id", f"substring(rest, 1, {width}) AS rest")
    )
    root_group = prefixes.selectExpr(
        "*", "0L AS keep_id", f"{prefixes.count()}L AS group_size"
    )
    passes = [_split_groups(root_group, 0, width)]
    with scratch_scope(texts.sparkSession):
        remaining = remaining.selectExpr("id", f"substring(rest, {width + 1}) AS rest")
        unresolved_ids = passes[0].where("NOT ended").select("id")
        remaining = write_scratch_table(
            join_with_prefilter(remaining, unresolved_ids, "id"),
            "rests",
            **WIDE_ROW_OPTIONS,
        )
        offset = 0
        while has_rows(groups := passes[-1].where("NOT ended").drop("ended")):
            width = min(width * _CHUNK_GROWTH_FACTOR, _MAX_CHUNK_WIDTH)
            passes.append(
                _split_groups(
                    join_with_prefilter(remaining, groups, "id"), offset, width
                )
            )
            offset += width
    return reduce(DataFrame.union, passes).where("ended").drop("ended")


def _split_groups(groups: DataFrame, offset: int, width: int) -> DataFrame:
    """Split groups by one chunk of ``rest`` and drop singleton subgroups.

    Each group is identified by its highest id. A chunk shorter than ``width`` marks end of text.
    """
    chunk_expr = f"substring(rest, {offset + 1}, {width}) AS digit"
    chunks = groups.selectExpr(
        "id", "keep_id AS parent", chunk_expr, f"{_SALT} AS salt"
    )
    aggs = {"keep_id": ("max", "id"), "group_size": ("sum", "1L")}
    subgroups = with_group_totals(chunks, ["parent", "digit"], "salt", **aggs).where(
        "group_size > 1"
    )
    result = subgroups.selectExpr(
        "id", *aggs, f"octet_length(digit) < {width} AS ended"
    )
    return checkpoint(result, free_shuffles=True)
