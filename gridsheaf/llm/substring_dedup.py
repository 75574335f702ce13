"""Corpus-wide substring deduplication using prefix doubling over word windows.

A window can be a duplicate only if both its halves are. All short windows are compared first, and
each later level considers only windows with two duplicate halves, until no candidates remain or
the target length is reached. A window's key is derived from the keys of its halves (Karp, Miller
and Rosenberg, 1972), so the search reads the text only at the first level and never shuffles it.

Keys are 64-bit hashes. A false positive requires a window with two duplicate halves to collide
with another such window: about a 1 in 20 million chance per window among a trillion candidates.
"""

import math
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridsheaf.llm.frames import (
    limit_arrow_batch_size,
    select_id_and_text,
    sanitize_text,
    with_kernel_columns,
)
from gridsheaf.llm.kernels.windows import (
    DIRECTORY,
    MESSAGE_SCHEMA,
    PASSAGES_SCHEMA,
    REPEATED,
    covered_passages,
    cut_passages,
    extend,
    first_windows,
    keep_repeated,
    pass_back,
    forward_requests,
)
from gridsheaf.plans.joins import hint_join_by_size
from gridsheaf.plans.projections import measure
from gridsheaf.plans.scratch import checkpoint

# Maximum bucket fan-out per segment. Beyond this, rows hold too few windows to be compact.
# With one relay stage, this scales to about ten trillion words.
MOST_PARCELS = 8192

# Shorter windows repeat by chance so often that an extra level would prune few candidates.
_MIN_LEVEL_LENGTH = 8
_BYTES_PER_WORD = 6


class _ShufflePlan(NamedTuple):
    """The number of tasks, buckets and relays per bucket used to shuffle one level's windows."""

    n_tasks: int
    n_buckets: int
    n_relays: int


def repeated_passages(
    docs: DataFrame,
    window: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_windows: int = 1 << 20,
) -> DataFrame:
    """Return the id and ``passages`` of each document that contains a duplicate word window.

    Words are split on ASCII whitespace and compared without normalisation. A passage is a word
    range, from ``start`` to ``end`` (exclusive), covered by duplicate windows. All occurrences
    count, including those within one document. Rows with a null id, null text or text shorter than
    the window yield no passages. Rows sharing an id are treated as one document. Other columns are
    ignored, and long text is not truncated. Empty input returns an empty DataFrame.

    Args:
        group_windows: approximate number of windows a task holds in memory; a longer document is
            still held in full. Does not affect the result.
    """
    passages_df = _find_duplicate_passages(
        select_id_and_text(docs, id_column, text_column), window, group_windows
    )
    return passages_df.withColumnRenamed("id", id_column)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_windows: int = 1 << 20,
) -> DataFrame:
    """Remove the passages found by :func:`repeated_passages` from each document.

    Returns the id, ``passages``, ``n_words``, ``n_removed`` and ``kept_text``, which joins the
    remaining words with single spaces. Duplicates are detected in the input only, not rechecked
    after removal. Null or empty text yields zero words and an empty string.
    """
    texts_df = select_id_and_text(docs, id_column, text_column)
    joined_df = texts_df.join(
        hint_join_by_size(_find_duplicate_passages(texts_df, window, group_windows)),
        "id",
        "left",
    )
    kernel_input = F.struct(sanitize_text("text").alias("text"), "passages")
    schema = "n_words bigint, n_removed bigint, kept_text string"
    deduped_df = with_kernel_columns(joined_df, kernel_input, cut_passages, schema)
    passages = F.coalesce("passages", F.array()).alias("passages")
    return deduped_df.select(
        F.col("id").alias(id_column), passages, "n_words", "n_removed", "kept_text"
    )


def level_lengths(window: int) -> list[int]:
    """Return the window length at each level. A length of n is followed by 2n or 2n - 1."""
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    half = (window + 1) // 2
    return [*level_lengths(half), window] if half >= _MIN_LEVEL_LENGTH else [window]


def _find_duplicate_passages(
    texts_df: DataFrame, window: int, group_windows: int
) -> DataFrame:
    limit_arrow_batch_size(texts_df.sparkSession)
    lengths = level_lengths(window)
    n_tasks = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def plan_shuffle(n_windows: float) -> _ShufflePlan:
        n_groups = n_tasks * max(1, math.ceil(n_windows / group_windows / n_tasks))
        return _ShufflePlan(
            n_tasks, min(n_groups, MOST_PARCELS), math.ceil(n_groups / MOST_PARCELS)
        )

    valid_df = texts_df.where("id IS NOT NULL").select(
        "id", sanitize_text("text").alias("text")
    )
    estimated_words = (
        measure(texts_df, n="coalesce(sum(octet_length(text)), 0)").n / _BYTES_PER_WORD
    )
    plan = plan_shuffle(estimated_words)
    hash_windows = partial(
        first_windows,
        length=lengths[0],
        n_buckets=plan.n_buckets,
        segment_bytes=group_windows * _BYTES_PER_WORD,
    )
    # Sort so that segments are deterministic across task retries.
    messages_df = valid_df.sortWithinPartitions("id").mapInArrow(
        hash_windows, from_arrow_schema(MESSAGE_SCHEMA)
    )
    responses_df = _find_repeated_windows(messages_df, plan)
    directories_df, duplicates_df = (
        responses_df.where(f"kind = {kind}") for kind in (DIRECTORY, REPEATED)
    )
    for prev_length, next_length in pairwise(lengths):
        if not (n_remaining := measure(duplicates_df, n="sum(n_windows)").n):
            break
        plan = plan_shuffle(n_remaining)
        duplicates_df = _find_repeated_windows(
            _extend_windows(duplicates_df, next_length - prev_length, plan.n_buckets),
            plan,
        )

    def build_passages(segment: pa.Table) -> pa.Table:
        return covered_passages(segment, window)

    by_segment = directories_df.union(duplicates_df).groupBy("segment")
    return checkpoint(
        by_segment.applyInArrow(build_passages, from_arrow_schema(PASSAGES_SCHEMA)),
        True,
    )


def _find_repeated_windows(messages_df: DataFrame, plan: _ShufflePlan) -> DataFrame:
    """Shuffle window keys into buckets and keep the duplicate windows.

    Each segment sends a key only once, so even a passage found in a third of all documents does
    not skew its bucket.
    """
    if plan.n_relays > 1:
        return _find_repeated_windows_via_relays(messages_df, plan)
    by_bucket = messages_df.repartitionById(plan.n_tasks, "bucket").groupBy("bucket")
    return checkpoint(
        by_bucket.applyInArrow(keep_repeated, messages_df.schema), free_shuffles=True
    )


def _find_repeated_windows_via_relays(
    messages_df: DataFrame, plan: _ShufflePlan
) -> DataFrame:
    """Salt each bucket across relays, which merge keys from many segments and reshuffle them."""
    second_stage_plan = _ShufflePlan(plan.n_tasks, plan.n_buckets * plan.n_relays, 1)

    def forward_keys(relay: pa.Table) -> pa.Table:
        return forward_requests(relay, second_stage_plan.n_buckets)

    relay_expr = (
        f"bucket * {plan.n_relays}L + pmod(xxhash64(segment), {plan.n_relays}) AS relay"
    )
    by_relay = checkpoint(messages_df).selectExpr("*", relay_expr).groupBy("relay")
    grouped_responses = _find_repeated_windows(
        by_relay.applyInArrow(forward_keys, messages_df.schema), second_stage_plan
    ).groupBy("segment")
    responses_df = by_relay.cogroup(grouped_responses).applyInArrow(
        pass_back, messages_df.schema
    )
    return checkpoint(responses_df, free_shuffles=True)


def _extend_windows(duplicates_df: DataFrame, step: int, n_buckets: int) -> DataFrame:
    def extend_segment_windows(segment: pa.Table) -> pa.Table:
        return extend(segment, step, n_buckets)

    return duplicates_df.groupBy("segment").applyInArrow(
        extend_segment_windows, duplicates_df.schema
    )
