"""Aggregation operators for large groups: group totals and ordered value lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridsheaf.plans.joins import estimate_size_bytes
from gridsheaf.plans.partitioning import estimate_task_count
from gridsheaf.plans.projections import named

# Aggregates whose partial results can be merged by applying the same function again.
MERGEABLE_AGGREGATES = ("sum", "min", "max")
N_SALTS = 4096


def check_mergeable(*aggregates: str) -> None:
    """Raise ``ValueError`` if any aggregate is not in ``MERGEABLE_AGGREGATES``."""
    if unsupported := set(aggregates) - set(MERGEABLE_AGGREGATES):
        raise ValueError(
            f"parts cannot be merged with {', '.join(sorted(unsupported))}"
        )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregations: tuple[str, str]
) -> DataFrame:
    """Add per-group aggregates to each row. Grouping keys must not be null.

    Each keyword maps an output column to a function in ``MERGEABLE_AGGREGATES`` and a SQL
    expression. A window or a join on the keys would shuffle a whole group to one task. Instead,
    groups are salted on ``salt_by``, a column that varies within a group, and only one partial
    aggregate per salt is merged.

    The input is read twice, so it should be materialized or cheap to recompute.
    """
    check_mergeable(*(func for func, _ in aggregations.values()))
    salted_keys = [*keys, "_salt"]
    group_window = f"OVER (PARTITION BY {', '.join(keys)})"
    salted_df = df.selectExpr("*", f"pmod(xxhash64({salt_by}), {N_SALTS}) AS _salt")
    totals_df = (
        salted_df.groupBy(*salted_keys)
        .agg(
            *named(
                **{
                    name: f"{func}({expr})"
                    for name, (func, expr) in aggregations.items()
                }
            )
        )
        .selectExpr(
            *salted_keys,
            *(
                f"{func}({name}) {group_window} AS {name}"
                for name, (func, _) in aggregations.items()
            ),
        )
    )
    return salted_df.join(totals_df.hint("merge"), salted_keys).select(
        *df.columns, *aggregations
    )


def collect_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value_col: str,
    constant_cols: Sequence[str] = (),
    n_bytes: int | None = None,
) -> DataFrame:
    """Collect ``value_col`` into an ordered array, returning one row per group of non-null keys.

    Intended for large but bounded groups. ``collect_list`` holds over a hundred groups on a task's
    heap at once, so the input is first repartitioned by key, with a task count based on its size.

    Args:
        constant_cols: extra columns with one value per group, which may be set on any of its rows.
        n_bytes: estimated in-memory size of the input. If omitted, the input is read twice.
    """
    n_tasks = estimate_task_count(
        df.sparkSession, estimate_size_bytes(df) if n_bytes is None else n_bytes
    )
    agg_exprs = {name: f"any_value({name}) IGNORE NULLS" for name in constant_cols}
    agg_exprs[value_col] = (
        f"sort_array(collect_list(struct({order_by}, {value_col}))).{value_col}"
    )
    # Keys with long common prefixes, such as paths, sort faster with their hash as the first key.
    group_cols = [*named(_group_id=f"xxhash64({', '.join(keys)})"), *keys]
    repartitioned_df = df.repartition(n_tasks, *keys)
    return (
        repartitioned_df.groupBy(*group_cols).agg(*named(**agg_exprs)).drop("_group_id")
    )
