"""Upsert changes into a stored table that has one row per key."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from bidlane.operators.joins import skew_safe_join
from bidlane.sources.scratch import materialize, scratch_scope
from bidlane.sources.stored import LoadId, StoredTable

MergeRules = Mapping[str, Callable[[str], Column]]


def merged(df: DataFrame, keys: Sequence[str], rules: MergeRules) -> DataFrame:
    """Return one row per key, aggregating each column with its function in `rules`."""
    return df.groupBy(*keys).agg(
        *(rule(name).alias(name) for name, rule in rules.items())
    )


def upsert(
    table: StoredTable,
    changes_df: DataFrame,
    keys: Sequence[str],
    rules: MergeRules,
    load_id: LoadId,
) -> None:
    """Insert new keys and update existing ones. Idempotent per `load_id`.

    Each key's changes are combined with its stored row by `merged`. The partition column's rule must return one of its
    input values, as `min` does. Only partitions that contain or receive a changed key are rewritten; for the others,
    only the keys are read. In a time-partitioned table, recent changes therefore leave most of the history untouched.
    """
    if table.has_load(load_id):
        return
    if table.is_empty():
        table.append(
            merged(changes_df, keys, rules).hint("rebalance", table.partition_by),
            load_id,
        )
        return
    with scratch_scope():
        changes_df = materialize(merged(changes_df, keys, rules))
        matched_df = skew_safe_join(table.read(), changes_df, keys, "left_semi")
        affected_partitions = table.partitions_of(matched_df.unionByName(changes_df))
        updated_df = merged(
            table.read(affected_partitions).unionByName(changes_df), keys, rules
        )
        table.replace_partitions(
            updated_df.hint("rebalance", table.partition_by),
            affected_partitions,
            load_id,
        )
