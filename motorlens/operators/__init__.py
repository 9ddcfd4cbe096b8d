"""Reusable DataFrame operators (joins, ranking, aggregation, set operations)."""

from motorlens.operators.aggregates import (
    bucket_shares,
    event_counts,
    subtotals,
)
from motorlens.operators.joins import (
    as_of_value,
    correct_ids,
    membership_flag,
    missing_from,
    restrict_to,
)
from motorlens.operators.ranking import (
    dedup_known_keys,
    group_extremes,
    latest_per_key,
    top_by_struct,
)
from motorlens.operators.sequences import adjacent_changes, bucketed_as_of, running_count, sequence_number
from motorlens.operators.sets import union_keys, union_preferring

__all__ = [
    "adjacent_changes",
    "as_of_value",
    "bucketed_as_of",
    "bucket_shares",
    "correct_ids",
    "dedup_known_keys",
    "event_counts",
    "group_extremes",
    "latest_per_key",
    "membership_flag",
    "missing_from",
    "restrict_to",
    "running_count",
    "sequence_number",
    "subtotals",
    "top_by_struct",
    "union_keys",
    "union_preferring",
]
