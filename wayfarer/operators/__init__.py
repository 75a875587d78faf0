"""Reusable DataFrame operators."""

from wayfarer.operators.aggregates import category_counts, ceil_fraction_of, group_means
from wayfarer.operators.completion import complete
from wayfarer.operators.dedup import key_counts_with_choice, one_per_key, order_struct
from wayfarer.operators.hierarchy import reachable_from
from wayfarer.operators.lookup import (
    attach,
    broadcast_within,
    latest_per_code,
    measured_broadcast,
    top_k,
)
from wayfarer.operators.merge import (
    SchemaChangeRefused,
    check_additive,
    conform,
    merge_audit,
    unmatched_rows,
    upsert,
)
from wayfarer.operators.sketches import log_bucket_quantiles

__all__ = [
    "SchemaChangeRefused",
    "attach",
    "broadcast_within",
    "category_counts",
    "ceil_fraction_of",
    "check_additive",
    "complete",
    "conform",
    "group_means",
    "key_counts_with_choice",
    "latest_per_code",
    "log_bucket_quantiles",
    "measured_broadcast",
    "merge_audit",
    "one_per_key",
    "order_struct",
    "reachable_from",
    "top_k",
    "unmatched_rows",
    "upsert",
]
