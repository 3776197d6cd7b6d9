"""Reusable table operations built from DataFrame primitives."""

from loginlens.operators.ranking import (
    first_per_key, last_per_key, top_k_per_group,
)
from loginlens.operators.relational import (
    UniqueKeyViolation, any_flag, count_distinct_by, exclude_seen, left_join_filtered,
    require_unique, restrict_to_cohort, unique_key_violations, update_from,
)

__all__ = [
    "UniqueKeyViolation", "any_flag", "count_distinct_by",
    "exclude_seen", "first_per_key", "last_per_key", "left_join_filtered", "require_unique",
    "restrict_to_cohort", "top_k_per_group", "unique_key_violations",
    "update_from",
]
