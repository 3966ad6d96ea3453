"""Table-agnostic DataFrame operators.

None of these name a crime column: keys, rules and mappings are arguments, so
they work on any table.
"""

from martwright.operators.constraints import (
    foreign_key_orphans,
    key_orphans,
    null_counts,
    primary_key_violations,
    width_overruns,
)
from martwright.operators.densify import densify
from martwright.operators.history import type2_history, type2_merge
from martwright.operators.keys import add_dimension_members, assign_dense_keys, key_new_rows, max_key
from martwright.operators.layout import rebuild, split_columns, write_partitioned
from martwright.operators.merge import action_counts, insert_missing, new_members, upsert
from martwright.operators.quality import classify, definitely, rule_counts
from martwright.operators.ranking import change_from_previous, competition_rank, top_k, top_k_per_group

__all__ = [
    "foreign_key_orphans", "key_orphans", "null_counts", "primary_key_violations", "width_overruns",
    "densify", "type2_history", "type2_merge", "add_dimension_members", "assign_dense_keys", "key_new_rows",
    "max_key", "rebuild", "split_columns", "write_partitioned", "action_counts", "insert_missing",
    "new_members", "upsert", "classify", "definitely", "rule_counts", "change_from_previous",
    "competition_rank", "top_k", "top_k_per_group",
]
