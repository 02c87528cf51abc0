"""Reusable DataFrame operators."""

from rxmart.operators.dedup import first_row_per_key
from rxmart.operators.hierarchy import ancestor_paths, flatten_levels
from rxmart.operators.joins import lookup_on, lookup_required, lookup_using
from rxmart.operators.ranking import rank_in_group, rank_in_large_group, top_k, top_n_per_group
from rxmart.operators.unpivot import unpivot_all_periods, unpivot_periods

__all__ = [
    "ancestor_paths", "first_row_per_key", "flatten_levels", "lookup_on", "lookup_required", "lookup_using",
    "rank_in_group", "rank_in_large_group", "top_k", "top_n_per_group",
    "unpivot_all_periods", "unpivot_periods",
]
