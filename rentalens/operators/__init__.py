"""Generic distributed operators that take column names and work on any table."""

from rentalens.operators.components import connected_components
from rentalens.operators.quality import check_column_set, check_not_null, check_unique
from rentalens.operators.ranking import dense_rank_by, exact_percentiles, value_ranks
from rentalens.operators.skew import join_per_key_salted
from rentalens.operators.topk import argmax_per_group, top_k_per_group
from rentalens.operators.upsert import SnapshotTable, upsert_by_key

__all__ = [
    "SnapshotTable", "argmax_per_group", "check_column_set", "check_not_null", "check_unique",
    "connected_components", "dense_rank_by", "exact_percentiles", "join_per_key_salted",
    "top_k_per_group", "upsert_by_key", "value_ranks",
]
