"""Reusable DataFrame operators: dedupe, ranking, exact medians, arrival order."""

from commerce_lake.operators.dedupe import dedupe_by_key
from commerce_lake.operators.ranking import top_k_per_group
from commerce_lake.operators.quantiles import exact_median

__all__ = ["dedupe_by_key", "exact_median", "top_k_per_group"]
