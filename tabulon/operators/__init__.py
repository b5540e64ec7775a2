"""DataFrame operators: records, aggregates, joins, ordering and sketches."""

from tabulon.operators.aggregates import (
    agg_average_of_averages,
    agg_dedupe_count,
    agg_distinct_per_key,
    agg_first_per_key,
    agg_group_int_average,
    agg_group_sum,
    agg_int_average,
    agg_last_per_key,
    agg_rollup_sum,
)
from tabulon.operators.groups import connected_groups
from tabulon.operators.joins import broadcast_if_small, join_broadcast_lookup, join_labels, join_shuffle_left
from tabulon.operators.ordering import (
    sort_by_key,
    sort_by_value_desc,
    topk_global,
    topk_per_group,
    with_position,
    with_position_in_key,
)
from tabulon.operators.records import (
    filter_nonempty,
    project_format,
    project_key_record,
    project_trim,
    union_tagged,
)
from tabulon.operators.sketches import distinct_estimate, frequent_items, quantile_estimates

__all__ = [
    "agg_average_of_averages",
    "agg_dedupe_count",
    "agg_distinct_per_key",
    "agg_first_per_key",
    "agg_group_int_average",
    "agg_group_sum",
    "agg_int_average",
    "agg_last_per_key",
    "agg_rollup_sum",
    "broadcast_if_small",
    "connected_groups",
    "distinct_estimate",
    "frequent_items",
    "quantile_estimates",
    "filter_nonempty",
    "join_broadcast_lookup",
    "join_labels",
    "join_shuffle_left",
    "project_format",
    "project_key_record",
    "project_trim",
    "sort_by_key",
    "sort_by_value_desc",
    "topk_global",
    "topk_per_group",
    "union_tagged",
    "with_position",
    "with_position_in_key",
]
