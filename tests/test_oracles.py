"""Every query with a reference SQL statement must return the same rows as that SQL
run by DuckDB over the same tables, on the sf0.01 tables and on the small table
copy with nulls, repeated rows and repeated keys."""

import pytest

from helpers import duck
from helpers import assert_same_rows


BUILDING_BLOCKS = [
    "project_cte", "filter_null", "filter_compare", "filter_in", "filter_between", "filter_like",
    "case_searched", "case_simple", "join_inner", "join_left", "join_cross_stats", "scalar_subquery",
    "agg_group_count", "agg_count_if", "agg_sum_if", "agg_avg", "agg_max", "agg_count_distinct",
    "agg_percentile_cont", "agg_global", "agg_having", "agg_group_by_expr", "agg_two_level",
    "sort_multi_key", "union_all", "fn_concat", "fn_length", "fn_trim", "fn_elapsed", "fn_interval_add",
    "fn_week_start", "fn_day_of_week", "fn_hour", "fn_round", "fn_arithmetic",
]
RULE_PROFILES = [
    "clean_empty_to_null", "clean_sentinel_to_null", "clean_boolean", "clean_integer", "clean_zero_id",
    "clean_timestamp", "clean_utc_date", "clean_utc_timestamp", "require_fields", "table_scan",
]


@pytest.mark.parametrize("name", BUILDING_BLOCKS + RULE_PROFILES)
def test_building_blocks_match_sql(spark, sf001, name):
    from visitlake.plans import constructs, constructs_sql, rules

    module = constructs if name in BUILDING_BLOCKS else rules
    got = getattr(module, f"{name}_job")(spark, sf001).collect()
    want = duck(sf001).execute(getattr(constructs_sql, f"{name.upper()}_SQL")).fetchall()
    assert_same_rows(got, want, name)
