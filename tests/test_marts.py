import re

import pytest

from salesmart.model import PRODUCT_MART, REVENUE_MART
from salesmart.operators.star import StarSchema
from tests.support import assert_same_rows, get_executed_plan, run_reference_sql


@pytest.mark.parametrize(
    "table", [REVENUE_MART, PRODUCT_MART], ids=lambda table: table.name
)
def test_distinct_order_count_projection_excludes_summed_columns(awkward, table):
    mart_df = StarSchema.from_bronze(awkward).mart(table)
    [expand_projections] = re.findall(
        r"Expand \[\[(.*)\]\]", get_executed_plan(mart_df)
    )
    [count_projection] = [
        part for part in expand_projections.split("], [") if "order_id" in part
    ]
    assert "quantity" not in count_projection and "line_total" not in count_projection
    assert_same_rows(mart_df, run_reference_sql(awkward.path, table.name))
