from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.operators.frames import create_literal_df
from salesmart.operators.ranking import (
    GROUP_LIMIT_SETTING,
    top_n,
    with_row_number,
    with_running_totals,
    with_ntiles,
)
from tests.support import rows_of

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_skewed_rows_with_ties(spark, count):
    """Build a DataFrame with unique IDs (one null), many tied values and one hot group key."""
    choice = Random(count).choice
    ids = [None, *range(-3, count)][:count]
    rows = [
        (row_id, choice(["hot", "hot", "a", None]), choice([1, 1, 1, *range(20)]))
        for row_id in ids
    ]
    return create_literal_df(spark, rows, "id bigint, label string, value bigint")


@pytest.mark.parametrize("count", [0, 1, 3, 5, 7, 403])
def test_ntiles_match_window_ntile(spark, count):
    df = make_skewed_rows_with_ties(spark, count)
    measures = {
        "rising": F.col("value"),
        "all_tied": F.col("value") * 0,
        "null_id_last": F.col("id").isNull().cast("bigint"),
    }
    expected = {
        name: F.ntile(5).over(Window.orderBy(measure, "id"))
        for name, measure in measures.items()
    }
    assert rows_of(with_ntiles(df, "id", measures, 5)) == rows_of(
        df.withColumns(expected)
    )


def test_ntiles_ignore_null_measures(spark):
    df = create_literal_df(
        spark, [(1, None), (2, 30), (3, 10), (4, None)], "id int, value int"
    )
    ntiles_df = with_ntiles(df, "id", {"tile": F.col("value")}, 2).select("id", "tile")
    assert rows_of(ntiles_df) == [(1, None), (2, 2), (3, 1), (4, None)]


@pytest.mark.parametrize("within", [[], ["label"]])
def test_row_numbers_match_window_row_number(spark, within):
    df = make_skewed_rows_with_ties(spark, 300)
    order_by = [F.desc("value"), "id"]
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    assert rows_of(with_row_number(df, order_by, within)) == rows_of(
        df.select("*", row_number)
    )


@pytest.mark.parametrize("within", [[], ["label"]])
def test_running_totals_match_window_sum(spark, within):
    df = make_skewed_rows_with_ties(spark, 300)
    window = Window.partitionBy(*within)
    expected_sums = F.sum("value").over(window.orderBy("id")), F.sum("value").over(
        window
    )
    actual_df = with_running_totals(df, ["value"], ["id"], within)
    assert rows_of(actual_df) == rows_of(df.select("*", *expected_sums))


@pytest.mark.parametrize("within", [[], ["label"]])
def test_top_n_is_exact_above_group_limit_threshold(spark, configure, within):
    df = make_skewed_rows_with_ties(spark, 100)
    order_by = [F.desc("value"), "id"]
    fast_path_rows = rows_of(top_n(df, order_by, 12, within))
    configure({GROUP_LIMIT_SETTING: "5"})
    assert rows_of(top_n(df, order_by, 12, within)) == fast_path_rows
    assert len(fast_path_rows) == (36 if within else 12)
