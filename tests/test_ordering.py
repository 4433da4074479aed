"""Compare distributed row numbers, medians and running aggregates with single-node reference implementations."""

import statistics
from collections import defaultdict

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from tests.compare import assert_same_rows
from tests.rows import make_df, values
from tickerloom.functions import derive_columns
from tickerloom.operators.ordering import (
    exact_median,
    with_range_slice,
    top_k_per_key,
    with_row_number,
    with_running_aggregates,
)
from tickerloom.session import broadcast_if_small

# Skewed towards one hot key, with many ties and nulls in both the group key and the value.
SKEWED_ROWS = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "cold", None]),
        st.none() | st.integers(-3, 3),
    ),
    min_size=20,
    max_size=80,
)
FEW_EXAMPLES = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def make_numbered_df(rows):
    return make_df(
        "id bigint, team string, value double",
        *[(n, *row) for n, row in enumerate(rows)],
    )


@FEW_EXAMPLES
@given(SKEWED_ROWS)
@example([])
def test_row_numbers_match_window_function(rows):
    expected = derive_columns(
        make_numbered_df(rows),
        size="count(*) OVER (PARTITION BY team)",
        place="CAST(row_number() OVER (PARTITION BY team ORDER BY value DESC, id) AS bigint)",
    )
    assert_same_rows(
        with_row_number(
            make_numbered_df(rows), "place", [desc("value"), "id"], ["team"], "size"
        ),
        expected,
    )


@FEW_EXAMPLES
@given(SKEWED_ROWS)
@example([])
def test_running_aggregates_match_window_functions(rows):
    window = "OVER (PARTITION BY team ORDER BY id)"
    expected = derive_columns(
        make_numbered_df(rows),
        total=f"sum(value) {window}",
        peak=f"max(value) {window}",
    )
    actual = with_running_aggregates(
        make_numbered_df(rows),
        ["team"],
        ["id"],
        total=("sum", "value"),
        peak=("max", "value"),
    )
    assert_same_rows(actual, expected)


@FEW_EXAMPLES
@given(SKEWED_ROWS)
@example(
    [("hot", 1), ("hot", 2), ("hot", None), ("hot", 4), ("hot", 10), ("cold", None)]
)
def test_medians_interpolate_and_skip_nulls(rows):
    groups = defaultdict(list)
    for team, value in rows:
        groups[team] += [] if value is None else [value]
    medians = exact_median(make_numbered_df(rows), ["team"], "value", identity=["id"])
    assert dict(values(medians, "team", "median")) == {
        team: statistics.median(v) for team, v in groups.items() if v
    }


def test_hot_key_with_tied_values_is_spread_across_all_range_slices(spark):
    df = spark.range(9000).selectExpr("id", "'hot' AS team", "0 AS value")
    sizes = values(
        with_range_slice(df, ["team", "value", "id"]).groupBy("_slice").count(), "count"
    )
    assert len(sizes) == 3 and max(sizes) < 4500


def test_top_k_applies_partial_limit_before_shuffle(spark, capsys):
    top_k_per_key(
        spark.range(100).selectExpr("id", "id DIV 50 AS team"),
        ["team"],
        "id DESC",
        5,
        "place",
    ).explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[1]


def test_broadcast_hint_is_omitted_above_row_limit(spark, capsys):
    for limit, expect_hint in ((10, True), (9, False)):
        broadcast_if_small(spark.range(10), limit).explain(extended=True)
        assert ("broadcast" in capsys.readouterr().out) == expect_hint
