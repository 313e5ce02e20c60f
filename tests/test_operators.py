import random
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit, spark_partition_id

from tests.support import collect_multiset, collect_rows, new_session, write_tables
from tillhouse.changes.queries import resolve_customer_identities
from tillhouse.operators import ordered
from tillhouse.operators.calendars import fill_periods
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import null_safe_join, salted_join, two_sided_salted_join
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.operators.skew import MAX_GROUP_ROWS_SETTING
from tillhouse.sources.frames import create_small_df

ROWS = "key string, time int, id int, value int"


def make_skewed_rows() -> list[tuple]:
    """Generate rows where a third share one hot key, mostly with the same time. Null keys and times are also common."""
    rng = random.Random(5)
    choice = rng.choice
    rows = []
    for row_id in range(600):
        key = choice(["hot", None, f"cold{rng.randrange(60)}"])
        time = (
            choice([7, 7, 7, 7, None, 3]) if key == "hot" else choice([None, *range(9)])
        )
        rows.append((key, time, row_id, choice([None, None, *range(-5, 50)])))
    return rows


def sort_within_groups(rows: list[tuple]) -> list[list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] is None, row[1] or 0, row[2])):
        groups[row[0]].append(row)
    return list(groups.values())


@pytest.mark.parametrize("max_group_rows", [5, 40, 100_000])
def test_window_functions_match_reference_for_any_group_size_limit(
    spark, max_group_rows
):
    rows = make_skewed_rows()
    df = create_small_df(
        new_session(spark, {MAX_GROUP_ROWS_SETTING: str(max_group_rows)}), rows, ROWS
    )
    windowed = OrderedGroups.of(df, ["key"], ["time", "id"]).with_columns(
        number=ordered.row_number(),
        before=ordered.lag_row("value"),
        after=ordered.lead_row("value"),
        total=ordered.sum_before("value"),
        least=ordered.min_before("value"),
        most=ordered.max_before("value"),
    )
    expected = {}
    for group in sort_within_groups(rows):
        for i, row in enumerate(group):
            preceding = [value for *_, value in group[:i] if value is not None]
            lag_lead = (
                {"value": group[j][3]} if 0 <= j < len(group) else None
                for j in (i - 1, i + 1)
            )
            min_max = min(preceding, default=None), max(preceding, default=None)
            expected[row[2]] = (*row, i + 1, *lag_lead, sum(preceding), *min_max)
    assert sorted(collect_rows(windowed.rows), key=lambda row: row[2]) == [
        expected[row_id] for row_id in range(len(rows))
    ]


def test_row_number_after_filter_counts_only_remaining_rows(strained_spark):
    rows = make_skewed_rows()
    groups = OrderedGroups.of(
        create_small_df(strained_spark, rows, ROWS), ["key"], ["time", "id"]
    )
    row_number = ordered.row_number()
    filtered = (
        groups.with_columns(first=row_number)
        .where("first % 20 = 3")
        .with_columns(second=row_number)
    )
    expected = [
        (row[2], position)
        for group in sort_within_groups(rows)
        for position, row in enumerate(group[2::20], start=1)
    ]
    assert collect_multiset(filtered.rows.select("id", "second")) == Counter(expected)


def test_hot_group_with_tied_times_is_distributed_across_tasks(spark):
    session = new_session(
        spark, {MAX_GROUP_ROWS_SETTING: "2000", "spark.sql.adaptive.enabled": "false"}
    )
    df = session.range(90_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "0 AS time", "id"
    )
    numbered_df = (
        OrderedGroups.of(df, ["key"], ["time", "id"])
        .with_columns(number=ordered.row_number())
        .rows
    )
    hot_rows_by_task = (
        numbered_df.withColumn("task", spark_partition_id())
        .where("key = -1")
        .groupBy("task")
    )
    task_stats = collect_rows(
        hot_rows_by_task.agg(F.count("*"), count_if(expr("number != id DIV 3 + 1")))
    )
    assert max(row_count for _, row_count, _ in task_stats) < 30_000 / 2
    assert sum(mismatch_count for *_, mismatch_count in task_stats) == 0


@pytest.mark.parametrize("spread_by", [["id"], []])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(strained_spark, how, spread_by):
    df = create_small_df(strained_spark, make_skewed_rows(), ROWS)
    lookup_rows = [
        ("hot", "Ann"),
        (None, "nobody"),
        ("cold1", "Bo"),
        ("cold1", "Bo"),
        ("unused", "Cy"),
    ]
    lookup_df = create_small_df(strained_spark, lookup_rows, "key string, name string")
    assert collect_multiset(
        salted_join(df, lookup_df, ["key"], spread_by, how)
    ) == collect_multiset(df.join(lookup_df, "key", how))


def test_salted_join_distributes_duplicate_rows_across_tasks(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    session = new_session(spark, {MAX_GROUP_ROWS_SETTING: "2000", **settings})
    df = session.range(90_000).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    joined_df = salted_join(df, session.range(90_000).toDF("key"), ["key"])
    task_counts = collect_rows(
        joined_df.withColumn("task", spark_partition_id())
        .where("key = 0")
        .groupBy("task")
        .count()
    )
    assert sum(count for _, count in task_counts) == 30_000
    assert max(count for _, count in task_counts) < 30_000 / 2


def test_two_sided_salted_join_is_correct_and_balanced_with_skew_on_either_side(spark):
    settings = {
        MAX_GROUP_ROWS_SETTING: "300",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    session = new_session(
        spark,
        settings
        | {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    )
    left, right = (
        session.range(9_000).selectExpr(
            f"IF(id % 3 = 1 AND id > 9, {hot_key}, id) AS key", f"id AS {id_col}"
        )
        for hot_key, id_col in ((2, "left_id"), (3, "right_id"))
    )
    joined_df = two_sided_salted_join(
        left, right, ["key"], ("left_id", "right_id")
    ).select("key", "left_id", "right_id")
    assert collect_multiset(joined_df) == collect_multiset(left.join(right, "key"))
    task_counts = collect_multiset(joined_df.select(spark_partition_id())).values()
    assert max(task_counts) < 3 * sum(task_counts) / len(task_counts)


def test_null_safe_join_matches_null_keys(spark):
    df = create_small_df(spark, [("a", 1), (None, 2), ("", 3)], "key string, value int")
    lookup_df = create_small_df(
        spark, [(None, "nobody"), ("a", "Ann")], "key string, name string"
    )
    assert collect_multiset(null_safe_join(df, lookup_df, ["key"], "left")) == Counter(
        [("a", 1, "Ann"), (None, 2, "nobody"), ("", 3, None)]
    )
    assert collect_rows(null_safe_join(df, lookup_df, ["key"], "anti")) == [("", 3)]


def test_fill_periods_fills_gaps_per_series_until_end_date(spark):
    def month_start(month: int) -> date:
        return date(2020, month, 1)

    rows = [
        ("a", month_start(1), 5),
        ("a", month_start(3), 7),
        ("b", month_start(4), 1),
        ("b", month_start(9), 2),
    ]
    series_df = create_small_df(spark, rows, "key string, month date, n int")
    assert sorted(
        collect_rows(
            fill_periods(
                series_df, "month", "month", ["key"], until=lit(month_start(4))
            )
        )
    ) == [
        ("a", month_start(1), 5),
        ("a", month_start(2), 0),
        ("a", month_start(3), 7),
        ("a", month_start(4), 0),
        ("b", month_start(4), 1),
    ]


def test_identity_resolution_links_superseded_updates_but_not_colliding_ids(
    strained_spark, tmp_path
):
    now = datetime(2024, 7, 1)
    reassignments = [
        ("c1", "p2"),
        ("c1", "p1"),
        ("c2", "p2"),
        ("new", "p5"),
        (None, "p6"),
        ("c3", None),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_customers=[
            ("c1", "p3"),
            ("c2", "p4"),
            ("c3", "p4"),
            ("p1", "alone"),
            ("c4", None),
        ],
        customer_updates=[
            (update_id, now, now, *reassignment)
            for update_id, reassignment in enumerate(reassignments)
        ]
        * 2,
    )
    assert collect_multiset(
        resolve_customer_identities(strained_spark, data_dir)
    ) == Counter(
        [
            *((person_id, "p1", 4, 3) for person_id in ("p1", "p2", "p3", "p4")),
            ("p5", "p5", 1, 1),
            ("alone", "alone", 1, 1),
        ]
    )


@pytest.mark.parametrize(
    "shape", ["ascending chain", "shuffled chain", "hub", "random"]
)
def test_connected_components_match_reference(spark, shape):
    rng = random.Random(6)
    nodes = list(range(500))
    if shape == "shuffled chain":
        rng.shuffle(nodes)
    edges = {
        "hub": [(499, node) for node in nodes],
        "random": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(280)] * 2,
    }.get(shape, list(zip(nodes, nodes[1:], strict=False)))

    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    expected = Counter(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_multiset(
            find_connected_components(create_small_df(spark, edges, "a int, b int"))
        )
        == expected
    )
