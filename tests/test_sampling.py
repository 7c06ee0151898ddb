from collections import Counter

import pytest

from gainwood.operators.joins import lookup_join
from gainwood.operators.sampling import keyed_split, select_ranks, shuffle_codes
from gainwood.task import Attribute, Task
from tests.compare import assert_rows


def test_keyed_split_depends_on_seed_but_not_partitioning(spark):
    def get_training_keys(n_partitions: int, seed: int) -> set[int]:
        df = spark.range(0, 5000, numPartitions=n_partitions)
        return {
            row.id
            for row in keyed_split(df, "id", seed=seed).filter("is_train").collect()
        }

    assert (
        get_training_keys(1, seed=1)
        == get_training_keys(7, seed=1)
        != get_training_keys(1, seed=2)
    )
    assert len(get_training_keys(1, seed=1)) == pytest.approx(3500, abs=130)


def test_select_ranks_is_exact_with_tied_sort_keys(spark):
    df = spark.range(900).selectExpr(
        "id", "IF(id % 3 = 0, NULL, 'hot') AS group", "id * 7 % 50 / 50 AS chance"
    )
    expected = []
    for group in (None, "hot"):
        sorted_rows = sorted(
            (row for row in df.collect() if row.group == group),
            key=lambda row: (row.chance, row.id),
        )
        expected += [
            (*sorted_rows[rank - 1], rank) for rank in (1, 2, 101, len(sorted_rows))
        ]
    assert_rows(
        select_ranks(df, "id", "array(0, 1, 2, 101, n_group, n_group + 1)", ["group"]),
        expected,
    )


def test_shuffle_codes_permutes_each_attribute_across_all_rows(spark):
    task = Task(
        (Attribute("a", (0, 1)), Attribute("b", (0, 1, 2, 3, 4))),
        Attribute("class", (0,)),
    )
    encoded_df = spark.range(4000).selectExpr(
        "id", "array(int(id < 2000), IF(id % 4 = 0, 1, 3)) AS codes"
    )
    rows = shuffle_codes(encoded_df, task, "id").collect()
    for position in (0, 1):
        assert Counter(row.shuffled[position] for row in rows) == Counter(
            row.codes[position] for row in rows
        )
    assert sum(row.shuffled[0] == row.codes[0] for row in rows) == pytest.approx(
        2000, abs=130
    )


@pytest.mark.parametrize("limit", [100, 0], ids=["broadcast", "salted"])
def test_lookup_join_preserves_all_rows_with_skewed_key(spark, limit):
    skewed_df = spark.range(600).selectExpr(
        "id", "CASE WHEN id < 400 THEN 1 WHEN id < 590 THEN id % 20 END AS key"
    )
    lookup_df = spark.range(10).selectExpr("id AS key", "-id AS found")
    expected = [
        (key, row_id, -key if key in range(10) else None)
        for row_id, key in skewed_df.collect()
    ]
    assert_rows(
        lookup_join(
            skewed_df, lookup_df, "key", spread_by="id", max_broadcast_rows=limit
        ),
        expected,
    )
