"""Test that Bloom filters have no false negatives and scalar lookups never duplicate rows."""

import pytest
from pyspark.errors import SparkRuntimeException

from skyledger import Database
from skyledger.operators.changes.verdicts import match
from skyledger.operators.connectivity import get_main_hub
from skyledger.plans.sieves import BloomFilter
from tests.support.airline import TABLES
from tests.support.costs import measured
from tests.support.tables import collect_sorted_tuples, write_data_dir

NUM_STORED_ROWS = 100_000


@pytest.fixture
def stored(spark):
    return spark.range(NUM_STORED_ROWS).selectExpr(
        "id", "concat('Émile', id) AS name", "id % 7 AS team"
    )


@pytest.mark.parametrize("batch", [0, 10, 1000, 20_000])
def test_lookup_shuffle_scales_with_batch_size(
    spark, stored, settings, tmp_path, batch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    requests_df = spark.range(0, 5 * batch, 5).selectExpr(
        "id AS wanted", "concat('éMILE', id) AS name"
    )
    with measured(spark, tmp_path) as metrics:
        matched_df = match(
            requests_df,
            BloomFilter(requests_df, "name").sift(stored, "name"),
            "name",
            "id",
        )
        assert collect_sorted_tuples(matched_df, "wanted", "id") == [
            (n, n) for n in range(0, 5 * batch, 5)
        ]
    assert batch <= metrics["rows_shuffled"] <= 4.1 * batch


def test_undersized_bloom_filter_stays_bounded_without_false_negatives(stored):
    requests_df = stored.where("id % 10 = 0")
    filtered_df = BloomFilter(requests_df, ["name", "team"], max_words=512).sift(
        stored, ["name", "team"]
    )
    assert (
        filtered_df.where("id % 10 = 0").count()
        == NUM_STORED_ROWS // 10
        < filtered_df.count()
        < NUM_STORED_ROWS // 2
    )


def test_bloom_filter_supports_multiple_keys(spark, stored):
    requests_df = spark.sql("VALUES ('émile3', 8), (NULL, NULL) AS calls (name, id)")
    bloom_filter = BloomFilter(requests_df, "name", "id")
    assert [
        collect_sorted_tuples(bloom_filter.sift(stored, key), "id")
        for key in ("name", "id")
    ] == [[(3,)], [(8,)]]


def test_bloom_filter_splits_table_into_matches_and_remainder(stored):
    df = stored.selectExpr("id", "nullif(team, 0) AS team").where("id < 70")
    bloom_filter = BloomFilter(df.where("id < 2"), "team")
    assert collect_sorted_tuples(bloom_filter.sift(df, "team"), "id") == [
        (n,) for n in range(70) if n % 7 < 2
    ]
    assert collect_sorted_tuples(bloom_filter.remainder(df, "team"), "id") == [
        (n,) for n in range(70) if n % 7 > 1
    ]


def test_lookup_returns_null_for_no_match_and_raises_for_multiple_matches(spark):
    requests_df = spark.sql("VALUES ('A'), ('c'), (NULL) t (name)")
    lookup_df = spark.sql(
        "VALUES ('a', 1), ('b', 2), ('B', 3), (NULL, 4), (NULL, 5) t (name, value)"
    )
    assert collect_sorted_tuples(match(requests_df, lookup_df, "name", "value")) == [
        (None, None),
        ("A", 1),
        ("c", None),
    ]
    with pytest.raises(SparkRuntimeException, match="more than one row matches b"):
        match(
            lookup_df.where("value = 2").select("name"), lookup_df, "name", "value"
        ).collect()


def test_main_hub_is_evaluated_lazily(spark, tmp_path, empty_dir):
    db = Database.open(spark, write_data_dir(tmp_path / "airline", TABLES))
    with measured(spark, tmp_path) as metrics:
        hubs_df = spark.range(1).select(
            get_main_hub(db), get_main_hub(Database.open(spark, empty_dir))
        )
    assert not metrics
    assert tuple(hubs_df.first()) == ("BRA", None)
