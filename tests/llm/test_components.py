from pyspark.sql import functions as F

from refrainery.llm.components import with_component_min
from tests.support import assert_rows, create_df, settings

MEMBER_SCHEMA = "node bigint, component bigint, id bigint"


def test_component_min_is_null_only_if_all_values_are_null(spark):
    members_df = create_df(
        spark,
        MEMBER_SCHEMA,
        [(1, 1, 7), (2, 1, None), (3, 1, 5), (4, 1, 5), (5, 5, None)],
    )
    expected = [(1, 5), (2, 5), (3, 5), (4, 5), (5, None)]
    assert_rows(
        with_component_min(members_df, "id", "least").select("node", "least"), expected
    )


def test_giant_component_does_not_cause_partition_skew(spark):
    members_df = create_df(
        spark, MEMBER_SCHEMA, [(node, 0, 4000 - node) for node in range(4000)]
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        result = with_component_min(members_df, "id", "least").select(
            "least", F.spark_partition_id().alias("task")
        )
        partition_counts = result.groupBy("least", "task").count().collect()
    assert {row.least for row in partition_counts} == {1} and max(
        row["count"] for row in partition_counts
    ) < 4000 / 2
