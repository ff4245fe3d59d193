import random

from salesmart.llm.components import connected_components
from salesmart.session import create_small_dataframe
from tests.llm.corpus import min_component_ids
from tests.support import assert_rows_equal, settings


def test_finds_chain_and_star_components_across_partitions_and_batches(spark):
    ids = random.Random(1).sample(range(-5000, 5000), 1200)
    edges = [(i, i + 1) for i in range(599)] + [(600, i) for i in range(601, 1100)]
    edges += [(i, i + 1) for i in range(1100, 1200, 2)] + [(7, 7), (1, 0)]
    edges_df = create_small_dataframe(
        spark, [(ids[a], ids[b]) for a, b in edges], "a long, b long"
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, spark_conf):
        actual = connected_components(edges_df).collect()
    pairs = zip(ids, min_component_ids(ids, edges), strict=True)
    assert_rows_equal(actual, [(node, root) for node, root in pairs if node != root])
