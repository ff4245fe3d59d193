from salesmart.datasets import CUSTOMERS, GEOLOCATION
from salesmart.plans import gold, silver
from salesmart.tables import DIMENSIONS
from tests.support import (
    assert_rows_equal,
    create_reader,
    settings,
    measure_shuffle_bytes,
)

LONG_CITY_NAME = "a long name " * 40


def test_deduplication_does_not_shuffle_unique_customers(spark, warehouse):
    unique_customers = [
        {"customer_id": str(i), "customer_city": LONG_CITY_NAME} for i in range(3000)
    ]
    versions = [
        {"customer_id": "moved", "customer_state": state}
        for state in ("BB", "AA", None)
    ]
    reader = create_reader(spark, customers=unique_customers + versions * 2)
    silver.replace_master_data(warehouse, reader)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        silver_df = silver.build_silver_customers(
            reader(CUSTOMERS), reader(GEOLOCATION)
        )
        dimension_df = gold.build_dimensions_from_silver(warehouse)[
            DIMENSIONS[CUSTOMERS]
        ]
        for df in (silver_df, dimension_df):
            assert (
                measure_shuffle_bytes(df)
                < len(unique_customers) * len(LONG_CITY_NAME) / 2
            )
        assert_rows_equal(
            silver_df.select(CUSTOMERS.columns), reader(CUSTOMERS).distinct()
        )
        expected = [
            (row["customer_id"], None, LONG_CITY_NAME, None) for row in unique_customers
        ]
        assert_rows_equal(dimension_df, [*expected, ("moved", None, None, "AA")])
