import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def documents(spark: SparkSession):
    """Makes a documents table from (doc_id, text) rows."""
    return lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
