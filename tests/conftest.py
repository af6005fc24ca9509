"""Shared fixtures for the Spark session, lookup tables and test data."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from callfloor.operators.calls.lookups import CleaningLookups
from callfloor.session import local_session_builder
from tests.messy_tables import MessyTableGenerator
from tests.support import LOOKUP_ROWS, make_df, disable_broadcast_joins


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a time zone with a DST transition during the sample period."""
    spark_conf = {
        "spark.sql.session.timeZone": "Europe/Berlin",
        # The suite runs thousands of jobs that are too short to benefit from the JVM's optimizing compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = (
        local_session_builder(cores=4, memory="6g").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with broadcast joins (small data) and with salted joins (large data)."""
    if request.param == "broadcast":
        yield
    else:
        with disable_broadcast_joins(spark):
            yield


@pytest.fixture(scope="session")
def lookups(spark: SparkSession) -> CleaningLookups:
    """Build validated lookups from ``LOOKUP_ROWS``."""
    return CleaningLookups.from_tables(
        *[make_df(spark, table, rows) for table, rows in LOOKUP_ROWS.items()]
    )


@pytest.fixture(scope="session")
def messy_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small source tables with edge-case rows and return their directory."""
    return MessyTableGenerator(seed=1).write(spark, tmp_path_factory.mktemp("messy"))
