import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.tables import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a time zone with daylight saving and a half-hour offset to expose time-zone-dependent code.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> Tables:
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def tables(sample_tables, tmp_path_factory) -> Tables:
    """Return the sample tables with edge-case rows and a hot key added, each split across several files."""
    return write_edge_case_tables(sample_tables, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(sample_tables, tmp_path_factory) -> Tables:
    return write_empty_tables(sample_tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def run(spark, tables, empty_tables):
    """Run a query on the edge-case tables and return the result as a pandas DataFrame.

    The query is also run on empty tables, where it must return the same schema and ``rows_if_empty`` rows.
    """

    def run_query(query, rows_if_empty=0):
        result = query(spark, str(tables.folder))
        empty_input_result = query(spark, str(empty_tables.folder))
        assert empty_input_result.dtypes == result.dtypes
        assert empty_input_result.count() == rows_if_empty
        return result.toArrow().to_pandas()

    return run_query


@pytest.fixture
def setting(spark, request):
    """Override a Spark session config value until the end of the test."""

    def set_conf(name, value):
        original_value = spark.conf.get(name)
        request.addfinalizer(lambda: spark.conf.set(name, original_value))
        spark.conf.set(name, value)

    return set_conf
