"""Fixtures for the corpus tests."""

import pytest

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def small_batches(spark):
    """Reduce the Arrow batch size to simulate a table that spans many batches."""
    spark.conf.set(ARROW_BATCH_SIZE_KEY, "7")
    yield
    spark.conf.unset(ARROW_BATCH_SIZE_KEY)
