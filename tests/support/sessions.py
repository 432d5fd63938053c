"""Run small test cases concurrently, since planning a small query uses only one core."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from playledger import settings

# Treat a key with a few dozen rows as a hot key, so small inputs exercise the skew-handling paths.
SMALL_SLICES_CONF = {settings.SLICE_ROWS: 25}

ONE_FILE_PER_BATCH_CONF = {settings.TRIGGER_BYTES: 1}

# Spark session config overrides for each test dataset.
CONF_BY_DATASET = {
    "sample": {},
    "odd": {**SMALL_SLICES_CONF, "spark.sql.session.timeZone": "America/New_York"},
}

_N_THREADS = 5


def run_cases_concurrently(
    request: pytest.FixtureRequest, spark: SparkSession, run_case: Callable
) -> Iterator[dict[pytest.Item, Future]]:
    """Submit ``run_case`` for each selected test that uses the requesting fixture.

    Each call receives its own SparkSession and that test's parameters.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(_N_THREADS) as pool:
        yield {
            t: pool.submit(run_case, spark.newSession(), **t.callspec.params)
            for t in tests
        }
        pool.shutdown(cancel_futures=True)
