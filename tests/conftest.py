import os
import uuid
from contextlib import contextmanager
from pathlib import Path

import pytest

from playledger import settings
from playledger.sources import filesystem
from tests.support import made_up
from tests.support.files import write_tables
from tests.support.sessions import CONF_BY_DATASET, SMALL_SLICES_CONF

# The inputs are small, so the JVM would spend longer optimising code than running it.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        settings.session_builder("playledger-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config(settings.CHECKPOINT_DIR, str(tmp_path_factory.mktemp("checkpoints")))
        # Tiny Arrow batches force every fold to carry its state across batches.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        # The next two settings let all sessions share the codegen cache.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_rows():
    return made_up.tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(spark, odd_rows, tmp_path_factory) -> str:
    """Write the synthetic edge-case tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows)


@pytest.fixture(scope="session")
def folders(sample_data, odd_dir) -> dict[str, str]:
    return {"sample": str(sample_data / "sf0.001"), "odd": odd_dir}


@pytest.fixture(params=CONF_BY_DATASET)
def data_dir(request, spark, folders):
    """Yield each dataset's directory with its Spark configuration applied."""
    with settings.overridden(spark, CONF_BY_DATASET[request.param]):
        yield folders[request.param]


@pytest.fixture
def small_slices(spark):
    with settings.overridden(spark, SMALL_SLICES_CONF):
        yield


@pytest.fixture
def mounted(spark, tmp_path) -> str:
    """Mount ``tmp_path`` at a ViewFs URI that only the Hadoop client can open."""
    mount_table = f"mount{uuid.uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    spark.sparkContext._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/data"


@pytest.fixture
def stopped_before_publishing(monkeypatch):
    """Provide a context manager that interrupts a job between writing and publishing its tables."""

    def raise_interrupted(*_):
        raise InterruptedError("stopped by the test")

    @contextmanager
    def interrupt_before_publish():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(filesystem, "make_empty_file", raise_interrupted)
            yield

    return interrupt_before_publish
