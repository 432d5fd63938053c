"""Tests for publishing versioned outputs and materializing intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from playledger import settings
from playledger.sources import filesystem
from playledger.sources.scratch import materialize, scratch_folder, staged
from playledger.sources.store import Store


def test_uncommitted_version_is_not_visible(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(InterruptedError), store.publish("load-1") as version:
        version.write("numbers", spark.range(5))
        raise InterruptedError
    assert not store.holds("load-1")
    assert store.appended("numbers", "id bigint").isEmpty()
    with pytest.raises(FileNotFoundError):
        store.latest()


def test_versions_are_appended_in_order(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for label, n_rows in (("load-9", 2), ("load-10", 3)):
        with store.publish(label) as version:
            version.write("numbers", spark.range(n_rows))
    assert store.latest().label == "load-10"
    assert not store.holds("load-1")
    assert store.appended("numbers", "id bigint").count() == 5


def test_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        Store(spark, str(tmp_path)).holds("../other")


def test_publish_avoids_listing_all_versions(spark, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path / "odd [name]"))
    listed_names = []
    list_names = filesystem.matching_names
    for batch_id in range(100):
        with store.publish(f"batch-{batch_id}"):
            assert store.n_versions() == batch_id
    monkeypatch.setattr(
        filesystem,
        "matching_names",
        lambda *args: listed_names.extend(list_names(*args)) or list_names(*args),
    )
    assert store.holds("batch-50") and not store.holds("batch-100")
    with store.publish("batch-100") as version:
        assert version.number == 101
    assert len(listed_names) < 15


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(settings.CHECKPOINT_DIR)
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    with staged(spark.range(3)) as df:
        files = [Path(urlparse(uri).path) for uri in df.inputFiles()]
        assert files and all(
            path.is_relative_to(checkpoint_dir) and path.exists() for path in files
        )
    assert not any(path.exists() for path in files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=settings.CHECKPOINT_DIR):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "table")
