"""Whole-file and split reads of a text file return the same lines."""

import gzip
from random import Random

import pytest

from playledger import settings
from playledger.sources.tables import CONSOLE_FILES
from playledger.sources.text import read_folder, write_lines
from tests.support.compare import assert_rows_equal
from tests.support.event_log import collect_shuffle_metrics


def get_expected_lines(content, sentinel):
    """Return the lines before the sentinel (all if absent), or None for invalid UTF-8."""
    try:
        lines = [line.decode() for line in content.splitlines()]
    except UnicodeDecodeError:
        return None
    return lines[: lines.index(sentinel)] if sentinel in lines else lines


@pytest.mark.parametrize("until", [None, "!quit"])
@pytest.mark.parametrize("max_whole_bytes", [0, 100, 10**6])
@pytest.mark.usefixtures("small_slices")
def test_whole_file_and_split_reads_match(
    spark, odd_rows, tmp_path, until, max_whole_bytes
):
    rng = Random(6)
    long_text = "".join(
        f"줄 {n}" + rng.choice(["\n", "\r\n", "\r", "\n\n"]) for n in range(300)
    )
    contents = [
        file["body"] for file in odd_rows[CONSOLE_FILES] if file["body"] is not None
    ]
    # The last file deliberately contains invalid UTF-8.
    contents += ["\ufeff".encode(), "\ufeff!quit\na\n!quit\nb".encode()]
    contents += [
        f"\ufeff{long_text}!quit\n{long_text}".encode(),
        long_text.encode() + b"\xff",
    ]
    expected_by_uri = {}
    for index, content in enumerate(contents):
        path = tmp_path / f"file {index}.txt"
        path.write_bytes(content)
        expected_by_uri[path.as_uri().replace("://", ":")] = get_expected_lines(
            content, until
        )

    with settings.overridden(spark, {"spark.sql.files.maxPartitionBytes": 211}):
        lines_df, unreadable_df = read_folder(
            spark, str(tmp_path), until, max_whole_bytes
        )

    expected_rows = [
        {"file_id": uri, "line_no": line_no, "line_text": text}
        for uri, lines in expected_by_uri.items()
        for line_no, text in enumerate(lines or [])
    ]
    assert_rows_equal(lines_df, expected_rows)
    invalid_uris = [uri for uri, lines in expected_by_uri.items() if lines is None]
    assert_rows_equal(
        unreadable_df,
        [{"file_id": uri, "reason": "invalid_utf8"} for uri in invalid_uris],
    )


@pytest.mark.parametrize("max_whole_bytes", [0, 10**6])
def test_every_file_is_read_or_reported(spark, tmp_path, max_whole_bytes):
    skip_reasons = {
        "_b 1.txt": "hidden",
        "sub/.c.txt": "hidden",
        "sub/e._COPYING_": "hidden",
        "d.txt.gz": "compressed",
    }
    for name in ["a.txt", "_day=1/f.txt", "_old/g.txt", *skip_reasons]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(
            gzip.compress(b"x\n") if name.endswith(".gz") else b"x\n"
        )
    lines_df, unreadable_df = read_folder(
        spark, str(tmp_path), max_whole_bytes=max_whole_bytes
    )

    def to_uri(name):
        return (tmp_path / name).as_uri().replace("://", ":")

    assert sorted(lines_df.collect()) == [
        (f"file:{tmp_path}/_day=1/f.txt", 0, "x"),
        (to_uri("a.txt"), 0, "x"),
    ]
    assert dict(unreadable_df.collect()) == {
        to_uri(path): reason
        for path, reason in (skip_reasons | {"_old": "hidden"}).items()
    }


def test_large_file_lines_are_numbered_without_materializing_or_shuffling_text(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "numbers.txt").write_text(
        "".join(f"{n}\n" for n in range(50_000))
    )

    def read_and_verify():
        with settings.overridden(spark, {"spark.sql.files.maxPartitionBytes": 30_000}):
            lines_df, _ = read_folder(spark, str(tmp_path / "in"), max_whole_bytes=0)
        assert lines_df.where("line_no = bigint(line_text)").count() == 50_000
        parquet_paths = [
            path for path in lines_df.inputFiles() if path.endswith(".parquet")
        ]
        assert spark.read.parquet(*parquet_paths).count() == 10

    assert (
        sum(
            task.rows_written
            for task in collect_shuffle_metrics(
                spark, tmp_path / "log", read_and_verify
            )
        )
        < 100
    )


def test_rerun_overwrites_exported_lines_for_plain_text_readers(spark, tmp_path):
    for n_rows, n_partitions in ((400, 5), (3, 2), (0, 1)):
        df = spark.range(n_rows, numPartitions=n_partitions).selectExpr(
            f"'{n_partitions}-' || id AS text"
        )
        write_lines(df, "text", str(tmp_path))
        output_bytes = b"".join(
            path.read_bytes() for path in (tmp_path / "lines").glob("[!.]*")
        )
        assert sorted(output_bytes.decode().splitlines()) == sorted(
            row.text for row in df.collect()
        )
        assert spark.read.text(str(tmp_path / "lines")).count() == n_rows


def test_text_round_trips_on_spark_only_filesystem(spark, tmp_path, mounted):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "part-00000-of-another-job.txt").write_text("theirs\n")
    lines = ["\ufeffmarked", "", "가 나"]
    for text_expr in ("'stale'", "text"):
        df = spark.createDataFrame([(text,) for text in lines], "text string").coalesce(
            1
        )
        write_lines(df.selectExpr(f"{text_expr} AS text"), "text", mounted)
    for max_whole_bytes in (0, 10**6):
        lines_df, _ = read_folder(
            spark, f"{mounted}/lines", max_whole_bytes=max_whole_bytes
        )
        actual = lines_df.select("line_no", "line_text").collect()
        assert sorted(actual) == sorted([*enumerate(lines), (0, "theirs")])
