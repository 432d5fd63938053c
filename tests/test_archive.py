"""Test the daily archive on a filesystem that is accessible only through Spark."""

from hashlib import sha256

from playledger import settings
from playledger.console import archive
from playledger.sources.tables import CONSOLE_LINES
from tests.support.brute_force import group_and_sort
from tests.support.compare import collect_records

MANY_FILES_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.files.maxRecordsPerFile": 20,
}


def test_archive_indexing_session_fetch_and_corruption_detection(
    spark, odd_rows, odd_dir, tmp_path, mounted
):
    with settings.overridden(spark, MANY_FILES_CONF):
        version = archive.run_archive(spark, CONSOLE_LINES.path(odd_dir), mounted)
    files = sorted((tmp_path / version.name / "text").glob("*/part-*"))
    index = collect_records(version.read("index"))
    for entry in index:
        partition_files = (
            path
            for path in files
            if path.parent.name.endswith(str(entry["archive_day"]))
        )
        content = b"".join(path.read_bytes() for path in partition_files)
        session_bytes = content[entry["first_byte"] :][: entry["n_bytes"]]
        assert sha256(session_bytes).hexdigest() == entry["digest"]
        assert content[: entry["first_byte"]].count(b"\n") == entry["first_line"]
    assert (
        version.read("set_aside").count()
        == sum(entry["n_set_aside"] for entry in index)
        > 0
    )

    lines_by_session = dict(
        group_and_sort(odd_rows[CONSOLE_LINES], "session_id", "ts", "line_id")
    )
    for session_id in (1, 999):
        texts = [line["line_text"] for line in lines_by_session.get(session_id, [])]
        session_df = archive.fetch_session(version, session_id)
        assert [row.line_text for row in session_df.collect()] == [
            text for text in texts if text is not None and not {"\r", "\n"} & set(text)
        ]
        assert (
            sum(path.endswith(".txt") for path in session_df.inputFiles())
            < len(files) * 2 / 3
        )

    # Deliberately corrupt the last file to check that verification detects it.
    files[-1].write_bytes(files[-1].read_bytes() + b"forged\n")
    files[-1].with_name(f".{files[-1].name}.crc").unlink()
    [mismatch] = collect_records(archive.archive_mismatches(spark, mounted))
    last_entry = max(
        (e["archive_day"], e["session_id"], e["digest"]) for e in index if e["n_lines"]
    )
    assert (
        mismatch["archive_day"],
        mismatch["session_id"],
        mismatch["expected"],
    ) == last_entry
