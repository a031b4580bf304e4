"""Tests for parsing preferences from logs. All log lines, including the malformed ones, are synthetic."""

import gzip
import logging
from datetime import datetime

import pytest

from quarterwatt.plans.preferences import (
    EVENT_COLUMNS,
    classify_lines,
    build_preference_blocks,
    preference_events,
    read_preferences,
)
from quarterwatt.sources.log_folder import read_log_folder
from tests.builders import (
    at,
    make_log_rows,
    make_preference_line,
    make_telemetry,
    write_logs,
)
from tests.comparison import collect_sorted_rows

LOGGED_AT = "01.03.2025 07:08:09"
VALID_LINE = make_preference_line(LOGGED_AT, "SN1", "6:30", 80)
VALID_EVENT = (at("07:08:09"), "SN1", "6:30", 80)
END_OF_LEAP_DAY = datetime(2024, 2, 29, 23, 59, 59)

ACCEPTED_LINES = {
    VALID_LINE: VALID_EVENT,
    make_preference_line("1.3.2025  7:8:9", "AB-12", "25:99", 1000): (
        at("07:08:09"),
        "AB",
        "25:99",
        100,
    ),
    make_preference_line("29.02.2024 23:59:59", "Ø_²", "06:30:15", "007"): (
        END_OF_LEAP_DAY,
        "Ø_²",
        "06:30",
        7,
    ),
    f"{VALID_LINE} was (string) 4:10 int32=55": VALID_EVENT,
    VALID_LINE.replace("chid: ", "chid:\N{NO-BREAK SPACE}").replace(
        "INFO", "\N{LINE SEPARATOR}"
    ): VALID_EVENT,
    VALID_LINE.replace("INFO", "chid:none (try 2) 1:11 " + "x" * 50_000): VALID_EVENT,
}
REJECTED_LINES = {
    "": "other",
    VALID_LINE.replace("Updated", "updated"): "other",
    f" {VALID_LINE}": "unmatched",
    VALID_LINE.replace("6:30", "none"): "unmatched",
    VALID_LINE.replace("=80", "=٨٠"): "unmatched",
    VALID_LINE.replace(" int32=80", " chid: A) 1:00" * 20_000): "unmatched",
    make_preference_line("2025-03-01T07:08:09", "SN1", "6:30", 80): "unmatched",
    **{
        make_preference_line(logged_at, "SN1", "6:30", 80): "bad_date"
        for logged_at in (
            "31.02.2025 07:08:09",
            "01.13.2025 07:08:09",
            "01.03.25 07:08:09",
            "01.03.0000 07:08:09",
            "01.03.2025 24:00:00",
            "01.03.2025 07:08:60",
            f"{LOGGED_AT}.3",
            f"{LOGGED_AT} ",
            "99999999999999999999",
        )
    },
}


def test_extracts_fields_from_valid_lines(spark):
    events_df = preference_events(
        make_telemetry(
            spark, service_log=make_log_rows("a.gz", *ACCEPTED_LINES)
        ).service_log
    )
    assert [
        row[1:] for row in collect_sorted_rows(events_df, "line_no", *EVENT_COLUMNS)
    ] == list(ACCEPTED_LINES.values())


def test_classifies_rejected_lines_by_reason(spark):
    classified_df = classify_lines(
        make_telemetry(
            spark, service_log=make_log_rows("a.gz", *REJECTED_LINES)
        ).service_log
    )
    assert [
        verdict
        for _, verdict in collect_sorted_rows(classified_df, "line_no", "verdict")
    ] == list(REJECTED_LINES.values())


def test_reads_only_top_level_gz_files_including_special_names(spark, tmp_path):
    archives = [
        "a.gz",
        "copy of a+b%20.gz",
        "å,b.log.gz",
        "_under.gz",
        ".dot.gz",
        "10:30.gz",
        "[1]*{x}.gz",
        "k=v.gz",
    ]
    ignored_files = [
        "b.txt",
        "c.GZ",
        "a.gz.tmp",
        "sub/c.gz",
        "folder.gz/d.gz",
        "day=1/e.gz",
    ]
    log_dir = write_logs(
        tmp_path / "service logs",
        [(name, 1, f"in {name}") for name in archives + ignored_files],
    )
    lines_df = read_log_folder(spark, log_dir)
    assert collect_sorted_rows(lines_df, "file_name", "log_line") == [
        (name, f"in {name}") for name in sorted(archives)
    ]


@pytest.mark.parametrize("last_file", ["b.gz", "_b.gz"])
def test_timestamp_ties_resolve_to_last_line_of_last_file(spark, tmp_path, last_file):
    tied_lines = [
        make_preference_line(LOGGED_AT, "SN1", "6:30", target_soc)
        for target_soc in range(999, 0, -1)
    ]
    log_dir = write_logs(
        tmp_path,
        make_log_rows("A.gz", *tied_lines, VALID_LINE)
        + make_log_rows(last_file, *tied_lines),
    )
    assert collect_sorted_rows(
        build_preference_blocks(preference_events(read_log_folder(spark, log_dir))),
        "target_soc",
    ) == [(1,)]


def test_invalid_dates_are_skipped_with_warning(spark, tmp_path, caplog):
    log_dir = write_logs(
        tmp_path,
        make_log_rows(
            "a.gz",
            make_preference_line("31.02.2025 0:0:0", "SN1", "6:30", 80),
            VALID_LINE,
        ),
    )
    with caplog.at_level(logging.WARNING):
        assert collect_sorted_rows(
            read_preferences(spark, log_dir), *EVENT_COLUMNS
        ) == [VALID_EVENT]
    assert (
        "1 preference lines with an invalid date, such as 31.02.2025 0:0:0 in a.gz"
        in caplog.text
    )


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert (
        collect_sorted_rows(read_preferences(spark, str(tmp_path)), *EVENT_COLUMNS)
        == []
    )


def test_missing_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_log_folder(spark, str(tmp_path / "mistyped"))


@pytest.mark.parametrize("name", ["a.gz", "_a.gz"])
@pytest.mark.parametrize(
    "content",
    [b"not gzip", gzip.compress(VALID_LINE.encode() * 99)[:-20]],
    ids=["text", "truncated"],
)
def test_corrupt_archive_fails_job(spark, setting, tmp_path, name, content):
    setting("spark.sql.files.ignoreCorruptFiles", True)
    (tmp_path / name).write_bytes(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE|BadGzipFile|EOFError"):
        read_log_folder(spark, str(tmp_path)).count()
