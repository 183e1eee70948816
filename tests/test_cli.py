"""End-to-end CLI tests, from input files to printed tables."""

import pytest

from panelmill.cli import main
from tests.support import (
    HEADER,
    LOADED_AT,
    to_csv_text,
    make_df,
    make_feed_line,
    update,
    values,
)


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command, asserts success and returns the printed table rows."""

    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        output_lines = capsys.readouterr().out.splitlines()
        return [
            [cell.strip() for cell in line.split("|")[1:-1]]
            for line in output_lines
            if line.startswith("|")
        ]

    return run_command


@pytest.fixture
def feed(tmp_path):
    path = tmp_path / "feed.csv"
    path.write_text(
        to_csv_text(
            [
                HEADER,
                make_feed_line("2024-03-01", "a", "1200"),
                make_feed_line("2024-03-01", "b", "4"),
            ]
        )
    )
    return path


def test_profile_checks_candidate_keys_in_csv(run, feed):
    output_rows = run(
        "profile",
        feed,
        "--key",
        "REPORT_DATE",
        "--key",
        "REPORT_DATE",
        "COUNTY_FIPS_NUMBER",
    )
    verdicts = {row[0]: row[-1] for row in output_rows[-2:]}
    assert verdicts == {
        "REPORT_DATE": "not_key",
        "REPORT_DATE+COUNTY_FIPS_NUMBER": "key",
    }
    assert run("profile", feed, "--key", "REPORT_DATE", "--head", 1)[-1][-1] == "key"


def test_invalid_input_returns_error_code_without_traceback(spark, tmp_path, caplog):
    assert main(["load-feed", str(tmp_path), str(tmp_path / "absent.csv")]) == 1
    assert main(["report", str(tmp_path), "overview"]) == 1
    assert "missing or empty" in caplog.text and "no metrics yet" in caplog.text


def test_load_files_returns_error_code_when_nothing_is_loaded(spark, tmp_path):
    (input_dir := tmp_path / "files").mkdir()
    (input_dir / "1.csv").write_text(to_csv_text([HEADER[1:]]))
    register_df = make_df(
        spark,
        "file_id bigint, file_name string, received_at timestamp_ntz",
        [(1, "a.csv", LOADED_AT)],
    )
    register_df.write.parquet(str(tmp_path / "register"))
    assert (
        main(
            [
                "load-files",
                str(tmp_path / "warehouse"),
                str(input_dir),
                str(tmp_path / "register"),
            ]
        )
        == 1
    )
