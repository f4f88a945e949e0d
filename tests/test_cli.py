"""End-to-end tests for the command-line interface."""

import pytest

from starforge.cli import main
from starforge.jobs import JOBS
from starforge.sources.store import TableStore
from tests.samples import RAW_FILE
from tests.support import rows, write_files


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_watch_processes_each_file_once(spark, run, tmp_path, output):
    for name in ("first file", "second [2]"):
        run("watch", write_files(tmp_path / "raw", **{name: RAW_FILE}), output)
    store = TableStore(spark, output)
    assert rows(store.read("cleaned_movies").groupBy("line_no").count()) == [
        (line_no, 2) for line_no in (2, 3, 4, 5)
    ]
    assert (
        rows(store.read("rejected_lines").select("line_no", "reason"))
        == [(6, "short_head")] * 2
    )


def test_invalid_input_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="short_head"):
        run(
            "clean",
            write_files(tmp_path / "raw", movies=RAW_FILE),
            tmp_path / "out",
            "--strict",
        )
    with pytest.raises(SystemExit, match="does not exist"):
        run("top", tmp_path / "nowhere")


def test_jobs_command_lists_all_jobs(run):
    listed_jobs = {
        line.split()[0] for line in run("jobs").splitlines() if line.startswith(" ")
    }
    assert listed_jobs == set(JOBS)
