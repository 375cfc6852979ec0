"""The log job over files: every line once, whatever the runs."""

import os

import pytest

from tidepool.plans import jobs

# Log lines made up for the test.
LAUNCH, EVENT, BROKEN = '{"start":{},"ts":1}', '{"page":{},"ts":2}', '{"page":'


@pytest.fixture
def site(spark, scratch):
    """A folder of log files, and a job that reads it."""
    def write(name, *lines):
        path = f"{scratch}/logs/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "a", encoding="utf-8") as file:
            file.writelines(f"{line}\n" for line in lines)

    paths = jobs.JobPaths(f"{scratch}/out", f"{scratch}/read")
    run = lambda **options: jobs.run_log_files_job(spark, f"{scratch}/logs", paths, **options)
    values = lambda name: sorted(r.value for r in spark.read.parquet(f"{scratch}/out/{name}").collect())
    return write, run, values


def test_two_hosts_files_of_one_day_in_two_runs(spark, site, scratch):
    write, run, values = site
    write("host-1/2026-03-01.log", LAUNCH, EVENT, EVENT, BROKEN)
    assert run() == 1
    write("host-2/2026-03-01.log", LAUNCH)
    assert run() == 1
    assert run() == 0
    assert values("topics") == sorted([LAUNCH, EVENT, EVENT, LAUNCH])
    assert values("rejects") == [BROKEN]
    archive = spark.read.text(f"{scratch}/out/archive")
    assert archive.count() == 4
    assert {str(r.ingest_date) for r in archive.collect()} == {"2026-03-01"}


def test_run_that_stops_before_its_commit_is_repeated(site, monkeypatch):
    write, run, values = site
    write("host-1/2026-03-01.log", LAUNCH, EVENT)

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "commit_files", stop)
        with pytest.raises(RuntimeError):
            run()
    write("host-2/2026-03-01.log", EVENT)  # arrives before the next try
    assert run(files_at_once=1) == 2
    assert values("topics") == sorted([LAUNCH, EVENT, EVENT])


def test_grown_file_replaces_what_it_gave(site):
    write, run, values = site
    write("host-1/2026-03-02.log", LAUNCH)
    write("host-1/2026-03-01.log", EVENT)
    run()
    write("host-1/2026-03-02.log", EVENT, LAUNCH)
    assert run() == 1
    assert values("topics") == sorted([LAUNCH, EVENT, LAUNCH, EVENT])
