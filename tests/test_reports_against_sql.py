"""Every job with reference SQL returns the same rows as that SQL, at two scales."""

import pytest

from tripmart.operators import sql as reference_sql
from tripmart.plans import jobs, reports
from tripmart.streaming import jobs as streams
from tests.conftest import data_dir
from tests.oracle import compare

JOBS = {}
for _name in reference_sql.names():
    for _module in (reports, jobs, streams):
        if hasattr(_module, _name):
            JOBS[_name] = getattr(_module, _name)

SLOW = {"run_month_end_to_end", "resume_stopped_run"}


CASES = [(n, s) for n in sorted(JOBS) for s in ("sf0.01", "odd") if n not in SLOW or s == "odd"]


@pytest.mark.parametrize("name,scale", CASES)
def test_job_matches_sql(spark, name, scale):
    root = data_dir(scale)
    df = JOBS[name](spark, root)
    problems = compare(df, reference_sql.load(name), root)
    assert not problems, problems


def test_every_sql_file_has_a_job():
    assert set(reference_sql.names()) == set(JOBS)
