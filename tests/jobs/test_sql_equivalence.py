"""Check that each job with an equivalent SQL file returns the same rows as that query."""

from skyloom import catalog
from tests.comparison import assert_matches_sql
from tests.jobs.runs import parametrize_job_runs

JOBS_WITH_SQL = [
    job for job in catalog.get_jobs().values() if catalog.get_equivalent_sql(job)
]


@parametrize_job_runs(*JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(run):
    assert_matches_sql(run.result, catalog.get_equivalent_sql(run.job), run.tables)


@parametrize_job_runs(*JOBS_WITH_SQL, rough=True)
def test_matches_sql_on_dirty_tables_split_into_blocks(run):
    assert_matches_sql(run.result, catalog.get_equivalent_sql(run.job), run.tables)
