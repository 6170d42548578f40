"""Test that job results are unchanged when tasks fail partway through and Spark retries them."""

import pytest
from pyspark import TaskContext

from quadrangle.analytics.rankings import faculty_salary_peer_rank
from quadrangle.identity.links import campus_families
from quadrangle.plans.repairs import replace_reissued_facts
from quadrangle.sources import folders, scratch, store
from tests.support.compare import assert_matches_reference_sql


def fail_first_attempt(df):
    """Wrap ``df`` so that each task's first attempt fails after emitting its rows."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    return df.mapInArrow(inject_failure, df.schema)


@pytest.fixture
def flaky(spark, odd, monkeypatch):
    """Return the edge-case tables; every task that reads one, or writes any table, fails once."""

    def write_table(df, *args):
        return folders.write_table(fail_first_attempt(df), *args)

    for module in (scratch, store):
        monkeypatch.setattr(module, "write_table", write_table)
    return {
        name: fail_first_attempt(df)
        for name, df in store.Store.open(spark, odd).items()
    }


@pytest.mark.parametrize(
    "job", [replace_reissued_facts, faculty_salary_peer_rank, campus_families]
)
def test_task_retries_do_not_change_results(spark, odd, flaky, job):
    assert_matches_reference_sql(job(spark, flaky), odd, job.__name__)
