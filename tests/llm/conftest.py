import pytest

from tests.support.sessions import spread_out


@pytest.fixture(autouse=True)
def groups_spread_over_tasks(spark):
    with spread_out(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        yield
