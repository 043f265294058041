import pytest

from tests.conftest import SCALES
from tests.support import data_dir, settings


@pytest.fixture(params=SCALES)
def sample(request):
    return data_dir(request.param)


@pytest.fixture(autouse=True)
def few_tasks(spark):
    """Use three partitions to exercise partition boundaries while keeping task startup fast."""
    conf = {"spark.sql.shuffle.partitions": "3"}
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    with settings(spark, conf):
        yield
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
