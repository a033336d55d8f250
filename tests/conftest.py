import os
import sys
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir(name: str) -> str:
    """A folder of test tables (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from boardwalk.session import local_session

    s = local_session(cores=8, shuffle_partitions=8, app="boardwalk-tests")
    yield s


def rows_of(spark, folder: str, table: str) -> list[dict]:
    from boardwalk.sources.tables import read_table

    return [r.asDict() for r in read_table(spark, folder, table).collect()]
