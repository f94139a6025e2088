import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from marketflow.session import build_session

    s = build_session("local[*]", app_name="marketflow-tests", shuffle_partitions=8)
    yield s
    s.stop()
