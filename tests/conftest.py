import os

import pytest

from tripmart.session import build_session, shared_root


def data_dir(sf: str) -> str:
    """Folder of one scale of the delivered tables (TEST_DATA_DIR has no default)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="tripmart-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    # jobs write under the session's spark.checkpoint.dir; a local session
    # without one gets a private temporary folder
    shared_root(session)
    yield session
    session.stop()
