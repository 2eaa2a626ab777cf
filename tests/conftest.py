import pytest

from traywise.config import build_session, release_persisted


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", 8, app_name="traywise-tests",
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def _release_cached_blocks():
    yield
    release_persisted()
