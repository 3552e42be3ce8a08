import pytest

from railpulse.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(cores=8, shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        root = str(tmp_path_factory.mktemp("checkpoints"))
        session.sparkContext.setCheckpointDir(root)
    yield session
