"""Session helpers: the shared checkpoint folder comes from the session."""

import pytest

from terrapulse.session import checkpoint_root, ensure_checkpoint_dir, require_checkpoint_root
from terrapulse.sources.sinks import run_folder


def test_checkpoint_root_is_read_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root
    assert require_checkpoint_root(spark) == root
    assert ensure_checkpoint_dir(spark) == root
    assert run_folder(spark, "job").startswith(f"{root}/terrapulse/job/")


class _NoCheckpointSession:
    """A stand-in session whose configuration names no checkpoint folder."""

    class conf:
        @staticmethod
        def get(key, default=None):
            return default

    class sparkContext:
        @staticmethod
        def getCheckpointDir():
            return None


def test_missing_checkpoint_root_is_an_error():
    assert checkpoint_root(_NoCheckpointSession) is None
    with pytest.raises(RuntimeError):
        require_checkpoint_root(_NoCheckpointSession)
