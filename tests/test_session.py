"""Where jobs write: the shared folder named by the session."""

from __future__ import annotations

from ledgerlake.session import CHECKPOINT_CONF, fresh_dir, shared_dir


def test_shared_dir_follows_the_session_setting(spark):
    root = shared_dir(spark)
    assert root == spark.conf.get(CHECKPOINT_CONF)
    assert spark.sparkContext.getCheckpointDir() is not None
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


class _Conf:
    def __init__(self, values=None, frozen=False):
        self.values = dict(values or {})
        self.frozen = frozen

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        if self.frozen:
            raise RuntimeError("cannot modify a core setting")
        self.values[key] = value


class _Context:
    def __init__(self, master):
        self.master = master
        self.checkpoint = None

    def getConf(self):
        return _Conf()

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, master, frozen):
        self.conf = _Conf(frozen=frozen)
        self.sparkContext = _Context(master)


def test_local_session_without_a_setting_gets_its_own_folder():
    import os

    for frozen in (False, True):
        session = _Session("local[2]", frozen)
        root = shared_dir(session)
        assert os.path.isdir(root)
        assert session.sparkContext.getCheckpointDir() == root
        assert shared_dir(session) == root


def test_cluster_session_without_a_setting_is_refused():
    import pytest

    with pytest.raises(RuntimeError):
        shared_dir(_Session("spark://cluster:7077", False))
