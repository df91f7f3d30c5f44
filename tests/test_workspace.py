import pytest

from seasonbook.errors import WorkspaceUnsetError
from seasonbook.workspace import fresh_folder, published_folder, shared_folder


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, folder):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder


class _Session:
    """A stand-in session exposing only what the workspace helpers read."""

    def __init__(self, conf_value, context_folder):
        self.conf = _Conf(conf_value)
        self.sparkContext = _Context(context_folder)


def test_shared_folder_comes_from_the_session():
    assert shared_folder(_Session("hdfs:///shared/sb/", None)) == "hdfs:///shared/sb"
    assert shared_folder(_Session(None, "file:/mnt/shared/abc")) == "file:/mnt/shared/abc"
    assert published_folder(_Session("s3a://bucket/sb", None)) == "s3a://bucket/sb/published"
    first, second = (fresh_folder(_Session("s3a://bucket/sb", None), "x") for _ in range(2))
    assert first != second and first.startswith("s3a://bucket/sb/x-")


def test_no_shared_folder_is_an_error_not_a_local_fallback():
    with pytest.raises(WorkspaceUnsetError):
        shared_folder(_Session(None, None))
