"""Where jobs write: the shared folder from the session, and the local-only fallback."""

from __future__ import annotations

import pytest

from tallyframe import session


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, current=None):
        self.master = master
        self.current = current

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.current = f"file:{path}/run"


class _Session:
    # A stand-in for a SparkSession without any checkpoint folder, made up for the test.
    def __init__(self, master, configured=None, current=None):
        self.conf = _Conf(configured)
        self.sparkContext = _Context(master, current)


def test_configured_folder_is_used(spark):
    root = session.shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_local_session_without_setting_gets_one_folder_for_all_calls():
    fake = _Session("local[2]")
    first = session.shared_root(fake)
    assert first == fake.sparkContext.getCheckpointDir()
    assert session.shared_root(fake) == first


def test_cluster_session_without_setting_is_refused():
    with pytest.raises(RuntimeError):
        session.shared_root(_Session("spark://cluster:7077"))


def test_text_files_are_replaced_whole(spark, scratch_dir):
    path = f"{scratch_dir}/progress/0"
    for text in ("first", "second, longer", ""):
        session.write_text(spark, path, text)
        assert session.read_text(spark, path) == text
    fs, folder = session.fs_path(spark, f"{scratch_dir}/progress")
    assert [f.getPath().getName() for f in fs.listStatus(folder)] == ["0"]


def test_settled_keeps_the_result_and_removes_what_led_to_it(spark):
    earlier = session.cut_lineage(spark.range(3))
    steps = []

    def make():
        steps.append(session.cut_lineage(earlier.selectExpr("id + 1 AS id")))
        return steps[0].where("id > 1")

    result = session.settled(make)
    assert sorted(r.id for r in result.collect()) == [2, 3] and earlier.count() == 3
    folder = steps[0].inputFiles()[0].rsplit("/", 1)[0]
    assert not session.path_exists(spark, folder)
