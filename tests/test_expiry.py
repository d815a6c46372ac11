"""Old versions go, the newest and those that a reader has open stay."""

import os

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from cohortlens.sources import expiry
from cohortlens.sources.expiry import OpenVersion, expire_versions, versions
from cohortlens.sources.published import NotPublishedError, _written, publish, read_published

SCHEMA = StructType([StructField("n", LongType())])


def publish_numbers(spark, root, count):
    return [publish(spark.range(i, i + 1).toDF("n"), root, "numbers") for i in range(count)]


def left(spark, root):
    folders = {f.removeprefix("version=") for f in os.listdir(f"{root}/numbers/data") if f.startswith("version=")}
    assert folders == {r["version"] for r in versions(spark, root, "numbers").collect()}
    return folders


def test_newest_and_open_versions_stay(spark, workdir):
    made = publish_numbers(spark, workdir, 6)
    with OpenVersion(spark, workdir, "numbers", made[0]) as first:
        assert expire_versions(spark, workdir, "numbers", keep=2) == made[1:4]
        assert left(spark, workdir) == {made[0], *made[4:]}
        assert expire_versions(spark, workdir, "numbers", keep=2) == []
        assert [r["n"] for r in first.read(SCHEMA).collect()] == [0]
        with pytest.raises(NotPublishedError):
            OpenVersion(spark, workdir, "numbers", made[1])
    assert expire_versions(spark, workdir, "numbers", keep=2) == [made[0]]
    assert [r["n"] for r in read_published(spark, workdir, "numbers", SCHEMA).collect()] == [5]
    with pytest.raises(ValueError):
        expire_versions(spark, workdir, "numbers", keep=0)


def test_lost_readers_and_versions_of_other_runs(spark, workdir):
    made = publish_numbers(spark, workdir, 4)
    OpenVersion(spark, workdir, "numbers", made[0], hours=-1)       # a reader that was lost long ago
    _written[workdir, "numbers"].remove(made[1])                    # as if an earlier run had written it
    assert expire_versions(spark, workdir, "numbers", keep=1) == [made[0], made[2]]
    assert left(spark, workdir) == {made[1], made[3]}


def test_repeating_after_a_stop_removes_the_rest(spark, workdir, monkeypatch):
    made = publish_numbers(spark, workdir, 5)
    real, calls = expiry._file_system, []

    def stops(session, path):
        if "/data/" in path:
            calls.append(path)
            if len(calls) == 2:
                raise OSError("stopped")
        return real(session, path)

    with monkeypatch.context() as m:
        m.setattr(expiry, "_file_system", stops)
        with pytest.raises(OSError):
            expire_versions(spark, workdir, "numbers", keep=2)
    # The versions on their way out can't be opened, whether their files are there or not.
    assert {r["version"] for r in versions(spark, workdir, "numbers").collect()} == set(made[3:])
    assert expire_versions(spark, workdir, "numbers", keep=2) == made[1:3]
    assert left(spark, workdir) == set(made[3:])
