"""Telling a missing table from one that cannot be read."""

import pytest

from boardwalk.plans import storage


def test_exists(spark, tmp_path):
    assert not storage.exists(spark, str(tmp_path / "none"))
    assert not storage.exists(spark, str(tmp_path))
    storage.write_new(spark.range(3), str(tmp_path / "table"))
    assert storage.exists(spark, str(tmp_path / "table"))
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"no parquet at all")
    with pytest.raises(Exception):
        storage.exists(spark, str(tmp_path / "broken"))
