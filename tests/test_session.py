"""The session helper fills in unset settings; sources are read by logical name."""

from __future__ import annotations

import os

from rentscope.session import RECOMMENDED_SETTINGS, get_session
from rentscope.sources.raw import SOURCE_NAMES, read_source


def test_get_session_applies_settings(spark):
    session = get_session("rentscope-test", **{"spark.sql.shuffle.partitions": "8"})
    assert session is spark
    assert session.conf.get("spark.sql.adaptive.skewJoin.enabled") == RECOMMENDED_SETTINGS[
        "spark.sql.adaptive.skewJoin.enabled"]
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"


def test_sources_by_logical_name(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for logical, dataset in SOURCE_NAMES.items():
        assert read_source(spark, data_dir, logical).columns == spark.read.parquet(
            f"{data_dir}/{dataset}.parquet").columns
