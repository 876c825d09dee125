from __future__ import annotations

import pytest
from order_model import EDGE, write_tables

from orderlens.session import OUTPUT_DIR_CONF, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session("local[*]", app_name="orderlens-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(scratch / "warehouse"),
        OUTPUT_DIR_CONF: str(scratch / "out"),
        "spark.checkpoint.dir": str(scratch / "checkpoints"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def out_dir(spark, tmp_path):
    """A fresh output folder for one test."""
    previous = spark.conf.get(OUTPUT_DIR_CONF)
    spark.conf.set(OUTPUT_DIR_CONF, str(tmp_path / "out"))
    yield str(tmp_path / "out")
    spark.conf.set(OUTPUT_DIR_CONF, previous)


@pytest.fixture()
def edge_source(spark, tmp_path):
    return write_tables(spark, EDGE, str(tmp_path / "edge"))
