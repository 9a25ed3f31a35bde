"""Where jobs write: the lake folder per input, and the checkpoint folder."""

from __future__ import annotations

import os

from fiscal_lake.session import checkpoint_dir, dataset_dir, lake_dir
from tests.conftest import data_root


def test_each_input_folder_gets_its_own_stable_output_folder(spark):
    a = dataset_dir(spark, os.path.join(data_root(), "sf0.01"))
    b = dataset_dir(spark, os.path.join(data_root(), "sf0.1"))
    assert a != b
    assert a == dataset_dir(spark, os.path.join(data_root(), "sf0.01") + "/")
    assert a.startswith(lake_dir(spark))


def test_checkpoint_folder_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir(spark) == configured.rstrip("/")
