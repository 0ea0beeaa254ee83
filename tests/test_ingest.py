"""Ingest, merge, save and export jobs: values kept, reruns idempotent, merges exact."""

from __future__ import annotations

import os
import tempfile

import pytest
from helpers import data_dir


def test_load_if_empty_loads_once(spark):
    from comanda.sources.storage import load_if_empty

    target = os.path.join(tempfile.mkdtemp(), "menu")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    assert load_if_empty(spark, rows, target) is True
    assert load_if_empty(spark, rows.limit(1), target) is False
    assert spark.read.parquet(target).count() == 2
