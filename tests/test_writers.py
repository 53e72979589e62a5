"""Jobs that persist tables and reports write readable outputs into a fresh folder and never replace one."""

import json
import os
import tempfile

import pytest

from paysift.plans import reports


def test_snapshot_of_missing_documents_is_empty(spark):
    missing = tempfile.mkdtemp(prefix="missing-")
    assert reports.snapshot_frame(spark, f"{missing}/metrics.json", f"{missing}/cases.json").count() == 0


def test_content_key_follows_the_files(spark, tmp_path):
    from paysift.sources.tables import content_key

    path = str(tmp_path / "t.parquet")
    spark.range(5).coalesce(1).write.parquet(path)
    first = content_key(spark, path)
    assert content_key(spark, path) == first
    spark.range(3).coalesce(1).write.mode("append").parquet(path)
    assert content_key(spark, path) != first
