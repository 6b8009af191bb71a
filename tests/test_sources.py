"""Readers and writers: path globbing, output formats, split and partitioned writes."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tideline.sources.log import exact_glob, read_log_files


def test_exact_glob_matches_only_the_path():
    assert exact_glob("/lake/ticket_log.parquet") == "/lake/ticket_log.parque[t]"
    assert exact_glob("/lake/log/") == "/lake/lo[g]"
    assert exact_glob("/lake/part-*") == "/lake/part-*"


def test_file_log_reads_with_the_fixed_schema(spark, sf001):
    log = read_log_files(spark, os.path.join(sf001, "ticket_log.parquet"))
    assert log.columns == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    assert log.where(F.col("key").isNotNull()).count() == 0
