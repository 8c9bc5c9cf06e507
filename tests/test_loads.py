"""Tests for load results, reruns and failures on a dataset small enough to verify by hand."""

from __future__ import annotations

import os
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from starmill.warehouse import tables
from tests.samples import SHOP


def test_fingerprint_changes_when_source_changes(shop):
    sources = shop()
    original_fingerprint = sources.fingerprint(["partners", "articles"])
    pq.write_table(
        pq.read_table(sources.path("articles")).slice(1), sources.path("articles")
    )
    assert sources.fingerprint(["partners", "articles"]) != original_fingerprint
