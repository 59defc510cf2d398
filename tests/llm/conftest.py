"""Pytest configuration for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest
