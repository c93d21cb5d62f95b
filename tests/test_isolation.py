"""Test isolation forest anomaly detection."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import to_tuples
from txnlens.queries import models


def test_empty_input_has_no_anomalies(spark, empty_tables):
    assert models.isolation_forest_anomalies(spark, empty_tables).isEmpty()
    assert [
        row[3] for row in to_tuples(models.detector_comparison(spark, empty_tables))
    ] == [0] * 8
