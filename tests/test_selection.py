"""Quantiles by selection against NumPy, on values made up for the tests."""
from __future__ import annotations

import os

import numpy as np
import pytest

from tests.conftest import data_root
from tests.test_plans import plan
from wxcast.plans import verification

PROBS = {"least": 0.0, "low": 0.001, "q25": 0.25, "median": 0.5, "q99": 0.99, "most": 1.0}


def test_column_summary_sorts_no_whole_column(spark):
    p = plan(verification.column_summary(spark, os.path.join(data_root(), "sf0.01")))
    assert "rangepartitioning" not in p
