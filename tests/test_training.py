"""Tests for data splitting, model fitting, tuning and training artifacts."""

import json
import math
from dataclasses import replace
from unittest.mock import patch

import pytest
from tallycart.model.registry import model_from_nodes
from tallycart.plans.catalog import JOBS


def test_failed_stage_skips_downstream_stages(spark, worked_dir, tmp_path):
    with pytest.raises(ValueError, match="too few customers"):
        JOBS["setup_run"](spark, worked_dir, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["store"]
