"""The audited package: published when clean, blocked by an error, refused without whole deliveries."""

from __future__ import annotations

import datetime as dt

import pytest
from queuelens.plans.pipelines import audited_package, history_tables
from queuelens.sources.tables import report_rows
from tests.oracle import data_dir


def test_deliveries_without_agents_are_no_package(spark, tmp_path):
    rows = report_rows(spark, data_dir("sf0.001")).where("family != 'agent'")
    with pytest.raises(ValueError):
        audited_package(rows, rows.select("path"), str(tmp_path))
    with pytest.raises(ValueError):
        history_tables(rows)
