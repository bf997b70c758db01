from __future__ import annotations

from dataclasses import replace

import pytest
from orderlake.jobs import load
from orderlake.jobs.clean import refresh_silver
from orderlake.plans import bronze, gold, silver, source
from orderlake.session import StepsFailedError

RAW_ORDERS = bronze.TABLES_BY_SOURCE[source.ORDERS]


def test_refresh_silver_fails_without_bronze_layer(lake):
    with pytest.raises(StepsFailedError, match="no complete table"):
        refresh_silver(lake)
