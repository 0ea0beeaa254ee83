"""Floor, kitchen and staff reports against their DuckDB reference SQL on generated and irregular data."""

from __future__ import annotations

import pytest

from comanda.plans import service
from comanda.plans.common import reference_sql
from helpers import assert_same, data_dir

REPORTS = {
    "bought_together": service.bought_together_job,
    "peak_open_orders": service.peak_open_orders_job,
    "kitchen_service_times": service.kitchen_service_times_job,
    "table_turnover": service.table_turnover_job,
    "staff_activity": service.staff_activity_job,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    assert_same(REPORTS[name](spark, path), path, reference_sql(name))
