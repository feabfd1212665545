from datetime import date
from pathlib import Path

import pytest
from spendscope.plans import sql
from spendscope.plans.catalog import all_plans

pytestmark = pytest.mark.usefixtures("spark")


def test_every_plan_is_documented():
    report_docs = (Path(__file__).parents[1] / "docs" / "reports.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in all_plans() if f"`{name}`" not in report_docs] == []
