"""The data-quality queries equal their reference SQL, on the clean and the odd tables."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same_rows
from tickframe.plans import quality as Q


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", [(Q.replayed_ticks, Q.REPLAYED_TICKS_SQL),
                                       (Q.tick_quality_report, Q.TICK_QUALITY_REPORT_SQL)],
                         ids=["replayed_ticks", "tick_quality_report"])
def test_quality_matches_reference_sql(spark, folder, query, sql):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(query(spark, data_dir), data_dir, sql)
