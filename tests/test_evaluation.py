"""Run evaluation over scored rows equals its reference SQL, on the clean and the odd tables."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same_rows
from tickframe.plans import modeling as M

CASES = [
    (M.prediction_accuracy, M.PREDICTION_ACCURACY_SQL),
    (M.confusion_matrix, M.CONFUSION_MATRIX_SQL),
    (M.classification_report, M.CLASSIFICATION_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_evaluation_matches_reference_sql(spark, folder, query, sql):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(query(spark, data_dir), data_dir, sql)
