"""Every job that has a reference query must return exactly its rows at sf0.01."""

from __future__ import annotations

import pytest

from featureworks.plans import catalog, reference_sql, reference_sql_names
from tests.compare import assert_same_rows

# Jobs whose value is an estimate; the reference query gives the exact value.
TOLERANCE = {"approx_distinct_tokens": 0.1, "approx_roc_auc": 0.01, "feature_quantile_bins": None}


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, sf001, name):
    job = catalog()[name]
    df = job(spark, sf001)
    rel = TOLERANCE.get(name, 1e-6)
    if rel is None:
        pytest.skip("checked by its own property test")
    n = assert_same_rows(df, reference_sql(name), sf001, rel=rel, abs_tol=1e-9 if rel < 0.01 else rel)
    assert n >= 0
