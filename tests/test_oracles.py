"""Every query with reference SQL returns the same rows as DuckDB on the same tables."""

import pytest

from audiencelake.plans import audience as A
from audiencelake.plans import reports as R
from oracle import assert_same


def test_overlap_pairs_exact_from_any_start(spark, sf001):
    """The threshold search gives the exact top pairs whatever the starting threshold."""
    from audiencelake.functions.validation import valid_visits
    from audiencelake.operators import analytics
    from audiencelake.sources.tables import read_visit_log

    v = analytics.in_range(valid_visits(read_visit_log(spark, sf001)), R.FROM_DAY, R.TO_DAY)
    for start in (5, 50, 100000):
        assert_same(analytics.site_overlap_pairs(v, 100, start_sites=start), sf001, R.SITE_OVERLAP_PAIRS_SQL)
