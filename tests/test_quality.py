"""Data-quality reports against DuckDB SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from wickline.plans import quality as Q

CASES = [
    ("duplicate_candle_report", Q.DUPLICATE_CANDLE_REPORT_SQL),
    ("snapshot_diff", Q.SNAPSHOT_DIFF_SQL),
    ("ohlc_consistency_check", Q.OHLC_CONSISTENCY_CHECK_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quality_matches_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    n = assert_same(getattr(Q, name)(spark, data_dir), duck(data_dir), sql)
    assert n > 0
