"""Every query with reference SQL returns exactly the SQL's rows (DuckDB over the same raw tables)."""

import pytest

from commerce_lake import jobs
from tests.conftest import data_dir
from tests.oracle import SQL_DIRS, compare

# Queries whose row order is part of the result.
ORDERED = {"category_sales", "payment_mix"}

NAMES = sorted(
    p.stem for d in SQL_DIRS if d.exists() for p in d.glob("*.sql") if p.stem != "silver_tables"
)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    compare(getattr(jobs, name)(spark, root), root, name, ordered=name in ORDERED)
