"""Spark queries against their plain-SQL statements, run in DuckDB."""

import math

import duckdb
import pytest

from tillroll import tables
from tillroll.plans import sql_text

CASES = {
    "staged_sales_per_country": tables.sales_per_country,
    "staged_most_sold_products": tables.most_sold_products,
    "staged_most_active_customers": tables.most_active_customers,
    "staged_parse_measures": tables.parse_measures,
    "saved_totals_rankings": tables.rank_saved_totals,
}
ORDERED = {"staged_sales_per_country", "staged_most_sold_products", "staged_most_active_customers",
           "saved_totals_rankings"}


class Approx(float):
    """A float that equals another within the rounding of a reordered sum."""

    def __eq__(self, other):
        if isinstance(other, float) and math.isnan(other):
            return math.isnan(self)
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-12, abs_tol=1e-9)

    __hash__ = float.__hash__


def _norm(v):
    return Approx(v) if isinstance(v, float) else v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, folder, name):
    path = data_dir / folder
    con = duckdb.connect()
    for table in ("staged_line_items", "saved_tally_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path / (table + '.parquet')}')")
    want = [tuple(_norm(v) for v in row) for row in con.execute(sql_text(name)).fetchall()]
    got = [tuple(_norm(v) for v in row) for row in CASES[name](spark, str(path)).collect()]
    if name not in ORDERED:
        key = lambda r: tuple((x is None, str(x)) for x in r)
        want, got = sorted(want, key=key), sorted(got, key=key)
    assert len(got) == len(want)
    assert got == want
