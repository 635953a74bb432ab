from shoplake.plans.star import STAR_REVENUE_SQL, join_star_revenue

from conftest import check_against_sql


def test_star_revenue_matches_sql(spark, medium):
    rows = check_against_sql(join_star_revenue(spark, medium), medium, STAR_REVENUE_SQL)
    assert len(rows) == 35
    assert sum(r[2] for r in rows) == 12367


def test_star_revenue_schema(spark, small):
    df = join_star_revenue(spark, small)
    assert [f.dataType.simpleString() for f in df.schema] == [
        "string", "int", "bigint", "decimal(28,4)"]
