"""Population and census jobs against reference SQL and hand-made edge cases."""

from __future__ import annotations

import pytest
from tablerows import duck, rows_of, same_rows

from tableworks.plans import census as C
from tableworks.plans import loadcheck as LC
from tableworks.plans import population as P
from tableworks.sources.files import read_table


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_population_thresholds(spark, folder):
    assert rows_of(P.smallest_populations_below_job(spark, folder)) == [tuple(r) for r in duck(folder, P.SMALLEST_BELOW_DUCKDB)]
    assert rows_of(P.smallest_populations_above_job(spark, folder)) == [tuple(r) for r in duck(folder, P.SMALLEST_ABOVE_DUCKDB)]


def test_population_change(spark, folder):
    assert rows_of(P.population_shrinking_job(spark, folder)) == [tuple(r) for r in duck(folder, P.POPULATION_SHRINKING_DUCKDB)]
    assert rows_of(P.population_growing_job(spark, folder)) == [tuple(r) for r in duck(folder, P.POPULATION_GROWING_DUCKDB)]


def test_countries_only(spark, folder):
    got = P.countries_only_job(spark, folder)
    assert same_rows(rows_of(got), duck(folder, P.COUNTRIES_ONLY_DUCKDB))
    y = [r.yr2010 for r in got.collect()]
    present = [v for v in y if v is not None]
    assert present == sorted(present, reverse=True) and y[: len(present)] == present


def test_threshold_is_strict(spark):
    pop = spark.createDataFrame(
        [("a", 1.0, 0.0, 0.0), ("b", 0.5, 0.0, 0.0), ("c", 2.0, 0.0, 0.0), (None, 0.2, 0.0, 0.0), ("e", None, 0.0, 0.0)],
        "geo string, yr1980 double, yr1981 double, yr2010 double",
    )
    below = [r.geo for r in P.smallest_populations(pop, 1, above=False).collect()]
    above = [r.geo for r in P.smallest_populations(pop, 1, above=True).collect()]
    assert below == [None, "b"] and above == ["c"]


def test_evolution_edges(spark):
    pop = spark.createDataFrame(
        [("a", 1.0, 1.0), ("b", 1.0, 1.999999), ("c", 1.0, 2.0), (None, 0.0, 5.0), ("e", None, 1.0)],
        "geo string, yr1980 double, yr2010 double",
    )
    shrink = {r.geo for r in P.population_change(pop, "shrinking").collect()}
    grow = {r.geo for r in P.population_change(pop, "growing").collect()}
    assert shrink == {"a"} and grow == {"c"}


def test_county_growth(spark, folder):
    census = read_table(spark, folder, "census")
    assert same_rows(rows_of(C.county_growth(census)), duck(folder, C.COUNTY_GROWTH_DUCKDB))
    assert rows_of(C.county_growth_top_job(spark, folder)) == [tuple(r) for r in duck(folder, C.COUNTY_GROWTH_TOP_DUCKDB)]
    assert rows_of(C.county_growth_bottom_job(spark, folder)) == [tuple(r) for r in duck(folder, C.COUNTY_GROWTH_BOTTOM_DUCKDB)]


def test_institutions(spark, folder):
    assert same_rows(rows_of(C.institutions_by_county_job(spark, folder)), duck(folder, C.INSTITUTIONS_BY_COUNTY_DUCKDB))


def test_institutions_per_county(spark, folder):
    got = rows_of(C.institutions_per_county_job(spark, folder))
    assert same_rows(got, duck(folder, C.INSTITUTIONS_PER_COUNTY_DUCKDB))


def test_institution_zip_rules(spark):
    # Made-up campuses, addresses and counties covering the ZIP rules.
    campuses = spark.createDataFrame(
        [("A", "Institution", "1 Main St, Town, MA 02139-4307"), ("B", "Institution", "2 Side St, Town"),
         ("C", "Other", "3 Road, Town, MA 02139"), ("D", "Institution", "4 Way, Town, NC 27509")],
        "LocationName string, LocationType string, Address string",
    )
    crosswalk = spark.createDataFrame([(2139, 25017), (27509, 37063), (27509, 37999)], "zip int, county int")
    census = spark.createDataFrame([(25017, "Middlesex County, Massachusetts", 1600000), (37063, "Durham County, North Carolina", 300000)],
                                   "geo_id2 int, geo_display_label string, respop72017 int")
    got = sorted(rows_of(C.institutions_by_county(campuses, crosswalk, census)), key=str)
    assert got == sorted([("A", 2139, "Middlesex County, Massachusetts", 1600000),
                          ("D", 27509, "Durham County, North Carolina", 300000), ("D", 27509, None, None)], key=str)


def test_table_row_counts(spark, folder):
    assert same_rows(rows_of(LC.table_row_counts_job(spark, folder)), duck(folder, LC.TABLE_ROW_COUNTS_DUCKDB))
