"""Generated rated books and the top-rated breakdown in every reuse mode."""

from __future__ import annotations

from tablerows import rows_of, same_rows

from tableworks.plans.ratings import top_rated_breakdown
from tableworks.sources.synthetic import LANGUAGES, from_values, generate_books


def test_generator_is_reproducible_and_in_range(spark):
    a = generate_books(spark, 2000, seed=7, partitions=3)
    b = generate_books(spark, 2000, seed=7, partitions=11)
    assert same_rows(rows_of(a), rows_of(b))
    stats = a.agg({"rating": "min", "year": "max"}).collect()[0]
    assert stats[0] >= 3 and stats[1] <= 2024
    assert {r.lang for r in a.select("lang").distinct().collect()} == set(LANGUAGES)
    assert all(r.rating in (3, 4, 5) and 2000 <= r.year <= 2024 for r in a.collect())
    assert not same_rows(rows_of(a), rows_of(generate_books(spark, 2000, seed=8)))


def test_breakdown_modes_agree(spark):
    books = generate_books(spark, 3000, seed=1)
    base_lang, base_year = (rows_of(d) for d in top_rated_breakdown(books))
    assert sum(n for _, n in base_lang) == books.filter("rating = 5").count()
    assert [y for y, _ in base_year] == sorted((y for y, _ in base_year), reverse=True)
    for mode in ("cache", "checkpoint", "lazy"):
        lang, year = (rows_of(d) for d in top_rated_breakdown(books, 5, mode))
        assert lang == base_lang and year == base_year


def test_from_values(spark):
    df = from_values(spark, [("2019-03-11 14:30:00",)], "date_str string")
    assert df.count() == 1
