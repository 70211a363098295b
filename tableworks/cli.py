"""Command line: run one batch job over a folder of Parquet tables and write its result.

    spark-submit -m tableworks JOB INPUT_FOLDER OUTPUT_PATH [--format parquet] [--mode errorifexists]
    python -m tableworks --list

The session comes from the environment (``spark-submit`` or a local default),
so cluster settings stay with the deployment.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tableworks.plans import attendance, books, census, cities, customers, forecast, loadcheck, population, purchases, segments, venues, visits

Job = Callable[[SparkSession, str], DataFrame]

BATCH_JOBS: dict[str, Job] = {
    "order_statistics": purchases.order_statistics_job,
    "loyalty_points": purchases.loyalty_points_job,
    "loyalty_points_by_name": purchases.loyalty_points_by_name_job,
    "distinct_purchases": purchases.distinct_purchases_job,
    "over_cap_share": purchases.over_cap_share_job,
    "approx_customers_per_state": purchases.approx_customers_per_state_job,
    "hourly_revenue": purchases.hourly_revenue_job,
    "state_sales": purchases.state_sales_job,
    "load_attendance": attendance.load_attendance_job,
    "school_year_statistics": attendance.school_year_statistics_job,
    "enrollment_trend": attendance.enrollment_trend_job,
    "attendance_rate": attendance.attendance_rate_job,
    "absence_watch": attendance.absence_watch_job,
    "customer_retention": customers.customer_retention_job,
    "unified_customers": customers.unified_customers_job,
    "customer_rhythm": customers.customer_rhythm_job,
    "customer_segments": segments.customer_segments_job,
    "likely_buyers": forecast.likely_buyers_job,
    "shopping_visits": visits.shopping_visits_job,
    "daily_sales_watch": visits.daily_sales_watch_job,
    "nearest_venue": venues.nearest_venue_job,
    "absentee_ranking": attendance.absentee_ranking_job,
    "approx_enrollment_quantiles": attendance.approx_enrollment_quantiles_job,
    "attendance_partition_profile": attendance.attendance_partition_profile_job,
    "smallest_populations_below": population.smallest_populations_below_job,
    "smallest_populations_above": population.smallest_populations_above_job,
    "population_shrinking": population.population_shrinking_job,
    "population_growing": population.population_growing_job,
    "countries_only": population.countries_only_job,
    "county_growth": census.county_growth_job,
    "county_growth_top": census.county_growth_top_job,
    "county_growth_bottom": census.county_growth_bottom_job,
    "institutions_by_county": census.institutions_by_county_job,
    "institutions_per_county": census.institutions_per_county_job,
    "state_economy": cities.state_economy_job,
    "state_rankings": cities.state_rankings_job,
    "state_rankings_by_year": cities.state_rankings_by_year_job,
    "typed_book_catalog": books.typed_book_catalog_job,
    "book_sample": books.book_sample_job,
    "books_preview": books.books_preview_job,
    "map_records": books.map_records_job,
    "harmonize_venues": venues.harmonize_venues_job,
    "venue_availability": venues.venue_availability_job,
    "is_open_by_name": venues.is_open_by_name_job,
    "open_venue_share": venues.open_venue_share_job,
    "weekly_open_minutes": venues.weekly_open_minutes_job,
    "table_row_counts": loadcheck.table_row_counts_job,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tableworks", description="Run a tableworks batch job.")
    parser.add_argument("job", nargs="?", choices=sorted(BATCH_JOBS), help="job to run")
    parser.add_argument("input", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--mode", default="errorifexists", help="save mode (default errorifexists)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, job in sorted(BATCH_JOBS.items()):
            print(f"{name}: {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.input and args.output):
        parser.error("job, input and output are required")
    spark = SparkSession.builder.appName(f"tableworks-{args.job}").getOrCreate()
    BATCH_JOBS[args.job](spark, args.input).write.format(args.format).mode(args.mode).save(args.output)
    return 0
