"""Every job with reference SQL equals it in DuckDB, on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest
from compare import diff_results, duck_views

from rentalens import jobs
from rentalens.plans import reference_sql as sql

PAIRS = {
    "top_films_by_category": sql.TOP_FILMS_BY_CATEGORY_SQL,
    "rental_period_filter": sql.RENTAL_PERIOD_FILTER_SQL,
    "late_rental_audit": sql.LATE_RENTAL_AUDIT_SQL,
    "monthly_customer_value": sql.MONTHLY_CUSTOMER_VALUE_SQL,
    "customer_value_band": sql.CUSTOMER_VALUE_BAND_SQL,
    "store_monthly_value": sql.STORE_MONTHLY_VALUE_SQL,
    "store_monthly_value_trimmed": sql.STORE_MONTHLY_VALUE_TRIMMED_SQL,
    "customer_activity": sql.CUSTOMER_ACTIVITY_SQL,
    "customer_revenue": sql.CUSTOMER_REVENUE_SQL,
    "customer_tiers": sql.CUSTOMER_TIERS_SQL,
    "first_last_rental": sql.FIRST_LAST_RENTAL_SQL,
    "rental_cadence": sql.RENTAL_CADENCE_SQL,
    "top_actors": sql.TOP_ACTORS_SQL,
    "customer_lifecycle": sql.CUSTOMER_LIFECYCLE_SQL,
    "customer_lifecycle_once_per_rental": sql.CUSTOMER_LIFECYCLE_ONCE_PER_RENTAL_SQL,
    "customer_lifecycle_tiered": sql.CUSTOMER_LIFECYCLE_TIERED_SQL,
    "rental_history": sql.RENTAL_HISTORY_SQL,
    "film_tokens": sql.FILM_TOKENS_SQL,
    "similar_films": sql.SIMILAR_FILMS_SQL,
    "similar_film_clusters": sql.SIMILAR_FILM_CLUSTERS_SQL,
    "similar_films_speed": sql.SIMILAR_CATALOGUE_FILMS_SQL,
    "favourite_category": sql.FAVOURITE_CATEGORY_SQL,
    "favourite_actor": sql.FAVOURITE_ACTOR_SQL,
    "customer_taste_profile": sql.CUSTOMER_TASTE_PROFILE_SQL,
    "film_totals": sql.FILM_TOTALS_SQL,
    "film_metric_ranks": sql.FILM_METRIC_RANKS_SQL,
    "film_rankings": sql.FILM_RANKINGS_SQL,
    "top_ten_overall_films": sql.TOP_TEN_OVERALL_FILMS_SQL,
    "films_rented_by_same_customers": sql.FILMS_RENTED_BY_SAME_CUSTOMERS_SQL,
    "cohort_retention": sql.COHORT_RETENTION_SQL,
    "revenue_reconciliation": sql.REVENUE_RECONCILIATION_SQL,
    "revenue_summary": sql.REVENUE_SUMMARY_SQL,
    "merge_duplicate_accounts": sql.MERGE_DUPLICATE_ACCOUNTS_SQL,
    "film_stockouts": sql.FILM_STOCKOUTS_SQL,
    "keyword_candidates": sql.KEYWORD_CANDIDATES_SQL,
    "recommendation_candidates": sql.RECOMMENDATION_CANDIDATES_SQL,
    "recommendation_scores": sql.RECOMMENDATION_SCORES_SQL,
    "film_recommendations": sql.FILM_RECOMMENDATIONS_SQL,
    "film_recommendations_distinct_films": sql.FILM_RECOMMENDATIONS_DISTINCT_FILMS_SQL,
    "film_recommendations_weighted": sql.FILM_RECOMMENDATIONS_WEIGHTED_SQL,
    "recommendation_mart": sql.RECOMMENDATION_MART_SQL,
    "recommendations_quality_checks": sql.RECOMMENDATIONS_QUALITY_CHECKS_SQL,
    "check_not_null": sql.CHECK_NOT_NULL_SQL,
    "check_unique": sql.CHECK_UNIQUE_SQL,
    "source_ingest": sql.SOURCE_INGEST_SQL,
    "rental_payments_stream": sql.RENTAL_PAYMENTS_STREAM_SQL,
    "lifecycle_stream": sql.LIFECYCLE_STREAM_SQL,
    "top_films_by_category_stream": sql.TOP_FILMS_BY_CATEGORY_STREAM_SQL,
    "store_monthly_value_stream": sql.STORE_MONTHLY_VALUE_STREAM_SQL,
}

ODD = ("top_films_by_category", "store_monthly_value", "store_monthly_value_trimmed",
       "customer_lifecycle", "customer_lifecycle_tiered", "similar_films",
       "similar_films_speed", "film_rankings",
       "film_recommendations", "film_recommendations_distinct_films", "source_ingest",
       "check_not_null", "check_unique", "customer_taste_profile", "late_rental_audit",
       "films_rented_by_same_customers", "cohort_retention", "revenue_reconciliation",
       "revenue_summary", "merge_duplicate_accounts", "film_stockouts")


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sf001(spark, sf001, name):
    diffs = diff_results(getattr(jobs, name)(spark, sf001), duck_views(sf001), PAIRS[name])
    assert not diffs, "\n".join(diffs)


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_odd(spark, odd_dir, name):
    diffs = diff_results(getattr(jobs, name)(spark, odd_dir), duck_views(odd_dir), PAIRS[name])
    assert not diffs, "\n".join(diffs)


def test_column_set_passes_on_documented_files(spark, sf001):
    rows = jobs.check_column_set(spark, sf001).collect()
    assert len(rows) == 10 and all(r.passed for r in rows)
