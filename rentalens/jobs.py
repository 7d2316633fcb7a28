"""Runnable jobs: each takes a session and a folder of source tables.

Every function reads the ten source tables from ``source_dir`` (one Parquet
dataset per table) and returns the job's result as a DataFrame. Jobs that
store tables write them under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return the stored rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rentalens.operators.buckets import BucketTable
from rentalens.operators.quality import check_column_set as _check_column_set
from rentalens.operators.quality import check_not_null as _check_not_null
from rentalens.operators.quality import check_unique as _check_unique
from rentalens.operators.upsert import SnapshotTable, TableRelease
from rentalens.plans import (
    accounts,
    accuracy,
    catalogue,
    companions,
    film_ranking,
    forecast,
    learned,
    lifecycle,
    mart,
    nightly,
    preferences,
    recommend,
    revenue,
    similarity,
    stockouts,
    store_value,
)
from rentalens.session import run_dir, shared_dir
from rentalens.sources import GROUP_FILM_SCHEMA, SCHEMAS, SOURCE_TABLES, Sources, table_path
from rentalens.sources.ingest import source_ingest as _source_ingest
from rentalens.sources.sinks import write_table
from rentalens.sources.tables import require_columns
from rentalens.streaming import rentals as streams


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources.from_dir(spark, source_dir)


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return write_table(df, f"{shared_dir(spark)}/rentalens/tables/{name}")


# Catalogue and period views

def top_films_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten most rented films per category, 2005-01-01 to 2006-06-30 midnight; stored."""
    return _stored(spark, "top_films_by_category",
                   catalogue.top_films_by_category(_src(spark, source_dir)))


def rental_period_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals from 2005-01-01 to 2006-06-30 00:00:00, both inclusive."""
    return catalogue.rental_period_filter(_src(spark, source_dir))


def late_rental_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals dated by 2007-01-01 that reached the warehouse after it."""
    return catalogue.late_rental_audit(_src(spark, source_dir))


# Store value

def monthly_customer_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per customer and rental month in 2005."""
    return store_value.monthly_customer_value(_src(spark, source_dir))


def customer_value_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """2005 customer totals with exact 10th/90th percentile cuts and inlier flags."""
    return store_value.customer_value_band(
        store_value.monthly_customer_value(_src(spark, source_dir)))


def store_monthly_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store-month averages over customers outside the percentile band."""
    return store_value.store_monthly_value(_src(spark, source_dir), keep="outliers")


def store_monthly_value_trimmed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store-month averages with the outlying customers removed."""
    return store_value.store_monthly_value(_src(spark, source_dir), keep="inliers")


def store_monthly_value_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trimmed store-month averages with sketched percentile cuts."""
    return store_value.store_monthly_value_approx(_src(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of each first-rental month who rent again later, and what they bring in."""
    return revenue.cohort_retention(_src(spark, source_dir))


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments per month that reports count, and those that drop out, by reason."""
    return revenue.revenue_reconciliation(_src(spark, source_dir))


def revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals, customers and revenue by shop, category and month, with subtotals; stored."""
    return _stored(spark, "revenue_summary", revenue.revenue_summary(_src(spark, source_dir)))


def film_stockouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often and how long each film was out of copies in each shop."""
    return stockouts.film_stockouts(_src(spark, source_dir))


def merge_duplicate_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the customer tables with one account per person; one summary row per account."""
    return accounts.merge_duplicate_accounts(_src(spark, source_dir),
                                             f"{shared_dir(spark)}/rentalens/merged_accounts")


# Lifecycle

def customer_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every renter with each rental, each payment and the first rental time."""
    return lifecycle.customer_activity(_src(spark, source_dir))


def customer_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-30-day and lifetime revenue per renter."""
    return lifecycle.customer_revenue(_src(spark, source_dir))


def customer_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue tiers from exact p30/p60/p90 of first-30-day revenue."""
    return lifecycle.customer_tiers(_src(spark, source_dir))


def customer_tiers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue tiers from sketched cuts."""
    return lifecycle.customer_tiers_approx(_src(spark, source_dir))


def first_last_rental(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last rented title and last rental time per renter."""
    return lifecycle.first_last_rental(_src(spark, source_dir))


def rental_cadence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean calendar days between consecutive activity rows per renter."""
    return lifecycle.rental_cadence(_src(spark, source_dir))


def top_actors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top three actors per renter as JSON text."""
    return lifecycle.top_actors(_src(spark, source_dir))


def customer_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lifecycle table, rebuilt in full and stored."""
    return _stored(spark, "customer_lifecycle", lifecycle.lifecycle_rows(_src(spark, source_dir)))


def customer_return_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's chance of renting in June 2007, from a model that is stored for later runs."""
    return forecast.customer_return_forecast(_src(spark, source_dir), dt.datetime(2007, 6, 1),
                                             f"{run_dir(spark, 'return_forecast')}/model")


def customer_lifecycle_once_per_rental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lifecycle table with each rental counted once in the cadence."""
    return lifecycle.lifecycle_rows(_src(spark, source_dir), once_per_rental=True)


def customer_lifecycle_tiered(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lifecycle table with revenue tiers, stored."""
    rows = lifecycle.with_tiers(lifecycle.lifecycle_rows(_src(spark, source_dir)))
    return _stored(spark, "customer_lifecycle_tiered",
                   rows.select(*lifecycle.LIFECYCLE_COLUMNS, "tier_rank"))


# Preferences, similarity and rankings

def rental_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every resolvable rental with its film's title and description; stored."""
    return _stored(spark, "rental_history", preferences.rental_history(_src(spark, source_dir)))


def film_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-stop words of each rented film."""
    return similarity.film_tokens(_src(spark, source_dir))


def _tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    # The pair search reads its words several times; checkpointing them once keeps
    # each read from going back to the rental history.
    return similarity.film_tokens(_src(spark, source_dir)).checkpoint()


def similar_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """Film pairs sharing at least six words, both directions; stored."""
    return _stored(spark, "similar_films",
                   similarity.similar_films(_tokens(spark, source_dir)))


def similar_film_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Families of films linked by chains of similar descriptions."""
    pairs = similarity.similar_films(_tokens(spark, source_dir))
    return similarity.similar_film_clusters(pairs)


def similar_films_speed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every similar pair in the large catalogue; films searched and seconds are stored beside it."""
    films = spark.read.schema(GROUP_FILM_SCHEMA).parquet(table_path(source_dir, "group_film"))
    return similarity.timed_catalogue_search(
        films.withColumnRenamed("group_film_id", "film_id"), run_dir(spark, "catalogue_search"))


def favourite_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most rented category per customer."""
    return preferences.favourite_category(_src(spark, source_dir))


def favourite_actor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most rented actor per customer."""
    return preferences.favourite_actor(_src(spark, source_dir))


def customer_taste_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Favourites, rented films and distinct film count per customer; stored."""
    return _stored(spark, "customer_taste_profile",
                   preferences.customer_taste_profile(_src(spark, source_dir)))


def film_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, paid rentals and distinct payers per film."""
    return film_ranking.film_totals(_src(spark, source_dir))


def film_totals_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Film totals with a sketched payer count."""
    return film_ranking.film_totals_approx(_src(spark, source_dir))


def film_metric_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Global dense ranks of the three film metrics."""
    return film_ranking.film_metric_ranks(film_ranking.film_totals(_src(spark, source_dir)))


def film_rankings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overall film ranking; stored."""
    return _stored(spark, "film_rankings", film_ranking.film_rankings(_src(spark, source_dir)))


def top_ten_overall_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films in the ten best overall ranks, ties included."""
    return film_ranking.top_ten_overall_films(film_ranking.film_rankings(_src(spark, source_dir)))


def films_rented_by_same_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each film, the ten films that share most of its customers."""
    return companions.films_rented_by_same_customers(_src(spark, source_dir))


# Recommendations

def _inputs(spark: SparkSession, source_dir: str) -> recommend.RecommenderInputs:
    return recommend.RecommenderInputs.from_sources(_src(spark, source_dir))


def keyword_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films similar to any film each customer rented."""
    src = _src(spark, source_dir)
    return recommend.keyword_candidates(preferences.history_keys(src),
                                        similarity.similar_films(_tokens(spark, source_dir)))


def recommendation_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The complete candidate set."""
    return recommend.recommendation_candidates(_inputs(spark, source_dir))


def recommendation_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flags and scores of the complete candidate set."""
    return recommend.recommendation_scores(_inputs(spark, source_dir))


def film_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten recommendations per customer as JSON text."""
    return recommend.film_recommendations(_inputs(spark, source_dir))


def film_recommendations_distinct_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten recommendations per customer, each film at most once."""
    return recommend.film_recommendations(_inputs(spark, source_dir), distinct_films=True)


def film_recommendations_weighted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten recommendations per customer with flag weights 3, 2, 2, 1."""
    return recommend.film_recommendations(_inputs(spark, source_dir), weights=(3, 2, 2, 1))


def learned_film_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten unwatched films per customer from an implicit-feedback factor model."""
    return learned.learned_film_recommendations(_src(spark, source_dir))


def recommendation_holdout_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of customers whose last month of rentals each recommender foresaw."""
    return accuracy.recommendation_holdout_accuracy(_src(spark, source_dir))


def recommendation_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the recommender's tables in order, then the checked recommendations."""
    return mart.recommendation_mart(_src(spark, source_dir),
                                    f"{shared_dir(spark)}/rentalens/mart")


def recommendations_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four declared tests run on freshly built recommendations, which are stored first."""
    # Each test reads the recommendations, and would build them anew.
    return mart.recommendations_quality_checks(
        _stored(spark, "film_recommendations", film_recommendations(spark, source_dir)))


def nightly_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the sources, rebuild six tables and publish them together; their row and key counts."""
    require_columns(spark, source_dir)
    return nightly.nightly_build(_src(spark, source_dir), TableRelease(
        spark, f"{shared_dir(spark)}/rentalens/nightly"))


# Source checks and ingest

def _tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(table_path(source_dir, n)) for n in SOURCE_TABLES}


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every column of the ten source tables."""
    return _check_not_null(_tables(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated first-column values of the ten source tables."""
    return _check_unique(_tables(spark, source_dir))


def check_column_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each source file's column names against its documented set."""
    expected = {n: SCHEMAS[n].fieldNames() for n in SOURCE_TABLES}
    return _check_column_set(spark, _tables(spark, source_dir), expected)


def source_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean and quarantine the ten tables; one summary row per table."""
    require_columns(spark, source_dir)
    return _source_ingest(_src(spark, source_dir), f"{shared_dir(spark)}/rentalens/ingest")


# Streaming refreshes, each run in its own folder under the shared checkpoint folder

def _feeds(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return (streams.rental_stream(spark, table_path(source_dir, "rental")),
            streams.payment_stream(spark, table_path(source_dir, "payment")))


def rental_payments_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consume rentals and payments as streams into a table of what was paid; return it."""
    root = run_dir(spark, "rental_payments_stream")
    table = BucketTable(spark, f"{root}/table", "rental_id")
    streams.rental_payments_stream(*_feeds(spark, source_dir), table, f"{root}/checkpoint")
    return table.read()


def lifecycle_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consume rentals and payments as streams into a lifecycle table; return the table."""
    root = run_dir(spark, "lifecycle_stream")
    table = BucketTable(spark, f"{root}/table", "customer_id")
    streams.lifecycle_stream(lambda: _src(spark, source_dir), *_feeds(spark, source_dir),
                             f"{root}/landing", table, f"{root}/checkpoint")
    return table.read()


def top_films_by_category_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consume the rental file as a stream into the top-films table; return it."""
    root = run_dir(spark, "top_films_stream")
    table = SnapshotTable(spark, f"{root}/table")
    streams.top_films_stream(lambda: _src(spark, source_dir),
                             streams.rental_stream(spark, table_path(source_dir, "rental")),
                             table, f"{root}/checkpoint")
    return table.read()


def store_monthly_value_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consume rentals and payments as streams into the store value report; return it."""
    root = run_dir(spark, "store_value_stream")
    table = SnapshotTable(spark, f"{root}/table")
    streams.store_value_stream(lambda: _src(spark, source_dir), *_feeds(spark, source_dir),
                               f"{root}/landing", table, f"{root}/checkpoint")
    out = table.read()
    return out.orderBy("store_id", "rental_month")
