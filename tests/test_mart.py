"""The recommendation mart's stored tables, its failure path, and what ingest sets aside."""

from __future__ import annotations

import pytest
from fixture import fixture_sources
from pyspark.sql import functions as F

from rentalens import jobs
from rentalens.plans import mart
from rentalens.plans.preferences import customer_taste_profile, history_keys, rental_history
from rentalens.sources import SOURCE_TABLES
from rentalens.sources.ingest import flag_rows, outcome_path, source_ingest
from rentalens.sources.schemas import SCHEMAS


def rows(df):
    return sorted(map(str, df.collect()))


def test_mart_fails_on_a_repeated_customer(spark, scratch, monkeypatch):
    whole = mart.film_recommendations
    monkeypatch.setattr(mart, "film_recommendations", lambda inp: whole(inp).unionByName(whole(inp)))
    with pytest.raises(mart.QualityCheckFailed, match="customer_id"):
        mart.recommendation_mart(fixture_sources(spark), scratch)


def test_quarantined_rows_lie_under_their_reason(spark, scratch):
    """One rental of an unknown copy, one of an unknown customer, and one without a date."""
    src = fixture_sources(spark)
    rental = src.raw("rental")
    src = src.replace(
        rental=rental.withColumn("inventory_id", F.expr("IF(rental_id = 2, 999, inventory_id)"))
        .withColumn("customer_id", F.expr("IF(rental_id = 3, 999, customer_id)"))
        .withColumn("rental_date", F.expr("IF(rental_id = 4, NULL, rental_date)"))
        .unionByName(rental.where("rental_id = 1")),
        **{n: spark.createDataFrame([], SCHEMAS[n]) for n in SOURCE_TABLES
           if n in ("store", "category", "actor")})
    summary = {r.table_name: tuple(r)[1:] for r in source_ingest(src, scratch).collect()}
    assert summary["rental"] == (7, 1, 3, 3)
    of = lambda outcome: [r.rental_id for r in spark.read.parquet(
        outcome_path(scratch, "rental", outcome)).orderBy("rental_id").collect()]
    assert of("kept") == [1, 5, 6]
    assert [of(f"unknown {c}") for c in ("inventory_id", "customer_id")] == [[2], [3]]
    assert of("null rental_date") == [4]
    assert flag_rows(src, "rental")[0].count() == 6


def test_copies_casts_and_categories_are_not_broadcast(spark):
    src = fixture_sources(spark)
    for table in (src.inventory("film_id"), src.film_actors(), src.film_categories()):
        plan = src.films("film_id").join(table, "film_id")._jdf.queryExecution().executedPlan()
        assert "SortMergeJoin" in plan.toString()


def test_customers_and_films_are_not_broadcast(spark):
    plan = history_keys(fixture_sources(spark))._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert len(joins) == 3 and all("strategy=merge" in line for line in joins)


def test_titles_and_descriptions_are_not_broadcast(spark):
    plan = rental_history(fixture_sources(spark))._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert len(joins) == 4 and all("strategy=merge" in line for line in joins)


def test_quality_checks_read_stored_recommendations(spark, monkeypatch):
    """Each check would otherwise build the recommendations anew."""
    built = spark.createDataFrame([(1, "[]"), (2, None)], "customer_id long, recommendations string")
    monkeypatch.setattr(jobs, "film_recommendations", lambda *_: built)
    out = jobs.recommendations_quality_checks(spark, "unused")
    assert out.inputFiles()
    assert {(r.check_name, r.column_name): r.failing_rows for r in out.collect()} == {
        ("column_set", "*"): 0, ("not_null", "customer_id"): 0, ("not_null", "recommendations"): 1,
        ("unique", "customer_id"): 0}
