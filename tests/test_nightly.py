"""The nightly build publishes six sound tables together, or nothing."""

from __future__ import annotations

import duckdb
import pytest
from compare import diff_results
from fixture import fixture_sources

from rentalens.operators.upsert import TableRelease
from rentalens.plans import nightly
from rentalens.plans import reference_sql as sql
from rentalens.plans.mart import QualityCheckFailed
from rentalens.sources import SCHEMAS, SOURCE_TABLES, Sources

TABLES = {
    "rental_history": sql.RENTAL_HISTORY_SQL,
    "similar_films": sql.SIMILAR_FILMS_SQL,
    "customer_taste_profile": sql.CUSTOMER_TASTE_PROFILE_SQL,
    "film_rankings": sql.FILM_RANKINGS_SQL,
    "film_recommendations": sql.FILM_RECOMMENDATIONS_SQL,
    "customer_lifecycle": sql.CUSTOMER_LIFECYCLE_SQL,
}


def test_published_tables_follow_from_the_kept_rows(spark, odd_dir, scratch):
    release = TableRelease(spark, scratch)
    report = nightly.nightly_build(Sources.from_dir(spark, odd_dir), release)
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        kept = f"{release.latest_path()}/sources/{name}/outcome=kept/*.parquet"
        con.execute(f"create view {name} as select * from "
                    f"read_parquet('{kept}', hive_partitioning = false)")
    for name, text in TABLES.items():
        assert not diff_results(release.table(name), con, text), name
    assert {(r.table_name, r.row_count, r.null_keys, r.repeated_keys) for r in report.collect()} == {
        (name, release.table(name).count(), 0, 0) for name in TABLES}


def test_a_failed_build_leaves_the_release_of_the_night_before(spark, scratch, monkeypatch):
    src = fixture_sources(spark)
    src = src.replace(**{n: spark.createDataFrame([], SCHEMAS[n])
                         for n in ("store", "category", "actor")})
    release = TableRelease(spark, scratch)
    assert release.table("customer_lifecycle") is None
    nightly.nightly_build(src, release)
    published = release.latest_path()
    whole = nightly.lifecycle_rows
    monkeypatch.setattr(nightly, "lifecycle_rows", lambda s: whole(s).union(whole(s)))
    with pytest.raises(QualityCheckFailed, match="customer_lifecycle: 0 rows without a key, 4 rep"):
        nightly.nightly_build(src, release)
    assert release.latest_path() == published
    monkeypatch.undo()
    nightly.nightly_build(src, release)
    assert release.latest_path() > published


def test_key_report_counts_null_and_repeated_keys(spark):
    rows = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (None, 3), (4, None)], "a int, b int")
    assert tuple(nightly.key_report("t", rows, ("a", "b")).first()) == ("t", 5, 2, 1)
    assert tuple(nightly.key_report("t", rows.limit(0), ("a",)).first()) == ("t", 0, 0, 0)
