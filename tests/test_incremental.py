"""Incremental refresh, upsert and streaming on the hand-worked rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from fixture import PAYMENTS, RENTALS, fixture_sources
from pyspark.sql import functions as F

from rentalens.operators import buckets
from rentalens.operators.buckets import BucketTable
from rentalens.operators.upsert import SnapshotTable, upsert_by_key
from rentalens.plans import incremental as inc
from rentalens.plans.lifecycle import lifecycle_rows
from rentalens.sources import SCHEMAS, Sources
from rentalens.plans.catalogue import top_films_by_category
from rentalens.plans.store_value import store_monthly_value
from rentalens.streaming import (
    lifecycle_stream,
    payment_stream,
    rental_payments_stream,
    rental_stream,
    store_value_stream,
    top_films_stream,
)


def _by_customer(df):
    return {r.customer_id: r.asDict() for r in df.collect()}


def test_first_run_has_renting_customers_only(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t")
    out = inc.lifecycle_incremental(fixture_sources(spark), table)
    assert sorted(_by_customer(out)) == [1, 2, 3]


def test_refresh_sees_new_rentals_and_misses_late_ones(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t")
    inc.lifecycle_incremental(fixture_sources(spark), table)
    new = RENTALS + [(7, dt.datetime(2006, 7, 1), 100, 2)]
    src = fixture_sources(spark, rentals=new)
    assert [r.customer_id for r in inc.changed_customers(src.raw("rental"), table.read())
            .collect()] == [2]
    late = RENTALS + [(8, dt.datetime(2005, 8, 1), 200, 1)]
    before = _by_customer(table.read())
    after = _by_customer(inc.lifecycle_incremental(fixture_sources(spark, rentals=late), table))
    assert after == before
    caught = inc.lifecycle_incremental(fixture_sources(spark, rentals=late), table,
                                       lookback=dt.timedelta(days=400))
    assert _by_customer(caught)[1]["last_film"] == "BRAVO"
    full = _by_customer(lifecycle_rows(fixture_sources(spark, rentals=late)))
    assert _by_customer(caught)[1] == full[1]


def test_rerun_without_new_rentals_writes_nothing(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t")
    inc.lifecycle_incremental(fixture_sources(spark), table)
    inc.lifecycle_incremental(fixture_sources(spark), table)
    assert table.versions() == [1]


def test_upsert_is_idempotent(spark):
    src = fixture_sources(spark)
    target = lifecycle_rows(src)
    delta = target.where("customer_id = 2")
    once = upsert_by_key(target, delta, "customer_id")
    twice = upsert_by_key(once, delta, "customer_id")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == target.count()


def test_stream_catches_late_rows_and_resumes(spark, scratch):
    src = fixture_sources(spark)
    rentals = src.raw("rental")
    folder = f"{scratch}/incoming"
    rentals.where("rental_id <= 3").write.mode("append").parquet(folder)
    table = SnapshotTable(spark, f"{scratch}/t")
    ckpt, landing = f"{scratch}/ckpt", f"{scratch}/landing"
    src.raw("payment").write.parquet(f"{scratch}/payments")

    def run():
        lifecycle_stream(lambda: src, rental_stream(spark, folder),
                         payment_stream(spark, f"{scratch}/payments"), landing, table, ckpt)

    run()
    assert sorted(_by_customer(table.read())) == [1]
    # The rest arrives later, including an old rental and a replayed copy of rental 1.
    late = spark.createDataFrame(
        [(8, dt.datetime(2005, 5, 1), 200, 1, None, 1, dt.datetime(2006, 1, 1))],
        SCHEMAS["rental"])
    rentals.where("rental_id > 3 or rental_id = 1").unionByName(late).write.mode(
        "append").parquet(folder)
    run()
    run()
    all_rows = fixture_sources(spark, rentals=RENTALS + [(8, dt.datetime(2005, 5, 1), 200, 1)])
    expected = _by_customer(lifecycle_rows(all_rows).where("customer_id in (1, 2, 3)"))
    assert _by_customer(table.read()) == expected
    assert len([n for n in os.listdir(f"{ckpt}/commits") if not n.startswith(".")]) == 2


def test_streams_pick_up_payments_that_come_later(spark, scratch):
    """The other tables lie in files that grow between the runs, as in a warehouse."""
    folder = f"{scratch}/tables"
    whole = fixture_sources(spark)
    for name in ("renter", "inventory", "film", "film_category", "film_actor", "rental"):
        whole.raw(name).write.parquet(f"{folder}/{name}.parquet")
    pays = whole.raw("payment")
    pays.where("payment_id in (1, 4)").write.parquet(f"{folder}/payment.parquet")
    names = ("renter", "inventory", "film", "film_category", "film_actor", "rental", "payment")

    def tables():
        return Sources.from_dir(spark, folder, names)

    lifecycle, value, top = (SnapshotTable(spark, f"{scratch}/{n}") for n in ("l", "v", "t"))

    def run():
        arriving = lambda: rental_stream(spark, f"{folder}/rental.parquet")
        paid = lambda: payment_stream(spark, f"{folder}/payment.parquet")
        lifecycle_stream(tables, arriving(), paid(), f"{scratch}/l_in", lifecycle, f"{scratch}/l_at")
        store_value_stream(tables, arriving(), paid(), f"{scratch}/v_in", value, f"{scratch}/v_at")
        top_films_stream(tables, arriving(), top, f"{scratch}/t_at")

    def check():
        renting = lifecycle_rows(tables()).where("last_rental_date is not null")
        assert _by_customer(lifecycle.read()) == _by_customer(renting)
        rows = lambda df: sorted(map(tuple, df.collect()), key=str)
        assert rows(value.read()) == rows(store_monthly_value(tables()))
        assert rows(top.read()) == rows(top_films_by_category(tables()))

    run()
    check()
    pays.where("payment_id not in (1, 4)").write.mode("append").parquet(f"{folder}/payment.parquet")
    run()
    check()
    more = fixture_sources(spark, rentals=[(9, dt.datetime(2005, 9, 1), 100, 3)]).raw("rental")
    more.write.mode("append").parquet(f"{folder}/rental.parquet")
    run()
    check()


def test_refresh_reads_only_payments_of_changed_customers(spark):
    src = fixture_sources(spark)
    changed = spark.createDataFrame([(2,)], "customer_id long")
    delta = inc.lifecycle_delta(src, changed)
    assert _by_customer(delta) == {2: _by_customer(lifecycle_rows(src))[2]}


def test_payments_count_however_early_or_late_they_come(spark, scratch):
    """Payments before and long after their rentals, copies of rows, and restarts in between."""
    src = fixture_sources(spark)
    rental, payment = src.raw("rental"), src.raw("payment")
    table = BucketTable(spark, f"{scratch}/t", "rental_id", buckets=4)

    def arrive(name, rows):
        rows.write.mode("append").parquet(f"{scratch}/{name}")

    def run():
        rental_payments_stream(rental_stream(spark, f"{scratch}/rental"),
                               payment_stream(spark, f"{scratch}/payment"), table, f"{scratch}/at")
        return {r.rental_id: (r.customer_id, r.payments, r.amount_paid) for r in table.read().collect()}

    arrive("rental", rental.where("rental_id = 1"))
    arrive("payment", payment.where("rental_id = 2"))  # its rental comes later
    assert run() == {1: (1, 0, None)}
    arrive("payment", payment.where("rental_id = 1"))
    arrive("payment", payment.where("rental_id = 2"))  # copies
    assert run() == {1: (1, 1, Decimal("2.00"))}
    arrive("rental", rental)
    arrive("payment", payment.withColumn("rental_id", F.lit(None).cast("long")))
    assert run()[2] == (1, 1, Decimal("3.00"))
    arrive("payment", payment.where("rental_id > 2"))
    everything = {r: (c, 0, None) for r, _, _, c in RENTALS}
    for r, _, amount in PAYMENTS:
        c, n, paid = everything[r]
        everything[r] = (c, n + 1, (paid or 0) + Decimal(amount))
    assert run() == run() == everything


def test_upsert_rewrites_only_touched_buckets(spark, scratch):
    table = BucketTable(spark, f"{scratch}/t", "id", buckets=16, keep=2)
    table.commit(spark.range(500).selectExpr("id", "0 AS n"))
    before = table.layout()
    for n in (1, 2, 3):
        table.upsert(spark.createDataFrame([(3, n), (900, n)], "id long, n int"))
    after = table.layout()
    assert 1 <= sum(before[b] != after[b] for b in before) <= 2
    rows = {r.id: r.n for r in table.read().collect()}
    assert rows == {k: 0 for k in range(500)} | {3: 3, 900: 3}
    assert len(table.versions()) == 2 and len(table.read(table.versions()[0]).collect()) == 501
    found = table.matching(spark.createDataFrame([(3,), (77,), (1000,)], "id long"))
    assert sorted(map(tuple, found.collect())) == [(3, 3), (77, 0)]


def test_appended_buckets_are_put_together(spark, scratch, monkeypatch):
    monkeypatch.setattr(buckets, "MAX_FOLDERS", 3)
    table = BucketTable(spark, f"{scratch}/t", "id", buckets=1)
    for n in range(5):
        table.append(spark.createDataFrame([(1, n)], "id long, n int"))
        assert sorted(r.n for r in table.read().collect()) == list(range(n + 1))
    assert len(table.layout()[0]) <= 3
