"""When a copy was out, for copies that are rented very often."""

from __future__ import annotations

import datetime as dt

from rentalens.plans.stockouts import out_periods
from rentalens.sources import Sources


def test_open_rentals_end_with_the_next_later_one_in_one_pass(spark):
    at = lambda minute: dt.datetime(2005, 6, 1, 10, minute)
    # Copy 1 leaves twice at 10:00 and comes back from neither; copy 2 is out until the end.
    rows = [(1, 1, at(0), None), (2, 1, at(0), None), (3, 1, at(5), at(7)), (4, 1, at(9), at(9)),
            (5, 2, at(3), None), (6, 3, at(20), None)]
    out = out_periods(Sources(spark, {"rental": spark.createDataFrame(
        rows, "rental_id long, inventory_id long, rental_date timestamp_ntz, return_date timestamp_ntz")}))
    start = min(r.out_from for r in out.collect())
    minutes = sorted((r.inventory_id, (r.out_from - start) // 60_000_000,
                      (r.out_to - start) // 60_000_000) for r in out.collect())
    assert minutes == [(1, 0, 7), (2, 3, 20)]
    # A frame that ends with the last row would be read anew for every rental of the copy.
    assert "unboundedfollowing" not in out._jdf.queryExecution().optimizedPlan().toString().lower()
