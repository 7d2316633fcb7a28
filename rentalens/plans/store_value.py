"""Monthly customer value per store, with a percentile split of customers.

Customers are totalled over a period, the 10th and 90th percentiles of those
totals cut them into inliers (strictly between the cuts) and outliers, and
the store report averages customer-month values of one of the two groups.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalens.functions import month_start, within
from rentalens.operators.ranking import approx_percentiles, exact_percentiles
from rentalens.sources import Sources

VALUE_START = _dt.date(2005, 1, 1)
VALUE_END = _dt.date(2005, 12, 31)
BAND = {"ten_perc": 0.1, "ninety_perc": 0.9}


def monthly_customer_value(src: Sources, start=VALUE_START, end=VALUE_END) -> DataFrame:
    """Payment revenue per renting customer and rental month in a period.

    Revenue belongs to the rental's month and to the renter, not the payer.
    Payments with a NULL or unknown rental_id drop out.
    Columns: ``customer_id, rental_month, amount``.
    """
    rentals = src.rentals("rental_id", "customer_id", "rental_date",
                          where=within("rental_date", start, end))
    pays = src.payments("rental_id", "amount", where=F.col("rental_id").isNotNull())
    return (pays.join(rentals, "rental_id")
            .groupBy("customer_id", month_start("rental_date").alias("rental_month"))
            .agg(F.sum("amount").cast("decimal(15,2)").alias("amount")))


def customer_totals(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("customer_id").agg(
        F.sum("amount").cast("decimal(15,2)").alias("total_amount"))


def _cut_struct(cuts: DataFrame):
    """The one row of ``cuts`` as a scalar-subquery struct column."""
    return cuts.select(F.struct(*cuts.columns).alias("c")).scalar()


def _band(totals: DataFrame, c, lo_col: str, hi_col: str) -> DataFrame:
    lo, hi = c.getField(lo_col), c.getField(hi_col)
    return totals.select(
        "customer_id", "total_amount",
        c.getField("ten_perc").alias("ten_perc"), c.getField("ninety_perc").alias("ninety_perc"),
        ((F.col("total_amount") > lo) & (F.col("total_amount") < hi)).alias("is_inlier"),
    )


def customer_value_band(monthly: DataFrame) -> DataFrame:
    """Each customer's total, the exact 10th/90th percentile cuts and the inlier flag.

    Columns: ``customer_id, total_amount, ten_perc, ninety_perc, is_inlier``.
    """
    totals = customer_totals(monthly)
    cuts = exact_percentiles(totals, "total_amount", BAND)
    return _band(totals, _cut_struct(cuts), "ten_perc_exact", "ninety_perc_exact")


def approx_band_cuts(totals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One row of estimated cuts from Spark's quantile sketch (rank error <= 1/accuracy)."""
    return approx_percentiles(totals, "total_amount", BAND, accuracy)


def store_average(monthly: DataFrame, customers: DataFrame, renters: DataFrame,
                  ordered: bool = True) -> DataFrame:
    """Mean customer-month value per store and month over the given customers.

    The mean is the exact decimal sum, as a double, over the row count.
    """
    kept = monthly.join(customers, "customer_id", "left_semi")
    out = (kept.join(renters, "customer_id")
           .groupBy("store_id", "rental_month")
           .agg((F.sum("amount").cast("double") / F.count(F.lit(1))).alias("average_amount")))
    return out.orderBy("store_id", "rental_month") if ordered else out


def store_monthly_value(src: Sources, start=VALUE_START, end=VALUE_END,
                        keep: str = "outliers") -> DataFrame:
    """Store-month average over outlying customers (``keep="outliers"``) or inliers.

    ``"outliers"`` keeps customers at or beyond a cut, which is what the
    original query computes although its comments say it removes them;
    ``"inliers"`` removes them. Rows are ordered by store and month.
    Columns: ``store_id, rental_month, average_amount``.
    """
    # Customer-months feed both the cuts and the averages; store them once.
    monthly = monthly_customer_value(src, start, end).checkpoint()
    return store_value_report(monthly, src.renters("customer_id", "store_id"), keep)


def store_value_report(monthly: DataFrame, renters: DataFrame, keep: str = "outliers") -> DataFrame:
    """:func:`store_monthly_value` from revenue per customer and month, which is read twice."""
    if keep not in ("outliers", "inliers"):
        raise ValueError("keep must be 'outliers' or 'inliers'")
    band = customer_value_band(monthly)
    chosen = band.where(F.col("is_inlier") == F.lit(keep == "inliers")).select("customer_id")
    return store_average(monthly, chosen, renters)


def store_monthly_value_approx(src: Sources, start=VALUE_START, end=VALUE_END) -> DataFrame:
    """Inlier store-month averages with estimated cuts, reported on every row.

    The same scalar subquery feeds the inlier test and the reported columns,
    so the averages are exact for the cuts shown.
    Columns: ``store_id, rental_month, average_amount, ten_perc, ninety_perc``.
    """
    monthly = monthly_customer_value(src, start, end).checkpoint()
    totals = customer_totals(monthly)
    c = _cut_struct(approx_band_cuts(totals))
    chosen = _band(totals, c, "ten_perc", "ninety_perc").where("is_inlier").select("customer_id")
    avg = store_average(monthly, chosen, src.renters("customer_id", "store_id"), ordered=False)
    return avg.select("store_id", "rental_month", "average_amount",
                      c.getField("ten_perc").alias("ten_perc"),
                      c.getField("ninety_perc").alias("ninety_perc")
                      ).orderBy("store_id", "rental_month")
