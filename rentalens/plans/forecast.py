"""Who will rent in the coming month: a chance for every customer, learned from past months.

For each of the months before the cut, the model sees what was known of a customer when the month
began and whether they then rented. A logistic regression learns from these, and scores what is
known at the cut itself. Its mean chance therefore follows the share of customers who return.

Rentals shrink to one row per customer in a single aggregate with map-side combine, whatever the
number of months, so an account with a third of all rentals is no more work than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalens.functions.columns import ntz
from rentalens.sources import Sources

#: Months before the cut that the model learns from.
TRAINING_MONTHS = 6
#: Visits are counted over these many days before a month begins.
WINDOWS = (30, 60, 90, 180, 365)
FEATURES = ("log_idle", "log_tenure", "log_all", "log_pace", "idle_to_gap",
            *(f"log_last_{d}" for d in WINDOWS))


def _month_later(moment: Column, months: int) -> Column:
    """The same time of day ``months`` calendar months on; the last day where the month is shorter."""
    return moment + F.make_ym_interval(F.lit(0), F.lit(months))


def _known_at(moment: Column) -> Column:
    """What rentals tell of a customer at ``moment``, and whether they rent in the month after."""
    at = F.col("rental_date")
    past = at < moment
    since = lambda days: past & (at >= moment - F.make_dt_interval(F.lit(days)))
    return F.struct(
        moment.alias("moment"),
        F.min(F.when(past, at)).alias("first"), F.max(F.when(past, at)).alias("last"),
        F.count_if(past).alias("all"),
        *[F.count_if(since(d)).alias(f"last_{d}") for d in WINDOWS],
        F.coalesce(F.bool_or((at >= moment) & (at < _month_later(moment, 1))), F.lit(False))
        .alias("rented"))


def customer_months(src: Sources, cut: dt.datetime, months: int = TRAINING_MONTHS) -> DataFrame:
    """One row per customer and month start, the cut and ``months`` before it, with features.

    Customers appear once they have rented. Columns: ``customer_id, ago`` (months before the cut),
    ``rented`` and :data:`FEATURES`.
    """
    end = _month_later(ntz(cut), 1)
    rentals = src.rentals("customer_id", "rental_date", where=F.col("rental_date") < end)
    known = rentals.groupBy("customer_id").agg(
        F.array(*[_known_at(_month_later(ntz(cut), -m)) for m in range(months + 1)]).alias("m"))
    k = (known.join(src.renters("customer_id"), "customer_id", "left_semi")
         .select("customer_id", F.posexplode("m").alias("ago", "k"))
         .select("customer_id", "ago", "k.*").where(F.col("all") > 0))
    days = lambda a, b: F.timestamp_diff("SECOND", F.col(a), F.col(b)) / F.lit(86400.0)
    idle, tenure = days("last", "moment"), days("first", "moment")
    gap = (tenure - idle + 30) / F.col("all")  # mean days between rentals, smoothed
    return k.select(
        "customer_id", "ago", "rented",
        F.log1p(idle).alias("log_idle"), F.log1p(tenure).alias("log_tenure"),
        F.log1p("all").alias("log_all"), F.log((F.col("all") + 1) / (tenure + 30)).alias("log_pace"),
        F.log1p(idle / gap).alias("idle_to_gap"),
        *[F.log1p(f"last_{d}").alias(f"log_last_{d}") for d in WINDOWS])


def fit_return_model(training: DataFrame) -> PipelineModel:
    """Fit the model on rows of :func:`customer_months` whose month is over."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=1e-4, maxIter=50),
    ]).fit(training.withColumn("label", F.col("rented").cast("double")))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The chance that each row's customer rents in its month: ``customer_id, chance, rented``."""
    chance = F.round(vector_to_array("probability")[1], 6)
    return model.transform(rows).select("customer_id", chance.alias("chance"), "rented")


def customer_return_forecast(src: Sources, cut: dt.datetime, model_dir: str) -> DataFrame:
    """Chance of renting in the month from ``cut``, for every customer who rented before it.

    The model is stored in ``model_dir``, which must not exist yet; load it with
    ``PipelineModel.load`` and pass it to :func:`score`. ``chance`` rests on rentals before the cut
    alone, while ``rented`` says what happened. Where nobody had rented a month before the cut, there is
    nothing to learn: every chance is 0.5 and no model is stored.
    """
    rows = customer_months(src, cut).checkpoint()
    training = rows.where("ago > 0")
    now = rows.where("ago = 0")
    if training.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("chance"), "rented")
    model = fit_return_model(training)
    model.save(model_dir)
    return score(model, now)
