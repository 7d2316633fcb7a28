"""The recommendation mart: intermediate tables stored in order, then the result.

Rental history, similar films, taste profiles and film rankings are each
written and read back; the recommendations are built from the stored
tables, written, and checked with the declared tests (exact column set,
``customer_id`` not NULL and unique, ``recommendations`` not NULL). A failed
check fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalens.functions import description_words
from rentalens.operators.quality import table_checks
from rentalens.plans.film_ranking import film_rankings
from rentalens.plans.preferences import customer_taste_profile, rental_history
from rentalens.plans.recommend import RecommenderInputs, film_recommendations
from rentalens.plans.similarity import similar_films
from rentalens.sources import Sources
from rentalens.sources.sinks import write_table

RECOMMENDATION_COLUMNS = ("customer_id", "recommendations")


def recommendations_quality_checks(recs: DataFrame) -> DataFrame:
    """The four declared tests of the recommendations table, one row each."""
    return table_checks(recs, RECOMMENDATION_COLUMNS,
                        not_null=("customer_id", "recommendations"), unique=("customer_id",))


class QualityCheckFailed(RuntimeError):
    """A stored table failed one of its declared tests."""


def recommendation_mart(src: Sources, out_dir: str) -> DataFrame:
    """Build and store the mart under ``out_dir``; return the stored recommendations."""
    history = write_table(rental_history(src), f"{out_dir}/rental_history")
    tokens = (history.select("film_id", "description").distinct()
              .select("film_id", F.explode(description_words("description")).alias("desc_word")))
    similar = write_table(similar_films(tokens), f"{out_dir}/similar_films")
    profile = write_table(customer_taste_profile(src, history.select(
        "customer_id", "rental_id", "inventory_id", "film_id")),
        f"{out_dir}/customer_taste_profile")
    rankings = write_table(film_rankings(src), f"{out_dir}/film_rankings")
    inp = RecommenderInputs(history=history.select("customer_id", "film_id"), profile=profile,
                            similar=similar, rankings=rankings,
                            film_categories=src.film_categories(),
                            film_actors=src.film_actors())
    recs = write_table(film_recommendations(inp), f"{out_dir}/film_recommendations")
    failed = recommendations_quality_checks(recs).where(~F.col("passed")).collect()
    if failed:
        raise QualityCheckFailed(
            "; ".join(f"{r.check_name}({r.column_name}): {r.failing_rows} rows" for r in failed))
    return recs
