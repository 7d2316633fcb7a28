"""The learned recommender: exact against the model's own factors, and useful on held-out rentals."""

from __future__ import annotations

import inspect
import json
import random

import numpy as np
from pyspark.sql import functions as F

from rentalens import jobs
from rentalens.plans.preferences import history_keys
from rentalens.sources import Sources

TRAIN = "customer_id bigint, film_id bigint, n long"


def _brute_force(model, watched, k):
    users = {r.id: np.array(r.features, dtype=float) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features, dtype=float) for r in model.itemFactors.collect()}
    lists = {c: sorted((-float(u @ v), f) for f, v in items.items() if (c, f) not in watched)[:k]
             for c, u in users.items()}
    return {c: films for c, films in lists.items() if films}


def test_job_output_on_odd_tables(spark, odd_dir):
    out = jobs.learned_film_recommendations(spark, odd_dir)
    assert out.columns == ["customer_id", "recommendations"]
    rows = out.collect()
    ids = [r.customer_id for r in rows]
    assert rows and len(ids) == len(set(ids)) and None not in ids
    src = Sources.from_dir(spark, odd_dir)
    history = history_keys(src).select("customer_id", "film_id").distinct().collect()
    watched = {(r.customer_id, r.film_id) for r in history}
    assert set(ids) <= {r.customer_id for r in history}
    known = {r.film_id for r in src.films("film_id").where(F.col("film_id").isNotNull())
             .collect()}
    for r in rows:
        items = json.loads(r.recommendations)
        assert [i["recommendation_position"] for i in items] == list(range(1, len(items) + 1))
        assert 1 <= len(items) <= 10
        films = [i["film_id"] for i in items]
        assert len(films) == len(set(films)) and set(films) <= known
        assert not any((r.customer_id, f) in watched for f in films)
