"""Tests for the demand ranker, which learns which products customers rent."""

from __future__ import annotations

import json
import math
from pathlib import Path

import numpy as np
import pytest
from hemline.errors import MissingSourceError, InvalidInputError
from hemline.functions.keys import PAIR_KEYS
from hemline.operators.collaborative import RentalHistory
from hemline.operators.demand import (
    FEATURES,
    DemandModel,
    DemandRanker,
    build_demand_features,
)
from hemline.queries import recommendations_sql
from hemline.queries.shared_sql import HOLDOUT, TRAIN
from hemline.settings import SEED

COUNTS_SQL = f"""
    SELECT context, product_code, n_rentals, coalesce(n, 0) AS n_holdout, rank AS hybrid_rank
    FROM (SELECT context, product_code, count(*) AS n_rentals FROM {TRAIN} GROUP BY ALL HAVING count(rating) > 0)
    LEFT JOIN (SELECT context, product_code, count(*) AS n FROM {HOLDOUT} GROUP BY ALL) USING (context, product_code)
    LEFT JOIN ({recommendations_sql.HYBRID_LISTS}) USING (context, product_code)
    WHERE context IS NOT NULL AND product_code IS NOT NULL"""


def test_scores_are_finite_with_insufficient_training_data(tables):
    rentals_df = (
        tables.rentals.dropna(subset=[*PAIR_KEYS, "rating"])
        .orderBy("rental_id")
        .limit(1)
    )
    (row,) = (
        DemandRanker(build_demand_features(rentals_df, tables.product_vectors))
        .scores()
        .collect()
    )
    assert math.isfinite(row.final_score)


def test_load_rejects_missing_model_and_mismatched_features(
    spark, tmp_path, monkeypatch
):
    with pytest.raises(MissingSourceError, match="no demand model"):
        DemandModel.load(spark, str(tmp_path))
    model = DemandModel(dict.fromkeys(FEATURES, 0.1))
    model.save(spark, str(tmp_path))
    assert DemandModel.load(spark, str(tmp_path)) == model
    monkeypatch.setitem(FEATURES, "own_demand", "ln(1 + n_rentals)")
    with pytest.raises(InvalidInputError, match="other features"):
        DemandModel.load(spark, str(tmp_path))
