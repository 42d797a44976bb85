"""Test model computations against textbook formulas and model fitting on synthetic counts."""

import math
import tracemalloc

import numpy as np
import pytest
from tallycast.models.per_series import fit_each_series
from tests.support import create_dataframe, generate_seasonal_counts

RECORD_SCHEMA = "series string, target array<double>"
REGRESSION_SETTINGS = {"bandwidth": 3.0, "half_life": 20.0, "prior_count": 30.0}
SMALL_NETWORK_SETTINGS = {
    "learning_rate": 0.01,
    "batch_size": 16,
    "cells": 4,
    "epochs": 200,
}


def negative_binomial_pmf(count, mean, dispersion):
    shape = 1 / dispersion
    log_coeff = math.lgamma(count + shape) - math.lgamma(shape) - math.lgamma(count + 1)
    return math.exp(
        log_coeff
        + shape * math.log(shape / (shape + mean))
        + count * math.log(mean / (shape + mean))
    )


def generate_seasonal_records(spark, n_series, level=50.0):
    rng = np.random.default_rng(0)
    rows = [
        (f"s{i}", generate_seasonal_counts(rng, level, 209)) for i in range(n_series)
    ]
    return create_dataframe(spark, rows, RECORD_SCHEMA)


def test_series_fit_is_independent_of_other_series(spark):
    records_df = generate_seasonal_records(spark, 30).unionByName(
        create_dataframe(spark, [("zeros", [0.0] * 60)], RECORD_SCHEMA)
    )
    forecasts = {
        row.series: row.forecast for row in fit_each_series(records_df, 52).collect()
    }
    assert (
        fit_each_series(generate_seasonal_records(spark, 1), 52).first().forecast
        == forecasts["s0"]
    )
    assert forecasts["zeros"] == [0.0] * 52


def test_unconverged_fit_falls_back_to_flat_forecast(spark):
    [fit] = fit_each_series(
        generate_seasonal_records(spark, 1), 52, newton_steps=1
    ).collect()
    assert not fit.converged
    assert fit.forecast == pytest.approx([fit.level] * 52) and fit.level > 0
