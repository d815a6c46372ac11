"""Special functions against sums and integrals done another way, and parameters found again."""

import math

import numpy as np
import pandas as pd

from cohortlens.functions.gamma import digamma, gamma_quantile, log_gamma, trigamma
from cohortlens.operators.shrinkage import fit_gamma


def test_gamma_functions():
    x = np.array([0.001, 0.3, 1, 2.5, 11.999, 12, 40, 1e4, 1e9])
    assert np.allclose(log_gamma(x), [math.lgamma(v) for v in x], rtol=1e-13, atol=1e-13)
    h = 1e-4 * x
    assert np.allclose(digamma(x), (log_gamma(x + h) - log_gamma(x - h)) / (2 * h), rtol=1e-5, atol=1e-6)
    assert np.allclose(trigamma(x), (digamma(x + h) - digamma(x - h)) / (2 * h), rtol=1e-5)


def test_quantiles():
    # For whole shapes the chance of lying above x is a Poisson sum.
    for shape in (1, 2, 7, 60, 99, 100, 101, 700, 30_000):
        x = gamma_quantile(0.05, [float(shape)], 1.0)[0]
        k = np.arange(shape)
        above = np.exp(k * np.log(x) - x - log_gamma(k + 1.0)).sum()
        assert abs(1 - above - 0.05) < 1e-10, shape
    near = gamma_quantile(0.05, np.array([99.999999, 100.000001]), 1.0)
    assert abs(near[1] - near[0]) < 1e-5
    tiny = gamma_quantile(0.05, np.array([0.001, 0.5]), np.array([1.0, 4.0]))
    assert tiny[0] == 0 and abs(tiny[1] * 4 - 0.0039321400000195 / 2) < 1e-12      # half a chi-square quantile


def test_finds_known_parameters(spark):
    rng = np.random.default_rng(4)
    expected = rng.lognormal(1.5, 1.2, 40_000)
    made_up = pd.DataFrame({"n": rng.poisson(rng.gamma(2.5, 1 / 2.0, len(expected)) * expected), "e": expected})
    shape, rate = fit_gamma(spark.createDataFrame(made_up))
    assert abs(shape - 2.5) < 0.1 and abs(rate - 2.0) < 0.1

    def likelihood(a, b):
        return sum(math.lgamma(a + n) - math.lgamma(a) + a * math.log(b / (b + e)) - n * math.log(b + e) for n, e in made_up.itertuples(index=False))
    top = likelihood(shape, rate)
    assert all(likelihood(shape * f, rate * g) < top for f, g in ((1.002, 1), (0.998, 1), (1, 1.002), (1, 0.998), (1.002, 1.002), (0.998, 0.998)))


def test_parameters_stay_in_their_range(spark):
    # Counts as even as they can be ask for an endless shape; the ratio stays right.
    shape, rate = fit_gamma(spark.range(500).selectExpr("10L AS n", "5.0D AS e"))
    assert abs(shape - 1000) < 1e-6 and abs(shape / rate - 2) < 0.01
    assert fit_gamma(spark.range(0).selectExpr("1L AS n", "1.0D AS e")) == (1.0, 1.0)


def test_counts_and_scores_of_reports(spark, odd):
    from cohortlens.plans.signals import GROUP_TERM_COUNTS, group_term_counts, shrunken_signal_scores
    from cohortlens.sources.tables import read_case_tables
    from tests.helpers import assert_same, duck

    assert_same(group_term_counts(read_case_tables(spark, odd)), duck(odd), GROUP_TERM_COUNTS)
    scores = shrunken_signal_scores(spark, odd).toPandas()
    assert (scores["lower_bound"] < scores["shrunken_ratio"]).all() and (scores["lower_bound"] >= 0).all()
    raw = scores["reports"] / scores["expected"]
    few = scores["expected"] < 1                 # counts that say little stay close to what is usual
    assert scores["shrunken_ratio"][few].std() < raw[few].std() / 3
