"""Tests for logistic regression on large tables."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from bagframe.features.feature_sets import FeatureSet
from bagframe.models import learners, recipes
from tests.helpers import overridden
from tests.test_shared_passes import forbid_individual_fits, held_out, make_noisy_df

SHARED_PASS_CONF = {"spark.bagframe.sharedPassRows": "0"}
CONVERGED_LOGISTIC = learners.LOGISTIC.pin(tol=1e-12)

FEATURE_EXPRS = {
    "first": "features[0]",
    "twin": "features[0]",
    "far": "1e6 + features[1]",
    "constant": "0.7",
}
FEATURES = FeatureSet("few", per_household=True, unchanged=tuple(FEATURE_EXPRS))


def households(spark: SparkSession) -> DataFrame:
    return make_noisy_df(spark).selectExpr(
        "id as bag_id",
        "y",
        *(f"{FEATURE_EXPRS[name]} as {name}" for name in FEATURE_EXPRS),
    )


def test_shared_pass_logistic_regression_matches_converged_per_fold_fits(
    spark, monkeypatch
):
    (expected,) = held_out(
        make_noisy_df(spark),
        recipes.multiclass_recipe(CONVERGED_LOGISTIC, recipes.balanced),
        n_folds=2,
    )
    forbid_individual_fits(monkeypatch)
    with overridden(spark, SHARED_PASS_CONF):
        (actual,) = held_out(
            make_noisy_df(spark),
            recipes.multiclass_recipe(learners.LOGISTIC, recipes.balanced),
            n_folds=2,
        )
    assert actual.dtypes.equals(expected.dtypes) and np.allclose(
        actual, expected, rtol=0, atol=1e-5
    )
