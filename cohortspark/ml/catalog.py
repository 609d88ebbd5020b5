"""Estimator registry that uses scikit-learn model and hyperparameter names, backed by MLlib where possible.

Each builder's keyword arguments are the hyperparameters that the model accepts. Penalties are rescaled so that
linear models minimise the same objective as in scikit-learn; trees and neural networks reach comparable quality.
Settings that MLlib does not support, such as a leaf limit, fall back to this library's own implementation.
"""

import inspect
import math
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.ml import Pipeline, classification, regression
from pyspark.ml.feature import Binarizer

from cohortspark.ml.adaboost import fit_adaboost
from cohortspark.ml.best_first import BestFirstTreeBuilder
from cohortspark.ml.discriminant import (
    fit_linear_discriminant,
    fit_quadratic_discriminant,
)
from cohortspark.ml.extra_trees import fit_extra_trees
from cohortspark.ml.few_passes import FewPassLogisticRegression
from cohortspark.ml.forest import resolve_max_features
from cohortspark.ml.level_forest import LevelForest
from cohortspark.ml.neighbour_votes import VotingConfig
from cohortspark.ml.network import fit_network
from cohortspark.ml.quantile import fit_quantile
from cohortspark.ml.support_vectors import fit_support_vectors
from cohortspark.ml.training import (
    FEATURES,
    LABEL,
    MARGIN,
    PREDICTION,
    PROBABILITY,
    WEIGHT,
    ArrayEstimator,
    TrainingShape,
)

# MLlib uses 32-bit node IDs, which limits tree depth.
MAX_TREE_DEPTH = 30

_IMPURITIES = {"log_loss": "entropy", "squared_error": "variance"}
_BOOSTING_LOSSES = {
    "log_loss": "logistic",
    "squared_error": "squared",
    "absolute_error": "absolute",
}
# Settings that configure a single-machine solver without affecting the fitted model.
_IGNORED_SETTINGS = {
    "solver",
    "n_jobs",
    "verbose",
    "warm_start",
    "cache_size",
    "shrinking",
    "leaf_size",
}


def _resolve_l1_ratio(penalty: str | None, l1_ratio: float) -> float:
    ratios = {"l2": 0.0, "l1": 1.0, "elasticnet": l1_ratio, None: 0.0}
    if penalty not in ratios:
        raise ValueError(f"Unknown penalty {penalty!r}; choose from {list(ratios)}")
    return ratios[penalty]


def _build_logistic_regression(
    shape,
    *,
    C=1.0,
    penalty="l2",
    l1_ratio=0.5,
    multi_class="auto",
    fit_intercept=True,
    max_iter=1000,
    tol=1e-10,
):
    model = classification.LogisticRegression(
        regParam=1 / (C * shape.total_weight) if penalty else 0.0,
        elasticNetParam=_resolve_l1_ratio(penalty, l1_ratio),
        family=multi_class,
        standardization=False,
        fitIntercept=fit_intercept,
        maxIter=max_iter,
        tol=tol,
    )
    return [model]


def _build_sgd_classifier(
    shape,
    *,
    loss="log_loss",
    alpha=1e-4,
    penalty="l2",
    l1_ratio=0.15,
    fit_intercept=True,
    max_iter=1000,
    tol=1e-6,
):
    """Build the model that stochastic gradient descent converges to, using a full-batch solver instead."""
    if loss != "log_loss":
        raise ValueError(
            "Only the loss 'log_loss' gives the probabilities that a classifier is scored on"
        )
    solver_params = dict(
        l1_ratio=l1_ratio, fit_intercept=fit_intercept, max_iter=max_iter, tol=tol
    )
    return _build_logistic_regression(
        shape,
        C=1 / (alpha * shape.n_rows) if alpha else math.inf,
        penalty=penalty,
        **solver_params,
    )


def _build_sgd_regressor(
    shape,
    *,
    loss="squared_error",
    alpha=1e-4,
    penalty="l2",
    l1_ratio=0.15,
    fit_intercept=True,
    max_iter=1000,
    tol=1e-6,
):
    if loss != "squared_error":
        raise ValueError("The only loss is 'squared_error'")
    l1_fraction = _resolve_l1_ratio(penalty, l1_ratio)
    reg_param = alpha if penalty else 0.0
    return _build_least_squares(
        shape,
        reg_param * l1_fraction,
        reg_param * (1 - l1_fraction),
        fit_intercept,
        max_iter,
        tol,
    )


def _build_least_squares(shape, l1, l2, fit_intercept, max_iter=1000, tol=1e-10):
    """Build a linear regression that minimises MSE / 2 + l1 * |w| + l2 * w^2 / 2."""
    # MLlib divides its L2 term by the standard deviation of the target.
    reg_param = l1 + l2 * shape.target_deviation
    return [
        regression.LinearRegression(
            regParam=reg_param,
            elasticNetParam=l1 / reg_param if reg_param else 0.0,
            standardization=False,
            fitIntercept=fit_intercept,
            maxIter=max_iter,
            tol=tol,
        )
    ]


def _build_linear_regression(shape, *, fit_intercept=True):
    return _build_least_squares(shape, 0.0, 0.0, fit_intercept)


def _build_ridge(shape, *, alpha=1.0, fit_intercept=True, max_iter=1000, tol=1e-10):
    return _build_least_squares(
        shape, 0.0, alpha / shape.n_rows, fit_intercept, max_iter, tol
    )


def _build_lasso(shape, *, alpha=1.0, fit_intercept=True, max_iter=1000, tol=1e-10):
    return _build_least_squares(shape, alpha, 0.0, fit_intercept, max_iter, tol)


def _build_elastic_net(
    shape, *, alpha=1.0, l1_ratio=0.5, fit_intercept=True, max_iter=1000, tol=1e-10
):
    return _build_least_squares(
        shape, alpha * l1_ratio, alpha * (1 - l1_ratio), fit_intercept, max_iter, tol
    )


def _build_huber(
    shape, *, epsilon=1.35, alpha=1e-4, fit_intercept=True, max_iter=100, tol=1e-8
):
    solver_params = dict(
        standardization=False, fitIntercept=fit_intercept, maxIter=max_iter, tol=tol
    )
    return [
        regression.LinearRegression(
            loss="huber",
            epsilon=epsilon,
            regParam=alpha / shape.n_rows,
            **solver_params,
        )
    ]


def _build_tweedie(
    shape, *, power=0.0, alpha=1.0, fit_intercept=True, max_iter=100, tol=1e-6
):
    if power == 0:
        return _build_least_squares(shape, 0.0, alpha, fit_intercept)
    # MLlib multiplies the penalty by the mean working weight. Dividing by this is exact for the
    # Poisson (1) and gamma (2) powers, and approximate for others.
    working_weight = shape.target_mean ** (2 - power)
    model = regression.GeneralizedLinearRegression(
        regParam=alpha / working_weight,
        fitIntercept=fit_intercept,
        maxIter=max_iter,
        tol=tol,
    )
    if family := {1: "poisson", 2: "gamma"}.get(power):
        return [model.setFamily(family).setLink("log")]
    return [model.setFamily("tweedie").setVariancePower(power).setLinkPower(0)]


def _growth(
    max_depth,
    min_samples_split,
    min_samples_leaf,
    max_bins,
    random_state,
    criterion=None,
) -> dict[str, Any]:
    """Return the MLlib parameters shared by all tree models.

    MLlib only limits leaf size, so ``min_samples_split`` is enforced by requiring half that many rows per leaf.
    """
    if max_depth and max_depth > MAX_TREE_DEPTH:
        raise ValueError(
            f"MLlib grows trees to a depth of {MAX_TREE_DEPTH} at most, not {max_depth}"
        )
    impurity = {"impurity": _IMPURITIES.get(criterion, criterion)} if criterion else {}
    depth = max_depth or MAX_TREE_DEPTH
    min_leaf_size = max(min_samples_leaf, math.ceil(min_samples_split / 2))
    return dict(
        maxDepth=depth,
        minInstancesPerNode=min_leaf_size,
        maxBins=max_bins,
        seed=random_state,
        **impurity,
    )


def _build_decision_tree(
    estimator,
    shape,
    *,
    criterion=None,
    max_depth=None,
    max_leaf_nodes=None,
    min_samples_split=2,
    min_samples_leaf=1,
    max_bins=64,
    random_state=0,
):
    min_samples = _resolve_row_count(min_samples_split, shape), _resolve_row_count(
        min_samples_leaf, shape
    )
    tree_args = max_depth, *min_samples, max_bins, random_state, criterion
    if max_leaf_nodes is not None:
        return [
            ArrayEstimator(
                BestFirstTreeBuilder(max_leaf_nodes, shape.n_features, *tree_args).fit,
                shape,
            )
        ]
    return [estimator(**_growth(*tree_args))]


def _resolve_row_count(size: float, shape: TrainingShape) -> int:
    """Convert an absolute count (int) or a fraction of the training set (float) to a row count."""
    return math.ceil(size * shape.n_rows) if isinstance(size, float) else size


def _build_random_forest(
    estimator,
    shape,
    *,
    max_features,
    n_estimators=100,
    criterion=None,
    max_depth=None,
    max_leaf_nodes=None,
    min_samples_split=2,
    min_samples_leaf=1,
    bootstrap=True,
    max_samples=None,
    max_bins=32,
    random_state=0,
):
    if isinstance(max_features, float):
        max_features = max(1, math.floor(max_features * shape.n_features))
    min_samples = _resolve_row_count(min_samples_split, shape), _resolve_row_count(
        min_samples_leaf, shape
    )
    tree_args = max_depth, *min_samples, max_bins, random_state, criterion
    sample_rate = _resolve_row_count(max_samples or 1.0, shape) / shape.n_rows
    if max_leaf_nodes is not None:
        n_split_features = resolve_max_features(max_features, shape.n_features)
        tree_builder = BestFirstTreeBuilder(
            max_leaf_nodes,
            n_split_features,
            *tree_args,
            n_estimators,
            sample_rate if bootstrap else None,
        )
        return [ArrayEstimator(tree_builder.fit, shape)]
    sampling_params = dict(
        featureSubsetStrategy=str(max_features or "all"),
        bootstrap=bootstrap,
        subsamplingRate=sample_rate,
    )
    return [estimator(numTrees=n_estimators, **sampling_params, **_growth(*tree_args))]


def _build_gradient_boosting(
    estimator,
    shape,
    *,
    n_estimators=100,
    learning_rate=0.1,
    subsample=1.0,
    loss=None,
    max_features=None,
    max_depth=3,
    max_leaf_nodes=None,
    min_samples_split=2,
    min_samples_leaf=1,
    max_bins=32,
    random_state=0,
):
    """Build gradient-boosted trees. MLlib grows level-wise, so ``max_leaf_nodes`` caps depth at floor(log2(leaves))."""
    if max_leaf_nodes is not None:
        if max_leaf_nodes < 2:
            raise ValueError(f"A tree needs at least two leaves, not {max_leaf_nodes}")
        max_depth = min(max_depth or MAX_TREE_DEPTH, max_leaf_nodes.bit_length() - 1)
    tree_params = _growth(
        max_depth,
        _resolve_row_count(min_samples_split, shape),
        _resolve_row_count(min_samples_leaf, shape),
        max_bins,
        random_state,
    )
    model = estimator(
        maxIter=n_estimators,
        stepSize=learning_rate,
        subsamplingRate=subsample,
        **tree_params,
    )
    losses = {
        name: mllib_name
        for name, mllib_name in _BOOSTING_LOSSES.items()
        if mllib_name in model.supportedLossTypes
    }
    if loss not in (None, *losses):
        raise ValueError(f"Unknown loss {loss!r}; choose from {list(losses)}")
    model.setLossType(losses.get(loss, model.getLossType()))
    return [
        model.setFeatureSubsetStrategy(
            str(resolve_max_features(max_features, shape.n_features))
        )
    ]


def _build_hist_gradient_boosting(
    estimator,
    shape,
    *,
    max_iter=100,
    learning_rate=0.1,
    max_depth=5,
    max_leaf_nodes=None,
    min_samples_leaf=20,
    max_bins=255,
    random_state=0,
):
    size_limits = dict(
        max_depth=max_depth,
        max_leaf_nodes=max_leaf_nodes,
        min_samples_leaf=min_samples_leaf,
    )
    tree_params = dict(max_bins=max_bins, random_state=random_state, **size_limits)
    return _build_gradient_boosting(
        estimator,
        shape,
        n_estimators=max_iter,
        learning_rate=learning_rate,
        **tree_params,
    )


def _build_gaussian_nb(shape):
    return [classification.NaiveBayes(modelType="gaussian", smoothing=0.0)]


def _build_discrete_nb(model_type, shape, *, alpha=1.0):
    return [classification.NaiveBayes(modelType=model_type, smoothing=alpha)]


def _build_bernoulli_nb(shape, *, alpha=1.0, binarize=0.0):
    return [
        Binarizer(threshold=binarize, inputCol=FEATURES, outputCol="_binary"),
        classification.NaiveBayes(
            modelType="bernoulli", smoothing=alpha, featuresCol="_binary"
        ),
    ]


def _build_mlp(
    shape,
    *,
    hidden_layer_sizes=(100,),
    activation=None,
    alpha=None,
    batch_size=None,
    learning_rate_init=None,
    n_iter_no_change=None,
    max_iter=200,
    tol=1e-4,
    random_state=0,
):
    """Build MLlib's MLP, or this library's if any activation, regularisation or mini-batch option is set.

    MLlib's MLP uses sigmoid activations and supports neither regularisation nor mini-batches.
    """
    optimizer_params = dict(
        batch_size=batch_size,
        learning_rate_init=learning_rate_init,
        n_iter_no_change=n_iter_no_change,
    )
    custom_params = dict(activation=activation, alpha=alpha, **optimizer_params)
    if overrides := {
        name: value for name, value in custom_params.items() if value is not None
    }:
        common_params = dict(
            hidden_layer_sizes=hidden_layer_sizes,
            max_iter=max_iter,
            tol=tol,
            random_state=random_state,
        )
        return [ArrayEstimator(fit_network, shape, **common_params, **overrides)]
    layers = [shape.n_features, *hidden_layer_sizes, shape.n_classes]
    return [
        classification.MultilayerPerceptronClassifier(
            layers=layers, maxIter=max_iter, tol=tol, seed=random_state
        )
    ]


Builder = Callable[..., Any]

CLASSIFIERS: dict[str, Builder] = {
    "LogisticRegression": _build_logistic_regression,
    "SGDClassifier": _build_sgd_classifier,
    "DecisionTreeClassifier": partial(
        _build_decision_tree, classification.DecisionTreeClassifier
    ),
    "RandomForestClassifier": partial(
        _build_random_forest, classification.RandomForestClassifier, max_features="sqrt"
    ),
    "GradientBoostingClassifier": partial(
        _build_gradient_boosting, classification.GBTClassifier
    ),
    "HistGradientBoostingClassifier": partial(
        _build_hist_gradient_boosting, classification.GBTClassifier
    ),
    "BaggingClassifier": partial(
        _build_random_forest,
        classification.RandomForestClassifier,
        max_features=1.0,
        n_estimators=10,
    ),
    "GaussianNB": _build_gaussian_nb,
    "MultinomialNB": partial(_build_discrete_nb, "multinomial"),
    "ComplementNB": partial(_build_discrete_nb, "complement"),
    "BernoulliNB": _build_bernoulli_nb,
    "MLPClassifier": _build_mlp,
}
REGRESSORS: dict[str, Builder] = {
    "LinearRegression": _build_linear_regression,
    "Ridge": _build_ridge,
    "Lasso": _build_lasso,
    "ElasticNet": _build_elastic_net,
    "SGDRegressor": _build_sgd_regressor,
    "HuberRegressor": _build_huber,
    "PoissonRegressor": partial(_build_tweedie, power=1),
    "GammaRegressor": partial(_build_tweedie, power=2),
    "TweedieRegressor": _build_tweedie,
    "DecisionTreeRegressor": partial(
        _build_decision_tree, regression.DecisionTreeRegressor
    ),
    "RandomForestRegressor": partial(
        _build_random_forest, regression.RandomForestRegressor, max_features=1.0
    ),
    "GradientBoostingRegressor": partial(
        _build_gradient_boosting, regression.GBTRegressor
    ),
    "HistGradientBoostingRegressor": partial(
        _build_hist_gradient_boosting, regression.GBTRegressor
    ),
    "BaggingRegressor": partial(
        _build_random_forest,
        regression.RandomForestRegressor,
        max_features=1.0,
        n_estimators=10,
    ),
}
# MLlib's gradient boosting and SVMs are binary classifiers, so multiclass problems use one-vs-rest.
ONE_VS_REST_MODELS = {
    "GradientBoostingClassifier",
    "HistGradientBoostingClassifier",
    "SVC",
}
# Models that accept class_weight: a class-to-weight mapping, or "balanced" for equal total weight per class.
_WEIGHTED_CLASSIFIERS = CLASSIFIERS.keys() - {"MLPClassifier"}

# Models not available in MLlib. Each is a fit function that takes a Passes over the training data.
_CUSTOM_CLASSIFIERS = {
    "SVC": fit_support_vectors,
    "AdaBoostClassifier": fit_adaboost,
    "LinearDiscriminantAnalysis": fit_linear_discriminant,
    "QuadraticDiscriminantAnalysis": fit_quadratic_discriminant,
    "ExtraTreesClassifier": partial(fit_extra_trees, max_features="sqrt"),
}
_CUSTOM_REGRESSORS = {
    "QuantileRegressor": fit_quantile,
    "ExtraTreesRegressor": partial(fit_extra_trees, max_features=1.0),
    "MLPRegressor": fit_network,
}
CLASSIFIERS |= _CUSTOM_CLASSIFIERS | {"KNeighborsClassifier": VotingConfig}
REGRESSORS |= _CUSTOM_REGRESSORS | {"KNeighborsRegressor": VotingConfig}
# These models store their training data instead of a fitted pipeline.
NEIGHBOUR_MODELS = {"KNeighborsClassifier", "KNeighborsRegressor"}


def validate_settings(model_name: str, settings: Mapping[str, Any]) -> dict[str, Any]:
    """Return the settings that the model's builder accepts, raising ValueError for an unknown model or setting."""
    models = CLASSIFIERS | REGRESSORS
    if model_name not in models:
        raise ValueError(f"Unknown model {model_name!r}; choose from {sorted(models)}")
    parameters = inspect.signature(models[model_name]).parameters.values()
    accepted = {
        parameter.name
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }
    common = (
        {"random_state", "class_weight"}
        if model_name in _WEIGHTED_CLASSIFIERS
        else {"random_state"}
    )
    unknown = set(settings) - accepted - common - _IGNORED_SETTINGS
    if unknown:
        raise ValueError(
            f"{model_name} has no setting {sorted(unknown)}; it takes {sorted(accepted | common)}"
        )
    class_weight = settings.get("class_weight")
    if class_weight not in (None, "balanced") and not isinstance(class_weight, Mapping):
        raise ValueError("A class_weight is 'balanced' or gives classes their weights")
    return {name: settings[name] for name in accepted & set(settings)}


def build_pipeline(
    model_name: str, settings: Mapping[str, Any], shape: TrainingShape
) -> Pipeline:
    """Build an unfitted pipeline for the named model and the given training data shape."""
    builder = (CLASSIFIERS | REGRESSORS)[model_name]
    params = validate_settings(model_name, settings)
    if model_name in _CUSTOM_CLASSIFIERS | _CUSTOM_REGRESSORS:
        return Pipeline(stages=[ArrayEstimator(builder, shape, **params)])
    *preprocessing_stages, model = builder(shape, **params)
    if isinstance(model, ArrayEstimator):
        return Pipeline(stages=[model])
    if forest := LevelForest.replacing(model, shape):
        return Pipeline(stages=[ArrayEstimator(forest.fit, shape)])
    model.setLabelCol(LABEL).setPredictionCol(PREDICTION)
    if not preprocessing_stages:
        model.setFeaturesCol(FEATURES)
    if model_name in CLASSIFIERS:
        model.setProbabilityCol(PROBABILITY).setRawPredictionCol(MARGIN)
    if settings.get("class_weight"):
        model.setWeightCol(WEIGHT)
    if shape.is_standardized and FewPassLogisticRegression.can_replace(
        model, shape.n_features, shape.n_classes
    ):
        model = FewPassLogisticRegression(model, shape.n_rows, shape.n_features)
    return Pipeline(stages=[*preprocessing_stages, model])
