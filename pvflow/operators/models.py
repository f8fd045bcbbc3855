"""Labelled examples and the two regressors for AC power.

Examples pack seven features, in a fixed order and unscaled, with AC power as
the label.  ``DC_POWER`` is measured on the same row as the target, so these
models estimate present output from present measurements; they do not
forecast.  The feature list is a parameter for that reason.

Both models are Spark ML's.  The linear model reads the data once to gather
its normal equations and solves the elastic net on that small summary.  The
boosted trees only see which bin each feature falls into, so examples that
share all bins count as one with their number as weight and their mean label:
squared loss gives the same trees, and the hundreds of passes over the examples
read far fewer rows.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvflow.functions.dimensions import computed_once
from pvflow.schemas import FEATURE_COLUMNS, TARGET_COLUMN

LINEAR_NAME = "LinearRegression"
GBT_NAME = "GBTRegressor"

# Hyper-parameters of the two models.
LINEAR_PARAMS = {"regParam": 0.1, "elasticNetParam": 0.5}
# The solver works on a 7x7 summary, so a tight stopping rule costs little.
LINEAR_SOLVER = {"solver": "normal", "maxIter": 20_000, "tol": 1e-15}
GBT_PARAMS = {"maxDepth": 6, "maxIter": 60, "stepSize": 0.1, "maxBins": 64}
GBT_SEED = 42
#: Every tree level is a job of its own, so small tasks would cost more than their work.
CELLS_PER_TASK = 10_000
#: A task keeps its cells in memory, at about 200 bytes each.
MOST_CELLS_PER_TASK = 1_000_000


def assemble_features(
    daylight_df: DataFrame, features=tuple(FEATURE_COLUMNS), target: str = TARGET_COLUMN, keep=()
) -> DataFrame:
    """Examples: ``features`` array<double> in the given order, ``label``, identifiers, ``ts`` and the columns to ``keep``.

    A NULL or NaN feature fails the job instead of silently dropping or filling the row.
    """
    checked = []
    for name in features:
        value = F.col(name).cast("double")
        bad = value.isNull() | F.isnan(value)
        message = F.concat(
            F.lit(f"feature {name} is NULL or NaN at "),
            F.coalesce(F.col("date_time"), F.lit("?")),
            F.lit(" "),
            F.coalesce(F.col("source_key"), F.lit("?")),
        )
        checked.append(F.when(bad, F.raise_error(message).cast("double")).otherwise(value))
    return daylight_df.select(
        F.array(*checked).alias("features"),
        F.col(target).cast("double").alias("label"),
        "date_time",
        "plant_id",
        "source_key",
        "ts",
        *keep,
    )


def with_vector(examples: DataFrame) -> DataFrame:
    """Examples with the feature array converted to an ML vector column ``_vec``."""
    return examples.withColumn("_vec", array_to_vector("features"))


def fit_linear(train: DataFrame, **overrides) -> LinearRegressionModel:
    """Elastic-net least squares on standardized features (regParam 0.1, elasticNetParam 0.5).

    The intercept is not penalized, and a feature constant on the training rows gets weight 0.
    """
    params = {**LINEAR_PARAMS, **LINEAR_SOLVER, **overrides}
    return LinearRegression(featuresCol="_vec", labelCol="label", predictionCol="prediction", **params).fit(
        with_vector(train)
    )


def bin_values(train: DataFrame, bins: int) -> list[list[float]]:
    """Per feature, at most ``bins`` of its values, ascending, that stand for the values nearest to them.

    These are all values if there are so few, else evenly spaced quantiles.
    Where values lie on both sides of 0, 0 is one of them.
    """
    # Every task's sketches meet in one last task, so there is one task per core, however many partitions there are.
    train = train.coalesce(train.sparkSession.sparkContext.defaultParallelism)
    values = [F.col("features")[i] for i in range(len(train.select("features").first()[0]))]
    most = bins - 1  # one is left for 0
    middles = [(k + 0.5) / most for k in range(most)]
    found = train.agg(
        F.array(*[F.percentile_approx(v, middles, 10_000) for v in values]), F.array(*[F.approx_count_distinct(v) for v in values])
    ).first()
    chosen = dict(enumerate(found[0]))
    few = [i for i, n in enumerate(found[1]) if n <= most]
    if few:
        sets = train.agg(*[F.collect_set(values[i]) for i in few]).first()
        chosen |= {i: every for i, every in zip(few, sets) if len(every) <= most}
    return [sorted({*c, 0.0} if min(c) < 0 < max(c) else set(c)) for _, c in sorted(chosen.items())]


def binned_cells(train: DataFrame, bins: int) -> DataFrame:
    """Examples with each feature replaced by its bin's value, equal ones together: ``features``, mean ``label`` and ``weight``, their number.

    Bins meet halfway between their values.  That is also where a tree splits
    them, so trees grown on these cells hold for the examples themselves.
    """
    values = bin_values(train, bins)
    varying = [i for i, v in enumerate(values) if len(v) > 1]
    places = train.select("label", *[F.col("features")[i].alias(f"_x{i}") for i in varying])
    if varying:
        # A bucket holds its lower end, but a tree sends a value equal to the threshold to the lower side.
        ends = [[math.nextafter((a + b) / 2, math.inf) for a, b in zip(values[i], values[i][1:])] for i in varying]
        places = Bucketizer(
            splitsArray=[[-math.inf, *e, math.inf] for e in ends],
            inputCols=[f"_x{i}" for i in varying],
            outputCols=[f"_bin{i}" for i in varying],
        ).transform(places)
    cells = places.groupBy(*[F.col(f"_bin{i}").cast("int").alias(f"_bin{i}") for i in varying]).agg(
        F.avg("label").alias("label"), F.count("*").cast("double").alias("weight")
    )
    snapped = [F.lit(v)[F.col(f"_bin{i}")] if i in varying else F.lit(v[0]) for i, v in enumerate(values)]
    return cells.select(F.array(*snapped).alias("features"), "label", "weight")


def spread_cells(cells: DataFrame) -> DataFrame:
    """``cells`` dealt evenly to one task per core, to fewer if there are few cells and to more if a task could not hold its share."""
    count, cores = cells.count(), cells.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(cores, math.ceil(count / CELLS_PER_TASK)), math.ceil(count / MOST_CELLS_PER_TASK))
    return cells.repartition(tasks, "features")


def fit_gbt(train: DataFrame, **overrides) -> GBTRegressionModel:
    """Boosted regression trees: squared loss, depth 6, 60 trees, step 0.1, 64 bins, fixed seed."""
    params = {"seed": GBT_SEED, **GBT_PARAMS, **overrides}
    gbt = GBTRegressor(
        featuresCol="_vec",
        labelCol="label",
        predictionCol="prediction",
        weightCol="weight",
        lossType="squared",
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
        **params,
    )
    cells = computed_once(binned_cells(train, params["maxBins"]))
    return gbt.fit(with_vector(spread_cells(cells)))


def score(model, examples: DataFrame, name: str) -> DataFrame:
    """Predictions for ``examples`` (never clipped) with residual = label - prediction and the model name."""
    scored = model.transform(with_vector(examples)).drop("_vec")
    return scored.withColumn("residual", F.col("label") - F.col("prediction")).withColumn(
        "model", F.lit(name)
    )


def linear_terms(model: LinearRegressionModel, features=tuple(FEATURE_COLUMNS)) -> list[tuple[str, float]]:
    """``[("intercept", b), (feature, w), ...]`` of a fitted linear model."""
    return [("intercept", float(model.intercept))] + [
        (name, float(w)) for name, w in zip(features, model.coefficients.toArray())
    ]


def importance_pairs(model: GBTRegressionModel, features=tuple(FEATURE_COLUMNS)) -> list[tuple[str, float]]:
    """``[(feature, importance)]``: normalized impurity-gain importances, summing to 1."""
    values = model.featureImportances.toArray().tolist()
    return [(name, float(v)) for name, v in zip(features, values)]


def tree_summary(model: GBTRegressionModel) -> list[tuple[int, float, int, int]]:
    """``[(tree, weight, depth, nodes)]`` for each tree of a boosted model."""
    return [
        (i, float(w), int(t.depth), int(t.numNodes))
        for i, (t, w) in enumerate(zip(model.trees, model.treeWeights))
    ]
