"""Stage 3: train, compare and sweep the two regressors.

One example set (daylight clean rows, seven features, AC power label) is
prepared and persisted once, then reused by every fit and every evaluation;
it is released when the stage ends.  The main split and the sweep
each take their cutoffs from one pass over per-time counts.  Metrics for every model come from one grouped aggregation
over the scored rows rather than one evaluator action per metric.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvflow.functions.timeparse import ntz_literal
from pvflow.operators import evaluation, explanations, models
from pvflow.operators.splits import MAIN_SHARE, SWEEP_SHARES, daylight_rows, exact_cutoffs
from pvflow.sources.tables import write_stage_table

METRICS_SCHEMA = "model string, train_pct int, test_pct int, rmse double, r2 double"
SWEEP_SCHEMA = "train_pct int, test_pct int, train_rows bigint, test_rows bigint, rmse double, r2 double"


@contextmanager
def persisted(df: DataFrame):
    """``df`` persisted (memory, spilling to disk) for the block, released afterwards.

    Model fits read their examples several times (split candidates, binning,
    cutoffs); persisting keeps the parse and the weather join from rerunning.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


def examples_from_clean(clean: DataFrame) -> DataFrame:
    """Labelled examples from the clean rows: daylight only, seven features, AC power label."""
    return models.assemble_features(daylight_rows(clean))


def train_pct(share: float) -> int:
    """The train share as a whole percentage, rounded (0.29 -> 29, not 28)."""
    return int(round(share * 100))


@dataclass
class MainSplit:
    train: DataFrame
    test: DataFrame
    cutoff: object
    train_rows: int
    test_rows: int


def split_if_usable(examples: DataFrame, share: float = MAIN_SHARE) -> MainSplit | None:
    """Train/test sides at the exact cutoff for ``share``, or None if a side is empty."""
    if examples.isEmpty():
        return None
    row = exact_cutoffs(examples, [share]).first()
    if not row["usable"]:
        return None
    c = ntz_literal(row["cutoff"])
    return MainSplit(
        examples.where(F.col("ts") <= c),
        examples.where(F.col("ts") > c),
        row["cutoff"],
        row["train_rows"],
        row["test_rows"],
    )


def main_split(examples: DataFrame, share: float = MAIN_SHARE) -> MainSplit:
    """Train/test sides at the exact cutoff for ``share``; fails clearly if a side is empty."""
    split = split_if_usable(examples, share)
    if split is None:
        raise ValueError(f"chronological split at share {share} leaves an empty side")
    return split


def sweep(
    examples: DataFrame,
    shares=SWEEP_SHARES,
    gbt_overrides: dict | None = None,
    concurrent_fits: int = len(SWEEP_SHARES),
) -> DataFrame:
    """Refit the boosted model at each train share and score its own later test side.

    A share whose split leaves a side empty is skipped.  ``examples`` should be
    persisted by the caller; every fit reuses it.  The fits are independent, so
    they are submitted from ``concurrent_fits`` driver threads at once (a fit is
    a long row of short jobs, which leave most cores idle); each fit is still a distributed Spark ML job with a fixed
    seed, so the results do not depend on the concurrency.
    """
    spark = examples.sparkSession
    cutoffs = [row for row in exact_cutoffs(examples, list(shares)).collect() if row["usable"]]

    def fit_and_score(row):
        c = ntz_literal(row["cutoff"])
        model = models.fit_gbt(examples.where(F.col("ts") <= c), **(gbt_overrides or {}))
        scored = models.score(model, examples.where(F.col("ts") > c), models.GBT_NAME)
        m = evaluation.split_metrics(scored).first()
        pct = train_pct(row["train_share"])
        return (pct, 100 - pct, row["train_rows"], row["test_rows"], m["rmse"], m["r2"])

    workers = max(1, min(len(cutoffs), concurrent_fits))
    if workers == 1:
        results = [fit_and_score(row) for row in cutoffs]
    else:
        with ThreadPoolExecutor(max_workers=workers) as pool:
            results = list(pool.map(fit_and_score, cutoffs))
    return spark.createDataFrame(results, SWEEP_SCHEMA)


def sensitivity_curve(sweep_rows: DataFrame) -> DataFrame:
    """Sweep rows ordered by train share, numbered from 1, without the main 80/20 run."""
    kept = sweep_rows.where(F.col("train_pct") != train_pct(MAIN_SHARE))
    ordered = kept.select("train_pct", "test_pct", "rmse", "r2").orderBy("train_pct")
    # The sweep has at most a handful of rows; number them in order.
    rows = ordered.collect()
    spark = sweep_rows.sparkSession
    data = [(i + 1, r["train_pct"], r["test_pct"], r["rmse"], r["r2"]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "position int, train_pct int, test_pct int, rmse double, r2 double")


@dataclass
class TrainingResult:
    metrics: DataFrame
    predictions: DataFrame
    importances: DataFrame
    linear: object
    gbt: object


def importances_frame(spark, model) -> DataFrame:
    """The boosted model's importances with rank (1 = most important, ties by name)."""
    pairs = models.importance_pairs(model)
    ranked = sorted(pairs, key=lambda p: (-p[1], p[0]))
    data = [(name, value, i + 1) for i, (name, value) in enumerate(ranked)]
    return spark.createDataFrame(data, "feature string, importance double, rank int")


def fit_main_models(examples: DataFrame, gbt_overrides: dict | None = None):
    """Fit both models on the main split; returns (split, linear model, boosted model)."""
    split = main_split(examples)
    linear = models.fit_linear(split.train)
    gbt = models.fit_gbt(split.train, **(gbt_overrides or {}))
    return split, linear, gbt


def score_main(split: MainSplit, linear, gbt) -> DataFrame:
    """Both models' scored test rows as one long predictions table."""
    scored = models.score(linear, split.test, models.LINEAR_NAME).unionByName(
        models.score(gbt, split.test, models.GBT_NAME)
    )
    return evaluation.predictions_table(scored)


@dataclass
class Explanations:
    explanations: DataFrame
    importances: DataFrame


def explain_main(examples: DataFrame, out_folder: str, gbt_overrides: dict | None = None) -> Explanations:
    """Fit the boosted model on the main split and explain its test predictions.

    Writes the ``model``, the ``explanations`` (one row per test row) and their
    ``importances`` (mean absolute effect per feature) under ``out_folder``.
    """
    split = main_split(examples)
    gbt = models.fit_gbt(split.train, **(gbt_overrides or {}))
    gbt.write().overwrite().save(f"{out_folder}/model")
    nodes = examples.sparkSession.read.parquet(f"{out_folder}/model/data")
    explained = write_stage_table(explanations.explain_predictions(gbt, nodes, split.test), f"{out_folder}/explanations")
    importances = write_stage_table(explanations.effect_importances(explained), f"{out_folder}/importances")
    return Explanations(explained, importances)


def train_and_evaluate(
    clean: DataFrame,
    out_folder: str,
    shares=SWEEP_SHARES,
    gbt_overrides: dict | None = None,
) -> TrainingResult:
    """Fit, score and compare both models at 80/20, sweep the boosted model, publish the tables.

    Writes ``predictions`` (Parquet), ``metrics`` (Parquet) and
    ``feature_importances`` (one headered CSV file, most important first)
    under ``out_folder``.
    """
    from pvflow.sources.csv_files import write_csv_folder

    spark = clean.sparkSession
    examples = examples_from_clean(clean).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The sweep's fits do not depend on the main models: run them alongside.
        with ThreadPoolExecutor(max_workers=1) as background:
            swept_rows = background.submit(sweep, examples, shares, gbt_overrides)
            split, linear, gbt = fit_main_models(examples, gbt_overrides)
            predictions = write_stage_table(score_main(split, linear, gbt), f"{out_folder}/predictions")
            swept_frame = swept_rows.result()
        pct = train_pct(MAIN_SHARE)
        main = evaluation.model_comparison(predictions).select(
            "model",
            F.lit(pct).cast("int").alias("train_pct"),
            F.lit(100 - pct).cast("int").alias("test_pct"),
            "rmse",
            "r2",
        )
        swept = swept_frame.select(
            F.lit(models.GBT_NAME).alias("model"), "train_pct", "test_pct", "rmse", "r2"
        )
        metrics = write_stage_table(main.unionByName(swept), f"{out_folder}/metrics")
        importances = importances_frame(spark, gbt)
        write_csv_folder(importances.orderBy("rank"), f"{out_folder}/feature_importances", single_file=True)
        return TrainingResult(metrics, predictions, importances, linear, gbt)
    finally:
        examples.unpersist()
