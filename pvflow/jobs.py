"""Published queries: one ``(spark, data_dir)`` entry point per query.

``data_dir`` is a folder holding the feed tables as Parquet (``plants``,
``inverters``, ``generation``, ``weather``).  Each function reads what it
needs, runs the operators and returns a DataFrame.  Stage tables a query
writes go to a fresh folder under the session's checkpoint folder.

Queries over "clean rows" plan the clean table lazily from the feeds, so
Catalyst prunes columns and turns the weather outer join into an inner join
where the cleaning allows it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvflow.functions.timeparse import ntz_literal
from pvflow.operators import (
    cleaning,
    distributions,
    ingest,
    inverter_models,
    latest,
    models,
    performance,
    profiles,
    quality,
    splits,
)
from pvflow.plans import forecasting, publish, refresh, report, stages, training, tuning
from pvflow.schemas import CLEAN_COLUMNS, CLEAN_TYPES, GENERATION_COLUMNS, WEATHER_COLUMNS
from pvflow.sources.clean_days import CleanDays
from pvflow.sources.csv_feeds import infer_types, read_csv_feed, read_feed_text
from pvflow.sources.tables import read_generation, read_inverters, read_plants, read_weather, write_stage_table
from pvflow.workspace import lasting_folder, new_run_folder


def _feeds(spark: SparkSession, data_dir: str):
    return (
        read_generation(spark, data_dir),
        read_weather(spark, data_dir),
        read_plants(spark, data_dir),
    )


def _parsed(spark: SparkSession, data_dir: str):
    generation, weather, plants = _feeds(spark, data_dir)
    return ingest.parse_generation(generation, plants), ingest.parse_weather(weather, plants)


def raw(spark: SparkSession, data_dir: str, with_match_flag: bool = False) -> DataFrame:
    """The raw rows, planned lazily from the feeds (no stage table written)."""
    generation, weather, plants = _feeds(spark, data_dir)
    return ingest.raw_rows(generation, weather, plants, strict=True, with_match_flag=with_match_flag)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows, planned lazily from the feeds (no stage table written)."""
    return cleaning.clean_rows(raw(spark, data_dir))


def _stored_clean(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Some columns of the clean rows, written once, for reports that read them several times."""
    return write_stage_table(clean(spark, data_dir).select(*columns), f"{new_run_folder(spark, 'clean-columns')}/rows")


def daylight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with irradiation above zero, with ``ts``."""
    return splits.daylight_rows(clean(spark, data_dir))


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled examples built lazily from the feeds."""
    return training.examples_from_clean(clean(spark, data_dir))


def stored_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled examples over clean rows that are written once, for fits that read them many times.

    Persisted straight from the weather join, they would keep one part per
    shuffle partition, however few rows it holds, and every later pass would
    pay for a task on each.
    """
    return training.examples_from_clean(_stored_clean(spark, data_dir, *CLEAN_COLUMNS))


# --- ingest -----------------------------------------------------------------


def parse_generation_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation readings typed by name, with each plant's time text parsed to ``ts``, hour, day, month and canonical ``date_time``; fails on text that does not parse."""
    return ingest.parse_generation(read_generation(spark, data_dir), read_plants(spark, data_dir))


def parse_weather_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather readings typed by name, with each plant's time text parsed to ``ts``, hour, day, month and canonical ``date_time``; fails on text that does not parse."""
    return ingest.parse_weather(read_weather(spark, data_dir), read_plants(spark, data_dir))


def build_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1: parse both feeds, left-join weather onto readings by plant and interval, and replace the raw stage table; returns the table as written."""
    generation, weather, plants = _feeds(spark, data_dir)
    folder = new_run_folder(spark, "build")
    return stages.build_dataset(generation, weather, plants, f"{folder}/raw")


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2: keep raw rows with AC power and irradiation present, narrow to the eleven modelling columns, and replace the clean stage table; returns it."""
    folder = new_run_folder(spark, "prepare")
    generation, weather, plants = _feeds(spark, data_dir)
    raw_table = stages.build_dataset(generation, weather, plants, f"{folder}/raw")
    return stages.prepare_dataset(raw_table, f"{folder}/clean").clean


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw rows, written to a quarantine table beside the clean table."""
    folder = new_run_folder(spark, "quarantine")
    raw_table = write_stage_table(raw(spark, data_dir, with_match_flag=True), f"{folder}/raw")
    stages.prepare_dataset(raw_table, f"{folder}/clean")
    return write_stage_table(cleaning.rejected_rows(raw_table), f"{folder}/rejected")


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each stage (raw, no weather, no target, clean, daylight, train, test), as the stage jobs report them."""
    return stages.stage_row_counts(raw(spark, data_dir, with_match_flag=True))


def parse_csv_generation(spark: SparkSession, folder: str, plants: DataFrame) -> DataFrame:
    """Generation readings from headered CSV files, parsed like the Parquet feed; columns that only the files have follow as text."""
    required = ["date_time", "plant_id", "source_key", "dc_power", "ac_power"]
    return ingest.parse_generation(read_csv_feed(spark, folder, GENERATION_COLUMNS, required), plants)


def build_dataset_from_csv(spark: SparkSession, generation_folder: str, weather_folder: str, plants: DataFrame, raw_path: str) -> DataFrame:
    """Stage 1 from the plants' CSV files: read and stack both feeds, join weather onto readings and replace the raw stage table at ``raw_path``."""
    generation = read_csv_feed(spark, generation_folder, GENERATION_COLUMNS)
    weather = read_csv_feed(spark, weather_folder, WEATHER_COLUMNS)
    return stages.build_dataset(generation, weather, plants, raw_path)


def csv_feed_types(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Per feed, plant and column of CSV feed files: the type that the plant's values fit, and the type that all plants' values fit."""
    found = []
    for feed, folder in folders.items():
        text = read_feed_text(spark, folder, ["plant_id"])
        found.append(infer_types(text, F.col("plant_id").cast("bigint")).withColumnRenamed("group", "plant_id").select(F.lit(feed).alias("feed"), "*"))
    return ingest.union_feeds(found, ["plant_id"])


# --- data quality -----------------------------------------------------------


def validate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and plant, before ingest: rows, unparseable times, missing or NaN target, exact repeats, repeated keys and time range; never fails on bad rows."""
    generation, weather, plants = _feeds(spark, data_dir)
    return quality.validate_feeds(generation, weather, plants)


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant: readings without weather, readings matching several weather rows, weather rows never used, and the raw row count the join produces."""
    return quality.weather_coverage(*_parsed(spark, data_dir))


def weather_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather keys held by more than one row, with their distinct versions and the readings each such key multiplies in the join."""
    return quality.weather_key_conflicts(*_parsed(spark, data_dir))


def restated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval-inverter keys delivered in two or more distinct versions, with the first and last receipt times."""
    return quality.restated_readings(read_generation(spark, data_dir), read_plants(spark, data_dir))


def dedupe_exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct generation delivery (byte-for-byte repeats removed, restatements kept)."""
    return quality.dedupe_exact_repeats(read_generation(spark, data_dir))


def late_arrival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and plant: rows, rows received more than an hour after their interval closed, and the worst delay in seconds."""
    return quality.late_arrival_summary(*_parsed(spark, data_dir))


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading (plant, inverter) pairs that fail referential checks: unknown plant, unknown inverter, or inverter registered to another plant."""
    return quality.orphan_readings(
        read_generation(spark, data_dir), read_inverters(spark, data_dir), read_plants(spark, data_dir)
    )


def upsert_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole generation table, as one delivery, into a fresh keyed readings table."""
    from pvflow.sources.readings_table import ReadingsTable

    table = ReadingsTable(spark, new_run_folder(spark, "readings"), read_plants(spark, data_dir))
    table.merge(read_generation(spark, data_dir), delivery_id=0)
    return table.read()


def clean_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean modelling rows built from the current version of each reading and each weather key instead of from every delivery."""
    return latest.clean_from_latest(*_parsed(spark, data_dir))


def refresh_changed_days(spark: SparkSession, data_dir: str, received_before: datetime | None = None) -> DataFrame:
    """Build the clean table by day from earlier deliveries, then fold in those received from ``received_before`` on; changes per touched day.

    By default that is the start of the last day with readings.
    """
    generation, weather, plants = _feeds(spark, data_dir)
    if received_before is None:
        last = ingest.parse_generation(generation, plants).agg(F.date_trunc("day", F.max("ts")).cast("timestamp_ntz")).first()[0]
        received_before = last or datetime.min
    earlier = F.coalesce(F.col("received_at") < ntz_literal(received_before), F.lit(False))
    table = CleanDays(spark, new_run_folder(spark, "clean-days"), plants)
    table.fold(generation.where(earlier), weather.where(earlier), delivery_id=0)
    return table.fold(generation.where(~earlier), weather.where(~earlier), delivery_id=1)


# --- profiles and distributions ---------------------------------------------


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean AC power per hour of day over all clean rows, plants pooled, nights included."""
    return profiles.hourly_profile(clean(spark, data_dir))


def hourly_profile_by_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean AC power and irradiation per plant and hour of day over clean rows."""
    return profiles.hourly_profile_by_plant(clean(spark, data_dir))


def power_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean AC power counted in 50 equal-width bins from its minimum to its maximum, empty bins included."""
    return profiles.power_histogram(clean(spark, data_dir))


def power_histogram_by_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant, clean AC power counted in 50 equal-width bins over that plant's own range."""
    return profiles.power_histogram_by_plant(clean(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant, Pearson correlation of irradiation, DC power and module temperature with AC power."""
    return profiles.feature_correlations(clean(spark, data_dir))


def daylight_zero_power_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and date: daylight clean readings, those with zero AC power, and the inverters involved."""
    return profiles.daylight_zero_power_counts(clean(spark, data_dir))


def plant_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant, exact box-plot statistics of clean AC power: quartiles, whiskers at 1.5 IQR, outlier count."""
    return distributions.plant_box_stats(_stored_clean(spark, data_dir, "plant_id", "ac_power"))


def approx_plant_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant box-plot statistics from sketch quartiles (rank error within 0.001 of the rows), for very large plants."""
    return distributions.approx_plant_box_stats(clean(spark, data_dir))


def box_plot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean readings beyond their plant's box-plot fences, marked low or high."""
    return distributions.box_plot_outliers(_stored_clean(spark, data_dir, "plant_id", "date_time", "source_key", "ac_power"))


def sampled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 100th clean reading in time order, numbered by position, for the time-series figure."""
    return distributions.sampled_series(clean(spark, data_dir))


def feature_relationship_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-D bin counts of irradiation, DC power and module temperature against AC power, for the feature-relationship figure."""
    return distributions.feature_relationship_bins(clean(spark, data_dir))


def export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows written as a folder of headered CSV parts and read back from every part with typed columns."""
    clean_table = clean(spark, data_dir).select(
        *[F.col(c).cast(CLEAN_TYPES[c]).alias(c) for c in CLEAN_COLUMNS]
    )
    return publish.round_trip(clean_table, f"{new_run_folder(spark, 'export')}/clean")


# --- splits -----------------------------------------------------------------


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled examples: daylight clean rows with the seven features in a fixed order, AC power as label, identifiers and ``ts``."""
    return examples(spark, data_dir)


def exact_time_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per train share (0.8, 0.5, 0.6, 0.4, 0.3, 0.7): the exact chronological cutoff and the rows on each side."""
    return splits.exact_cutoffs(daylight(spark, data_dir))


def approx_time_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per train share: a cutoff from a quantile sketch of row times (rank error within 0.001 of the rows), with exact side counts."""
    return splits.approx_cutoffs(daylight(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daylight row labelled train or test by the single 80/20 cutoff shared by all plants."""
    split = splits.chronological_split(daylight(spark, data_dir))
    return split.select("date_time", "plant_id", "source_key", "ts", "ac_power", "side")


def train_test_plant_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant: daylight rows on each side of the 80/20 cutoff and each side's time range."""
    return splits.train_test_plant_mix(splits.chronological_split(daylight(spark, data_dir)))


# --- models -----------------------------------------------------------------


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """The elastic-net linear model fitted on the 80/20 training rows: intercept and seven coefficients."""
    with training.persisted(stored_examples(spark, data_dir)) as ex:
        model = models.fit_linear(training.main_split(ex).train)
    return spark.createDataFrame(models.linear_terms(model), "term string, coefficient double")


def fit_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted model at 80/20; one row per tree (weight, depth, nodes)."""
    with training.persisted(stored_examples(spark, data_dir)) as ex:
        model = models.fit_gbt(training.main_split(ex).train)
    return spark.createDataFrame(models.tree_summary(model), "tree int, weight double, depth int, nodes int")


def split_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted model refitted at train shares 0.5, 0.6, 0.4, 0.3, 0.7, each scored on its own later test rows."""
    with training.persisted(stored_examples(spark, data_dir)) as ex:
        # The sweep's rows are built on the driver from the fitted metrics, so
        # the returned frame no longer depends on the persisted examples.
        return training.sweep(ex)


def sensitivity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sweep results ordered by train share, numbered, without the 80/20 main run."""
    return training.sensitivity_curve(split_sensitivity(spark, data_dir))


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 3: fit both models at 80/20, evaluate, sweep the boosted model, and write predictions, metrics and importances; returns the metrics."""
    folder = new_run_folder(spark, "train")
    return training.train_and_evaluate(_stored_clean(spark, data_dir, *CLEAN_COLUMNS), folder).metrics


def _main_predictions(labelled: DataFrame, path: str) -> DataFrame:
    """Fit both models on the 80/20 training rows and write their test predictions to ``path``."""
    with training.persisted(labelled) as ex:
        return write_stage_table(training.score_main(*training.fit_main_models(ex)), path)


def predictions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models fitted at 80/20, their test predictions written as the predictions table."""
    return _main_predictions(stored_examples(spark, data_dir), f"{new_run_folder(spark, 'predictions')}/predictions")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 80/20 boosted model's importances, ranked and written as one headered CSV file."""
    from pvflow.sources.csv_files import write_csv_folder

    with training.persisted(stored_examples(spark, data_dir)) as ex:
        model = models.fit_gbt(training.main_split(ex).train)
    table = training.importances_frame(spark, model).orderBy("rank")
    write_csv_folder(table, f"{new_run_folder(spark, 'importances')}/feature_importances", single_file=True)
    return table


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 80/20 boosted model's test predictions split into the effects of its features, with a table of their mean sizes beside."""
    folder = new_run_folder(spark, "explanations")
    with training.persisted(stored_examples(spark, data_dir)) as ex:
        return training.explain_main(ex, folder).explanations


def forecast_horizon_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of both models when they forecast AC power 1, 4 and 96 intervals ahead, beside "as it was then"."""
    return forecasting.horizon_metrics(clean_from_latest(spark, data_dir))


def day_ahead_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every inverter's AC power for the 24 hours after the 80/20 cutoff, forecast from its own history."""
    cutoff, _, _ = splits.cutoff_for(daylight(spark, data_dir))
    return forecasting.day_ahead_forecasts(_latest(spark, data_dir), cutoff)


def per_inverter_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The held-out error of each inverter's own linear model and of the model pooled over all inverters."""
    with training.persisted(stored_examples(spark, data_dir)) as ex:
        split = training.main_split(ex)
        return write_stage_table(
            inverter_models.compare_with_pooled(split.train, split.test), f"{new_run_folder(spark, 'inverter-models')}/errors"
        )


def tune_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees of depth 4, 6 and 8 compared by cross-validation in time order; the best is tested on the latest rows."""
    with training.persisted(stored_examples(spark, data_dir)) as ex:
        return tuning.tune_depth(ex)


# --- end to end -------------------------------------------------------------


def export_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 4 over a full run: export raw, clean and predictions as headered CSV folders; rows written per table."""
    folder = new_run_folder(spark, "export")
    generation, weather, plants = _feeds(spark, data_dir)
    raw_table = stages.build_dataset(generation, weather, plants, f"{folder}/raw")
    clean_table = stages.prepare_dataset(raw_table, f"{folder}/clean").clean
    predictions = _main_predictions(training.examples_from_clean(clean_table), f"{folder}/predictions")
    return publish.export_tables(
        {"raw": raw_table, "clean": clean_table, "predictions": predictions}, f"{folder}/export"
    )


def build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 5 over a full run: write the data behind every report figure; one row per report table."""
    folder = new_run_folder(spark, "report")
    clean_table = stages.prepare_dataset(raw(spark, data_dir), f"{folder}/clean").clean
    result = training.train_and_evaluate(clean_table, f"{folder}/model")
    return report.build_report(
        clean_table, result.predictions, result.metrics, result.importances, f"{folder}/report"
    )


def publish_stage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, clean and train with named catalog tables as hand-over; one row per column of each published table."""
    return publish.publish_stage_tables(*_feeds(spark, data_dir), folder=new_run_folder(spark, "tables"))


def refresh_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five stages in order into the data folder's own workspace, skipping stages whose input has not changed; one status row per stage."""
    return refresh.refresh_all_stages(*_feeds(spark, data_dir), lasting_folder(spark, f"refresh-{data_dir}"))


# --- performance ------------------------------------------------------------


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed_generation, _ = _parsed(spark, data_dir)
    return latest.latest_readings(parsed_generation)


def plant_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and day: AC energy of the current readings and the capacity factor."""
    return performance.plant_daily_energy(_latest(spark, data_dir), read_plants(spark, data_dir))


def inverter_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inverter and day: readings clipped at the AC limit and the DC energy above it."""
    return performance.inverter_clipping(_latest(spark, data_dir), read_inverters(spark, data_dir))


def daily_yield_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inverter and day: how often the daily yield fell from the previous reading."""
    return performance.daily_yield_resets(_latest(spark, data_dir))


def inverter_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inverter and day: quarter hours expected in daylight, those delivered and those with AC power."""
    return performance.inverter_availability(*_parsed(spark, data_dir), read_inverters(spark, data_dir))


def inverter_performance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inverter and day: energy delivered against what the sunlight allowed, compared with the plant's other inverters."""
    return performance.inverter_performance_ratio(clean_from_latest(spark, data_dir), read_inverters(spark, data_dir))


def regular_power_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every inverter's AC power as a regular 15-minute series, short gaps filled."""
    return performance.regular_power_series(_latest(spark, data_dir))
