"""Each job against its SQL statement of the result, on the small and odd tables."""

import os

import pytest

from compare import assert_same_rows
from paddock.plans import cleaning_jobs as CJ
from paddock.plans import form_jobs as FJ

PAIRS = [
    (CJ.history_cutoff, CJ.HISTORY_CUTOFF_SQL),
    (CJ.split_from, CJ.SPLIT_FROM_SQL),
    (CJ.split_between, CJ.SPLIT_BETWEEN_SQL),
    (CJ.blank_to_null, CJ.BLANK_TO_NULL_SQL),
    (CJ.repair_beaten_margin, CJ.REPAIR_BEATEN_MARGIN_SQL),
    (CJ.handicap_type_default, CJ.HANDICAP_TYPE_DEFAULT_SQL),
    (CJ.finish_position_repair, CJ.FINISH_POSITION_REPAIR_SQL),
    (CJ.wide_off_rail_indicator, CJ.WIDE_OFF_RAIL_INDICATOR_SQL),
    (CJ.nan_to_null, CJ.NAN_TO_NULL_SQL),
    (CJ.race_dates_and_ages, CJ.RACE_DATES_AND_AGES_SQL),
    (CJ.race_age_bounds, CJ.RACE_AGE_BOUNDS_SQL),
    (CJ.class_restriction_parts, CJ.CLASS_RESTRICTION_PARTS_SQL),
    (CJ.drop_post_race_columns, CJ.DROP_POST_RACE_COLUMNS_SQL),
    (CJ.impute_split_means, CJ.IMPUTE_SPLIT_MEANS_SQL),
    (FJ.horse_form, FJ.HORSE_FORM_SQL),
    (FJ.dam_form, FJ.DAM_FORM_SQL),
    (FJ.sire_form, FJ.SIRE_FORM_SQL),
    (FJ.jockey_form, FJ.JOCKEY_FORM_SQL),
    (FJ.trainer_form, FJ.TRAINER_FORM_SQL),
    (FJ.trainer_form_exclude_same_start, FJ.TRAINER_FORM_EXCLUDE_SAME_START_SQL),
    (FJ.dam_form_null_excluded, FJ.DAM_FORM_NULL_EXCLUDED_SQL),
    (FJ.horse_form_by_distance, FJ.HORSE_FORM_BY_DISTANCE_SQL),
    (FJ.driver_trainer_form, FJ.DRIVER_TRAINER_FORM_SQL),
    (FJ.horse_form_by_going, FJ.HORSE_FORM_BY_GOING_SQL),
    (FJ.events_trailing_stats, FJ.EVENTS_TRAILING_STATS_SQL),
    (FJ.win_probability_from_margin, FJ.WIN_PROBABILITY_FROM_MARGIN_SQL),
    (FJ.form_win_probability, FJ.FORM_WIN_PROBABILITY_SQL),
    (FJ.form_forecast_mse_by_period, FJ.FORM_FORECAST_MSE_BY_PERIOD_SQL),
    (FJ.form_forecast_log_loss, FJ.FORM_FORECAST_LOG_LOSS_SQL),
    (FJ.form_forecast_calibration, FJ.FORM_FORECAST_CALIBRATION_SQL),
    (FJ.form_forecast_top_pick_accuracy, FJ.FORM_FORECAST_TOP_PICK_ACCURACY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    if scale == "odd":
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") \
            if not os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    assert_same_rows(job(spark, folder), folder, sql)


HISTORY_JOBS = [FJ.horse_form, FJ.sire_form, FJ.trainer_form_exclude_same_start,
                FJ.dam_form_null_excluded, FJ.horse_form_by_distance, FJ.driver_trainer_form,
                FJ.horse_form_by_going,
                FJ.form_win_probability]
HISTORY_SQL = {FJ.horse_form: FJ.HORSE_FORM_SQL, FJ.sire_form: FJ.SIRE_FORM_SQL,
               FJ.trainer_form_exclude_same_start: FJ.TRAINER_FORM_EXCLUDE_SAME_START_SQL,
               FJ.dam_form_null_excluded: FJ.DAM_FORM_NULL_EXCLUDED_SQL,
               FJ.horse_form_by_distance: FJ.HORSE_FORM_BY_DISTANCE_SQL,
               FJ.driver_trainer_form: FJ.DRIVER_TRAINER_FORM_SQL,
               FJ.horse_form_by_going: FJ.HORSE_FORM_BY_GOING_SQL,
               FJ.form_win_probability: FJ.FORM_WIN_PROBABILITY_SQL}


@pytest.mark.parametrize("job", HISTORY_JOBS, ids=[j.__name__ for j in HISTORY_JOBS])
def test_hot_entity_bucketing_is_exact(spark, data_root, job):
    """Splitting every entity above 10 rows by day gives the unsplit window's result."""
    folder = os.path.join(data_root, "sf0.01")
    spark.conf.set("paddock.history.hotRows", "10")
    try:
        assert_same_rows(job(spark, folder), folder, HISTORY_SQL[job])
    finally:
        spark.conf.unset("paddock.history.hotRows")
