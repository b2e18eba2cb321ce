"""Recent-form jobs: trailing statistics per entity and the form forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import scalars as S
from paddock.operators import cleaning as C
from paddock.operators.contests import win_probability
from paddock.operators.groups import with_group_aggregates
from paddock.operators.history import trailing_stats
from paddock.plans.cleaning_jobs import period_label
from paddock.plans.periods import EARLIER_AFTER, EARLIER_BEFORE, HISTORY_START, LATER_FROM
from paddock.sources.tables import read_race_entries, read_table

# For each entity: its column, output stem and the tie-break columns after time.
ENTITY_ORDER = {
    "horse": ("HorseID", "h", ["RaceID"]),
    "dam": ("DamID", "d", ["HorseID", "RaceID"]),
    "sire": ("SireID", "s", ["DamID", "HorseID", "RaceID"]),
    "jockey": ("JockeyID", "j", ["SireID", "DamID", "HorseID", "RaceID"]),
    "trainer": ("TrainerID", "t", ["JockeyID", "SireID", "DamID", "HorseID", "RaceID"]),
}
N_PREVIOUS = 4


def _window_sql(entity: str, ties: list[str], extra: list[str]) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in ["RaceStartTime", *ties, *extra])
    return (f"(PARTITION BY {entity} ORDER BY {order} "
            f"ROWS BETWEEN {N_PREVIOUS} PRECEDING AND 1 PRECEDING)")


def _form_sql(kind: str, null_excluded: bool = False, exclude_same_start: bool = False) -> str:
    entity, stem, ties = ENTITY_ORDER[kind]
    w = _window_sql(entity, ties, ["margin", "price"])
    key = "RaceID, HorseID" + ("" if kind == "horse" else f", {entity}")
    where = f"WHERE {entity} IS NOT NULL" if null_excluded else ""
    stats = (f"AVG(margin) OVER {w} AS {stem}_margin_avg, STDDEV_SAMP(margin) OVER {w} AS {stem}_margin_sd, "
             f"AVG(price) OVER {w} AS {stem}_price_avg, STDDEV_SAMP(price) OVER {w} AS {stem}_price_sd")
    base = f"""
WITH v AS (
  SELECT RaceID, HorseID, DamID, SireID, JockeyID, TrainerID, RaceStartTime,
         NULLIF(BeatenMargin, 999) AS margin,
         CASE WHEN isnan(PriceSP) THEN NULL ELSE PriceSP END AS price
  FROM race_entries),
s AS (SELECT *, {stats} FROM v {where})"""
    names = [f"{stem}_{v}_{s}" for v in ("margin", "price") for s in ("avg", "sd")]
    if exclude_same_start:
        # One row numbering fixes which of two exact repeats comes first.
        base = base.replace("s AS (SELECT *, ", f"s AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY {entity} "
                            f"ORDER BY {w[w.index('ORDER BY') + 9:w.index(' ROWS')]}) AS rn, ")
        firsts = ", ".join(
            f"FIRST_VALUE({n}) OVER (PARTITION BY {entity}, RaceStartTime ORDER BY rn) AS {n}"
            for n in names)
        return base + f"\nSELECT {key}, RaceStartTime, {firsts} FROM s"
    body = base + f"\nSELECT {key}, RaceStartTime, {', '.join(names)} FROM s"
    if null_excluded:
        nulls = ", ".join(f"CAST(NULL AS DOUBLE) AS {n}" for n in names)
        body += f"\nUNION ALL SELECT {key}, RaceStartTime, {nulls} FROM v WHERE {entity} IS NULL"
    return body


HORSE_FORM_SQL = _form_sql("horse")
DAM_FORM_SQL = _form_sql("dam")
SIRE_FORM_SQL = _form_sql("sire")
JOCKEY_FORM_SQL = _form_sql("jockey")
TRAINER_FORM_SQL = _form_sql("trainer")
TRAINER_FORM_EXCLUDE_SAME_START_SQL = _form_sql("trainer", exclude_same_start=True)
DAM_FORM_NULL_EXCLUDED_SQL = _form_sql("dam", null_excluded=True)

EVENTS_TRAILING_STATS_SQL = f"""
SELECT event_id, user_id, ts,
       AVG(value) OVER w AS avg_value, STDDEV_SAMP(value) OVER w AS sd_value
FROM events
WINDOW w AS (PARTITION BY user_id ORDER BY ts ASC NULLS LAST, event_id ASC NULLS LAST,
             value ASC NULLS LAST ROWS BETWEEN {N_PREVIOUS} PRECEDING AND 1 PRECEDING)
"""


def entity_form(df: DataFrame, kind: str, ties: str = "rows", null_entity: str = "shared",
                hot_rows: int | None = None, hot=None) -> DataFrame:
    """Trailing margin and price statistics of each row's horse, dam, sire, driver or trainer.

    ``df`` must carry ``margin`` (999 read as null) and ``price`` (NaN read
    as null) next to the id and time columns.
    """
    entity, stem, tie_cols = ENTITY_ORDER[kind]
    return trailing_stats(df, entity, ["RaceStartTime", *tie_cols, "margin", "price"],
                          {f"{stem}_margin": "margin", f"{stem}_price": "price"},
                          n_prev=N_PREVIOUS, ties=ties, null_entity=null_entity, hot_rows=hot_rows,
                          hot=hot)


def _form_input(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_race_entries(spark, sf_dir).select(
        "RaceID", "HorseID", "DamID", "SireID", "JockeyID", "TrainerID", "RaceStartTime",
        S.known_margin("BeatenMargin").alias("margin"), S.known_number("PriceSP").alias("price"))


def _form_output(df: DataFrame, kind: str) -> DataFrame:
    entity, stem, _ = ENTITY_ORDER[kind]
    key = ["RaceID", "HorseID"] + ([] if kind == "horse" else [entity])
    stats = [f"{stem}_{v}_{s}" for v in ("margin", "price") for s in ("avg", "sd")]
    return df.select(*key, "RaceStartTime", *stats)


def horse_form(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _form_output(entity_form(_form_input(spark, sf_dir), "horse"), "horse")


def dam_form(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _form_output(entity_form(_form_input(spark, sf_dir), "dam"), "dam")


def sire_form(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _form_output(entity_form(_form_input(spark, sf_dir), "sire"), "sire")


def jockey_form(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _form_output(entity_form(_form_input(spark, sf_dir), "jockey"), "jockey")


def trainer_form(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _form_output(entity_form(_form_input(spark, sf_dir), "trainer"), "trainer")


def trainer_form_exclude_same_start(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trainer form seeing only starts at strictly earlier times."""
    return _form_output(entity_form(_form_input(spark, sf_dir), "trainer", ties="exclude"), "trainer")


def dam_form_null_excluded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dam form where rows without a dam get no history instead of sharing one."""
    return _form_output(entity_form(_form_input(spark, sf_dir), "dam", null_entity="none"), "dam")


# Distance bands for form at a similar trip: sprint-mile races under 2000 m, middle
# distances up to 2599 m, and staying races of 2600 m or more.
DISTANCE_BANDS = [("short", 2000), ("middle", 2600), ("long", None)]


def distance_band(c: str = "Distance"):
    """The band label of a race distance; null when the distance is unknown."""
    expr = None
    for label, upper in DISTANCE_BANDS:
        cond = F.col(c).isNotNull() if upper is None else F.col(c) < upper
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def horse_form_by_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Horse form over the horse's previous starts in the same distance band.

    Same statistics, order and tie rule as ``horse_form``, but a start only sees
    the horse's earlier starts at a similar distance. Rows without a horse or a
    distance get no form: their earlier starts cannot be told apart. The window
    is keyed by horse and band, so a horse's history splits across up to three
    groups and hot groups are bucketed by day like any other entity.
    """
    df = read_race_entries(spark, sf_dir).select(
        "RaceID", "HorseID", "Distance", "RaceStartTime",
        S.known_margin("BeatenMargin").alias("margin"), S.known_number("PriceSP").alias("price"))
    df = df.withColumn("distance_band", distance_band())
    out = combined_key_form(df, ["HorseID", "distance_band"], ["RaceStartTime", "RaceID"], "hd")
    return out.select("RaceID", "HorseID", "Distance", "distance_band", "RaceStartTime",
                      "hd_margin_avg", "hd_margin_sd", "hd_price_avg", "hd_price_sd")


def horse_form_by_going(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Horse form over the horse's previous starts on the same track going.

    Some horses race far better on a wet or a fast track; their form on the
    day's going separates that from their overall form. Rows without a horse
    or a going (null or NaN) get no form.
    """
    df = read_race_entries(spark, sf_dir).select(
        "RaceID", "HorseID", S.known_number("GoingID").alias("GoingID"), "RaceStartTime",
        S.known_margin("BeatenMargin").alias("margin"), S.known_number("PriceSP").alias("price"))
    out = combined_key_form(df, ["HorseID", "GoingID"], ["RaceStartTime", "RaceID"], "hg")
    return out.select("RaceID", "HorseID", "GoingID", "RaceStartTime",
                      "hg_margin_avg", "hg_margin_sd", "hg_price_avg", "hg_price_sd")


_GOING_WINDOW = (f"(PARTITION BY HorseID, GoingID ORDER BY RaceStartTime ASC NULLS LAST, "
                 f"RaceID ASC NULLS LAST, margin ASC NULLS LAST, price ASC NULLS LAST "
                 f"ROWS BETWEEN {N_PREVIOUS} PRECEDING AND 1 PRECEDING)")
_GOING_KNOWN = "HorseID IS NOT NULL AND GoingID IS NOT NULL"
HORSE_FORM_BY_GOING_SQL = f"""
WITH v AS (
  SELECT RaceID, HorseID, CASE WHEN isnan(GoingID) THEN NULL ELSE GoingID END AS GoingID,
         RaceStartTime, NULLIF(BeatenMargin, 999) AS margin,
         CASE WHEN isnan(PriceSP) THEN NULL ELSE PriceSP END AS price
  FROM race_entries)
SELECT RaceID, HorseID, GoingID, RaceStartTime,
       CASE WHEN {_GOING_KNOWN} THEN AVG(margin) OVER {_GOING_WINDOW} END AS hg_margin_avg,
       CASE WHEN {_GOING_KNOWN} THEN STDDEV_SAMP(margin) OVER {_GOING_WINDOW} END AS hg_margin_sd,
       CASE WHEN {_GOING_KNOWN} THEN AVG(price) OVER {_GOING_WINDOW} END AS hg_price_avg,
       CASE WHEN {_GOING_KNOWN} THEN STDDEV_SAMP(price) OVER {_GOING_WINDOW} END AS hg_price_sd
FROM v
"""


def combined_key_form(df: DataFrame, parts: list[str], order: list[str], stem: str) -> DataFrame:
    """Trailing margin and price form of each combination of ``parts`` (say horse and band).

    The combination is one text key, so the hot-key handling of a single
    entity applies to it unchanged. Rows missing any part get no form.
    ``order`` goes before margin and price in the order within a combination.
    """
    known = F.lit(True)
    for c in parts:
        known = known & F.col(c).isNotNull()
    keyed = df.withColumn("_key", F.when(known, F.concat_ws(":", *[F.col(c).cast("string") for c in parts])))
    out = trailing_stats(keyed, "_key", [*order, "margin", "price"],
                         {f"{stem}_margin": "margin", f"{stem}_price": "price"},
                         n_prev=N_PREVIOUS, null_entity="none")
    return out.drop("_key")


def driver_trainer_form(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Form of each driver and trainer combination over its four previous starts.

    A driver often does best for particular stables; the pair's own recent
    margins and prices separate that from either one's overall form. Rows
    without a driver or a trainer get no form.
    """
    df = read_race_entries(spark, sf_dir).select(
        "RaceID", "HorseID", "JockeyID", "TrainerID", "RaceStartTime",
        S.known_margin("BeatenMargin").alias("margin"), S.known_number("PriceSP").alias("price"))
    out = combined_key_form(df, ["JockeyID", "TrainerID"], ["RaceStartTime", "RaceID", "HorseID"], "jt")
    return out.select("RaceID", "HorseID", "JockeyID", "TrainerID", "RaceStartTime",
                      "jt_margin_avg", "jt_margin_sd", "jt_price_avg", "jt_price_sd")


_PAIR_WINDOW = (f"(PARTITION BY JockeyID, TrainerID ORDER BY RaceStartTime ASC NULLS LAST, "
                f"RaceID ASC NULLS LAST, HorseID ASC NULLS LAST, margin ASC NULLS LAST, "
                f"price ASC NULLS LAST ROWS BETWEEN {N_PREVIOUS} PRECEDING AND 1 PRECEDING)")
_PAIR_KNOWN = "JockeyID IS NOT NULL AND TrainerID IS NOT NULL"
DRIVER_TRAINER_FORM_SQL = f"""
WITH v AS (
  SELECT RaceID, HorseID, JockeyID, TrainerID, RaceStartTime,
         NULLIF(BeatenMargin, 999) AS margin,
         CASE WHEN isnan(PriceSP) THEN NULL ELSE PriceSP END AS price
  FROM race_entries)
SELECT RaceID, HorseID, JockeyID, TrainerID, RaceStartTime,
       CASE WHEN {_PAIR_KNOWN} THEN AVG(margin) OVER {_PAIR_WINDOW} END AS jt_margin_avg,
       CASE WHEN {_PAIR_KNOWN} THEN STDDEV_SAMP(margin) OVER {_PAIR_WINDOW} END AS jt_margin_sd,
       CASE WHEN {_PAIR_KNOWN} THEN AVG(price) OVER {_PAIR_WINDOW} END AS jt_price_avg,
       CASE WHEN {_PAIR_KNOWN} THEN STDDEV_SAMP(price) OVER {_PAIR_WINDOW} END AS jt_price_sd
FROM v
"""


_BY_DISTANCE_WINDOW = (f"(PARTITION BY HorseID, distance_band ORDER BY RaceStartTime ASC NULLS LAST, "
                       f"RaceID ASC NULLS LAST, margin ASC NULLS LAST, price ASC NULLS LAST "
                       f"ROWS BETWEEN {N_PREVIOUS} PRECEDING AND 1 PRECEDING)")
HORSE_FORM_BY_DISTANCE_SQL = f"""
WITH v AS (
  SELECT RaceID, HorseID, Distance, RaceStartTime,
         NULLIF(BeatenMargin, 999) AS margin,
         CASE WHEN isnan(PriceSP) THEN NULL ELSE PriceSP END AS price,
         CASE WHEN Distance < 2000 THEN 'short' WHEN Distance < 2600 THEN 'middle'
              WHEN Distance IS NOT NULL THEN 'long' END AS distance_band
  FROM race_entries)
SELECT RaceID, HorseID, Distance, distance_band, RaceStartTime,
       CASE WHEN HorseID IS NOT NULL AND distance_band IS NOT NULL
            THEN AVG(margin) OVER {_BY_DISTANCE_WINDOW} END AS hd_margin_avg,
       CASE WHEN HorseID IS NOT NULL AND distance_band IS NOT NULL
            THEN STDDEV_SAMP(margin) OVER {_BY_DISTANCE_WINDOW} END AS hd_margin_sd,
       CASE WHEN HorseID IS NOT NULL AND distance_band IS NOT NULL
            THEN AVG(price) OVER {_BY_DISTANCE_WINDOW} END AS hd_price_avg,
       CASE WHEN HorseID IS NOT NULL AND distance_band IS NOT NULL
            THEN STDDEV_SAMP(price) OVER {_BY_DISTANCE_WINDOW} END AS hd_price_sd
FROM v
"""


def events_trailing_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each user's trailing mean and deviation of value over their previous events."""
    ev = read_table(spark, sf_dir, "events").select("event_id", "user_id", "ts", "value")
    out = trailing_stats(ev, "user_id", ["ts", "event_id", "value"], {"_v": "value"},
                         n_prev=N_PREVIOUS)
    return out.select("event_id", "user_id", "ts", F.col("_v_avg").alias("avg_value"),
                      F.col("_v_sd").alias("sd_value"))


WIN_PROBABILITY_FROM_MARGIN_SQL = """
WITH m AS (SELECT RaceID, HorseID, NULLIF(BeatenMargin, 999) AS m FROM race_entries),
l AS (SELECT *, -(greatest(m, 0) + ln(1 + exp(-abs(m)))) AS l,
             COUNT(*) OVER (PARTITION BY RaceID) - COUNT(m) OVER (PARTITION BY RaceID) AS missing
      FROM m),
e AS (SELECT *, exp(l - MAX(l) OVER (PARTITION BY RaceID)) AS e FROM l)
SELECT RaceID, HorseID, m AS BeatenMargin,
       CASE WHEN missing = 0 THEN e / SUM(e) OVER (PARTITION BY RaceID) END AS winprobability
FROM e
"""


def win_probability_from_margin(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_race_entries(spark, sf_dir).select(
        "RaceID", "HorseID", S.known_margin("BeatenMargin").alias("BeatenMargin"))
    return win_probability(df, "BeatenMargin")


def repaired_history(df: DataFrame, start: dt.date = HISTORY_START) -> DataFrame:
    """Rows after the history start with margins repaired within the kept rows."""
    kept = C.after_date(df, start)
    return C.repair_margin(kept)


def horse_margin_form(df: DataFrame, out: str = "form") -> DataFrame:
    """Mean of the horse's previous four repaired margins."""
    stats = trailing_stats(df, "HorseID", ["RaceStartTime", "RaceID", "BeatenMargin"],
                           {"_f": "BeatenMargin"}, n_prev=N_PREVIOUS)
    return stats.withColumnRenamed("_f_avg", out).drop("_f_sd")


def fill_with_mean(df: DataFrame, column: str) -> DataFrame:
    """Missing values take the mean of the column over the frame (a scalar subquery)."""
    return df.withColumn(column, F.coalesce(F.col(column), df.agg(F.avg(column)).scalar()))


def period_form(df: DataFrame, between: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Form of the later period's runners, or of those strictly ``between`` two dates; missing form is the mean."""
    hist = repaired_history(df.select("RaceID", "HorseID", "RaceStartTime", "BeatenMargin"))
    form = horse_margin_form(hist)
    return fill_with_mean(C.between_dates(form, *between) if between else C.from_date(form, LATER_FROM), "form")


def form_forecast(df: DataFrame, between: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Win chance from the horse's last four margins, for the later period or strictly ``between`` two dates."""
    return (win_probability(period_form(df, between), "form")
            .select("RaceID", "HorseID", "BeatenMargin", "winprobability"))


FORM_WIN_PROBABILITY_SQL = f"""
WITH k AS (
  SELECT RaceID, HorseID, RaceStartTime, NULLIF(BeatenMargin, 999) AS m0
  FROM race_entries WHERE CAST(RaceStartTime AS DATE) > DATE '{HISTORY_START}'),
r AS (SELECT *, COALESCE(m0, MAX(m0) OVER (PARTITION BY RaceID)) AS margin FROM k),
f AS (SELECT *, AVG(margin) OVER (PARTITION BY HorseID ORDER BY RaceStartTime, RaceID,
                 margin ASC NULLS LAST ROWS BETWEEN {N_PREVIOUS} PRECEDING AND 1 PRECEDING) AS form
      FROM r),
o AS (SELECT * FROM f WHERE CAST(RaceStartTime AS DATE) >= DATE '{LATER_FROM}'),
g AS (SELECT *, COALESCE(form, (SELECT AVG(form) FROM o)) AS form2 FROM o),
l AS (SELECT *, -(greatest(form2, 0) + ln(1 + exp(-abs(form2)))) AS l,
             COUNT(*) OVER (PARTITION BY RaceID) - COUNT(form2) OVER (PARTITION BY RaceID) AS missing
      FROM g),
e AS (SELECT *, exp(l - MAX(l) OVER (PARTITION BY RaceID)) AS e FROM l)
SELECT RaceID, HorseID, margin AS BeatenMargin,
       CASE WHEN missing = 0 THEN e / SUM(e) OVER (PARTITION BY RaceID) END AS winprobability
FROM e
"""


def form_win_probability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each runner's win chance in the later period from its last four margins."""
    return form_forecast(read_race_entries(spark, sf_dir))


def _winners(df: DataFrame) -> DataFrame:
    """Mark rows whose margin equals the race's smallest known margin."""
    staged = with_group_aggregates(df, "RaceID", {
        "_best": F.min("BeatenMargin"),
        "_pmax": F.max("winprobability"),
        "_pnull": F.count(F.lit(1)) - F.count("winprobability"),
    })
    return staged.withColumn("_won", F.coalesce(F.col("BeatenMargin") == F.col("_best"), F.lit(False)))


def sole_winner_chances(forecast: DataFrame) -> DataFrame:
    """The probability ``p`` that a forecast gave each race's sole winner.

    ``forecast`` has ``RaceID``, ``BeatenMargin`` and ``winprobability``. Races
    with a dead heat for first, or with a runner left unscored, are left out.
    """
    races = (_winners(forecast)
             .groupBy("RaceID")
             .agg(F.max("_pnull").alias("pnull"),
                  F.sum(F.col("_won").cast("int")).alias("winners"),
                  F.max(F.when(F.col("_won"), F.col("winprobability"))).alias("p")))
    return races.filter((F.col("pnull") == 0) & (F.col("winners") == 1)).select("RaceID", "p")


def forecast_log_loss(forecast: DataFrame) -> DataFrame:
    """Number of races with a sole winner, and the mean negative log of that winner's probability."""
    return sole_winner_chances(forecast).agg(
        F.count(F.lit(1)).alias("races"), F.avg(-F.log(F.col("p"))).alias("log_loss"))


def form_forecast_log_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log loss of the form forecast over the later period's races."""
    return forecast_log_loss(form_win_probability(spark, sf_dir))


def forecast_calibration(forecast: DataFrame) -> DataFrame:
    """A forecast's probability against the observed win rate in ten probability bands.

    ``forecast`` has ``RaceID``, ``BeatenMargin`` and ``winprobability``; a
    runner won when its margin is its race's smallest known margin.
    """
    rows = _winners(forecast).filter(F.col("winprobability").isNotNull())
    bucket = F.least(F.floor(F.col("winprobability") * 10), F.lit(9)).cast("int")
    return (rows.groupBy(bucket.alias("bucket"))
                .agg(F.count(F.lit(1)).alias("runners"),
                     F.avg("winprobability").alias("mean_probability"),
                     F.avg(F.col("_won").cast("double")).alias("win_rate")))


def form_forecast_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Form forecast probability against observed win rate in ten bands."""
    return forecast_calibration(form_win_probability(spark, sf_dir))


def form_forecast_top_pick_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of races whose favourite (any row with the top probability) won."""
    rows = _winners(form_win_probability(spark, sf_dir))
    races = (rows.groupBy("RaceID")
                 .agg(F.max("_pnull").alias("pnull"), F.count("BeatenMargin").alias("known"),
                      F.max((F.col("_won") & (F.col("winprobability") == F.col("_pmax"))).cast("int"))
                       .alias("hit")))
    counted = races.filter((F.col("pnull") == 0) & (F.col("known") > 0))
    return (counted.agg(F.count(F.lit(1)).alias("races"), F.sum("hit").cast("long").alias("hits"))
                   .withColumn("hits", F.coalesce(F.col("hits"), F.lit(0).cast("long")))
                   .withColumn("accuracy", F.try_divide(F.col("hits"), F.col("races"))))


def form_forecast_mse_by_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Error of the trailing-form margin prediction per period, with a constant-mean baseline."""
    hist = repaired_history(read_race_entries(spark, sf_dir)
                            .select("RaceID", "HorseID", "RaceStartTime", "BeatenMargin"))
    rows = (horse_margin_form(hist, "prediction")
            .withColumn("period", period_label())
            .filter(F.col("period").isNotNull() & F.col("BeatenMargin").isNotNull()
                    & F.col("prediction").isNotNull()))
    # mean((y - mean y)^2) is the population variance of y.
    return (rows.groupBy("period")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.avg((F.col("BeatenMargin") - F.col("prediction")) ** 2).alias("mse"),
                     F.var_pop("BeatenMargin").alias("baseline_mse")))


FORM_FORECAST_MSE_BY_PERIOD_SQL = f"""
WITH k AS (
  SELECT RaceID, HorseID, RaceStartTime, NULLIF(BeatenMargin, 999) AS m0
  FROM race_entries WHERE CAST(RaceStartTime AS DATE) > DATE '{HISTORY_START}'),
r AS (SELECT *, COALESCE(m0, MAX(m0) OVER (PARTITION BY RaceID)) AS margin FROM k),
f AS (SELECT *, AVG(margin) OVER (PARTITION BY HorseID ORDER BY RaceStartTime, RaceID,
                 margin ASC NULLS LAST ROWS BETWEEN {N_PREVIOUS} PRECEDING AND 1 PRECEDING) AS prediction,
             CASE WHEN CAST(RaceStartTime AS DATE) >= DATE '{LATER_FROM}' THEN 'later'
                  WHEN CAST(RaceStartTime AS DATE) > DATE '{EARLIER_AFTER}'
                   AND CAST(RaceStartTime AS DATE) < DATE '{EARLIER_BEFORE}' THEN 'earlier' END AS period
      FROM r)
SELECT period, COUNT(*) AS rows, AVG((margin - prediction) * (margin - prediction)) AS mse,
       VAR_POP(margin) AS baseline_mse
FROM f WHERE period IS NOT NULL AND margin IS NOT NULL AND prediction IS NOT NULL
GROUP BY period
"""


_FORECAST_ROWS = f"f AS ({FORM_WIN_PROBABILITY_SQL})"

FORM_FORECAST_LOG_LOSS_SQL = f"""
WITH {_FORECAST_ROWS},
r AS (SELECT RaceID, COUNT(*) - COUNT(winprobability) AS pnull, MIN(BeatenMargin) AS best
      FROM f GROUP BY RaceID),
w AS (SELECT f.RaceID, COUNT(*) AS winners, MAX(f.winprobability) AS p
      FROM f JOIN r USING (RaceID) WHERE f.BeatenMargin = r.best GROUP BY f.RaceID)
SELECT COUNT(*) AS races, AVG(-ln(p)) AS log_loss
FROM r JOIN w USING (RaceID) WHERE r.pnull = 0 AND w.winners = 1
"""

FORM_FORECAST_CALIBRATION_SQL = f"""
WITH {_FORECAST_ROWS},
b AS (SELECT *, MIN(BeatenMargin) OVER (PARTITION BY RaceID) AS best FROM f)
SELECT CAST(LEAST(FLOOR(winprobability * 10), 9) AS INTEGER) AS bucket, COUNT(*) AS runners,
       AVG(winprobability) AS mean_probability,
       AVG(CASE WHEN BeatenMargin = best THEN 1.0 ELSE 0.0 END) AS win_rate
FROM b WHERE winprobability IS NOT NULL GROUP BY 1
"""

FORM_FORECAST_TOP_PICK_ACCURACY_SQL = f"""
WITH {_FORECAST_ROWS},
r AS (SELECT RaceID, COUNT(*) - COUNT(winprobability) AS pnull, COUNT(BeatenMargin) AS known,
             MIN(BeatenMargin) AS best, MAX(winprobability) AS pmax FROM f GROUP BY RaceID),
h AS (SELECT r.RaceID,
             MAX(CASE WHEN f.winprobability = r.pmax AND f.BeatenMargin = r.best THEN 1 ELSE 0 END) AS hit
      FROM r JOIN f USING (RaceID) WHERE r.pnull = 0 AND r.known > 0 GROUP BY r.RaceID)
SELECT COUNT(*) AS races, CAST(COALESCE(SUM(hit), 0) AS BIGINT) AS hits,
       CASE WHEN COUNT(*) > 0 THEN SUM(hit) / COUNT(*) END AS accuracy
FROM h
"""
