"""Registered feature rows, regressions and outcome-model jobs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefield.functions.stats import Z95
from homefield.operators import binning, elo, features, outcome, regression, similarity, smoothing
from homefield.operators import form as form_ops
from homefield.operators import odds as odds_ops
from homefield.operators.points import with_points
from homefield.plans import crowds as crowd_plans
from homefield.plans.context import derived, feed, priced_matches
from homefield.session import materialize, state_path
from homefield.sources.exports import export_csv
from homefield.sources.match_files import MATCH_KEY, by_season


def rated_matches(spark: SparkSession, root: str) -> DataFrame:
    return derived(spark, root, "elo_ratings", lambda: elo.elo_ratings(priced_matches(spark, root)))


def match_features(spark: SparkSession, root: str) -> DataFrame:
    return derived(spark, root, "match_features",
                   lambda: features.match_features(priced_matches(spark, root), rated_matches(spark, root)), dealt_by=["league", "season_start"])


def fixture_features(spark: SparkSession, root: str) -> DataFrame:
    fixtures = features.resolve_fixtures(feed(spark, root, "fixtures"), None)
    return features.fixture_features(priced_matches(spark, root), fixtures, rated_matches(spark, root))


def screen_features(spark: SparkSession, root: str) -> DataFrame:
    return features.screen_features(match_features(spark, root))


# ------------------------------------------------------------------ regressions
def _delta(m: DataFrame) -> DataFrame:
    return with_points(m).select(*MATCH_KEY, (F.col("home_pts") - F.col("away_pts")).cast("double").alias("delta"))


def ols_robust(spark: SparkSession, root: str) -> DataFrame:
    """Points difference on travel distance, HC1 standard errors."""
    rows = (crowd_plans.travel_distance(spark, root).filter(F.col("distance_km").isNotNull())
            .join(_delta(priced_matches(spark, root)), MATCH_KEY))
    terms = [regression.intercept(), regression.numeric("distance_km")]
    return regression.ols_hc1(rows, "delta", terms, ["distance_km"])


def ols_fixed_effects(spark: SparkSession, root: str) -> DataFrame:
    """Points difference on within-season rest difference with league and season fixed effects."""
    m = priced_matches(spark, root)
    rows = (form_ops.rest_days(m).filter(F.col("rest_diff").isNotNull())
            .select(*MATCH_KEY, F.col("rest_diff").cast("double").alias("rest_diff"))
            .join(_delta(m), MATCH_KEY))
    return regression.ols_levels(rows, "delta", ["rest_diff"], ["league", "season_start"])


def _glm_rows(spark: SparkSession, root: str) -> DataFrame:
    """Occupancy rows with a market home probability, occupancy standardised."""
    def build() -> DataFrame:
        occ = crowd_plans.stadium_occupancy(spark, root).filter(F.col("occupancy").isNotNull())
        probs = odds_ops.implied_probabilities(priced_matches(spark, root)).filter(F.col("p_home").isNotNull())
        rows = (by_season(occ).join(by_season(probs.select(*MATCH_KEY, "p_home")), MATCH_KEY)
                .join(by_season(priced_matches(spark, root).select(*MATCH_KEY, "result")), MATCH_KEY)
                .select(*MATCH_KEY, "occupancy", "p_home", F.when(F.col("result") == "H", 1.0).otherwise(0.0).alias("y")))
        rows = materialize(rows, "crowd_prices", joined_in_place=True)  # read for the moments and for the rows
        # one-row moments, joined map-side (a global window would pull every row into one task)
        moments = rows.agg(F.avg("occupancy").alias("__mu"), F.stddev_samp("occupancy").alias("__sd"))
        return rows.crossJoin(F.broadcast(moments)).select(
            *MATCH_KEY, "occupancy", "p_home", "y",
            ((F.col("occupancy") - F.col("__mu")) / F.col("__sd")).alias("z_occ"))
    return derived(spark, root, "glm_rows", build)


_GLM_TERMS = [regression.intercept(), regression.numeric("z_occ"), regression.numeric("p_home")]


def _glm_fit(spark: SparkSession, root: str) -> regression.LogitFit:
    return regression.logit(_glm_rows(spark, root), "y", _GLM_TERMS, ["z_occ", "p_home"])


def binomial_glm(spark: SparkSession, root: str) -> DataFrame:
    """Home win on standardised occupancy and market home probability (logit)."""
    return _glm_fit(spark, root).table(spark)


def glm_effect_curve(spark: SparkSession, root: str, points: int = 200) -> DataFrame:
    """Predicted home-win probability over the occupancy range, market probability at its mean."""
    fit = _glm_fit(spark, root)
    rows = _glm_rows(spark, root)
    lo, hi = binning.exact_quantiles(rows, "occupancy", [0.01, 0.99])
    stats = rows.agg(F.lit(lo).alias("lo"), F.lit(hi).alias("hi"),
                     F.avg("occupancy").alias("mu"), F.stddev_samp("occupancy").alias("sd"),
                     F.avg("p_home").alias("p_mean"))
    b, v = fit.coef, fit.cov
    grid = spark.range(1, points + 1).select(F.col("id").cast("int").alias("point")).crossJoin(stats)
    occ = F.col("lo") + (F.col("point") - 1) * (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    x = [F.lit(1.0), (F.col("occupancy") - F.col("mu")) / F.col("sd"), F.col("p_mean")]
    eta = sum((x[i] * float(b[i]) for i in range(3)), F.lit(0.0))
    var = sum((x[i] * x[j] * float(v[i, j]) for i in range(3) for j in range(3)), F.lit(0.0))
    se = F.sqrt(var)

    def sigmoid(e):
        return 1.0 / (1.0 + F.exp(-e))

    out = grid.withColumn("occupancy", occ)
    return out.select("point", "occupancy", sigmoid(eta).alias("prob"),
                      sigmoid(eta - Z95 * se).alias("low"), sigmoid(eta + Z95 * se).alias("high"))


# ------------------------------------------------------------------ outcome model
def outcome_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the class-balanced three-outcome logit on every match feature row."""
    return derived(spark, root, "outcome_coefficients", lambda: spark.createDataFrame(
        outcome.coefficient_table(outcome.fit_balanced(match_features(spark, root))),
        "class INT, term STRING, coef DOUBLE"))


def predict_fixtures(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Calibrated home/draw/away probabilities and the most likely result of every fixture.

    Writes the scored fixtures (Parquet) and the model's walk-forward metrics
    (CSV) to the new folder ``folder``, by default one below the session's
    shared storage, and returns the scored fixtures as written.
    """
    out = folder or state_path(spark, "fixture-scores")
    model = outcome.fit_outcome_model(match_features(spark, root))
    scored = model.predict(fixture_features(spark, root))
    scored.select("fixture_id", "home_team", "away_team", "kickoff_date", "p_home", "p_draw", "p_away",
                  outcome.predicted_class(F.col("p_home"), F.col("p_draw"), F.col("p_away")).alias("predicted")
                  ).write.mode("errorifexists").parquet(f"{out}/fixtures")
    export_csv(walk_forward_metrics(spark, root), f"{out}/walk_forward_metrics")
    return spark.read.parquet(f"{out}/fixtures")


def walk_forward_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of the calibrated model over five forward-chaining folds, fitted once per session."""
    return derived(spark, root, "walk_forward_metrics", lambda: score_folds(spark, root))


def score_folds(spark: SparkSession, root: str, splits: int = 5) -> DataFrame:
    """Accuracy, log loss and Brier score of the calibrated model on each forward-chaining fold.

    Fold k trains on every match before its test block. Each fold also
    reports the log loss of predicting the training rows' class shares.
    The Brier score is the mean of the three one-class Brier scores; the
    last two rows are the mean and the population deviation over folds.
    """
    m = priced_matches(spark, root)
    folds = form_ops.time_series_folds(m, splits).select(*MATCH_KEY, "position", "test_fold")
    rows = materialize(by_season(match_features(spark, root)).join(by_season(folds), MATCH_KEY), "fold_rows", joined_in_place=True)
    starts = {r["test_fold"]: r["start"] for r in rows.filter(F.col("test_fold").isNotNull()).groupBy("test_fold")
              .agg(F.min("position").alias("start")).collect()}

    def evaluate(k: int):
        start = starts[k]
        train = rows.filter(F.col("position") < start)
        test = rows.filter(F.col("test_fold") == k)
        scored = outcome.fit_outcome_model(train).predict(test)
        mc = outcome.metric_columns(F.col("label"), F.col("p_home"), F.col("p_draw"), F.col("p_away"))
        shares = train.groupBy("label").agg(F.count(F.lit(1)).alias("__c")).crossJoin(
            train.agg(F.count(F.lit(1)).alias("__n"))).select("label", (F.col("__c") / F.col("__n")).alias("__share"))
        base_loss = -F.log(F.greatest(F.coalesce(F.col("__share"), F.lit(0.0)), F.lit(outcome.EPS)))
        r = scored.join(F.broadcast(shares), "label", "left").agg(
            F.count(F.lit(1)).alias("n_test"), F.avg(mc["hit"]).alias("accuracy"),
            F.avg(mc["loss"]).alias("log_loss"), F.avg(mc["brier"]).alias("brier"),
            F.avg(base_loss).alias("baseline_log_loss")).first()
        return (str(k), int(start), int(r.n_test), r.accuracy, r.log_loss, r.brier, r.baseline_log_loss)

    # the folds are independent fits, run as concurrent Spark jobs (as MLlib's CrossValidator does)
    with ThreadPoolExecutor(max_workers=max(1, len(starts))) as pool:
        results = list(pool.map(evaluate, sorted(starts)))
    folds = spark.createDataFrame(results, "fold STRING, n_train BIGINT, n_test BIGINT, accuracy DOUBLE, "
                                           "log_loss DOUBLE, brier DOUBLE, baseline_log_loss DOUBLE")
    folds = materialize(folds, "fold_metrics")
    metrics = ["accuracy", "log_loss", "brier", "baseline_log_loss"]
    summary = [folds.agg(*[getattr(F, fn)(c).alias(c) for c in metrics]).select(
        F.lit(label).alias("fold"), F.lit(None).cast("long").alias("n_train"), F.lit(None).cast("long").alias("n_test"),
        *metrics) for label, fn in (("mean", "avg"), ("sd", "stddev_pop"))]
    return folds.select("fold", "n_train", "n_test", *metrics).unionByName(summary[0]).unionByName(summary[1])


def permutation_importance(spark: SparkSession, root: str, repeats: int = 5) -> DataFrame:
    """In-sample rise in log loss of the balanced logit when each feature is shuffled."""
    coefs = {(r["class"], r["term"]): r["coef"] for r in outcome_classifier(spark, root).collect()}
    return outcome.permutation_importance(match_features(spark, root), coefs, repeats=repeats)


# ------------------------------------------------------------------ curves and cohorts
def lowess_curve(spark: SparkSession, root: str) -> DataFrame:
    """Robust LOWESS of points difference on matchday per league and on occupancy (all leagues)."""
    m = priced_matches(spark, root)
    points = smoothing.curve_points(m, form_ops.matchday(m), crowd_plans.stadium_occupancy(spark, root))
    return smoothing.lowess_curves(points)


def cohort_vs_league(spark: SparkSession, root: str, cohort: DataFrame | None = None) -> DataFrame:
    """Away points of a cohort of teams against the rest of each league.

    ``cohort`` is a one-column frame ``team``; by default the clubs of
    metropolitan areas with at least five of them.
    """
    if cohort is None:
        cohort = smoothing.metro_cohort(crowd_plans.load_team_metros(spark, root))
    return smoothing.cohort_vs_league(priced_matches(spark, root), cohort)


def attach_market_values(spark: SparkSession, root: str) -> DataFrame:
    """Squad values of both teams (exact or most similar name) and their difference, per match."""
    return similarity.attach_market_values(priced_matches(spark, root), crowd_plans.load_market_values(spark, root))
