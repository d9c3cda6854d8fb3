"""Learned views of billing data, trained and scored with joins and grouped aggregates.

* ``infer_cost_centres``: a naive Bayes model over resource features (project, service, SKU, billing account, other
  label pairs, name parts) that suggests a cost centre for resources never tagged; its smoothing is chosen on held-out
  training resources, so weak features fall back to the most common cost centre.
* ``forecast_month_end``: month-end spend per cloud and cost centre from the month so far and a trailing run rate.
* ``spend_anomaly_model``: a robust daily-spend baseline per cost centre, service and weekday (median and median
  absolute deviation) that scores every day.

Training data are counts, so fitting is a ``groupBy``; scoring joins the fitted tables, which have one row per
feature and class or per series, never per billing row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date
from ledgerline.functions.money import SUM_MONEY
from ledgerline.functions.tags import CANONICAL_NAMES, UNTAGGED_VALUES
from ledgerline.session import checkpoint_root

# What a resource can be assigned to: every canonical name but the one for spend without a cost centre.
COST_CENTRES = [name for name in CANONICAL_NAMES if name not in UNTAGGED_VALUES]
HOLDOUT_BUCKETS = 10
TRAIN_BUCKETS = 8


def resource_labels(gcp_stg: DataFrame) -> DataFrame:
    """Per resource: its most frequent cost centre (ties: smallest), and whether it is labelled or untagged."""
    counts = (
        gcp_stg.where(F.col("resource_id").isNotNull())
        .groupBy("resource_id", "cost_centre")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("resource_id").orderBy(F.col("n").desc(), F.col("cost_centre").asc())
    ranked = counts.withColumn("_r", F.row_number().over(w))
    per = ranked.groupBy("resource_id").agg(
        F.max(F.when(F.col("_r") == 1, F.col("cost_centre"))).alias("label"),
        F.bool_and(F.col("cost_centre").isin(*UNTAGGED_VALUES)).alias("untagged"),
    )
    return per.withColumn("labelled", F.col("label").isin(*COST_CENTRES))


def resource_features(export: DataFrame) -> DataFrame:
    """Distinct (resource_id, feature) pairs from the export's own fields; the cost-centre label is left out.

    Labels whose key only looks like the cost-centre key stay: they are the best evidence there is.
    """
    name = F.col("resource.name")
    other_labels = F.transform(
        F.filter("labels", lambda l: ~F.coalesce(l["key"] == "cost-centre", F.lit(False))),
        lambda l: F.concat(F.lit("label:"), F.coalesce(l["key"], F.lit("")), F.lit("="), F.coalesce(l["value"], F.lit(""))),
    )
    parts = F.split(name, "[/._-]")
    name_parts = F.transform(F.filter(parts, lambda x: F.length(x) > 0), lambda x: F.concat(F.lit("name:"), x))
    feats = F.concat(
        F.array(
            F.concat(F.lit("project:"), F.coalesce(F.col("project.id"), F.lit("-"))),
            F.concat(F.lit("service:"), F.coalesce(F.col("service.description"), F.lit("-"))),
            F.concat(F.lit("sku:"), F.coalesce(F.col("sku.id"), F.lit("-"))),
            F.concat(F.lit("account:"), F.coalesce(F.col("billing_account_id"), F.lit("-"))),
        ),
        F.coalesce(other_labels, F.array().cast("array<string>")),
        F.coalesce(name_parts, F.array().cast("array<string>")),
    )
    return (
        export.where(name.isNotNull())
        .select(name.alias("resource_id"), F.explode(feats).alias("feature"))
        .distinct()
    )


ALPHAS = (0.1, 1.0, 10.0, 100.0, 1e9)


def fit_counts(features: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The model's counts: resources with a feature and label (feature, label, n), and the label prior (label, p)."""
    labelled = features.join(labels, "resource_id")
    pairs = labelled.groupBy("feature", "label").agg(F.count(F.lit(1)).alias("n"))
    prior = labels.groupBy("label").agg(F.count(F.lit(1)).alias("docs"))
    prior = prior.withColumn("p", F.col("docs") / F.sum("docs").over(Window.partitionBy())).select("label", "p")
    return pairs, prior


def predict_all(features: DataFrame, pairs: DataFrame, prior: DataFrame, alphas: tuple[float, ...]) -> DataFrame:
    """Predictions for several smoothing strengths at once, keyed by ``alpha``.

    A feature's label distribution is smoothed to (n(f, y) + alpha p(y)) / (n(f) + alpha), and each feature multiplies a
    label's odds by that distribution over p(y). What is the same for all labels cancels out, so a label's score is
    log p(y) plus log(1 + n(f, y) / (alpha p(y))) for each feature seen with it. One telling feature outweighs many that say
    little; a very large alpha leaves the prior alone. The alphas are a generated column, so one pass scores them all.
    """
    alpha = F.explode(F.array(*[F.lit(float(a)) for a in alphas])).alias("alpha")
    evidence = (
        features.join(pairs, "feature").join(prior, "label")
        .select("resource_id", "label", "n", "p", alpha)
        .groupBy("resource_id", "alpha", "label")
        .agg(F.sum(F.log1p(F.col("n") / (F.col("alpha") * F.col("p")))).alias("a"))
    )
    grid = features.select("resource_id").distinct().select("resource_id", alpha)
    grid = grid.select("*", F.explode(F.array(*[F.lit(x) for x in COST_CENTRES])).alias("label"))
    scored = grid.join(prior, "label", "left").join(evidence, ["resource_id", "alpha", "label"], "left")
    # A label that no training resource has is as unlikely as can be.
    score = F.log(F.coalesce("p", F.lit(1e-12))) + F.coalesce("a", F.lit(0.0))
    each = F.array_sort(F.collect_list(F.struct(score.alias("q"), "label")))
    best = scored.groupBy("resource_id", "alpha").agg(each.alias("_all")).withColumn("_b", F.element_at("_all", -1))
    odds = F.aggregate("_all", F.lit(0.0), lambda total, one: total + F.exp(one["q"] - F.col("_b.q")))
    return best.select("resource_id", "alpha", F.col("_b.label").alias("predicted_cost_centre"), (1 / odds).alias("confidence"))


def predict(features: DataFrame, pairs: DataFrame, prior: DataFrame, alpha: float) -> DataFrame:
    return predict_all(features, pairs, prior, (alpha,)).drop("alpha")


def accuracy(truth: DataFrame, predictions: DataFrame) -> float:
    row = truth.join(predictions, "resource_id", "left").agg(
        F.avg(F.coalesce((F.col("label") == F.col("predicted_cost_centre")), F.lit(False)).cast("double"))
    ).first()
    return float(row[0] or 0.0)


def choose_alpha(features: DataFrame, labels: DataFrame) -> float:
    """Pick the smoothing by accuracy on a fifth of the training resources held out by hash; ties prefer more."""
    inner = F.pmod(F.xxhash64("resource_id", F.lit(7)), F.lit(5)) == 0
    fit, check = labels.where(~inner), labels.where(inner)
    pairs, prior = fit_counts(features, fit)
    targets = features.join(check, "resource_id", "left_semi")
    preds = predict_all(targets, pairs, prior, ALPHAS)
    hits = check.join(preds, "resource_id").groupBy("alpha").agg(
        F.sum((F.col("label") == F.col("predicted_cost_centre")).cast("long")).alias("hits")
    )
    best = hits.orderBy(F.col("hits").desc(), F.col("alpha").desc()).first()
    return float(best["alpha"]) if best is not None else ALPHAS[-1]


def train_and_predict(features: DataFrame, labels: DataFrame, targets: DataFrame) -> DataFrame:
    checkpoint_root(features.sparkSession)
    features = features.checkpoint()
    alpha = choose_alpha(features, labels)
    pairs, prior = fit_counts(features, labels)
    return predict(features.join(targets, "resource_id", "left_semi"), pairs, prior, alpha)


def infer_cost_centres(gcp_stg: DataFrame, export: DataFrame) -> DataFrame:
    """Suggest a cost centre for every resource that is never tagged, trained on every labelled resource."""
    checkpoint_root(gcp_stg.sparkSession)
    labels = resource_labels(gcp_stg).checkpoint()
    feats = resource_features(export)
    train = labels.where("labelled").select("resource_id", "label")
    return train_and_predict(feats, train, labels.where("untagged").select("resource_id"))


def holdout_accuracy(gcp_stg: DataFrame, export: DataFrame) -> tuple[float, float]:
    """(accuracy, majority share) on labelled resources whose id hashes outside the 80% training split."""
    labels = resource_labels(gcp_stg).where("labelled").select("resource_id", "label")
    feats = resource_features(export)
    bucket = F.pmod(F.xxhash64("resource_id"), F.lit(HOLDOUT_BUCKETS))
    train = labels.where(bucket < TRAIN_BUCKETS)
    test = labels.where(bucket >= TRAIN_BUCKETS)
    preds = train_and_predict(feats, train, test.select("resource_id"))
    n = test.count()
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    return accuracy(test, preds), (majority / n) if n else 0.0


def forecast_month_end(spend: DataFrame, day: str | dt.date, trailing_days: int = 28) -> DataFrame:
    """Per cloud and cost centre: spend so far this month, trailing daily run rate and the month-end forecast.

    The run rate is the mean daily total over the ``trailing_days`` up to ``day`` (days without spend count as 0);
    the rest of the month is that rate times the days left.
    """
    d = as_date(day)
    start = d.replace(day=1)
    month_end = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    trail_start = d - dt.timedelta(days=trailing_days - 1)
    lo = min(start, trail_start)
    rows = spend.where((F.col("date") >= F.lit(lo)) & (F.col("date") <= F.lit(d)))
    zero = F.lit(0).cast(SUM_MONEY)
    out = rows.groupBy("cloud_provider", "cost_centre").agg(
        F.coalesce(F.sum(F.when(F.col("date") >= F.lit(start), F.col("total_cost_usd"))), zero).cast(SUM_MONEY).alias("mtd_cost"),
        F.coalesce(F.sum(F.when(F.col("date") >= F.lit(trail_start), F.col("total_cost_usd"))), zero).alias("_trail"),
    )
    days_left = (month_end - d).days
    rate = F.col("_trail").cast("double") / F.lit(float(trailing_days))
    return out.select(
        F.lit(start).alias("month"),
        "cloud_provider",
        "cost_centre",
        "mtd_cost",
        rate.alias("daily_run_rate"),
        F.lit(days_left).alias("days_left"),
        (rate * F.lit(float(days_left))).alias("forecast_rest"),
        (F.col("mtd_cost").cast("double") + rate * F.lit(float(days_left))).alias("forecast_month_total"),
    )


def spend_anomaly_model(spend: DataFrame, threshold: float = 5.0, min_days: int = 8) -> DataFrame:
    """Score each day of each (cloud, cost centre, service) series against its own baseline.

    Fit: per series and weekday, the median total and the median absolute deviation (approximate quantiles,
    mergeable across tasks); a weekday with fewer than ``min_days`` days is judged by all days of its series.
    Score: robust z = 0.6745 × (total − median) / MAD, the MAD being at least a hundredth of the median and one cent, so
    a flat fee that jumps is scored too. Anomalous above ``threshold``.
    """
    series = ["cloud_provider", "cost_centre", "service_name"]
    daily = spend.groupBy("date", *series).agg(F.sum("total_cost_usd").cast("double").alias("total"))
    daily = daily.withColumn("weekday", F.dayofweek("date"))

    def with_baseline(rows: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        median = rows.groupBy(*keys).agg(
            F.percentile_approx("total", 0.5, 1000).alias("median"), F.count(F.lit(1)).alias("days")
        )
        rows = _matched(rows, median, keys, {"median": f"{prefix}_median", "days": f"{prefix}_days"})
        apart = F.abs(F.col("total") - F.col(f"{prefix}_median"))
        mad = rows.groupBy(*keys).agg(F.percentile_approx(apart, 0.5, 1000).alias("mad"))
        return _matched(rows, mad, keys, {"mad": f"{prefix}_mad"})

    scored = with_baseline(with_baseline(daily, [*series, "weekday"], "weekday"), series, "series")
    enough = F.col("weekday_days") >= F.lit(min_days)
    expected, days, mad = (F.when(enough, F.col(f"weekday_{c}")).otherwise(F.col(f"series_{c}")) for c in ("median", "days", "mad"))
    spread = F.greatest(mad, F.abs(expected) / 100, F.lit(0.01))
    z = F.lit(0.6745) * (F.col("total") - expected) / spread
    return scored.select(
        "date",
        *series,
        "total",
        expected.alias("expected"),
        mad.alias("mad"),
        days.cast("long").alias("baseline_days"),
        z.alias("score"),
        (F.coalesce(F.abs(z) > F.lit(threshold), F.lit(False)) & (days >= F.lit(min_days))).alias("is_anomaly"),
    )


def _matched(rows: DataFrame, found: DataFrame, keys: list[str], names: dict[str, str]) -> DataFrame:
    """Add columns of an aggregate over the same keys, NULL keys included."""
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys]
    return rows.alias("r").join(found.alias("f"), same, "left").select("r.*", *[F.col(f"f.{c}").alias(n) for c, n in names.items()])
