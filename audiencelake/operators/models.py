"""Attribute inference from browsing: who is likely male or female, or in which birth-year band.

The model is multinomial Naive Bayes over a user's sites and keywords, built
from plain aggregations so it trains and scores as ordinary Spark stages:

* features are (kind, id) pairs with the number of the user's visits carrying
  them, stored as one row per user with the user's label, so that neither
  training nor scoring joins or shuffles them;
* users are split into ``folds`` by a hash of their id; per (feature, label,
  fold) the feature counts are summed once, and the model used for fold f is
  the total minus fold f's own counts. Every user with a label is therefore
  scored by a model that never saw that label (cross-fitting), and users
  without a label are scored by the same fold models;
* the per-fold model has one row per (feature, fold), bounded by the site and
  keyword domains times the number of folds, and is broadcast after a size
  check; scoring is a hash join on (feature, fold) and a sum per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelake.functions.sizing import broadcast_if_small, dealt
from audiencelake.operators.analytics import visit_keywords
from audiencelake.operators.profiles import VISITS_PER_TASK
from audiencelake.session import checkpointed, run_dir

SITE = 0
KEYWORD = 1


def user_features(visits: DataFrame) -> DataFrame:
    """(dmpId, features): per user an array of (kind, id, cnt), the visits carrying each site and each keyword."""
    dealt_visits = dealt(visits.select("dmpId", "siteId", "keywords"), ["dmpId"], VISITS_PER_TASK)
    # The site comes first; plain ids take far less time to list than (kind, id) pairs.
    ids = dealt_visits.select("dmpId", F.posexplode(F.concat(F.array("siteId"), visit_keywords(visits))).alias("place", "id"))
    kind = F.when(F.col("place") == 0, F.lit(SITE)).otherwise(F.lit(KEYWORD)).alias("kind")
    counts = ids.select("dmpId", kind, "id").groupBy("dmpId", "kind", "id").agg(F.count(F.lit(1)).alias("cnt"))
    # A visit without a site has a row too, so that no user is lost.
    return counts.groupBy("dmpId").agg(F.collect_list(F.when(F.col("id").isNotNull(), F.struct("kind", "id", "cnt"))).alias("features"))


def labelled_users(visits: DataFrame, labels: DataFrame) -> DataFrame:
    """(dmpId, features, label) for every user of ``visits``, stored once, as training and scoring read it several times."""
    path = run_dir(visits.sparkSession, "labelled_users")
    user_features(visits).join(labels, "dmpId", "left").write.parquet(path)
    return visits.sparkSession.read.parquet(path)


def fold_of(user: Column, folds: int) -> Column:
    return F.pmod(F.xxhash64(user), F.lit(folds)).cast("int")


def naive_bayes_cross_fit(users: DataFrame, classes: list[int], folds: int = 5, alpha: float = 1.0, broadcast_rows: int = 5_000_000) -> DataFrame:
    """Per user the label and, for every class c, the log prior ``lp<c>`` and log likelihood ``ll<c>``
    under the model of the user's fold.

    ``users``: one row (dmpId, features, label) per user; the label is NULL where it is not known.
    """
    users = users.withColumn("fold", fold_of(F.col("dmpId"), folds))
    labeled = users.where(F.col("label").isNotNull())
    # Class counts per fold, then the priors of each fold's complement.
    prior_f = checkpointed(labeled.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n")))
    # Feature counts per (feature, label, fold): bounded by the site and keyword domains.
    fc = checkpointed(labeled.select("label", "fold", F.inline("features")).groupBy("kind", "id", "label", "fold").agg(F.sum("cnt").alias("c")))
    all_folds = F.array(*[F.lit(i) for i in range(folds)])
    # For every feature, label and fold f: counts of all other folds.
    total = fc.groupBy("kind", "id", "label").agg(F.sum("c").alias("t"), F.map_from_entries(F.collect_list(F.struct("fold", "c"))).alias("by_fold"))
    comp = total.select(
        "kind", "id", "label", F.explode(all_folds).alias("fold"), "t", "by_fold"
    ).select("kind", "id", "label", "fold", (F.col("t") - F.coalesce(F.element_at("by_fold", F.col("fold")), F.lit(0))).alias("c"))
    # Per (label, fold): total feature mass of the complement, and the vocabulary size.
    mass = comp.groupBy("label", "fold").agg(F.sum("c").alias("m"))
    vocab = users.select(F.inline("features")).select("kind", "id").distinct().count()
    prior_t = prior_f.groupBy("label").agg(F.sum("n").alias("nt"))
    priors = (
        prior_t.select("label", F.explode(all_folds).alias("fold"), "nt")
        .join(prior_f, ["label", "fold"], "left")
        .select("label", "fold", (F.col("nt") - F.coalesce(F.col("n"), F.lit(0))).alias("n"))
    )
    n_all = priors.groupBy("fold").agg(F.sum("n").alias("n_all"))
    logprior = priors.join(n_all, "fold").join(mass, ["label", "fold"], "left").select(
        "label",
        "fold",
        (F.log(F.col("n") + F.lit(alpha)) - F.log(F.col("n_all") + F.lit(alpha * len(classes)))).alias("lp"),
        (F.coalesce(F.col("m"), F.lit(0)) + F.lit(alpha * vocab)).alias("denom"),
    )
    lp_b = broadcast_if_small(logprior, 10_000)
    weights = comp.join(lp_b, ["label", "fold"]).select(
        "kind", "id", "fold", "label", (F.log(F.col("c") + F.lit(alpha)) - F.log("denom")).alias("w")
    )
    model = weights.groupBy("kind", "id", "fold").pivot("label", classes).agg(F.first("w"))
    model_b = broadcast_if_small(model, broadcast_rows)
    # A feature never seen with a label in the training folds gets the smoothing weight (u* terms below).
    uf = users.select("dmpId", "fold", "label", F.inline_outer("features")).join(model_b, ["kind", "id", "fold"], "left")
    base = uf.groupBy("dmpId", "fold", "label").agg(
        *[F.sum(F.col("cnt") * F.col(str(c))).alias(f"s{c}") for c in classes],
        *[F.sum(F.when(F.col(str(c)).isNull(), F.col("cnt")).otherwise(F.lit(0))).alias(f"u{c}") for c in classes],
    )
    cols = []
    for c in classes:
        lp = logprior.where(F.col("label") == c).select("fold", F.col("lp").alias(f"lp{c}"), F.col("denom").alias(f"d{c}"))
        base = base.join(F.broadcast(lp), "fold", "left")
        ll = F.coalesce(F.col(f"s{c}"), F.lit(0.0)) + F.coalesce(F.col(f"u{c}"), F.lit(0)) * (F.log(F.lit(alpha)) - F.log(F.col(f"d{c}")))
        cols += [F.col(f"lp{c}"), ll.alias(f"ll{c}")]
    return base.select("dmpId", base["label"], *cols)


def predict(scores: DataFrame, classes: list[int], weight: float = 1.0) -> Column:
    """The class maximizing log prior + weight * log likelihood (ties to the first class)."""
    def score(c: int) -> Column:
        return F.col(f"lp{c}") + F.lit(weight) * F.col(f"ll{c}")

    best, pred = score(classes[0]), F.lit(classes[0])
    for c in classes[1:]:
        pred = F.when(score(c) > best, F.lit(c)).otherwise(pred)
        best = F.greatest(best, score(c))
    return pred.cast("int")


def majority(visits: DataFrame, value: Column, classes: list[int]) -> DataFrame:
    """(dmpId, label): the class that ``value`` has on most of the user's visits, NULL when none or tied."""
    counts = [F.col(f"n{c}") for c in classes]
    per_user = visits.select("dmpId", value.alias("value")).groupBy("dmpId").agg(
        *[F.count(F.when(F.col("value") == c, F.lit(1))).alias(f"n{c}") for c in classes]
    )
    most = F.greatest(*counts)
    leaders = F.array_compact(F.array(*[F.when((n == most) & (n > 0), F.lit(c)) for c, n in zip(classes, counts)]))
    return per_user.select("dmpId", F.when(F.size(leaders) == 1, F.get(leaders, F.lit(0))).cast("int").alias("label"))


def majority_gender(visits: DataFrame) -> DataFrame:
    """(dmpId, known_gender): the gender (1 or 2) on most of the user's visits, NULL when none or tied."""
    return majority(visits, F.col("gender"), [1, 2]).withColumnRenamed("label", "known_gender")


def gender_inference(visits: DataFrame, folds: int = 5) -> DataFrame:
    """(dmpId, predicted_gender, known_gender) for every user of ``visits``."""
    users = labelled_users(visits, majority_gender(visits).withColumnRenamed("known_gender", "label"))
    scores = naive_bayes_cross_fit(users, [1, 2], folds)
    return scores.select("dmpId", predict(scores, [1, 2]).alias("predicted_gender"), F.col("label").alias("known_gender"))


# Birth-year codes 1..199 grouped into bands of this many codes; other values
# (for example a full year written instead of a code) are not a stated code.
YOB_BAND_WIDTH = 20
YOB_MIN, YOB_MAX = 1, 199


def yob_band(yob: Column) -> Column:
    """Band number 0.. of a birth-year code, NULL outside the code range."""
    return F.when(yob.between(YOB_MIN, YOB_MAX), F.floor((yob - F.lit(YOB_MIN)) / YOB_BAND_WIDTH).cast("int"))


def band_label(band: Column) -> Column:
    lo = band * YOB_BAND_WIDTH + F.lit(YOB_MIN)
    hi = F.least(lo + F.lit(YOB_BAND_WIDTH - 1), F.lit(YOB_MAX))
    return F.when(band.isNotNull(), F.concat(lo.cast("string"), F.lit("-"), hi.cast("string")))


def yob_inference(visits: DataFrame, folds: int = 5) -> DataFrame:
    """(dmpId, predicted_band, known_band) for every user of ``visits``.

    known_band is the band holding most of the user's visits with a stated
    code (NULL when none or tied); predictions are cross-fitted, so users with
    a stated code are scored by models that never saw it, and users without one
    get a band from their sites and keywords. predicted_band is NULL for all
    users when sites and keywords tell nothing about birth years.
    """
    classes = list(range((YOB_MAX - YOB_MIN) // YOB_BAND_WIDTH + 1))
    known = majority(visits, yob_band(F.col("yob")), classes)
    scores = checkpointed(naive_bayes_cross_fit(labelled_users(visits, known), classes, folds))
    weight = best_likelihood_weight(scores, classes)
    predicted = F.when(F.lit(weight > 0), predict(scores, classes, weight))
    return scores.select("dmpId", band_label(predicted).alias("predicted_band"), band_label(F.col("label")).alias("known_band"))


LIKELIHOOD_WEIGHTS = (0.0, 0.003, 0.01, 0.03, 0.1, 0.3, 1.0)


def best_likelihood_weight(scores: DataFrame, classes: list[int], weights=LIKELIHOOD_WEIGHTS) -> float:
    """The likelihood weight with the best cross-fitted accuracy on labeled users.

    It is 0, which always guesses the most common class, unless another weight
    is better by two standard errors. All weights are scored in one aggregation;
    only their accuracies return to the driver.
    """
    j = scores.where(F.col("label").isNotNull())
    acc = j.agg(F.count("*").alias("n"), *[F.avg((predict(j, classes, w) == F.col("label")).cast("double")).alias(f"w{i}") for i, w in enumerate(weights)]).first()
    if not acc["n"]:
        return 0.0
    best, guess = max(range(len(weights)), key=lambda i: (acc[f"w{i}"], -i)), acc[f"w{weights.index(0.0)}"]
    return weights[best] if acc[f"w{best}"] > guess + 2 * (guess * (1 - guess) / acc["n"]) ** 0.5 else 0.0
