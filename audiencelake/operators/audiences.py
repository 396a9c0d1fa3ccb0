"""Audience extension from lifetime profiles: interest clusters and lookalikes.

Both work on a user's *interest tokens*: the sites and keywords present in
any of the user's stored profile rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencelake.session import checkpointed

#: Requests whose lookalikes are searched in one pass over the users.
SEED_BLOCK = 64


def interest_tokens(profiles: DataFrame) -> DataFrame:
    """(dmpId, tokens): distinct 's<site>' and 'k<keyword>' tokens over the user's profile rows."""
    toks = profiles.select(
        "dmpId",
        F.concat(
            F.transform(F.coalesce(F.map_keys("siteIds"), F.array().cast("array<int>")), lambda k: F.concat(F.lit("s"), k.cast("string"))),
            F.transform(F.coalesce(F.map_keys("keywords"), F.array().cast("array<int>")), lambda k: F.concat(F.lit("k"), k.cast("string"))),
        ).alias("t"),
    )
    return toks.select("dmpId", F.explode("t").alias("token")).groupBy("dmpId").agg(F.collect_set("token").alias("tokens"))


def interest_clusters(profiles: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 20) -> DataFrame:
    """(dmpId, cluster): k-means on L2-normalized TF-IDF vectors of interest tokens.

    Vectorizing, weighting and k-means all run as distributed Spark ML stages.
    """
    tokens = checkpointed(interest_tokens(profiles))
    vocabulary = tokens.select(F.explode("tokens")).distinct().count()
    pipeline = Pipeline(
        stages=[
            CountVectorizer(inputCol="tokens", outputCol="tf", binary=True, minDF=1.0, vocabSize=max(vocabulary, 1)),
            IDF(inputCol="tf", outputCol="tfidf"),
            Normalizer(inputCol="tfidf", outputCol="features"),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter),
        ]
    )
    model = pipeline.fit(tokens)
    return model.transform(tokens).select("dmpId", F.col("cluster").cast("int"))


def lookalikes(profiles: DataFrame, seeds: DataFrame, n: int = 100, block: int = SEED_BLOCK) -> DataFrame:
    """(request_id, rank, dmpId, score): for each request the n users most like its ``seeds`` (request_id, dmpId), seeds excluded.

    A seed's profile is, per token, the share of its users who hold it. A user's
    score is the sum of the shares of their tokens divided by the square root of
    their token count, so broad users do not win by volume. Requests are taken in
    blocks: a table of all tokens by the requests of a block goes to every task,
    which keeps the best users of each request. Only these are merged.
    """
    tokens = checkpointed(interest_tokens(profiles))
    seeds = checkpointed(seeds.distinct())
    sizes = sorted(map(tuple, seeds.groupBy("request_id").count().collect()))
    found = profiles.sparkSession.createDataFrame([], "request_id long, dmpId string, score double")
    for k in range(0, len(sizes), block):
        found = found.unionByName(_most_alike(tokens, seeds, sizes[k:k + block], n))
    best = Window.partitionBy("request_id").orderBy(F.desc("score"), "dmpId")
    return found.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= n).select("request_id", "rank", "dmpId", "score")


def _most_alike(tokens: DataFrame, seeds: DataFrame, sizes: list[tuple[int, int]], n: int) -> DataFrame:
    """(request_id, dmpId, score): the n best users of each task for each request of the block."""
    spark = tokens.sparkSession
    requests = np.array([r for r, _ in sizes], np.int64)
    own = seeds.join(F.broadcast(spark.createDataFrame([(r, k) for k, (r, _) in enumerate(sizes)], "request_id long, at int")), "request_id").groupBy("dmpId").agg(F.collect_list("at").alias("seeded"))
    held = tokens.join(own, "dmpId").select(F.explode("tokens").alias("token"), "seeded").select("token", F.explode("seeded").alias("at")).groupBy("token", "at").count().toPandas()
    names, place = np.unique(held["token"].to_numpy(object), return_inverse=True)
    # The last row is for tokens that no seed holds.
    shares = np.zeros((len(names) + 1, len(sizes)), np.float32)
    shares[place, held["at"]] = held["count"] / np.array([c for _, c in sizes])[held["at"]]
    shared = spark.sparkContext.broadcast(({t: k for k, t in enumerate(names)}, shares))

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, shares = shared.value
        best = None
        for batch in batches:
            held = [[number.get(t, -1) for t in tokens] for tokens in batch["tokens"]]
            scores = np.stack([shares[h].sum(axis=0, dtype=np.float64) / len(h) ** 0.5 for h in held])
            for row, seeded in enumerate(batch["seeded"]):
                if seeded is not None:
                    scores[row, seeded] = 0
            row, at = np.nonzero(scores > 0)
            new = pd.DataFrame({"request_id": requests[at], "dmpId": batch["dmpId"].to_numpy(object)[row], "score": scores[row, at]})
            best = new if best is None else pd.concat([best, new])
            best = best.sort_values(["score", "dmpId"], ascending=[False, True]).groupby("request_id").head(n)
        if best is not None:
            yield pd.DataFrame({c: best[c].to_numpy() for c in best.columns})

    return tokens.join(own, "dmpId", "left").mapInPandas(rank, "request_id long, dmpId string, score double")


def lookalike(profiles: DataFrame, seed_users: DataFrame, n: int = 100) -> DataFrame:
    """The n users outside one seed most similar to it: (rank, dmpId, score)."""
    return lookalikes(profiles, seed_users.select(F.lit(0).cast("long").alias("request_id"), "dmpId"), n).drop("request_id")


def segment_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """(request_id, dmpId, change): members (request_id, dmpId) of one state only; 'entered' if of ``now``, 'left' if of ``before``."""
    sides = before.withColumn("side", F.lit(1)).unionByName(now.withColumn("side", F.lit(2))).groupBy("request_id", "dmpId").agg(F.bit_or("side").alias("sides"))
    return sides.where("sides != 3").select("request_id", "dmpId", F.when(F.col("sides") == 2, "entered").otherwise("left").alias("change"))


def segment_insights(profiles: DataFrame, members: DataFrame) -> DataFrame:
    """What members (request_id, dmpId) have more or less often than all users: their sites and keywords with an affinity, 1 meaning as often."""
    keys = lambda kind, column: F.coalesce(F.transform(F.map_keys(column), lambda k: F.struct(F.lit(kind).alias("kind"), k.alias("value"))), F.array())
    held = checkpointed(profiles.select("dmpId", F.explode(F.concat(keys("keyword", "keywords"), keys("site", "siteIds"))).alias("v")).select("dmpId", "v.*").distinct())
    members = checkpointed(members.distinct())
    everyone = profiles.select("dmpId").distinct().count()
    users = held.groupBy("kind", "value").agg(F.count("*").alias("users"))
    sizes = members.groupBy("request_id").agg(F.count("*").alias("size"))
    own = members.join(held, "dmpId").groupBy("request_id", "kind", "value").agg(F.count("*").alias("members"))
    affinity = (F.col("members") / F.col("size")) / (F.col("users") / F.lit(everyone))
    return own.join(users, ["kind", "value"]).join(sizes, "request_id").select("request_id", "kind", "value", "members", "users", affinity.alias("affinity"))
