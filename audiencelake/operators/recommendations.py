"""Sites that a user has not visited but likely would, learned from which sites users visit together.

Every site gets a short vector, such that sites with many visitors in common have
similar ones. These are the leading directions of the user-by-site table, found by
going back and forth between users and sites a few times. Each step is a join and a
sum over (user, site) rows, so no pair of sites is ever written out, and a user with
very many sites costs no more than as many rows.

A user is the weighted sum of their sites, and is compared with all sites, which are
taken in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencelake.session import checkpointed

#: Length of the vectors.
SIZE = 16
ROUNDS = 4
#: Users with the most sites, by whose visits it is quickly seen that two sites share a visitor.
GUIDES = 63
#: Sites that a task compares users with at a time.
SITE_BLOCK = 50_000
#: Scores that a task computes at a time.
CELLS = 4_000_000


def _columns(name: str) -> list[str]:
    return [f"{name}{k}" for k in range(SIZE)]


def _weighted_sums(name: str, of: str) -> list[Column]:
    return [F.sum(F.col("weight") * F.col(b)).alias(a) for a, b in zip(_columns(name), _columns(of), strict=True)]


def weighted_pairs(visits: DataFrame) -> DataFrame:
    """(dmpId, siteId, weight, liked): each site of each user once; users and sites with many visits weigh less. ``liked`` is the root of the site's visitors."""
    pairs = checkpointed(visits.where(F.col("siteId").isNotNull()).select("dmpId", "siteId").distinct())
    users = pairs.groupBy("dmpId").agg(F.count("*").alias("sites"))
    sites = pairs.groupBy("siteId").agg(F.sqrt(F.count("*")).alias("liked"))
    return checkpointed(pairs.join(users, "dmpId").join(sites, "siteId").select("dmpId", "siteId", (F.pow("sites", F.lit(-0.25)) / F.col("liked")).alias("weight"), "liked"))


def site_vectors(pairs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(siteId, v0, v1, ...): the leading directions of the weighted user-by-site table."""
    start = [(F.pmod(F.xxhash64("siteId", F.lit(k)), F.lit(1 << 20)) / (1 << 20) - 0.5).alias(c) for k, c in enumerate(_columns("v"))]
    sites = pairs.select("siteId").distinct().select("siteId", *start)
    for _ in range(rounds):
        users = pairs.join(sites, "siteId").groupBy("dmpId").agg(*_weighted_sums("u", "v"))
        sites = _orthogonal(checkpointed(pairs.join(users, "dmpId").groupBy("siteId").agg(*_weighted_sums("v", "u"))))
    return checkpointed(sites)


def _orthogonal(sites: DataFrame) -> DataFrame:
    """Turn the directions so that they stand at right angles and have length one. Only their products meet on the driver."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((SIZE, SIZE))
        for batch in batches:
            total += batch.to_numpy().T @ batch.to_numpy()
        yield pd.DataFrame({"at": np.arange(SIZE**2), "product": total.ravel()})

    names, found = _columns("v"), np.zeros(SIZE**2)
    for at, product in sites.select(*names).mapInPandas(products, "at int, product double").groupBy("at").agg(F.sum("product")).collect():
        found[at] = product
    lengths, turned = np.linalg.eigh(found.reshape(SIZE, SIZE))
    # Tables with few users or sites have fewer directions; the others stay empty.
    new = turned * np.where(lengths > 1e-9 * max(lengths.max(), 1e-30), 1 / np.sqrt(np.maximum(lengths, 1e-30)), 0.0)

    def turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat([batch[["siteId"]], pd.DataFrame(batch[names].to_numpy() @ new, columns=names, index=batch.index)], axis=1)

    return sites.mapInPandas(turn, sites.schema)


def _guided(pairs: DataFrame, guides: int) -> DataFrame:
    """(siteId, guides): a bit for each of the users with the most sites who has visited the site."""
    widest = pairs.groupBy("dmpId").agg(F.count("*").alias("sites")).orderBy(F.desc("sites"), "dmpId").limit(guides)
    bits = widest.select("dmpId", F.expr("shiftleft(1L, row_number() OVER (ORDER BY sites DESC, dmpId) - 1)").alias("bit"))
    return pairs.join(F.broadcast(bits), "dmpId").groupBy("siteId").agg(F.bit_or("bit").alias("guides"))


def _best_of_block(users: DataFrame, sites: pd.DataFrame, n: int) -> DataFrame:
    """(dmpId, siteId, score): the n best new sites of the block for each user, among those that surely share a visitor with a site of theirs."""
    sites = sites.sort_values("siteId", ignore_index=True)
    shared = users.sparkSession.sparkContext.broadcast((
        sites["siteId"].to_numpy(), sites["guides"].to_numpy(), (sites[_columns("v")].to_numpy() * sites[["liked"]].to_numpy()).T.astype(np.float32)))

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, guides, vectors = shared.value
        rows, most = max(CELLS // len(ids), 1), min(n, len(ids))
        for batch in batches:
            for part in (batch.iloc[k:k + rows] for k in range(0, len(batch), rows)):
                scores = part[_columns("u")].to_numpy(np.float32) @ vectors
                scores[(part["guides"].to_numpy()[:, None] & guides) == 0] = -np.inf
                for row, visited in enumerate(part["sites"]):
                    at = np.searchsorted(ids, visited)
                    at[at == len(ids)] = 0
                    scores[row, at[ids[at] == visited]] = -np.inf
                best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
                found = np.take_along_axis(scores, best, axis=1)
                row, place = np.nonzero(np.isfinite(found))
                yield pd.DataFrame({"dmpId": part["dmpId"].to_numpy()[row], "siteId": ids[best[row, place]], "score": found[row, place].astype(np.float64)})

    return users.mapInPandas(rank, "dmpId string, siteId int, score double")


def recommend_sites(visits: DataFrame, n: int = 10, guides: int = GUIDES, site_block: int = SITE_BLOCK) -> DataFrame:
    """(dmpId, rank, siteId, score): up to ``n`` sites per user that they have not visited, best first.

    Every site shares a visitor with a site of the user. For nearly all users the
    sites of a few users with very many sites tell so at once. Users for whom that
    gives fewer than ``n`` sites are looked up exactly, through the visitors of
    their sites, and get all there are if these are fewer. Users without any site
    have no rows. Ties go to the lowest site id.
    """
    pairs = weighted_pairs(visits)
    sites = checkpointed(site_vectors(pairs).join(_guided(pairs, guides), "siteId", "left").join(pairs.groupBy("siteId").agg(F.first("liked").alias("liked")), "siteId").fillna(0, ["guides"]))
    users = checkpointed(pairs.drop("liked").join(sites.drop("liked"), "siteId").groupBy("dmpId").agg(F.collect_list("siteId").alias("sites"), F.bit_or("guides").alias("guides"), *_weighted_sums("u", "v")))

    blocks = -(-sites.count() // site_block)
    found = pairs.sparkSession.createDataFrame([], "dmpId string, siteId int, score double")
    for block in range(blocks):
        found = found.unionByName(_best_of_block(users, sites.where(F.pmod(F.xxhash64("siteId"), F.lit(blocks)) == block).toPandas(), n))
    found = checkpointed(found)

    short = users.select("dmpId").join(found.groupBy("dmpId").agg(F.count("*").alias("rows")).where(F.col("rows") >= n), "dmpId", "left_anti")
    visited = pairs.select("dmpId", "siteId")
    own = checkpointed(visited.join(short, "dmpId", "left_semi"))
    # Fellow visitors first, each once for a user, then the sites of these.
    fellows = own.join(visited.withColumnRenamed("dmpId", "fellow"), "siteId").select("dmpId", "fellow").distinct()
    near = fellows.join(visited.withColumnRenamed("dmpId", "fellow"), "fellow").select("dmpId", "siteId").distinct().join(own, ["dmpId", "siteId"], "left_anti")
    score = sum((F.col(u) * F.col(v) for u, v in zip(_columns("u"), _columns("v"), strict=True)), F.lit(0.0)) * F.col("liked")
    exact = near.join(users.drop("guides", "sites"), "dmpId").join(sites.drop("guides"), "siteId").select("dmpId", "siteId", score.alias("score"))

    best = Window.partitionBy("dmpId").orderBy(F.desc("score"), "siteId")
    ranked = found.join(short, "dmpId", "left_anti").unionByName(exact).withColumn("rank", F.row_number().over(best).cast("int"))
    return ranked.where(F.col("rank") <= n).select("dmpId", "rank", "siteId", "score")
