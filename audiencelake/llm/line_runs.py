"""Line deduplication over levelled, sorted runs of line hashes.

Every batch of documents is reduced to a sorted run: one row per line hash with
the number of documents that hold the line and the largest id among them. A new
batch is merge-joined against the runs so far, and lines that are already known
to repeat are left out of the run that it adds. When a level is full, its runs
are merged into one run of the next level. The merged runs decide which lines
go, so a later batch costs its own lines, not those of the whole corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelake.llm.common import WHITE, ascii_lower, read_table, written

#: Shorter lines repeat by chance and always stay.
MIN_CHARS = 20
#: A line found in fewer documents stays everywhere.
MIN_DOCS = 3
#: Stands in for a NULL id, below every other.
NO_ID = -(2**63)


class LineRuns:
    """The runs by level. ``fan_in`` runs of one level are merged into one of the next."""

    def __init__(self, min_docs: int = MIN_DOCS, fan_in: int = 3):
        self.min_docs, self.fan_in = min_docs, fan_in
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (hash, id) rows, one for each line of a document."""
        batch = lines.groupBy("hash").agg(F.count("*").alias("docs"), F.max("id").alias("last"))
        if known := self._runs():
            # A settled line needs no further count, unless this batch holds a larger id.
            settled = self._merged(known).where(F.col("docs") >= self.min_docs).select(F.col("hash").alias("_hash"), F.col("last").alias("_last"))
            batch = batch.join(settled, (F.col("hash") == F.col("_hash")) & (F.col("last") <= F.col("_last")), "left_anti")
        self._put(0, batch)

    def repeated(self) -> DataFrame:
        """(hash, last) of every line found in ``min_docs`` documents or more."""
        return self._merged(self._runs()).where(F.col("docs") >= self.min_docs).select("hash", "last")

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(written(run.sortWithinPartitions("hash"), "line-runs"))
        if len(self.levels[level]) == self.fan_in:
            full, self.levels[level] = self.levels[level], []
            self._put(level + 1, self._merged(full))

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy("hash").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without outer white space, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(WHITE)))


def drop_repeated_lines(df: DataFrame, id_col: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, batches: int = 4) -> DataFrame:
    """Drop lines that many documents hold, except in the document with the largest id.

    Returns ``df`` with the shortened text in ``text`` and the new columns
    ``n_lines`` (before) and ``n_dropped``. NULL text is one empty line. A NULL
    id counts as smaller than any other. Rows of one id with different texts
    count as separate holders of a line, but keep or lose it together. The ids
    must be integers.
    """
    own = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    whole = F.coalesce(F.col(text), F.lit(""))
    keyed = df.select(own.alias("id"), F.xxhash64(whole).alias("text_hash"), F.transform(F.split(whole, "\n"), line_key).alias("keys"))
    lines = keyed.select("id", "text_hash", F.posexplode("keys").alias("at", "key")).where(F.length("key") >= min_chars)
    lines = written(lines.select("id", "text_hash", "at", F.unhex(F.md5("key")).alias("hash"), F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int").alias("batch")), "lines")

    runs = LineRuns(min_docs)
    for batch in range(batches):
        # A line counts once for each text that holds it.
        runs.add(lines.where(F.col("batch") == batch).select("hash", "id", "text_hash").distinct())
    dropped = (
        lines.join(runs.repeated(), "hash").where(F.col("id") < F.col("last"))
        .groupBy("id", "text_hash").agg(F.collect_set("at").alias("_dropped"))
        .withColumnsRenamed({"id": "_id", "text_hash": "_text_hash"})
    )
    # The caller's columns travel as one, so that none of their names can clash.
    rest = [c for c in df.columns if c != text]
    split = df.select(own.alias("own"), F.xxhash64(whole).alias("own_hash"), F.split(whole, "\n").alias("lines"), F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row"))
    joined = split.join(dropped, (F.col("own") == F.col("_id")) & (F.col("own_hash") == F.col("_text_hash")), "left")
    gone = F.coalesce("_dropped", F.array().cast("array<int>"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), gone)
    kept = F.when(F.col("_dropped").isNull(), F.array_join("lines", "\n")).otherwise(F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n"))
    columns = [kept.alias(text) if c == text else F.col("row").getField(c).alias(c) for c in df.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*columns, F.size("lines").cast("long").alias("n_lines"), F.size(gone).cast("long").alias("n_dropped"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines before, how many went, and a digest of the text that stays."""
    out = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
