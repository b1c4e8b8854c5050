"""Lines that repeat across documents stay only where they come first.

The lines seen so far lie in runs: tables of line hashes, bucketed and sorted.
Documents are taken in batches by ascending key.  The line hashes of a batch
are merged against all runs, and those found in none become a run of their own
that also says which document had each line first.  When a level holds enough
runs, they are merged into one run of the next level, so a batch meets few
runs however many came before it.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimfold.session import checkpoint_dir
from dimfold.sources.bucketed import read_bucketed, write_bucketed

LEAST_CHARS = 10
BATCHES = 6
RUNS_PER_LEVEL = 3
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LAST = (1 << 63) - 1  # stands for a NULL key

LINE = ["h1", "h2"]  # 128 bits, so that two different lines never count as one


class LineRuns:
    """Levelled runs of the line hashes seen so far, in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, per_level: int = RUNS_PER_LEVEL):
        self.spark, self.folder, self.per_level = spark, folder, per_level
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.schema = spark.createDataFrame([], "h1 bigint, h2 bigint, first_doc bigint").schema
        self.levels: list[list[str]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [read_bucketed(self.spark, path, self.schema, LINE, self.buckets)
                for level in self.levels for path in level]

    def add(self, lines: DataFrame) -> None:
        """Add the lines (``h1``, ``h2``, ``doc``) that no run has, each with
        the first document of this batch that holds it."""
        new = lines.groupBy(*LINE).agg(F.min("doc").alias("first_doc"))
        for run in self.runs():
            new = new.join(run, LINE, "left_anti")
        self._write(new, 0)

    def _write(self, lines: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}-{uuid.uuid4().hex}"
        write_bucketed(lines.repartition(self.buckets, *LINE), path, LINE, self.buckets)
        self.levels[level].append(path)

    def compact(self) -> None:
        """Merge the runs of every full level into one of the next level."""
        for level, paths in enumerate(self.levels):
            if len(paths) >= self.per_level:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self._write(self.spark.read.schema(self.schema).parquet(*paths), level + 1)
                self.levels[level] = []


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case.  Other
    letters keep their case, which only a text beyond ASCII can tell."""
    bare = F.trim(line, F.lit(BLANKS))
    return F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, UPPER, LOWER))


def dedup_lines(df: DataFrame, text: str = "text", key: str = "doc_id", least_chars: int = LEAST_CHARS,
                batches: int = BATCHES) -> DataFrame:
    """The rows of ``df`` as struct ``doc``, with ``kept`` (the text that is
    left), ``n_lines`` (before) and ``n_dropped``.

    A line whose key has ``least_chars`` characters or more stays only in the
    document with the smallest ``key`` (an integer) that holds it, there with
    its repeats.  A NULL or empty text is one empty line.  Rows of equal key
    count as one document, as do all rows without a key, which come last.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark)}/lines-{uuid.uuid4().hex}"
    doc_key = F.coalesce(F.col(f"doc.`{key}`").cast("bigint"), F.lit(LAST))
    docs = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("doc")).select(
        "doc", doc_key.alias("doc_key"), F.xxhash64(f"doc.`{text}`").alias("text_id"))
    split = F.split(F.coalesce(F.col(f"doc.`{text}`"), F.lit("")), "\n", -1)

    edges = [i / batches for i in range(1, batches)]
    bounds = {int(b) for b in docs.approxQuantile("doc_key", edges, 0.01)} if edges else set()
    batch = sum([(F.col("doc") > b).cast("int") for b in bounds], F.lit(0))
    lines = (docs.select(F.col("doc_key").alias("doc"), "text_id", F.posexplode(split).alias("line", "text"))
             .select("doc", "text_id", "line", line_key(F.col("text")).alias("text"))
             .where(F.length("text") >= least_chars)
             .select(F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"), "doc", "text_id",
                     "line", batch.alias("batch")))
    lines.write.partitionBy("batch").parquet(f"{folder}/all")
    lines = spark.read.schema(lines.schema).parquet(f"{folder}/all")

    runs = LineRuns(spark, f"{folder}/runs")
    for number in range(len(bounds) + 1):
        runs.compact()
        runs.add(lines.where(F.col("batch") == number))
    firsts = reduce(DataFrame.unionByName, runs.runs()).withColumnRenamed("first_doc", "doc")
    dropped = (lines.join(firsts, [*LINE, "doc"], "left_anti")
               .groupBy(F.col("doc").alias("doc_key"), "text_id").agg(F.collect_set("line").alias("dropped")))

    # The text is split below the join: above it, each kept line would split it again.
    rows = (docs.withColumn("lines", split).join(dropped, ["doc_key", "text_id"], "left")
            .withColumn("dropped", F.coalesce("dropped", F.array().cast("array<int>"))))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.when(F.size("dropped") == 0, F.col("doc").getField(text)).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n"))
    return rows.select("doc", F.coalesce(kept, F.lit("")).alias("kept"), F.size("lines").cast("bigint").alias("n_lines"),
                       F.size("dropped").cast("bigint").alias("n_dropped"))
