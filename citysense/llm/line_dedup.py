"""Line de-duplication: drop lines that many documents share, from every document.

The index of line keys is kept as sorted runs on shared storage, in levels,
as log-structured stores do.  Each batch of documents counts its own keys,
anti-joins them with the keys already known to be common (they need no more
counting) and adds the rest as a new run of the lowest level.  When a level
holds `fan_out` runs they are merged into one run of the next level, so a key
is rewritten only a logarithmic number of times however many batches arrive.

A key is the 64-bit hash of a line's trimmed, lower-cased text.  Only hashes
are grouped and joined; texts are moved once, to meet their own dropped keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.llm.tables import WHITE_SPACE, lower_ascii, read_documents, text_or_empty
from citysense.sources.scratch import new_output_path

MIN_DOCUMENTS = 10
MIN_KEY_CHARS = 1
FAN_OUT = 4
LOAD_BATCHES = 2


def split_lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_keys(lines: Column) -> Column:
    """Hash of each line, trimmed and lower-cased."""
    return F.transform(lines, lambda x: F.xxhash64(lower_ascii(F.btrim(x, F.lit(WHITE_SPACE)))))


def distinct_keys(text: Column, min_chars: int) -> Column:
    """The keys of a text's lines, each once, without those of lines too short to count."""
    long_enough = lambda x: F.length(F.btrim(x, F.lit(WHITE_SPACE))) >= min_chars
    return F.array_distinct(line_keys(F.filter(split_lines(text), long_enough)))


class LineRuns:
    """Levelled sorted runs of line keys, with the number of documents that hold each key.

    `common` holds keys found in `min_documents` documents or more, `levels` the runs still counting.
    """

    def __init__(self, spark: SparkSession, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_KEY_CHARS,
                 fan_out: int = FAN_OUT):
        self.spark, self.folder = spark, new_output_path(spark, "line-runs")
        self.min_documents, self.min_chars, self.fan_out = min_documents, min_chars, fan_out
        self.levels: list[list[str]] = [[]]
        self.common: list[str] = []
        self.written = 0

    def _write(self, counts: DataFrame) -> str:
        path = f"{self.folder}/run-{self.written}"
        self.written += 1
        counts.sortWithinPartitions("key").write.parquet(path)
        return path

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("key bigint, documents bigint").parquet(*paths)

    @staticmethod
    def _merged(runs: DataFrame) -> DataFrame:
        return runs.groupBy("key").agg(F.sum("documents").alias("documents"))

    def common_keys(self) -> DataFrame:
        """Keys found in `min_documents` documents or more so far, each once."""
        return self._read(self.common).select("key")

    def add(self, batch: DataFrame, text: str = "text") -> None:
        """Count the lines of a batch of documents, each row one document, and add them as a run."""
        keys = distinct_keys(text_or_empty(text), self.min_chars)
        counts = batch.select(F.explode(keys).alias("key")).groupBy("key").agg(F.count("*").alias("documents"))
        if self.common:
            counts = counts.join(self.common_keys(), "key", "left_anti")
        self.levels[0].append(self._write(counts))
        counting = self._read([path for level in self.levels for path in level])
        fresh = self._merged(counting).where(F.col("documents") >= self.min_documents)
        if self.common:
            fresh = fresh.join(self.common_keys(), "key", "left_anti")
        self.common.append(self._write(fresh))
        self._compact()

    def _compact(self) -> None:
        """Merge every full level into one run of the next; keys that became common leave the counting runs."""
        for n in range(len(self.levels)):
            if len(self.levels[n]) >= self.fan_out:
                merged = self._merged(self._read(self.levels[n])).join(self.common_keys(), "key", "left_anti")
                if n + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[n + 1].append(self._write(merged))
                self.levels[n] = []


def drop_common_lines(docs: DataFrame, runs: LineRuns, text: str = "text") -> DataFrame:
    """`docs` without the lines whose key is common in `runs`; adds `n_lines` (before) and `n_dropped`.

    The other lines stay in order, joined by line feeds.  A NULL or empty text is one empty line and comes back
    empty.  Every row is kept, repeated ones and NULL ids too; an empty table gives an empty result.  Input columns
    named `n_lines` or `n_dropped` are replaced.
    """
    # Whether a line goes depends on its key alone, so rows that share `own` by chance do each other no harm.
    own = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns if c == text or c.endswith("id")])
    found = (
        docs.select(own.alias("own"), F.explode(distinct_keys(text_or_empty(text), runs.min_chars)).alias("key"))
        .join(runs.common_keys(), "key", "left_semi")
        .groupBy("own").agg(F.collect_set("key").alias("gone"))
    )
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), own.alias("own"))
    lines = split_lines(F.coalesce(F.col("row").getField(text), F.lit("")))
    met = rows.join(found, "own", "left").select(
        "row", "gone", lines.alias("lines"), F.when(F.col("gone").isNotNull(), line_keys(lines)).alias("keys"))
    stays = lambda x, i: ~F.array_contains("gone", F.get("keys", i))
    cut = met.select(
        "row", F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("gone").isNull(), F.col("lines")).otherwise(F.filter("lines", stays)).alias("kept"))
    result = cut.select("row.*", F.array_join("kept", "\n").alias("__kept"), F.col("n_lines").alias("__lines"),
                        (F.col("n_lines") - F.size("kept")).alias("__dropped"))
    named = {text: F.col("__kept"), "n_lines": F.col("__lines"), "n_dropped": F.col("__dropped")}
    kept = [named.pop(c).alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns
            if c == text or c.lower() not in ("n_lines", "n_dropped")]
    return result.select(*kept, *[value.alias(name) for name, value in named.items()])


def without_common_lines(docs: DataFrame, batches: int = LOAD_BATCHES, text: str = "text") -> DataFrame:
    """Index all of `docs` in `batches` loads, then drop the lines common among them."""
    runs = LineRuns(docs.sparkSession)
    for n in range(batches):
        runs.add(docs.where(F.pmod(F.xxhash64(F.col(text)), F.lit(batches)) == n), text)
    return drop_common_lines(docs, runs, text)


def dedup_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines before and dropped, and the digest of the remaining text, per document."""
    cleaned = without_common_lines(read_documents(spark, root).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
