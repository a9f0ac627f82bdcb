"""From raw documents to a tokenized training stream, in five stages.

Rejects junk, drops lines that many documents share, keeps one document of
each group of near duplicates, orders the rest so that every stretch holds
the sources at their target weights, and encodes the texts.  Each stage takes
(spark, documents, data set folder) and returns a table, which is saved and
read again for the next; all but the last return the documents' columns.

Every stage takes a NULL text for an empty one, keeps columns that it does not
know, and returns an empty table for an empty one.  Where one document comes in
several rows, the stages keep them all up to the near duplicates, where one row
stays.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")      # spark.checkpoint.dir names shared storage
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citysense.llm.line_dedup import without_common_lines
from citysense.llm.mixing import mix_sources
from citysense.llm.quality import judge_quality
from citysense.llm.shingle_join import near_duplicates
from citysense.llm.tables import read_documents
from citysense.llm.word_bpe import encode_texts, read_vocabulary
from citysense.operators.joins import broadcast_each_if_small
from citysense.sources.scratch import new_output_path, own_folder, remove_own_folder, temporary_outputs


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return judge_quality(docs).where("kept").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share; `n_chars` follows the text."""
    return without_common_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group, in one row; rows without an id all stay."""
    others = near_duplicates(docs).where("component_id != doc_id").select("doc_id").checkpoint()
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    # Lists of ids, small beside the texts: where they fit, the texts stay in place.
    others, repeated = broadcast_each_if_small(others, repeated)
    single = docs.join(others, "doc_id", "left_anti").join(repeated, "doc_id", "left_anti")
    one_row = docs.join(repeated, "doc_id", "left_semi").join(others, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return single.unionByName(one_row).select(docs.columns)


def order_by_source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, saved in training order: each source is spread over the stream at its target weight."""
    return mix_sources(docs).repartitionByRange("position").sortWithinPartitions("position").select(docs.columns)


def encode_stream(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids of every document, their number, and the text as decoded from them, in training order.

    `position` counts the documents in the order of the saved files that `docs` reads and of the rows in them; Spark
    itself reads large files first.  A column of the documents named like a result is replaced.
    """
    rows = docs.select("*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    # One row per file.
    order = Window.orderBy(F.regexp_extract("__file", r"part-(\d+)", 1).try_cast("long"), "__file")
    files = rows.groupBy("__file").agg(F.count("*").alias("__rows")).select(
        "__file", (F.sum("__rows").over(order) - F.col("__rows")).alias("__before"))
    placed = rows.join(F.broadcast(files), "__file").withColumn("__position", F.col("__before") + F.col("__row"))
    kept = [c for c in docs.columns if c.lower() != "position"]
    ordered = placed.select(*kept, "__position").withColumnRenamed("__position", "position").repartitionByRange("position").sortWithinPartitions("position")
    return encode_texts(ordered, read_vocabulary(), decoded="decoded").drop("text", "n_chars")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mixing", order_by_source_weights),
    ("word BPE", encode_stream),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data set folder; of the saved stages, only the last stays."""
    docs, before = read_documents(spark, sf_dir), None
    for name, stage in STAGES:
        path = own_folder(new_output_path(spark, name.replace(" ", "-")))
        with temporary_outputs(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            remove_own_folder(spark, before)
        before = path
    return docs
