"""From raw documents to shuffled training shards.

Every stage takes (spark, docs, tables folder) and returns a DataFrame. Stages
keep all further columns of the documents, whatever their names, and an empty
table stays empty. ``run``
writes each result as Parquet under the shared folder and reads it back for the
next stage, so that a failure never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm import decontamination, jobs, language_id, mixing, near_dedup, sharding
from estatelake.session import apply_job_conf, run_dir
from estatelake.sources.tables import read_table

# Least share of a text's words that its language must know, however many languages are learned.
# Unseen prose has 0.65 and more, random letters and prose of other languages under 0.2.
LEAST_KNOWN_SHARE = 0.5


def packed(docs: DataFrame, *read: str) -> DataFrame:
    """The columns that an operator reads, and the others in one, where no name of the operator's own can clash."""
    return docs.select(*read, F.struct(F.lit(None).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c not in read]).alias("_others"))


def unpacked(rows: DataFrame, docs: DataFrame, *read: str) -> DataFrame:
    """The rows of ``packed`` with the columns of ``docs`` again."""
    return rows.select(*[F.col(c) if c in read else F.col(f"_others.`{c}`") for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop texts without letters (null and empty ones too) and those that no learned language explains."""
    apply_job_conf(spark)
    told = language_id.predict(packed(docs, "text"), language_id.fit(docs), known=True)
    return told.filter((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("known") >= LEAST_KNOWN_SHARE)).transform(unpacked, docs, "text")


def without_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of exact and near copies. Texts without words are copies of nothing."""
    apply_job_conf(spark)
    return near_dedup.drop_copies(docs).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut benchmark passages from the texts; drop documents that consist mostly of them. Null texts stay null."""
    cut = decontamination.decontaminate(packed(docs, "text"), read_table(spark, tables, "benchmark"))
    clean = unpacked(cut, docs, "text")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights. Documents without words have no copies."""
    sized = packed(docs, "doc_id", "source").withColumn("words", jobs.size_in_words(F.col("_others.text")))
    mixed = mixing.mix(sized, F.col("words"), jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE, jobs.MOST_COPIES)
    return unpacked(mixing.emit_copies(mixed), docs, "doc_id", "source")


def shuffled_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Deal the documents into shuffled shards, adding ``shard`` and ``slot`` (columns of these names are replaced)."""
    apply_job_conf(spark)
    return sharding.write_shards(docs, run_dir(spark, "shards"), jobs.SHARDS)


STAGES = [
    ("language", known_language),
    ("near copies", without_copies),
    ("benchmarks", without_benchmarks),
    ("mix", mixed_sources),
    ("shards", shuffled_shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        folder = run_dir(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
