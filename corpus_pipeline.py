"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. All but the last
return the columns of the documents; :func:`run` writes each stage's result to
the shared folder and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm import tables
from edgewise.llm.decontamination import contaminated_documents
from edgewise.llm.packing import pack_documents
from edgewise.llm.repeats import remove_repeats
from edgewise.llm.simhash import near_duplicates
from edgewise.llm.tokens import tokenizer_file
from edgewise.llm.toxicity import HOLD_OUT_FOLDS, fold, learn_toxicity, text_evidence
from edgewise.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents whose toxicity score is 0.5 or more."""
    model = learn_toxicity(docs, tables.read(spark, root, "labels"), fold("doc_id", HOLD_OUT_FOLDS) != 0)
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_id"))
    scored = rows.join(text_evidence(docs, model), "text_id", "left")
    return scored.where(model.score(F.col("evidence")) < 0.5).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    others = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document holds; every document stays, if only with an empty text.

    A cut inside a character removes the whole character.
    """
    cut = remove_repeats(docs)
    text = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    changed = {"text": text, "n_chars": F.length(text)}
    own = {f.name: F.col("row")[f.name] for f in docs.schema.fields}
    return cut.select(*[
        (F.when(F.col("n_removed") > 0, changed[f.name].cast(f.dataType)).otherwise(own[f.name]) if f.name in changed else own[f.name])
        .alias(f.name)
        for f in docs.schema.fields
    ])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    leaks = contaminated_documents(docs, tables.read(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens, one row for each piece of a document."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in the folder ``root``."""
    docs = tables.read(spark, root, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
