"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept and the
folder of the other tables.  Its result is written as Parquet and read again as
the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.llm.decontaminate import find_contamination
from starforge.llm.language import UNKNOWN, identify_languages, train_languages
from starforge.llm.near_duplicates import near_duplicates
from starforge.llm.packing import pack_documents
from starforge.llm.shared_lines import remove_shared_lines
from starforge.llm.tokens import tokenizer_path
from starforge.session import scratch_dir
from starforge.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in some language; null texts and texts without letters go."""
    found = identify_languages(docs, train_languages(docs))
    return found.where(f"lang_pred <> '{UNKNOWN}'").select(*docs.columns)


def cut_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that many sites share; those made of nothing else go."""
    cut = remove_shared_lines(docs)
    return cut.where("n_removed = 0 OR trim(text) <> ''").selectExpr(
        *[f"CAST(char_length(text) AS BIGINT) AS {c}" if c == "n_chars" else c for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates; documents without an id all stay."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return spark.sql("SELECT d.* FROM {d} d LEFT SEMI JOIN {k} k ON d.doc_id <=> k.doc_id", d=docs, k=kept)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are not contaminated by benchmark items, unchanged."""
    benchmark = spark.read.parquet(table_path(root, "benchmark"))
    return find_contamination(docs, benchmark).where("NOT contaminated").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language identification", keep_known_languages),
    ("shared line removal", cut_shared_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("sequence packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` in ``root``; returns the packed pieces."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(root, "documents"))
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, root).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
