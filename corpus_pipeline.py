"""Turn a table of raw documents into packed training windows.

Five stages, each a function of the session, the documents that the stage
before it kept, and the folder of tables: quality rules, language
identification, near-duplicates, personal data and packing. ``run`` applies
them to a ``documents`` table and keeps every stage's result as Parquet in the
session's shared folder, so that a lost executor costs no finished stage.

All stages but the last return the columns of ``documents``. They accept nulls
in any column, repeated rows, further columns of any name, and empty tables.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_mart.llm.jaccard_join import first_of_each_group
from sales_mart.llm.language_id import UNKNOWN, identify_languages, labelled_samples
from sales_mart.llm.packing import pack_documents
from sales_mart.llm.personal_data import find_personal_data, mask
from sales_mart.llm.quality_rules import judge_documents
from sales_mart.session import run_dir

# A text is of no language when the best one needs almost as many phrases as the next.
LEAST_LEAD = 0.02


def _with_text(judged: DataFrame, text: Column) -> DataFrame:
    """The documents inside ``doc`` with a new text and its length."""
    doc = F.col("doc").withField("text", text).withField("n_chars", F.length(text).cast("long"))
    return judged.select(doc.alias("doc")).select("doc.*")


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines out that many documents of a source share; drop documents that the quality rules reject."""
    return _with_text(judge_documents(docs).where("kept"), F.col("cleaned"))


def label_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set every document's language from its text; drop documents of no clear language."""
    told = identify_languages(docs, labelled_samples(docs))
    clear = told.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LEAD))
    return clear.select(F.col("doc").withField("lang", F.col("lang_pred")).alias("doc")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return first_of_each_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    found = find_personal_data(docs)
    return _with_text(found, mask(F.col("doc.text"), F.col("findings")))


def pack_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document's tokens into training windows: one row per piece."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return pack_documents(docs, file.read())


STAGES = [
    ("quality rules", keep_good_text),
    ("language", label_languages),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` and return the packed pieces."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
