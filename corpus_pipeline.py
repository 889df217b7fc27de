"""Turn raw documents into the token ids of a training corpus.

Toxic documents and near-duplicates go, then documents that hold benchmark
passages; the rest is mixed by source and tokenised.  Every stage but the last
returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crmflow.llm.decontamination import clean_documents
from crmflow.llm.mixing import mixed_documents
from crmflow.llm.simhash import one_per_component
from crmflow.llm.token_output import token_id_digests
from crmflow.llm.toxicity import harmless_documents
from crmflow.session import materialize, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that the classifier, fitted to ``labels``, finds toxic."""
    return harmless_documents(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_per_component(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that repeat passages of ``benchmark``."""
    return clean_documents(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents so that each source meets its target; some sources are repeated."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token ids and report each document's place in the files."""
    return token_id_digests(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token ids", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before has written."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), "corpus", name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
