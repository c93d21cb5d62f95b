"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory containing the ``labels`` and
``benchmark`` tables. All stages but the last are filters that return a subset of their input rows
unchanged. Null text is treated as empty, and duplicate rows are reduced to one unless they contain
no words. The two classifiers are trained on the labelled documents in their own input, and filter
nothing out unless both classes are present.
"""

from pyspark.sql import DataFrame, SparkSession

from txnlens.llm import decontamination, jaccard_join, quality, toxicity
from txnlens.llm.queries import packing_report, read_labels
from txnlens.sources.scratch import new_scratch_path, scratch_scope
from txnlens.sources.tables import read_table, write_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below a quality threshold derived from the labels."""
    labels = read_labels(spark, sf_dir, "quality")
    ranker = quality.fit_ranker_on_labels(docs, labels)
    threshold = quality.threshold_from_labels(
        quality.predict_strengths(docs, ranker), labels
    )
    return quality.filter_by_quality(docs, ranker, threshold)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a toxic span."""
    tagger = toxicity.fit_tagger_on_labels(docs, read_labels(spark, sf_dir, "toxic"))
    return toxicity.drop_toxic_documents(docs, tagger)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard >= 0.8, 5-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share 10 consecutive words with a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into sequences of at most 2,048 tokens."""
    return packing_report(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, materializing each output to scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), path)
    return docs
