"""Queries that run each corpus operator with production settings on a Parquet table directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.llm import packing, quality, toxicity
from txnlens.llm.decontamination import find_contamination
from txnlens.llm.embedding_dedup import cluster_embeddings
from txnlens.llm.html_extraction import extract_main_text
from txnlens.llm.jaccard_join import jaccard_classes
from txnlens.llm.license_templates import FAMILY_NAMES
from txnlens.llm.licenses import scan_licenses
from txnlens.llm.parity_sketches import JaccardSimilarity
from txnlens.llm.token_files import write_token_files
from txnlens.llm.tokenization import CACHE_BYTES, Encoder, get_tokenizer_path
from txnlens.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df
from txnlens.sources.scratch import new_scratch_path
from txnlens.sources.tables import read_table

STRICT_SIMILARITY = JaccardSimilarity(shingle_words=3, threshold=0.9)

# Each rule is (verdict, host, path prefix).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count and duplicate cluster at cosine similarity >= 0.95."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens and return each piece's position."""
    return packing_report(read_table(spark, data_dir, "documents"))


def jaccard_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking those whose 3-word shingles have Jaccard similarity >= 0.9."""
    return jaccard_classes(read_table(spark, data_dir, "documents"), STRICT_SIMILARITY)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    length = F.length("text").cast("bigint")
    return extracted.select("page_id", "url", "text", length.alias("n_chars"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents as token files, then read them back for each one's offset and checksum."""
    # This job's workers only tokenize, so they can afford a larger encoder cache.
    encoder = Encoder(
        get_tokenizer_path("word_bpe_49k.json"), end_id=1, memo_bytes=3 * CACHE_BYTES
    )
    documents = read_table(spark, data_dir, "documents")
    stored = write_token_files(
        documents, new_scratch_path(spark, "tokens"), encoder
    ).documents()
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate mentions of the main license families in each document and list all its licenses."""
    family_matches = F.col("named")
    return (
        scan_licenses(read_table(spark, data_dir, "documents"))
        .withColumn(
            "named",
            F.filter("matches", lambda match: match["name"].isin(*FAMILY_NAMES)),
        )
        .select(
            "doc_id",
            "n_words",
            F.size(family_matches).cast("bigint").alias("n_base"),
            F.array_min(family_matches["start"]).cast("bigint").alias("first_word"),
            F.array_max(family_matches["start"]).cast("bigint").alias("last_word"),
            F.array_join(
                F.sort_array(F.array_distinct(family_matches["label"])), ","
            ).alias("base_labels"),
            F.array_join("licenses", ",").alias("labels"),
            F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow or block each page, directly or through an alias."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the labels of two thirds of the documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    labels = read_labels(spark, data_dir, "quality").where(~held_out)
    ranker = quality.fit_ranker_on_labels(documents, labels)
    strengths = quality.predict_strengths(documents, ranker)
    threshold = quality.threshold_from_labels(strengths, labels)
    score = quality.quality_score(F.col("strength"), threshold)
    return strengths.select(_prediction_columns(held_out, score))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity and toxic spans, training on four fifths of the labels."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    labels = read_labels(spark, data_dir, "toxic").where(~held_out)
    tagged = toxicity.tag_toxicity(
        documents, toxicity.fit_tagger_on_labels(documents, labels)
    )
    offsets = F.transform(
        "toxicity.spans", lambda span: F.concat_ws("-", span.start, span.end)
    )
    prediction_cols = _prediction_columns(held_out, F.col("toxicity.score"))
    return tagged.select(*prediction_cols, F.array_join(offsets, ",").alias("spans"))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one column of the label table as ``doc_id, label``."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def packing_report(documents: DataFrame) -> DataFrame:
    """Pack documents and return every piece with a checksum in place of its token ids."""
    encoder = Encoder(get_tokenizer_path("byte_bpe_50k.json"), end_id=0)
    pieces = packing.split_into_pieces(documents, encoder)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _prediction_columns(held_out: Column, score: Column) -> list[Column]:
    predicted = (score >= 0.5).cast("int").alias("predicted")
    return [
        F.col("doc_id"),
        held_out.alias("held_out"),
        score.alias("score"),
        predicted,
    ]
