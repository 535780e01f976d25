"""Queries that run each corpus operator on its full input table, given a SparkSession and a data directory."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflock.llm import recipe
from sensorflock.llm.columns import to_hex, null_to_empty, word_count
from sensorflock.llm.embedding_dedup import find_near_duplicate_vectors
from sensorflock.llm.line_dedup import dedup_lines
from sensorflock.llm.mixing import plan_mix
from sensorflock.llm.secret_scan import BASE_RULES, DEFAULT_RULES, find_secrets
from sensorflock.llm.sharding import assign_shards
from sensorflock.llm.simhash import find_near_duplicate_groups
from sensorflock.llm.tables import read_corpus_table, save
from sensorflock.llm.toxicity import THRESHOLD, score_toxicity
from sensorflock.llm.warc import extract_page_id, read_warc, write_warc
from sensorflock.storage.scratch import scratch_path


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    documents = read_corpus_table(spark, data_dir, "documents")
    word_counts_df = save(
        documents.select("doc_id", "source", word_count("text").alias("size")),
        "word-counts",
    )
    plan_df = plan_mix(
        word_counts_df,
        recipe.SOURCE_WEIGHTS,
        size=F.col("size"),
        max_repeats=recipe.MAX_REPEATS,
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's links and connected component within its label, at a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, storing duplicate payloads as revisit records, and read the records back."""
    archive_dir = scratch_path(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_warc(spark, archive_dir).select(
        extract_page_id("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").cast("long").alias("refers_to"),
        "target_uri",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest for the three base kinds and spans for all kinds.

    Spans of the base kinds cover the whole match, so an assignment's span starts at the keyword.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [
        replace(rule, whole_match=rule.kind in base_kinds) for rule in DEFAULT_RULES
    ]
    return find_secrets(read_corpus_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without lines that match an earlier line exactly or within edit distance 1."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return dedup_lines(documents).select("doc_id", "text", "n_lines", "n_removed")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its connected component at Hamming distance <= 3."""
    groups_df = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn("fingerprint", to_hex(F.col("fingerprint")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the labels of the 20% holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        documents, recipe.train_toxicity_model(documents, data_dir)
    )
    prediction = (F.col("score") >= THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        recipe.held_out().alias("held_out"),
        "score",
        prediction.alias("predicted"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in eight shards balanced by byte size, keeping identical texts in the same shard."""
    text_bytes = null_to_empty("text").cast("binary")
    sizes_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("group"),
    )
    sharded_df = assign_shards(
        sizes_df, recipe.NUM_SHARDS, group=F.col("group"), size=F.col("size")
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    return recipe.pack_with_checksums(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("ids")
