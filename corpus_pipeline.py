"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///sequences

The data directory contains ``documents.parquet`` and ``labels.parquet``. Each stage's output is written to the
cluster's shared directory and read back as the input of the next stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflock.llm import recipe
from sensorflock.llm.columns import word_count
from sensorflock.llm.line_dedup import drop_repeated_lines
from sensorflock.llm.mixing import mix_sources
from sensorflock.llm.packing import assemble_sequences
from sensorflock.llm.simhash import drop_near_duplicates
from sensorflock.llm.tables import read_corpus_table, save
from sensorflock.llm.toxicity import drop_toxic_documents


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in ``sf_dir`` and drop the documents it flags.

    Each row is classified on its full text only, with null treated as empty. If there are no labels, all rows are kept.
    """
    return drop_toxic_documents(
        docs,
        recipe.train_toxicity_model(
            read_corpus_table(spark, sf_dir, "documents"), sf_dir
        ),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines within edit distance 1, keeping the earliest, and drop documents that lose all their words.

    Null and blank texts are unchanged, null ids sort last, and duplicate rows are treated identically.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose SimHashes over 3-word shingles are connected at Hamming distance 3 or less.

    Each group keeps exactly one row, with the lowest id (nulls last). Null and blank texts form one group.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the recipe's source weights. Copies keep their ``doc_id``.

    A null source is treated as its own source, and null text counts as zero words.
    """
    return mix_sources(
        docs,
        recipe.SOURCE_WEIGHTS,
        size=word_count("text"),
        max_repeats=recipe.MAX_REPEATS,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk with its token ids and position.

    Null or empty text yields only the end-of-document token. ``doc_offset`` distinguishes copies of a document.
    """
    # Copies of a document are adjacent. Repartition round-robin so they do not share a sequence.
    return recipe.pack_with_checksums(
        docs.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Every stage handles text of any length without truncation and returns no rows for empty input. Extra columns
    pass through to the last stage regardless of their names.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, mix and pack a corpus."
    )
    parser.add_argument("data", help="folder of the Parquet tables")
    parser.add_argument("output", help="new folder for the padded sequences")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    assemble_sequences(run(spark, args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
