"""The command line of the corpus operators: each command reads one input and writes one new folder."""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sensorflock.llm import (
    embedding_dedup,
    imatch,
    line_dedup,
    packing,
    recipe,
    sharding,
    simhash,
    toxicity,
    warc,
)
from sensorflock.llm.columns import null_to_empty, word_count
from sensorflock.llm.mixing import mix_sources
from sensorflock.llm.secret_scan import find_secrets
from sensorflock.llm.tokenizing import Encoder, WordEncoder


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.command(
        SparkSession.builder.appName(f"sensorflock.llm {args.name}").getOrCreate(), args
    )


def write_warc(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive a table of pages, repeated payloads as revisits."""
    warc.write_warc(spark.read.parquet(args.input), args.output)


def read_warc(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read compressed WARC files into a table of records."""
    warc.read_warc(spark, args.input, skip_damaged=args.skip_damaged).write.parquet(
        args.output
    )


def scan_secrets(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the kind and place of every secret in a table of documents."""
    find_secrets(spark.read.parquet(args.input)).select(
        "doc_id", F.inline("spans")
    ).write.parquet(args.output)


def score_toxicity(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on the labelled documents, and add a score to all."""
    documents = spark.read.parquet(args.input)
    model = toxicity.fit_toxicity(
        documents, spark.read.parquet(args.labels), rows_per_class=args.rows_per_class
    )
    toxicity.score_toxicity(documents, model).write.parquet(args.output)


def dedup_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove the lines that repeat earlier ones."""
    line_dedup.drop_repeated_lines(
        spark.read.parquet(args.input), max_edits=args.max_edits
    ).write.parquet(args.output)


def dedup_documents(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one document of each group of near copies."""
    simhash.drop_near_duplicates(
        spark.read.parquet(args.input), max_distance=args.max_distance
    ).write.parquet(args.output)


def dedup_vectors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Group the near-duplicate vectors of a table of embeddings."""
    groups = embedding_dedup.find_near_duplicate_vectors(
        spark.read.parquet(args.input), min_cosine=args.min_cosine
    )
    groups.write.parquet(args.output)


def fingerprint(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute each document's I-Match signatures."""
    documents = spark.read.parquet(args.input)
    signed = imatch.add_fingerprints(documents, imatch.fit_lexicon(documents))
    signed.select("doc_id", "fingerprint").write.parquet(args.output)


def mix(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repeat or leave out documents until the sources' words have the given weights."""
    options = {
        "size": word_count("text"),
        "budget": args.budget,
        "max_repeats": args.max_repeats,
    }
    mix_sources(spark.read.parquet(args.input), args.weights, **options).write.parquet(
        args.output
    )


def shard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write documents to shards of nearly equal bytes that keep equal texts together."""
    text = null_to_empty("text")
    measures = {
        "group": F.xxhash64(text),
        "size": F.octet_length(text) + 1,
        "tolerance": args.tolerance,
    }
    sharding.write_shards(
        sharding.assign_shards(spark.read.parquet(args.input), args.shards, **measures),
        args.output,
    )


def pack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tokenize documents and pack them into sequences of one length."""
    encoder = (WordEncoder if args.by_word else Encoder)(args.tokenizer)
    pieces = packing.pack(
        spark.read.parquet(args.input),
        encoder,
        end_id=args.end_id,
        sequence_length=args.length,
    )
    packing.assemble_sequences(pieces, sequence_length=args.length).write.parquet(
        args.output
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sensorflock.llm", description="Prepare text corpora on Spark."
    )
    commands = parser.add_subparsers(dest="name", required=True)

    def add(
        command: Callable[[SparkSession, argparse.Namespace], None],
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        sub.add_argument("input", help="a Parquet table, or for read-warc the archives")
        sub.add_argument("output", help="a folder that does not exist yet")
        return sub

    for command in (write_warc, scan_secrets, fingerprint):
        add(command)
    add(read_warc).add_argument(
        "--skip-damaged", action="store_true", help="go on at the next sound record"
    )
    add(dedup_lines).add_argument("--max-edits", type=int, default=line_dedup.MAX_EDITS)
    add(dedup_documents).add_argument(
        "--max-distance", type=int, default=simhash.MAX_DISTANCE
    )
    add(dedup_vectors).add_argument(
        "--min-cosine", type=float, default=embedding_dedup.MIN_COSINE
    )

    sub = add(score_toxicity)
    sub.add_argument(
        "--labels", required=True, help="a Parquet table of doc_id and toxic"
    )
    sub.add_argument(
        "--rows-per-class", type=int, default=toxicity.SAMPLE_ROWS_PER_CLASS
    )

    sub = add(mix)
    sub.add_argument(
        "--weights",
        type=json.loads,
        required=True,
        help='JSON, as in {"web": 1, "books": 3}',
    )
    sub.add_argument(
        "--budget",
        type=float,
        default=1.0,
        help="the size of the mix as a share of the corpus",
    )
    sub.add_argument("--max-repeats", type=int, default=recipe.MAX_REPEATS)

    sub = add(shard)
    sub.add_argument("--shards", type=int, default=recipe.NUM_SHARDS)
    sub.add_argument(
        "--tolerance",
        type=int,
        default=0,
        help="bytes by which the largest shard may miss the optimum",
    )

    sub = add(pack)
    sub.add_argument(
        "--tokenizer", required=True, help="a JSON file of the tokenizers library"
    )
    sub.add_argument(
        "--end-id", type=int, required=True, help="the token that closes every document"
    )
    sub.add_argument("--length", type=int, default=packing.SEQUENCE_LENGTH)
    sub.add_argument(
        "--by-word",
        action="store_true",
        help="faster, for lower-casing tokenizers that drop white space",
    )
    return parser
