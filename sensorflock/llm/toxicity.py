"""Train a subword classifier on labelled documents and use it to score documents for toxicity."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflock.llm.columns import null_to_empty, unique_column_name
from sensorflock.llm.subword_model import SubwordModel, TrainingConfig, train
from sensorflock.llm.tables import save
from sensorflock.llm.workers import WorkerBroadcast

THRESHOLD = 0.5
SAMPLE_ROWS_PER_CLASS = 2500
SAMPLE_BYTES_PER_CLASS = 32 * 2**20


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    rows_per_class: int = SAMPLE_ROWS_PER_CLASS,
    bytes_per_class: int = SAMPLE_BYTES_PER_CLASS,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a classifier on a sample of labelled documents, capped by ``rows_per_class`` and ``bytes_per_class``.

    Sampling is deterministic, based on a hash of the ids, and never truncates a text. Text is the only feature. Labels
    other than 0 and 1, null ids and labels with no matching document are ignored. Rows are deduplicated, and null text
    is treated as empty. With no labels or only one class, every text gets the same score, favouring that class.
    """
    texts = documents.select(
        F.col(id_col).alias("id"), null_to_empty(text_col).cast("binary").alias("text")
    )
    targets = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    ).distinct()
    matched = targets.join(texts.select("id").distinct(), "id").withColumn(
        "draw", F.xxhash64(F.lit(config.seed), "id")
    )
    clean, toxic = (
        matched.where(F.col("label") == y).orderBy("draw", "id").limit(rows_per_class)
        for y in (0, 1)
    )
    candidates = texts.join(
        F.broadcast(save(clean.union(toxic), "toxicity-sample")), "id"
    )
    cumulative_bytes = F.sum(F.length("text")).over(
        Window.partitionBy("label").orderBy("draw", "text")
    )
    eligible = (
        candidates.where(F.length("text") <= bytes_per_class)
        .distinct()
        .withColumn("spent", cumulative_bytes)
    )
    sample = sorted(
        eligible.where(F.col("spent") <= bytes_per_class)
        .select("draw", "text", "label")
        .collect()
    )
    return train(
        [row.text.decode(errors="replace") for row in sample],
        [row.label for row in sample],
        config,
    )


def score_toxicity(
    documents: DataFrame,
    model: SubwordModel,
    *,
    text_col: str = "text",
    output_col: str = "score",
) -> DataFrame:
    """Add a column with the toxicity probability of each document's full text, without a shuffle.

    Every row is scored, identical texts get identical scores, and null text is treated as empty. An existing
    ``output_col`` is overwritten; other columns are preserved. The broadcast size is bounded because the model has at
    most one embedding per hash bucket.
    """
    broadcast_model = WorkerBroadcast(documents.sparkSession, model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        decoded = ((text.as_py() or b"").decode(errors="replace") for text in texts)
        return pa.array(map(broadcast_model.get().probability, decoded), pa.float64())

    return documents.withColumn(output_col, score(F.col(text_col).cast("binary")))


def drop_toxic_documents(
    documents: DataFrame,
    model: SubwordModel,
    *,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``, leaving all columns unchanged."""
    score_col = unique_column_name(documents, "score")
    scored = score_toxicity(documents, model, text_col=text_col, output_col=score_col)
    return scored.where(F.col(score_col) < threshold).drop(score_col)
