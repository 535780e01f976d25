"""Mitigate data skew when duplicates of one document (same id and text) make up a large share of the rows.

These rows may be identical in every column, so they are salted by input partition id. Unlike a random number or a row
position, the partition id is stable across task retries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflock.llm.columns import identity, unique_column_name
from sensorflock.llm.joins import find_skewed_keys, salt_both_sides
from sensorflock.llm.tables import save


class FrequentDuplicates:
    """Detect and handle heavily duplicated documents. Detection reads the texts only if some id is skewed."""

    def __init__(self, documents: DataFrame, id_col: str, text_col: str):
        document_key = identity(id_col, text_col)
        keys_df = documents.select(
            F.xxhash64(id_col).alias("id"), document_key.alias("document")
        )
        candidates_df = keys_df.join(
            F.broadcast(find_skewed_keys(keys_df, "id")), "id", "left_semi"
        )
        skewed_keys_df = save(
            find_skewed_keys(candidates_df, "document"), "repeated-documents"
        )
        self._key = unique_column_name(documents, "document")
        self._text_col = text_col
        self._heavy = F.broadcast(
            skewed_keys_df.toDF(self._key, unique_column_name(documents, "salt"))
        )
        self._keyed = documents.withColumn(self._key, document_key)
        self._found = not skewed_keys_df.isEmpty()

    def attach(self, lookup_df: DataFrame, output_col: str) -> DataFrame:
        """Left join the lookup's ``value`` as ``output_col``, matching document identity to its unique ``key``.

        A shuffle hash join builds on the narrow lookup table, which avoids sorting the wide rows.
        """
        values_df = lookup_df.select(
            F.col("key").alias(self._key), F.col("value").alias(output_col)
        )
        salted_df, replicated_df = salt_both_sides(
            self._keyed, values_df, self._heavy, F.spark_partition_id()
        )
        return salted_df.join(
            replicated_df.hint("shuffle_hash"), self._heavy.columns, "left"
        ).drop(*self._heavy.columns)

    def thinned(self) -> DataFrame:
        """Deduplicate only the heavily duplicated documents. Other rows pass through without a shuffle."""
        if not self._found:
            return self._keyed.drop(self._key)
        unskewed_df, skewed_df = (
            self._keyed.join(self._heavy, self._key, how)
            for how in ("left_anti", "left_semi")
        )
        return unskewed_df.union(
            deduplicate_by_key(skewed_df, self._key, self._text_col)
        ).drop(self._key)


def deduplicate_by_key(df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Keep the row with the lowest hash for each key, assuming rows with the same key have the same text.

    Each task shuffles at most one row per key.
    """
    rank_col = unique_column_name(df, "rank")
    hashed_df = df.withColumn(
        rank_col, F.xxhash64(F.struct("*").dropFields(text_col).cast("string"))
    )
    ranked_df = hashed_df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    return ranked_df.where(F.col(rank_col) == 1).drop(rank_col)
