"""Small test corpora. All texts, sources and addresses are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "ÉCOLE İstanbul ΟΔΥΣΣΕΥΣ 日本語 🙂🙂 é ́x",
    "no\xa0break space\x1cand\x0bvertical\x0cfeeds\x00nul",
    "it's they'll <|endoftext|> 1234 a-b_c",
]

# Column names that the operators use internally for temporary columns.
CONFLICTING_COLUMNS = [
    *"document rank node rows key value salt line place rebuilt plan row draw size lane lane_start group".split(),
    *"candidate_for score term turn id part tokens sha1 payload vector copy odd.name".split(),
]


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = TEXT_SCHEMA,
    num_partitions: int = 3,
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(arrow_table, struct).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 3000) -> str:
    """Generate text from synthetic words of two to four syllables with a Zipf-like frequency distribution."""
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()
    ranks = (int(vocab_size ** rng.random()) + 16 for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit, 16)] for digit in f"{rank:x}") for rank in ranks
    )


def components(nodes: Sequence, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node ID in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
