"""Production settings shared by the built-in corpus queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflock.llm.mixing import cyclic_weights
from sensorflock.llm.packing import pack
from sensorflock.llm.subword_model import SubwordModel
from sensorflock.llm.tables import read_corpus_table
from sensorflock.llm.tokenizing import WordEncoder, get_tokenizer_path
from sensorflock.llm.toxicity import fit_toxicity

SOURCE_WEIGHTS = cyclic_weights((5, 2, 1))
MAX_REPEATS = 3
NUM_SHARDS = 8
VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
NUM_FOLDS = 5


def held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are excluded from training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % NUM_FOLDS == 0


def train_toxicity_model(documents: DataFrame, data_dir: str) -> SubwordModel:
    labels_df = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return fit_toxicity(documents, labels_df.where(~held_out()))


def pack_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents and add a CRC-32 checksum of each piece's token ids."""
    encoder = WordEncoder(get_tokenizer_path(VOCABULARY_FILE, tokenizer_dir))
    return pack(documents, encoder, end_id=END_OF_DOCUMENT_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "doc_offset",
        "ids",
    )
