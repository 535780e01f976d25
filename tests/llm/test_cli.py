import pyarrow.parquet as pq
import pytest

from sensorflock.llm.cli import main
from sensorflock.llm.recipe import VOCABULARY_FILE
from sensorflock.llm.tokenizing import get_tokenizer_path


@pytest.fixture
def command(spark, corpus_dir, tmp_path):
    """Run a CLI command, on the documents table by default, and return its output table."""

    def run_command(name, *options, source=corpus_dir / "documents.parquet"):
        main([name, str(source), str(tmp_path / name), *options])
        return pq.read_table(tmp_path / name).to_pandas()

    return run_command


def test_warc_round_trip(command, corpus_dir, tmp_path):
    main(["write-warc", str(corpus_dir / "pages.parquet"), str(tmp_path / "archives")])
    pages = pq.read_table(corpus_dir / "pages.parquet")["html"].to_pylist()
    records = command("read-warc", source=tmp_path / "archives")
    assert len(records) == len(pages) and set(records.payload.dropna()) == {
        (html or "").encode() for html in pages
    }


def test_secret_scan_toxicity_and_fingerprint_commands(command, corpus_dir, documents):
    secrets = command("scan-secrets").query("kind == 'access'")
    assert {
        documents[row.doc_id]["text"][row.start :][:4] for row in secrets.itertuples()
    } == {"AKIA"}
    assert len(
        command("score-toxicity", "--labels", str(corpus_dir / "labels.parquet")).score
    ) == len(documents)
    assert set(command("fingerprint").fingerprint.map(len)) == {32}


def test_mix_shard_and_pack_commands(command, documents):
    assert set(
        command("mix", "--weights", '{"src1": 1, "src2": 2}', "--budget", "0.1").source
    ) == {"src1", "src2"}
    assert (
        command("shard", "--shards", "3")
        .groupby("shard", observed=True)
        .slot.max()
        .sum()
        == len(documents) - 3
    )
    sequences = command(
        "pack",
        "--tokenizer",
        get_tokenizer_path(VOCABULARY_FILE),
        "--end-id",
        "1",
        "--by-word",
    )
    assert (sequences.n_tokens < 2048).sum() <= 1 < len(sequences)


@pytest.mark.parametrize("name", ["dedup-lines", "dedup-documents", "dedup-vectors"])
def test_dedup_commands_write_empty_table_for_empty_input(
    command, empty_corpus_dir, name
):
    source = empty_corpus_dir / (
        "embeddings.parquet" if name == "dedup-vectors" else "documents.parquet"
    )
    assert command(name, source=source).empty
