"""End-to-end CLI tests that run the jobs on real text and CSV files."""

import pandas as pd
import pytest

from sensorflock.cli import main
from tests import brute_force as brute
from tests.tables import (
    SCALED_ROAD_FEATURES,
    ROOM_FEATURES,
    SCALED_ROOM_FEATURES,
    with_parsed_fields,
)


@pytest.fixture(scope="module")
def files(sample_tables, tmp_path_factory):
    """Write the sample tables of raw lines out as text files and return their root directory."""
    root = tmp_path_factory.mktemp("files")
    for name in ("occupancy_csv", "traffic_csv", "history_lines", "replay_lines"):
        for file_id, lines in (
            sample_tables.arrow(name)
            .to_pandas()
            .sort_values("line_no")
            .groupby("file_id")
        ):
            folder = root / (lines.dataset.iloc[0] if "dataset" in lines else name)
            folder.mkdir(exist_ok=True)
            (folder / f"{file_id}.txt").write_bytes(
                "".join(line + "\n" for line in lines.line_text).encode()
            )
    return root


@pytest.fixture
def command(spark, tmp_path):
    """Provide a function that runs a CLI command and returns a reader for its output tables."""

    def run(command_line: str, output: str = "out"):
        main([*command_line.split(), "--output", str(tmp_path / output)])
        return (
            lambda name: spark.read.parquet(str(tmp_path / output / name))
            .toArrow()
            .to_pandas()
        )

    return run


def build_room_file_args(files) -> str:
    return " ".join(
        f"--{dataset} {files / dataset}" for dataset in ("train", "test1", "test2")
    )


def get_valid_replay_lines(tables) -> pd.DataFrame:
    lines = tables.arrow("replay_lines").to_pandas()
    return with_parsed_fields(lines, lines.line_text).query("valid")


def test_room_job_reports_match_scored_rows(command, tables, capsys):
    read_output = command(
        f"cluster-rooms --table {tables.folder}/occupancy_readings.parquet"
    )
    scored = read_output("scored")
    train = scored[scored.dataset == "train"]
    test = scored[scored.dataset != "train"]
    pooled = read_output("mismatch_rates").set_index("dataset").loc["pooled"]
    assert (
        pooled.mismatch_rate
        == (test.occupancy.notna() & (test.occupancy != test.prediction)).mean()
    )
    expected_predictions = brute.assign_clusters(
        tables.held_out[SCALED_ROOM_FEATURES],
        brute.find_best_centers(tables.train[SCALED_ROOM_FEATURES]),
    )
    labels = tables.held_out.occupancy
    assert pooled.mismatch_rate == pytest.approx(
        (labels.notna() & (labels != expected_predictions)).mean(), abs=0.005
    )
    assert (
        read_output("cluster_sizes").set_index("cluster_id").n_rows.to_dict()
        == train.prediction.value_counts().to_dict()
    )
    assert read_output("preview").dataset.value_counts().to_dict() == {
        "test1": 5,
        "test2": 5,
    }
    assert (
        read_output("preview")[[*ROOM_FEATURES, *SCALED_ROOM_FEATURES, "prediction"]]
        .notna()
        .all(axis=None)
    )
    expected_plot_counts = test.groupby("dataset").reading_id.nunique().clip(upper=1000)
    assert (
        read_output("plot_points").dataset.value_counts().to_dict()
        == expected_plot_counts.to_dict()
    )
    readings = tables.arrow("occupancy_readings").to_pandas()
    assert (
        len(scored) + len(read_output("unusable"))
        == readings.dataset.isin(scored.dataset).sum()
    )
    assert len(read_output("centers")) == 10
    assert "pooled" in capsys.readouterr().out


def test_room_job_reads_csv_files_with_explicit_or_inferred_schema(command, files):
    read_explicit = command(
        f"cluster-rooms --algorithm bisecting {build_room_file_args(files)}", "given"
    )
    read_inferred = command(
        f"cluster-rooms --algorithm bisecting --infer-types {build_room_file_args(files)}",
        "inferred",
    )
    pd.testing.assert_frame_equal(
        *(
            read("mismatch_rates").set_index("dataset").sort_index()
            for read in (read_explicit, read_inferred)
        )
    )
    assert read_explicit("mismatch_rates").mismatch_rate.max() < 0.2
    assert set(read_explicit("plot_points").dataset) == {"test1"}


@pytest.mark.parametrize("solver", ["aggregate", "mllib"])
def test_road_job_reads_csv_files(command, files, sample_tables, solver):
    read_output = command(f"cluster-roads --csv {files}/traffic_csv --solver {solver}")
    n_data_lines = (sample_tables.arrow("traffic_csv").to_pandas().line_no > 1).sum()
    assert (
        read_output("cluster_sizes").n_rows.sum()
        == len(read_output("scored"))
        == n_data_lines - len(read_output("unusable"))
    )
    assert read_output("preview").prediction.tolist() == [1, 1]
    assert len(read_output("plot_points")) == 100


def test_road_gmm_job_previews_all_columns_with_custom_k(command, tables):
    read_output = command(
        f"cluster-roads --algorithm gmm --k 3 --table {tables.folder}/traffic_readings.parquet"
    )
    preview = read_output("preview")
    assert len(preview) == 10
    assert set(preview) >= {
        *tables.arrow("traffic_readings").column_names,
        "probability_2",
    }


def test_component_sweep_writes_every_model(command, sample_tables):
    read_output = command(
        f"sweep-roads --table {sample_tables.folder}/traffic_readings.parquet --components 1 3"
    )
    assert sorted(read_output("criteria").k) == [1, 3]
    for k, model_df in read_output("mixtures").groupby("k"):
        weights, means, covariances = (
            model_df[["weight", "mean_i", "covariance"]]
            .to_numpy()
            .T.reshape(3, k, 3, 3)
        )
        log_density = brute.log_density(
            sample_tables.roads[SCALED_ROAD_FEATURES],
            weights[:, 0, 0],
            means[..., 0],
            covariances,
        )
        assert read_output("criteria").set_index("k").log_likelihood[
            k
        ] == pytest.approx(log_density.mean())


def test_daily_jobs_write_models_and_reports(command, sample_tables, tmp_path):
    room_args = f"--table {sample_tables.folder}/occupancy_readings.parquet"
    errors = command(f"refit-rooms {room_args} --training-days 2")("errors")
    expected_partitions = {f"scored_on={day}" for day in errors.scored_on}
    assert all(
        {path.name for path in tmp_path.glob(f"out/{name}/s*")} == expected_partitions
        for name in ("models", "scored")
    )
    read_daily_output = command(f"cluster-room-days {room_args}", "days")
    assert len(read_daily_output("centers")) == 80 and read_daily_output(
        "cluster_sizes"
    ).n_rows.sum() == len(read_daily_output("days"))
    preview = command(f"inspect-rooms {room_args}", "inspected")("preview")
    assert preview.groupby(["dataset", "algorithm"]).z_light.count().tolist() == [5] * 4
    assert len(
        command(f"log-jams --table {sample_tables.folder}/traffic_readings.parquet")(
            "episodes"
        )
    )


def test_delivery_log_training_is_incremental_and_idempotent(
    command, sample_tables, tmp_path
):
    log = sample_tables.arrow("topic_deliveries").to_pandas()
    delivery_numbers = sorted(log.delivery_no.unique())
    for available_deliveries in (
        delivery_numbers[:1],
        delivery_numbers[:2],
        delivery_numbers[:2],
    ):
        log[log.delivery_no.isin(available_deliveries)].to_parquet(
            tmp_path / "log.parquet"
        )
        versions = command(f"learn-deliveries --table {tmp_path}/log.parquet")("model")
    assert versions.groupby("version").landed.max().tolist() == [-1, 0, 1]


def test_saved_models_score_without_training_files(command, files, tmp_path):
    command(f"train-models --train {files}/train", "models")
    scored = command(f"score-saved --test2 {files}/test2 --models {tmp_path}/models")(
        "scored"
    )
    accuracy = (scored.prediction == scored.occupancy).groupby(scored.algorithm).mean()
    assert set(accuracy.index) == {"kmeans", "bisecting", "gmm"}
    assert accuracy.kmeans > 0.7


def test_published_lines_are_consumed_by_scoring_and_training_jobs(
    command, files, sample_tables, tmp_path
):
    delivery = command(
        f"publish --lines {files}/replay_lines --topic {tmp_path}/topic", "sent"
    )("delivery")
    assert delivery.n_landed[0] == sample_tables.arrow("replay_lines").num_rows
    options = (
        f"--history {files}/history_lines --topic {tmp_path}/topic --every 0.2 --finite"
    )
    expected = sorted(get_valid_replay_lines(sample_tables).record_key)
    assert (
        sorted(
            command(f"score-topic {options}", "scored")(
                "records/*/*/quarantined=false"
            ).record_key
        )
        == expected
    )
    assert (
        sorted(command(f"learn-topic {options}", "learned")("predictions").record_key)
        == expected
    )


def test_messages_are_routed_to_readings_or_dead_letter_table(command, tables):
    read_output = command(
        f"land-topic --topic {tables.folder}/topic_messages.parquet --every 0"
    )
    is_valid = tables.messages.valid
    assert (
        len(read_output("readings/table")),
        len(read_output("dead_letters/table")),
    ) == (is_valid.sum(), (~is_valid).sum())


def test_road_upsert_and_export_use_provided_centers(command, tables):
    options = f"--table {tables.folder}/traffic_readings.parquet --centers [[60,75,3],[80,55,5],[200,25,19]]"
    reports = command(f"upsert-roads {options}")("reports")
    assert sorted(reports.report_id) == sorted(
        tables.arrow("traffic_readings")["report_id"].unique().to_pylist()
    )
    assert set(command(f"export-roads {options}")("members").prediction) == {0, 1, 2}


def test_text_file_replay_preserves_line_numbers(command, files, sample_tables, capsys):
    read_output = command(
        f"score-replay --history {files}/history_lines --replay {files}/replay_lines"
    )
    scored = read_output("records/*/*/quarantined=false")
    expected = get_valid_replay_lines(sample_tables)
    assert sorted(zip(scored.line_no, scored.record_key)) == sorted(
        zip(expected.line_no, expected.record_key)
    )
    assert {"report", "preview", "centers"} <= set(capsys.readouterr().out.splitlines())


def test_csv_files_are_loaded_and_profiled(command, files, capsys):
    assert set(
        command(f"load-rooms {build_room_file_args(files)}")("room_readings").dataset
    ) == {"train", "test1", "test2"}
    assert (
        command(f"load-roads --csv {files}/traffic_csv")("road_readings")
        .avg_speed.notna()
        .mean()
        > 0.9
    )
    types = command(f"infer-types --csv {files}/traffic_csv")("types")
    assert types.file_path.nunique() == len(list((files / "traffic_csv").iterdir()))


def test_query_runs_by_name(command, sample_tables):
    profiles = command(
        f"query evaluation.cluster_profiles --data {sample_tables.folder}"
    )("result")
    assert profiles.n_rows.sum() == len(sample_tables.roads)


def test_missing_input_raises_usage_error(command, files, capsys):
    expected_errors = {
        "cluster-rooms": "no room readings",
        f"cluster-rooms --test1 {files}/test1": "train has no usable readings",
        f"query evaluation.nothing --data {files}": "no query",
    }
    for command_line, message in expected_errors.items():
        with pytest.raises(SystemExit):
            command(command_line)
        assert message in capsys.readouterr().err.splitlines()[-1]
