"""End-to-end CLI tests, from synthetic downloaded files to scored leases."""

import json
import os
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rentframe import cli
from rentframe.runtime import allocate_scratch_folder
from rentframe.sources.tables import create_scratch_database
from tests.support import assert_same_rows, group_rows

PROJECT = {
    "project": "FIRST COURT",
    "street": "FIRST STREET",
    "x": "28001.642",
    "y": "38744.572",
}
STOP = "<busstop><coordinates><lat>1.3667</lat><long>103.8333</long></coordinates></busstop>"


def write_downloaded_file(path, body):
    path.parent.mkdir()
    path.write_text(
        body if isinstance(body, str) else json.dumps({"Result": [body]}, indent=2)
    )
    os.utime(path, (datetime(2024, 4, 28).timestamp(),) * 2)


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Return a folder of landed feeds in which rent is exactly three times the area."""
    folder = tmp_path_factory.mktemp("commands")
    leases = [
        {
            "leaseDate": "0223",
            "areaSqft": f">{area}",
            "rent": 3 * area,
            "propertyType": property_type,
        }
        for area in range(500, 1500, 50)
        for property_type in ("Terrace House", "Executive Condominium")
    ]
    medians = [{"refPeriod": "2023Q1", "median": 3.0}]
    write_downloaded_file(
        folder / "new_leases" / "2023Q1.json", PROJECT | {"rental": leases}
    )
    write_downloaded_file(
        folder / "new_medians" / "all.json", PROJECT | {"rentalMedian": medians}
    )
    write_downloaded_file(folder / "stops" / "list.xml", f"<stops>{STOP}</stops>")
    for feed in ("leases", "leases", "medians"):
        run(
            f"land-responses --download-folder {folder}/new_{feed} --landing-folder {folder}/{feed}"
        )
    return folder


def run(command):
    cli.main(command.split())


def test_pipeline_from_feeds_to_predictions(spark, home):
    db = create_scratch_database(spark, "test")
    segment_args = f"--landed-table {db}.landed --nonlanded-table {db}.nonlanded"
    run(f"""refresh-leases --run-date 2024-05-20 --lease-folder {home}/leases
            --stop-folder {home}/stops --table {db}.leases --run-folder {home}/run""")
    run(f"""refresh-quartiles --run-date 2024-05-01 --median-folder {home}/medians
            --table {db}.medians --quarantine-folder {home}/rejects""")
    run(
        f"build-model-tables --leases {db}.leases --quartiles {db}.medians {segment_args}"
    )
    run(f"train {segment_args} --model-folder {home}/models")
    run(
        f"score {segment_args} --model-folder {home}/models --output-folder {home}/scored"
    )

    scored = spark.read.parquet(f"{home}/scored/linear").collect()
    assert sorted(row.lease_id for row in scored) == list(range(1, 41))
    assert [row.predicted for row in scored] == pytest.approx(
        [row.rent for row in scored]
    )
    assert set(
        group_rows(spark.table(f"{db}.nonlanded"), "num_bus_stops", "median_psf")
    ) == {(1, 3)}
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run(
            f"score {segment_args} --model-folder {home}/misspelt --output-folder {home}/scored"
        )


def test_pipeline_from_custom_format_warehouse_to_unscaled_study(spark, home):
    db = create_scratch_database(spark, "test")
    publish_command = f"""publish-warehouse --run-date 2024-05-20 --lease-folder {home}/leases
        --median-folder {home}/medians --stop-folder {home}/stops --database {db}
        --run-folder {home}/rebuild"""
    segment_args = (
        f"--landed-table {db}.landed_data --nonlanded-table {db}.nonlanded_data"
    )

    def run_and_read_result(command):
        folder = allocate_scratch_folder(spark, "result")
        run(f"--save {folder} {command}")
        return spark.read.parquet(folder)

    default_df = run_and_read_result(publish_command)
    json_df = run_and_read_result(
        f"{publish_command} --storage-format json --storage-options compression=gzip"
    )
    assert_same_rows(default_df.withColumn("storage_format", F.lit("json")), json_df)
    assert spark.table(f"{db}.landed_data").inputFiles()[0].endswith(".json.gz")

    run(f"linear-study {segment_args} --output-folder {home}/plain --no-scaled")
    coefficients_df = spark.read.parquet(f"{home}/plain/coefficients").filter(
        "variant = 'rent'"
    )
    assert dict(
        coefficients_df.select("term", "coefficient").collect()
    ) == pytest.approx({"const": 0, "area_sqft_formatted": 3}, abs=1e-6)
    with pytest.raises(ValueError, match="num_bus_stop'"):
        run(
            f"ablate-features {segment_args} --landed-columns district num_bus_stop --tree-counts 2 3"
        )


def test_pipeline_from_feeds_via_csv_to_reporting_study(spark, home):
    run(f"""export-merged --lease-folder {home}/leases --median-folder {home}/medians
            --output-folder {home}/merged --quarantine-folder {home}/rejects""")
    run(f"""transform-csv --input-folder {home}/merged --output-folder {home}/report
            --quarantine-folder {home}/rejects""")
    study_command = (
        f"reporting-study --csv-folder {home}/report --output-folder {home}/study"
    )
    run(f"--save {home}/scores {study_command}")
    run(f"--save {home}/distorted {study_command} --rescale-test")

    scores_df, rescaled_df = (
        spark.read.parquet(f"{home}/{name}") for name in ("scores", "distorted")
    )
    assert [row.r2 for row in scores_df.collect()] == pytest.approx([1] * 4)
    assert set(group_rows(rescaled_df.filter("mae > 1"), "split")) == {"test"}
    output_names = [
        "coefficients",
        "correlations",
        "missing_values",
        "residuals",
        "summaries",
    ]
    row_counts = [
        spark.read.parquet(f"{home}/study/{name}").count() for name in output_names
    ]
    assert row_counts == [9, 25, 2, 32, 2]


def test_stream_processes_available_data_and_terminates(spark, home):
    run(f"""stream-ingest --inbox {home}/leases --table-folder {home}/ingested
            --work-folder {home}/work""")
    assert spark.read.parquet(f"{home}/ingested").count() == 40


def test_queries_are_listed_and_run_by_name(spark, data_dir, capsys):
    run("list")
    assert "district_quarter_summary" in capsys.readouterr().out
    cli.main(["query", "--name", "area_band_midpoints", "--data-dir", data_dir])
    assert "band_kind" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no query"):
        run("query --name nothing --data-dir nowhere")
