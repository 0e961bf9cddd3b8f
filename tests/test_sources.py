"""Tests for readers and writers. All documents, including the malformed ones, are synthetic."""

import csv
import io
import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from rentframe import schemas
from rentframe.plans import exports, extract
from rentframe.sources import csv_files, json_feeds, landing, tables
from rentframe.sources.json_feeds import LEASE_FEED, MEDIAN_FEED
from tests.support import assert_same_rows, group_rows, make_lease_response, table

CLASSIFICATION_CASES = {
    None: "empty",
    "": "empty",
    " \n": "malformed",
    "<html></html>": "malformed",
    '{"Result":[{"rental":[{"rent":1}]},{"rental":[{"re': "malformed",
    '{"Result":[]} trailing': "malformed",
    '{"Result":[]}{"Result":[]}': "malformed",
    '{"Result":[]},{"Result":[]}': "malformed",
    '{"Result":[]}]}': "malformed",
    '{"Result":[]},{"end_of_body":true}': "malformed",
    '{"Result":[]},{"Result":[{"project":""}]}]}': "malformed",
    '1],"items":[{"Result":[{"project":""}]},{"Result":[]}': "malformed",
    "{'Result':[]}": "malformed",
    '{"Result":[{"x":NaN}]}': "malformed",
    '{"Result":[{"x":01}]}': "malformed",
    '{"Result":[{"x":1.}]}': "malformed",
    '{"Result":[],}': "malformed",
    "null": "no_result",
    "12": "no_result",
    '"text"': "no_result",
    '[{"Result":[]}]': "no_result",
    '{"result":[]}': "no_result",
    '{"Result":null}': "no_result",
    '{"Result":{}}': "no_result",
    '{"Result":""}': "no_result",
    '{"Result":[1]}': "no_result",
    '{"Result":[null]}': "no_result",
    '{"Result":[{"rental":{}}]}': "no_result",
    '{"Result":[{"rental":[null]}]}': "no_result",
    '{"Result":[{"rental":[{"rent":[1]}]}]}': "no_result",
    '{"Result":[{"x":true}]}': "no_result",
    '{"Result":[]}': "sound",
    '{"Result":[],"end_of_body":"x","items":1}': "sound",
    '\r\n{ "Status" : 1,\n "Result" : [ {} , {"rental":null}, {"rental":[]} ] }\n': "sound",
    '{"Result":[{"extra":{"x":true},"project":"[A] \\"x\\":true"}],"error":"none"}': "sound",
}


def test_classifies_response_bodies(spark):
    rows = [
        make_lease_response(n, body=body) for n, body in enumerate(CLASSIFICATION_CASES)
    ]
    classified_df = json_feeds.classify_responses(
        table(spark, schemas.LEASE_RESPONSES, rows), LEASE_FEED
    )
    assert (
        dict(classified_df.select("body", "verdict").collect()) == CLASSIFICATION_CASES
    )
    assert classified_df.filter("verdict != 'sound' AND projects IS NOT NULL").isEmpty()


def test_failed_request_is_http_error_regardless_of_body(spark):
    rows = [
        make_lease_response(1, [1], http_status=None),
        make_lease_response(2, http_status=503, body=""),
    ]
    classified_df = json_feeds.classify_responses(
        table(spark, schemas.LEASE_RESPONSES, rows), LEASE_FEED
    )
    assert set(group_rows(classified_df.select("verdict"), "verdict")) == {"http_error"}


def test_flatten_leases_preserves_raw_text(spark):
    name = ' A "B": 1.50 \\ 雲\n'
    body = f"""{{"Result": [{{"rental": []}}, {{"project": {json.dumps(name)}, "x" : 12345678.50,
        "rental": [{{"rent": 1E3}}, {{"rent": -0, "district": "04"}},
                   {{"rent": -0, "district": "04"}}]}}]}}"""
    responses_df = table(
        spark, schemas.LEASE_RESPONSES, [make_lease_response(7, body=body)] * 2
    )
    leases_df = json_feeds.flatten_leases(
        extract.parse_all_documents(responses_df, LEASE_FEED).accepted
    )
    actual_df = leases_df.select(
        "project_pos", "lease_pos", "rent", "district", "project", "x", "y"
    )
    assert actual_df.collect() == [
        (1, 0, "1E3", None, name, "12345678.50", None),
        (1, 1, "-0", "04", name, "12345678.50", None),
        (1, 2, "-0", "04", name, "12345678.50", None),
    ]


@pytest.mark.parametrize(
    "feed", [LEASE_FEED, MEDIAN_FEED], ids=lambda feed: feed.record_array
)
def test_accepts_unknown_keys_of_any_length_and_depth(spark, feed):
    long_text = 'é\\u00e9\\"🙂' * 20_000
    extra_field_cases = {
        '"deep":' + '{"a":[' * 30_000 + "]}" * 30_000: "sound",
        '"deep":' + "[" * 1200 + '{"x":true}' + "]" * 1200: "sound",
        f'"{"k" * 60_000}" : 1': "sound",
        f'"a":{{"{long_text}":{{"{long_text}":2}}}}': "sound",
        f'"{long_text}\\q":1': "malformed",
        f'"{long_text}\n":1': "malformed",
        f'"a":[{"1," * 30_000}],":":1': "malformed",
    }
    project_json = f'"project":"{long_text}","{feed.record_array}":[{{"district":4}}]'
    rows = [
        make_lease_response(n, body=f'{{"Result":[{{{extra_field},{project_json}}}]}}')
        for n, extra_field in enumerate(extra_field_cases)
    ]
    classified_df = json_feeds.classify_responses(
        table(spark, feed.response_schema, rows), feed
    )
    actual = sorted(classified_df.collect())
    assert [row.verdict for row in actual] == list(extra_field_cases.values())
    for [parsed] in (row.projects for row in actual if row.projects):
        assert (parsed.project, parsed[feed.record_array][0].district) == (
            json.loads(f'"{long_text}"'),
            "4",
        )


def test_flatten_quartiles_parses_and_validates_numbers(spark):
    body = """{"Result": [
        {"x": " 1.500 ", "y": 2, "rentalMedian": [
            {"median": 3.10}, {"median": 25e-1}, {"median": null}, {},
            {"median": "25e-1"}, {"median": "-"}]},
        {"x": 1, "rentalMedian": [{"median": "4"}]}]}"""
    responses_df = table(
        spark, schemas.MEDIAN_RESPONSES, [make_lease_response(1, body=body)]
    )
    quartiles_df = json_feeds.flatten_quartiles(
        extract.parse_all_documents(responses_df, MEDIAN_FEED).accepted
    )
    assert quartiles_df.select("median_psf", "is_valid").collect() == [
        (3.1, True),
        (2.5, True),
        (None, True),
        (None, True),
        (None, False),
        (None, False),
        (4.0, False),
    ]


def test_landed_responses_round_trip_and_filter_by_run_date(spark, tmp_path):
    rows = [
        make_lease_response(
            1,
            body='line\n"quoted"\\  ',
            fetched_at=datetime(2024, 5, 20, 23, 59, 59, 999999),
        ),
        make_lease_response(
            2, body=None, http_status=None, fetched_at=datetime(2024, 5, 21)
        ),
        make_lease_response(3, body="", ref_period=""),
        make_lease_response(4, ref_period="2021Q1"),
    ]
    landing.land_responses(table(spark, schemas.LEASE_RESPONSES, rows), str(tmp_path))
    assert_same_rows(json_feeds.read_responses(spark, LEASE_FEED, str(tmp_path)), rows)
    (tmp_path / "quarter=2021Q1" / "never_opened.json").write_text("not JSON")
    assert_same_rows(
        json_feeds.read_responses(spark, LEASE_FEED, str(tmp_path), date(2024, 5, 20)),
        rows[:1],
    )


def test_stop_fields_preserve_direct_text_content(spark):
    # Synthetic stop names: raw XML content mapped to the expected parsed value.
    cases = {
        "Opp <br/>Blk 1": "Opp Blk 1",
        "<note>old</note> Depot": " Depot",
        " a <![CDATA[<&]]]]>&gt; b ": " a <&]]> b ",
        "a&#13;\n\tb": "a\r\n\tb",
        " ": " ",
        "null": "null",
        "": None,
    }
    stops_xml = "".join(
        f"<busstop><details>{text}</details>"
        f"<coordinates><long>{text}</long><lat>{text}</lat></coordinates></busstop>"
        for text in cases
    )
    documents_df = table(
        spark, "doc_id bigint, body string", [(1, f"<a>{stops_xml}</a>")]
    )
    assert sorted(extract.listed_stops(documents_df).rows.collect()) == [
        (1, position, text, text, text) for position, text in enumerate(cases.values())
    ]


def test_numeric_project_name_joins_to_quartiles(spark, tmp_path):
    project_json = '"project": 12.50, "street": 1E3, "x": 1, "y": 2'
    feeds = [
        (LEASE_FEED, '{"leaseDate": "0223", "areaSqft": ">900", "rent": 1}'),
        (MEDIAN_FEED, '{"refPeriod": "2023Q1", "median": 35e-1}'),
    ]
    for feed, record in feeds:
        body = f'{{"Result": [{{{project_json}, "{feed.record_array}": [{record}]}}]}}'
        responses_df = table(
            spark, feed.response_schema, [make_lease_response(1, body=body)]
        )
        landing.land_responses(responses_df, f"{tmp_path}/{feed.record_array}")
    folders = (
        f"{tmp_path}/{name}" for name in ("rental", "rentalMedian", "report", "rejects")
    )
    report_df = exports.build_reporting_table(spark, *folders)
    assert report_df.select("project", "street", "median_psf").collect() == [
        ("12.50", "1E3", 3.5)
    ]


def make_edge_case_rows(count):
    rng = random.Random(2)
    tokens = [
        "04",
        " ",
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        "#",
        "\t",
        "é",
        "\x00",
        "NA",
        "null",
    ]
    return [
        [str(n), *("".join(rng.choices(tokens, k=rng.randrange(4))) for _ in "ab")]
        for n in range(count)
    ]


def test_csv_round_trips_and_overwrites_previous_export(spark, tmp_path):
    schema = "id string, a string, b string"
    rows = make_edge_case_rows(2000) + [["long", "x" * 100_000, None]]
    csv_files.write_csv(table(spark, schema, [("old", "", "")]), str(tmp_path))
    csv_files.write_csv(table(spark, schema, rows), str(tmp_path))
    actual = csv_files.read_csv(spark, str(tmp_path), schema).collect()
    assert sorted(actual) == sorted(
        tuple(field or None for field in row) for row in rows
    )


def test_external_csv_handles_mixed_line_endings_blank_lines_and_wrong_field_counts(
    spark, tmp_path
):
    rows = [
        [*row, last_field]
        for row, last_field in zip(make_edge_case_rows(900), ["", "1", 'a"'] * 300)
    ]
    buffer = io.StringIO()
    for index, row in enumerate(
        [list("iabc"), *rows, [], [], ["too", "few"], [" "], list("12345")]
    ):
        csv.writer(line := io.StringIO()).writerow(row)
        buffer.write(line.getvalue()[:-2] + ("\r\n", "\n")[index % 2])
    (tmp_path / "12.csv").write_text(buffer.getvalue(), newline="")
    (tmp_path / "13.csv").write_text("i,a,b,c\n")
    raw_df = csv_files.read_external_csv(
        spark, str(tmp_path), "i string, a string, b string, c string"
    )
    valid_df, malformed_df = csv_files.validate_records(raw_df)
    assert sorted(valid_df.collect()) == sorted(
        (12, *(field or None for field in row)) for row in rows
    )
    assert (valid_df.count(), malformed_df.count()) == (len(rows), 3)


def test_external_csv_handles_quoted_carriage_returns_and_very_wide_records(
    spark, tmp_path
):
    wide_record = "2" + "," * 30_000
    body = f'\r\n\na,b\r\n1,"x\r"\r\n{wide_record}\n3,5" pipe\n4,"\n\n""\r"\n5,"never\nclosed'
    (tmp_path / "1.csv").write_text(body, newline="")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", len(wide_record) + 28)
    valid_df, malformed_df = csv_files.validate_records(
        csv_files.read_external_csv(session, str(tmp_path), "a string, b string")
    )
    assert sorted(valid_df.collect()) == [
        (1, "1", "x\r"),
        (1, "3", '5" pipe'),
        (1, "4", '\n\n"\r'),
    ]
    assert sorted(row.malformed_record for row in malformed_df.collect()) == [
        wide_record,
        '5,"never\nclosed',
    ]


def test_failed_load_leaves_existing_table_intact(spark):
    name = f"{tables.create_scratch_database(spark, 'test')}.numbers"
    tables.replace_table(
        spark.range(3).withColumn("part", F.lit("old")), name, ["part"]
    )
    with pytest.raises(Exception, match="broken row"):
        tables.replace_table(
            spark.range(9).filter("assert_true(id < 8, 'broken row') IS NULL"), name
        )
    assert spark.table(name).count() == 3
    tables.replace_table(
        spark.table(name).selectExpr("id + 1 AS n", "'04' AS part"), name, ["part"]
    )
    assert sorted(spark.table(name).collect()) == [(1, "04"), (2, "04"), (3, "04")]


def test_replace_table_is_atomic(spark, monkeypatch):
    name = f"{tables.create_scratch_database(spark, 'test')}.numbers"
    row_counts = []
    original_sql = spark.sql
    tables.replace_table(spark.range(3), name)

    def sql_spy(statement):
        row_counts.append(spark.table(name).count())
        original_sql(statement)
        row_counts.append(spark.table(name).count())

    with monkeypatch.context() as patch:
        patch.setattr(spark, "sql", sql_spy)
        gzip_json_format = tables.StorageFormat("json", {"compression": "gzip"})
        tables.replace_table(spark.range(5), name, storage=gzip_json_format)
    assert row_counts == [3, 5]
    assert tables.get_table_format(spark, name) == "json"
    assert all(path.endswith(".json.gz") for path in spark.table(name).inputFiles())


def test_merge_replaces_affected_partitions_atomically(spark, tmp_path, monkeypatch):
    def merge(*rows):
        updates_df = table(spark, "key string, value int", rows)
        tables.merge_into(
            str(tmp_path), updates_df, F.col("key"), lambda old, new: old.union(new)
        )
        return tables.read_merged(spark, str(tmp_path), "value int")

    first_df = merge(("01", 1), ("02", 2))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(tables, "publish_text", lambda *_: 1 / 0)
        merge(("02", 8), ("03", 9))
    assert sorted(merge().collect()) == [(1,), (2,)]
    second_df = merge(("02", 3))
    assert sorted(second_df.collect()) == [(1,), (2,), (3,)]
    assert len(set(first_df.inputFiles()) & set(second_df.inputFiles())) == 1
    assert first_df.count() == 2
