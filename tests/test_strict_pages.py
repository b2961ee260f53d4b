"""Page validity, landings, first loads and white space on made-up bodies and rows."""

from __future__ import annotations

import datetime as dt

import pytest

from launchmart.functions.columns import integer_from_text, parse_utc_timestamp
from launchmart.plans.load import run_load
from launchmart.plans.pages import overwritten_pages, record_field_types
from launchmart.sources.pages import PAGES_TABLE_SCHEMA, page_records, parse_pages
from launchmart.sources.seed import SEED_SCHEMA, export_worksheet, read_worksheet
from launchmart.streaming.ingest import flatten_batch

NOW = dt.datetime(2026, 1, 1)
RECORD = '{"id": "a", "last_updated": "2026-01-01T00:00:00Z"}'


@pytest.mark.parametrize(
    ("body", "valid", "records"),
    [
        ('{"count": 1, "next": null, "results": [%s]}' % RECORD, True, 1),
        ('{"results": [%s, 5, null, "text"]}' % RECORD, True, 4),
        ('{"results": []}', True, 0),
        ('{"results": [%s]} and more' % RECORD, False, 0),
        ('{"results": [%s]}{"results": []}' % RECORD, False, 0),
        ('{"results": [%s]},{"results": []}' % RECORD, False, 0),
        ("{'results': []}", False, 0),
        ('{"results": [], "count": NaN}', False, 0),
        ('{"results": [%s' % RECORD, False, 0),
        ('{"results": null}', False, 0),
        ("[]", False, 0),
        ("", False, 0),
        (None, False, 0),
    ],
)
def test_page_validity(spark, body, valid, records):
    parsed = parse_pages(spark.createDataFrame([("launches_20260101_page001.json", NOW, body)], PAGES_TABLE_SCHEMA))
    assert parsed.first().is_valid == valid
    assert page_records(parsed).count() == records


def test_every_landing_in_a_batch_counts(spark):
    page = lambda key: '{"results": [{"id": "%s"}]}' % key
    rows = [("launches_20260101_page001.json", NOW + dt.timedelta(days=k), page(key)) for k, key in enumerate("ab")]
    found, _ = flatten_batch(spark.createDataFrame(rows, PAGES_TABLE_SCHEMA))
    assert {r.launch_id for r in found.collect()} == {"a", "b"}


def test_first_load_needs_no_tables(spark, tmp_dir):
    body = '{"results": [%s]}' % RECORD
    spark.createDataFrame([("launches_20260101_page001.json", NOW, body)], PAGES_TABLE_SCHEMA).write.parquet(f"{tmp_dir}/launch_pages.parquet")
    store, result = run_load(spark, tmp_dir, f"{tmp_dir}/store")
    assert (result.rows_inserted, store.current().count(), store.audit().count()) == (1, 1, 1)


def test_failed_flatten_is_audited(spark, tmp_dir):
    store_root = f"{tmp_dir}/store"
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_load(spark, tmp_dir, store_root)
    assert [r.status for r in spark.read.parquet(f"{store_root}/load_audit").collect()] == ["failed"]


def test_white_space_is_kept_in_names_and_not_in_numbers(spark, tmp_dir):
    rows = [("1", " Heron ", 1, None, None, None, "", None), ("2", "Heron", 1, None, None, None, None, "a, b")]
    table = spark.createDataFrame(rows, SEED_SCHEMA)
    export_worksheet(table, f"{tmp_dir}/sheet")
    assert sorted(map(str, read_worksheet(spark, f"{tmp_dir}/sheet", SEED_SCHEMA).collect())) == sorted(map(str, table.collect()))
    texts = spark.createDataFrame([("7\n", "2026-01-01T00:00:00Z\n"), ("7", "2026-01-01T00:00:00Z")], "n string, t string")
    assert [(r.n, r.t is None) for r in texts.select(integer_from_text("n").alias("n"), parse_utc_timestamp("t").alias("t")).collect()] == [(None, True), (7, False)]


def test_page_reports_agree_on_trailing_text_and_repeated_keys(spark, tmp_dir):
    """The bodies are made up: one has text after its object, one a record that repeats a key."""
    body = '{"results": [%s, {"id": "b", "n": 1, "n": "x"}]}' % RECORD
    other = '{"results": [%s, {"id": "b", "n": "x"}, {"id": "c"}]}' % RECORD
    later = NOW + dt.timedelta(days=1)
    names = [f"launches_20260101_page00{i}.json" for i in (1, 2)]
    rows = [(names[0], NOW, body), (names[0], later, other), (names[1], NOW, body), (names[1], later, body + " and more")]
    spark.createDataFrame(rows, PAGES_TABLE_SCHEMA).write.parquet(f"{tmp_dir}/launch_pages.parquet")
    assert {r.source_file: r.changed_ids for r in overwritten_pages(spark, tmp_dir).collect()} == {names[0]: 1, names[1]: None}
    types = {(r.field, r.json_type, r.records) for r in record_field_types(spark, tmp_dir).collect()}
    assert types == {("id", "string", 3), ("last_updated", "string", 1), ("n", "string", 1)}
