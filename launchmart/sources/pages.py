"""Landed page files: choosing the copy to use, parsing, and exploding records.

A page is one JSON object ``{"count", "next", "previous", "results": [...]}``
landed as a row ``(source_file, landed_at, body)``. Bodies are parsed with a
declared schema whose leaves are all strings, so a JSON number ``7`` and a
string ``"7"`` both arrive as ``"7"`` and no inference pass over the data is
needed. A body that fails to parse yields no records and is reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchmart.functions.columns import ingest_date_of, page_number_of

S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


ID_NAME = _struct(("id", S), ("name", S))

# One launch record, reduced to the fields the pipeline reads. Leaves are
# strings; long free text such as the mission description is not declared, so
# the parser skips it.
RECORD_SCHEMA = _struct(
    ("id", S),
    ("name", S),
    ("slug", S),
    ("status", _struct(("id", S), ("name", S), ("abbrev", S))),
    ("last_updated", S),
    ("net", S),
    ("net_precision", ID_NAME),
    ("launch_service_provider", _struct(("id", S), ("name", S), ("type", S))),
    (
        "rocket",
        _struct(
            ("id", S),
            ("configuration", _struct(("id", S), ("name", S), ("full_name", S))),
            ("launcher_stage", T.ArrayType(_struct(("serial", S), ("reused", S), ("flight_number", S)))),
        ),
    ),
    (
        "mission",
        _struct(
            ("id", S),
            ("name", S),
            ("type", S),
            ("orbit", _struct(("id", S), ("name", S), ("abbrev", S))),
            ("payloads", T.ArrayType(_struct(("id", S), ("mass_kg", S)))),
        ),
    ),
    (
        "pad",
        _struct(
            ("id", S),
            ("name", S),
            ("location", _struct(("id", S), ("name", S), ("celestial_body", ID_NAME))),
        ),
    ),
    ("program", T.ArrayType(ID_NAME)),
    ("orbital_launch_attempt_count", S),
)

# The smallest record shape: enough to tell valid pages and count records
# without parsing the records' fields.
RECORD_COUNT_SCHEMA = _struct(("id", S))

# Fields every narrowed record schema keeps: the id and the version that
# choose a launch's newest record.
RECORD_KEY_FIELDS = ("id", "last_updated")


def record_schema_for(*paths: str, schema: T.StructType = RECORD_SCHEMA) -> T.StructType:
    """``schema`` cut down to the id, the version and the dotted ``paths``.

    Fields left out are skipped by the JSON parser and never shuffled, so a
    job that reads two fields of each record parses and moves only those.
    A path naming a struct keeps the whole struct.
    """
    wanted = (*RECORD_KEY_FIELDS, *paths)

    def cut(struct: T.StructType, names: list[str]) -> T.StructType:
        kept = []
        for f in struct.fields:
            if f.name in names:
                kept.append(f)
                continue
            inner = [n[len(f.name) + 1 :] for n in names if n.startswith(f.name + ".")]
            if inner and isinstance(f.dataType, T.StructType):
                kept.append(T.StructField(f.name, cut(f.dataType, inner), f.nullable))
        return T.StructType(kept)

    return cut(schema, list(wanted))

PAGES_TABLE_SCHEMA = _struct(("source_file", S), ("landed_at", T.TimestampType()), ("body", S))


def latest_landings(pages: DataFrame) -> DataFrame:
    """One row per ``source_file``: its copy with the latest ``landed_at``.

    ``max`` over a (landed_at, body) struct aggregates partially on each map
    task, so a file landed many times is reduced before the shuffle.
    """
    return (
        pages.groupBy("source_file")
        .agg(F.max(F.struct("landed_at", "body")).alias("_latest"))
        .select("source_file", "_latest.landed_at", "_latest.body")
    )


# Wrapping a body in brackets makes the parser read to its end: text after the
# object, or a second object, breaks the array or adds an element to it.
PAGE_SCHEMA = T.ArrayType(_struct(("count", S), ("next", S), ("results", T.ArrayType(S))))
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def split_pages(pages: DataFrame, *keep: str) -> DataFrame:
    """Parse each body down to its records' own ``texts``, and add lineage and validity; ``keep`` names further columns to keep.

    Adds ``ingest_date`` and ``page_number`` from the file name, the page's
    fields and ``is_valid``: the whole body is one JSON object with a
    ``results`` array. The texts of an invalid page mean nothing.
    """
    page = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), PAGE_SCHEMA, STRICT_JSON)
    parsed = pages.withColumn("pages", page).withColumn("page", F.get("pages", F.lit(0)))
    valid = (F.size("pages") == 1) & F.col("page.results").isNotNull()
    return parsed.select(
        *keep,
        "source_file",
        "landed_at",
        "body",
        ingest_date_of("source_file").alias("ingest_date"),
        page_number_of("source_file").alias("page_number"),
        F.col("page.count").alias("count_text"),
        F.col("page.next").alias("next"),
        F.col("page.results").alias("texts"),
        F.coalesce(valid, F.lit(False)).alias("is_valid"),
    )


def parse_pages(pages: DataFrame, record_schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """``split_pages`` with the records parsed into ``results``.

    Each record is parsed from its own text, so odd contents or an element that
    is no object leave the page valid and read as null. ``record_schema`` names
    the record fields to extract; a narrower one parses faster.
    """
    records = F.transform("texts", lambda r: F.from_json(r, record_schema)).alias("results")
    found = split_pages(pages)
    return found.select(*[records if c == "texts" else F.col(c) for c in found.columns])


def latest_parsed(parsed: DataFrame) -> DataFrame:
    """One row per ``source_file`` of parsed pages: its latest landing, without the body.

    Choosing after parsing moves the fields that are read instead of whole bodies.
    Landings of the same moment are copies; a hash of the body keeps the choice fixed.
    """
    rest = F.struct(*[c for c in parsed.columns if c not in ("source_file", "body")])
    newest = F.max_by(rest, F.struct("landed_at", F.xxhash64("body")))
    return parsed.groupBy("source_file").agg(newest.alias("_latest")).select("source_file", "_latest.*")


def page_records(parsed: DataFrame) -> DataFrame:
    """One row per element of ``results`` of the valid pages, with its position.

    Invalid pages explode a null array and so give no rows. Filtering on
    ``is_valid`` instead would let the optimizer push the filter below the
    parse and run the JSON parser twice per body.
    """
    return parsed.select(
        "source_file",
        "landed_at",
        "ingest_date",
        "page_number",
        F.posexplode(F.when(F.col("is_valid"), F.col("results"))).alias("pos", "rec"),
    )


def records_of_latest(pages: DataFrame, record_schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Records of every file's latest landing, unparsable bodies skipped."""
    return page_records(latest_parsed(parse_pages(pages, record_schema)))


def newest_record_per_id(records: DataFrame) -> DataFrame:
    """For each non-null record id, its newest record.

    Newest is the greatest ``last_updated`` text (nulls last), then the
    smallest ``source_file``, then the first position in the body. The
    ``row_number() == 1`` filter is planned with a partial group limit before
    the shuffle, so repeats of one id are cut down on the map side.
    """
    w = Window.partitionBy("launch_id").orderBy(
        F.col("rec.last_updated").desc_nulls_last(),
        F.col("source_file").asc(),
        F.col("pos").asc(),
    )
    return (
        records.withColumn("launch_id", F.col("rec.id"))
        .where(F.col("launch_id").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .drop("_rn")
    )
