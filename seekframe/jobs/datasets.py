"""Input table schemas and related constants shared across jobs.

Each table is a Parquet file or directory named ``<name>.parquet``. Any non-key value may be null or malformed.

* ``passages``: the multi-tenant base table. ``row_id`` is unique, ``id`` is the business key and may have
  duplicates, and ``load_no`` identifies the append that wrote the row. ``passage_archive`` is an older extract.
* ``passage_changes``: a batched change feed of rows to append or merge. ``tenant_export`` is a full,
  up-to-date export of some tenants, and ``passage_edits`` is a log of row-level commands.
* ``upload_lines`` and ``attribute_lines``: JSON-encoded rows in which every value is a list.
* ``search_requests``: saved searches with per-request limits and filters. ``query_log``: raw user queries.
* ``candidate_hits``: external retriever results for logged queries. ``relevance_grades``: raters' labels for them.
* ``documents`` and ``benchmark``: long texts, and the paragraphs used to query them.

Feeds and logs may contain duplicate and out-of-order rows. Rows with the same feed id are duplicates.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from seekframe.functions.filters import Compare
from seekframe.functions.row_dictionaries import unsigned_field
from seekframe.operators.knn import VectorSpace
from seekframe.sources.schema import vector_field

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()
BYTES = BinaryType()
BOOLEAN = BooleanType()
LABELS = ArrayType(StringType())


def fields(**types: DataType) -> list[StructField]:
    """Build nullable struct fields in argument order."""
    return [StructField(name, data_type) for name, data_type in types.items()]


BODY_VECTORS = VectorSpace("vector", 128)
TITLE_VECTORS = VectorSpace("title_vector", 8)
BIT_CODES = VectorSpace("bit_code", 16, "hamming")
# PQ code bytes per body vector, for indexes that return estimated distances or serve filtered or non-L2 searches.
SEARCH_SUB_VECTORS = 16

_VECTOR = vector_field("vector", BODY_VECTORS.dimension)
_TITLE_VECTOR = vector_field("title_vector", TITLE_VECTORS.dimension)
_QUERY_VECTOR = vector_field("query_vector", BODY_VECTORS.dimension)
_ID = StructField("id", TEXT, nullable=False)

# User-supplied passage fields.
CONTENT_FIELDS = [
    _ID,
    *fields(tenant=TEXT, title=TEXT, body=TEXT, label_list=LABELS, status=TEXT),
    *fields(view_count=LONG, rating=DOUBLE, updated_at=TIME),
    _VECTOR,
    _TITLE_VECTOR,
    *fields(bit_code=BYTES),
]
CONTENT_COLUMNS = [field.name for field in CONTENT_FIELDS]
# Content columns that jobs return to show the state of a table.
OUTPUT_COLUMNS = ["id", "tenant", "title", "status", "updated_at", "vector"]

PASSAGES_SCHEMA = StructType([*fields(row_id=LONG, load_no=INT), *CONTENT_FIELDS])

SCHEMAS = {
    "passages": PASSAGES_SCHEMA,
    "passage_changes": StructType(
        [*fields(change_id=LONG, batch_no=INT, arrived_at=TIME), *CONTENT_FIELDS]
    ),
    "tenant_export": StructType([*fields(export_line=LONG), *CONTENT_FIELDS]),
    "passage_edits": StructType(
        fields(
            edit_id=LONG,
            id=TEXT,
            edit_kind=TEXT,
            only_status=TEXT,
            new_status=TEXT,
            view_delta=INT,
            issued_at=TIME,
        )
    ),
    "passage_archive": StructType(
        fields(row_id=LONG, title=TEXT, shelf=TEXT, tenant=TEXT, id=TEXT)
    ),
    "upload_lines": StructType(fields(line_id=LONG, upload_id=LONG, payload=TEXT)),
    "attribute_lines": StructType(fields(line_id=LONG, payload=TEXT)),
    "search_requests": StructType(
        [
            *fields(request_id=LONG, query_type=TEXT, query_text=TEXT),
            _QUERY_VECTOR,
            _TITLE_VECTOR,
            *fields(
                bit_code=BYTES,
                packed_type=TEXT,
                packed_vector=BYTES,
                metric=TEXT,
                top_k=INT,
            ),
            *fields(
                min_distance=DOUBLE,
                max_distance=DOUBLE,
                tenant=TEXT,
                status=TEXT,
                label_list=LABELS,
            ),
            *fields(updated_from=TIME, updated_to=TIME),
        ]
    ),
    "query_log": StructType(
        [
            *fields(query_id=LONG, asked_at=TIME, tenant=TEXT, query_text=TEXT),
            _QUERY_VECTOR,
        ]
    ),
    "candidate_hits": StructType(
        fields(query_id=LONG, list_no=INT, hit_pos=INT, row_id=LONG, raw_score=DOUBLE)
    ),
    "relevance_grades": StructType(
        fields(grade_id=LONG, query_id=LONG, row_id=LONG, grade=INT)
    ),
    "documents": StructType(fields(doc_id=LONG, text=TEXT)),
    "benchmark": StructType(fields(item_id=LONG, text=TEXT)),
}

# Schemas of the JSON payloads in upload_lines and attribute_lines.
UPLOAD_FIELDS = StructType(
    [_ID, StructField("title", TEXT, nullable=False), _VECTOR, _TITLE_VECTOR]
)
ATTRIBUTE_FIELDS = StructType(
    [
        _ID,
        unsigned_field("priority", 8),
        unsigned_field("checksum", 64),
        *fields(rating=DOUBLE, active=BOOLEAN, published=DateType(), seen_at=TIME),
    ]
)

# Optional filters on a search request.
SAME_TENANT = Compare("tenant", "=", "tenant")
SAME_STATUS = Compare("status", "=", "status")
REQUEST_FILTERS = [
    SAME_TENANT,
    SAME_STATUS,
    Compare("updated_at", ">=", "updated_from"),
    Compare("updated_at", "<", "updated_to"),
]

IS_EXPIRED = "status = 'expired'"
