"""Small input tables covering the edge cases that the jobs must handle.

All data is synthetic and skewed: a third of the rows share one id, one tenant, or one vector
and text. Numbers are not quantized, ids may be negative, and every optional column has nulls.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from seekframe.jobs.datasets import CONTENT_COLUMNS, SCHEMAS

WORDS = [
    "la",
    "la",
    "la",
    "La",
    "12",
    "7",
    "élan",
    "дом",
    "タツ",
    "a_b",
    "it's",
    "x" * 400,
    "e\u0301",
    "${la}",
    "\\",
]
WORDS += [f"w{number}" for number in range(25)]
STATUSES = [
    "published",
    "published",
    "published",
    "draft",
    "draft ",
    "Published",
    "archived",
    "expired",
    "",
    None,
]
TENANTS = ["velmoqa", "velmoqa", "north", "south", "", None]
LABELS = ["red", "red", "RED", "blue", "it's", "", None]


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet and return the folder path. Tables with no given rows are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema.toNullable())
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


class EdgeCaseTableGenerator:
    """Generates reproducible edge-case tables from a random seed."""

    def __init__(self, seed: int = 1, size: int = 360):
        self.size = size
        self.dice = random.Random(seed)
        self.numbers = np.random.default_rng(seed)
        self.centres = self.numbers.normal(0, 0.08, (6, 128))
        self.passages = [
            {"row_id": row_id, "load_no": self.pick(-3, 0, 4), **self.content()}
            for row_id in self.dice.sample(
                [*range(-70, size), *range(2**40, 2**40 + size)], size
            )
        ]

    def pick(self, *options):
        return self.dice.choice(options)

    def sometimes(self, probability: float, edge_case, default):
        return edge_case if self.dice.random() < probability else default

    def moment(self, month: int) -> datetime:
        return datetime(2025, month, 1) + timedelta(
            hours=18 * self.dice.randrange(40), microseconds=self.pick(0, 0, 1)
        )

    def text(self, max_words: int) -> str | None:
        words = self.dice.choices(WORDS, k=self.dice.randint(1, max_words))
        text = "".join(
            word + self.pick(" ", " ", " ", ", ", "\t", "\u00a0", "\x0b")
            for word in words
        )[:-1]
        return self.sometimes(0.08, self.pick(None, "", "?!"), text)

    def vector(self, length: int = 128) -> list | None:
        valid = (
            self.centres[self.dice.randrange(6)] + self.numbers.normal(0, 0.02, 128)
        )[:length].tolist()
        corrupted = [
            [element, *valid[1:]] for element in (None, math.nan, math.inf, -math.inf)
        ]
        return self.sometimes(
            0.12,
            self.pick(None, [], valid[1:], valid * 2, [0.0] * length, *corrupted),
            valid,
        )

    def labels(self) -> list | None:
        return self.sometimes(
            0.2, None, self.dice.choices(LABELS, k=self.dice.randrange(4))
        )

    def identifier(self) -> str:
        random_id = self.pick("d", "d", "D", " d") + str(
            self.dice.randrange(self.size // 3)
        )
        return self.sometimes(1 / 3, "home#0", random_id)

    def content(self) -> dict:
        is_duplicate = self.dice.random() < 1 / 3
        return {
            "id": self.identifier(),
            "tenant": self.pick(*TENANTS),
            "title": self.text(2),
            "body": "la la la 12 w1" if is_duplicate else self.text(30),
            "label_list": self.labels(),
            "status": self.pick(*STATUSES),
            "view_count": self.pick(None, -5, 0, 9, 99, 100, 101, 1000, 2**40 + 1),
            "rating": self.pick(
                None, math.nan, math.inf, -math.inf, 0.0, 1.5, 4.0, 5.0
            ),
            "updated_at": self.sometimes(0.1, None, self.moment(self.pick(1, 2))),
            "vector": self.centres[0].tolist() if is_duplicate else self.vector(),
            "title_vector": self.vector(8),
            "bit_code": self.sometimes(
                0.1, self.pick(None, b"", b"short"), self.dice.randbytes(16)
            ),
        }

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.dice.choices(rows, k=len(rows) // 5)
            + rows[:1] * (len(rows) // 3)
        )
        return self.dice.sample(rows, len(rows))

    def sent_in(self) -> dict:
        existing_values = {
            name: self.dice.choice(self.passages)[name] for name in CONTENT_COLUMNS
        }
        return self.pick(existing_values, self.content()) | self.sometimes(
            0.05, {"id": None}, {}
        )

    def edit(self, edit_id: int) -> dict:
        kind = self.pick(*["set_status", "add_views"] * 6, "delete", "DELETE", None)
        return {
            "edit_id": edit_id,
            "id": self.sometimes(
                0.05,
                None,
                self.identifier().replace("#", "" if kind == "delete" else "#"),
            ),
            "edit_kind": kind,
            "only_status": self.sometimes(0.1, None, self.pick(*STATUSES)),
            "new_status": self.pick(*STATUSES),
            "view_delta": self.pick(None, 0, -7, 3, 2**31 - 1),
        }

    def request(self, request_id: int) -> dict:
        dtypes = {
            "half": "<f2",
            "float": "<f4",
            "double": "<f8",
            "int": "<f4",
            None: "<f4",
        }
        packed_type, dtype = self.pick(*dtypes.items())
        packed = np.array(self.vector() or [], dtype=float).astype(dtype).tobytes()
        query_type = self.pick(
            "vector", "auto", None, "fts", "fts", "hybrid", "hybrid", "FTS"
        )
        return {
            "request_id": request_id,
            "query_type": query_type,
            "query_text": self.sometimes(0.1, "la la", self.text(3)),
            "query_vector": self.sometimes(
                0.8 * (query_type == "fts"),
                None,
                self.sometimes(0.1, [0.0] * 128, self.vector()),
            ),
            "title_vector": self.vector(8),
            "bit_code": self.sometimes(
                0.1, self.pick(None, b"short"), self.dice.randbytes(16)
            ),
            "packed_type": packed_type,
            "packed_vector": self.sometimes(0.1, self.pick(None, packed[:-1]), packed),
            "metric": self.pick(None, "l2", "cosine", "cosine", "dot", "L2"),
            "top_k": self.pick(None, -1, 0, 1, 3, 50, 2000),
            "min_distance": self.pick(None, None, math.nan, -math.inf, 0.0, 0.09, 2.0),
            "max_distance": self.pick(None, None, math.nan, math.inf, 0.0, 0.1, 1.7),
            "tenant": self.pick(None, None, "nobody", *TENANTS),
            "status": self.pick(None, None, None, None, *STATUSES),
            "label_list": self.labels(),
            "updated_from": self.pick(None, None, self.moment(1), self.moment(2)),
            "updated_to": self.pick(None, None, self.moment(1), self.moment(2)),
        }

    def logged_query(self, query_id: int) -> dict:
        return {
            "query_id": query_id,
            "asked_at": self.sometimes(0.05, None, self.moment(7)),
            "tenant": self.pick("nobody", *TENANTS),
            "query_text": self.text(3),
            "query_vector": self.sometimes(
                1 / 3, self.centres[0].tolist(), self.vector()
            ),
        }

    def candidate(self, hit_pos: int) -> dict:
        return {
            "query_id": self.sometimes(1 / 3, 0, self.dice.randrange(-5, 45)),
            "list_no": self.dice.randrange(4),
            "hit_pos": hit_pos,
            "row_id": self.sometimes(
                0.1,
                self.pick(None, -999),
                self.dice.choice(self.passages[:25])["row_id"],
            ),
            "raw_score": self.sometimes(
                0.2, self.pick(None, math.nan, math.inf, 0.5), self.dice.random()
            ),
        }

    def payload(self, fields: dict, invalid_overrides: list[dict]) -> str | None:
        items = list(
            (fields | self.sometimes(0.15, self.pick(*invalid_overrides), {})).items()
        )
        line = json.dumps(
            dict(self.dice.sample(items, len(items))),
            ensure_ascii=self.pick(True, False),
        )
        malformed = self.pick(
            None,
            "",
            line[:-1],
            f"[{line}]",
            f"{line} x",
            line[:-1] + ', "id": ["again"]}',
        )
        return self.sometimes(0.08, malformed, line)

    def upload(self) -> str | None:
        values = [*self.numbers.normal(0, 1, 126).round(4).tolist(), 1, 2e-7]
        vectors = {"vector": values, "title_vector": values[-8:]}
        fields = {"id": ['a "quoted" ]} id'], "title": [self.text(3) or ""], **vectors}
        invalid = [
            {"vector": []},
            {"vector": values * 2},
            {"title_vector": [1]},
            {"vector": [None]},
            {"vector": ["1"]},
        ]
        return self.payload(
            fields,
            [*invalid, {"id": "bare"}, {"id": [7]}, {"title": [None]}, {"ID": ["x"]}],
        )

    def attributes(self) -> str | None:
        fields = {
            "id": ["a"],
            "priority": [self.pick(None, 0, 255)],
            "checksum": [self.pick(None, 0, 2**63, 2**64 - 1)],
            "rating": [self.pick(None, 4, 0.1, -1e300)],
            "active": [self.pick(None, True, False)],
            "published": [self.pick(None, "2024-02-29", "9999-12-31", "1500-03-01")],
            "seen_at": [self.pick(None, "2025-03-30T02:30:00", "1500-03-01T00:00:00")],
        }
        invalid = [
            {"priority": [256]},
            {"priority": [1.0]},
            {"checksum": [2**64]},
            {"checksum": [-1]},
        ]
        invalid += [{"rating": ["1"]}, {"active": [1]}]
        invalid += [
            {"published": ["2025-02-29"]},
            {"published": ["2025-2-1"]},
            {"id": [None]},
        ]
        invalid += [
            {"seen_at": ["2025-01-01T24:00:00"]},
            {"seen_at": ["2025-01-01T01:00:00Z"]},
        ]
        return self.payload(fields, invalid)

    def tables(self) -> dict[str, list[dict]]:
        """Generate the rows of every input table, keyed by table name."""
        indices = range(self.size // 2)
        changes = [
            {
                "change_id": 997 * n - 5000,
                "batch_no": self.pick(-1, 2, 5),
                "arrived_at": self.moment(7),
            }
            | self.sent_in()
            for n in indices
        ]
        export_rows = [
            row for row in (self.sent_in() for _ in indices) if row["tenant"] != "south"
        ]
        candidates = [self.candidate(3 * n - 9) for n in range(2 * self.size)]
        graded_hits = [hit for hit in candidates if hit["row_id"] is not None]
        archived_ids = [
            *(row["row_id"] for row in self.passages[:20]),
            *range(-120, -100),
        ]
        return {
            "passages": self.passages,
            "passage_changes": self.redelivered(changes),
            "tenant_export": [
                {"export_line": n, **row} for n, row in enumerate(export_rows)
            ],
            "passage_edits": self.redelivered(
                [self.edit(1021 * n) for n in range(self.size)]
            ),
            "passage_archive": [
                {"row_id": row_id, "id": "old", "title": self.text(2)}
                for row_id in archived_ids
            ],
            "upload_lines": [
                {
                    "line_id": n,
                    "upload_id": n // 3 * (n % 3 > 0),
                    "payload": self.upload(),
                }
                for n in indices
            ],
            "attribute_lines": [
                {"line_id": n, "payload": self.attributes()} for n in range(self.size)
            ],
            "search_requests": [self.request(n) for n in range(-3, 70)],
            "query_log": self.redelivered([self.logged_query(n) for n in range(40)]),
            "candidate_hits": self.redelivered(candidates),
            "relevance_grades": [
                {"grade_id": n, "grade": self.pick(None, 0, 1, 3), **hit}
                for n, hit in enumerate(graded_hits)
            ],
            "documents": [{"doc_id": n, "text": self.text(400)} for n in range(40)],
            "benchmark": [{"item_id": n, "text": self.text(40)} for n in range(15)],
        }
