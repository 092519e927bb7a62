"""Compare edit log replay with a sequential reference implementation."""

import random

import pytest

from seekframe.jobs.writes import replay_edit_log
from seekframe.operators import edit_log
from tests.awkward_tables import write_tables
from tests.support import values

STATUSES = [None, "", "a", "b", "c", "d"]


def generate_rows_and_edits(edit_ids):
    rng = random.Random(5)
    rows = [
        {
            "row_id": n,
            "id": rng.choice(["hot", "x", "y", "z"]),
            "status": rng.choice(STATUSES),
            "view_count": rng.choice([None, 3]),
        }
        for n in range(60)
    ]
    edits = []
    for edit_id in sorted(edit_ids):
        kind = rng.choices(
            ["set_status", "add_views", "delete", "touch"], [20, 60, 2, 5]
        )[0]
        edits.append(
            {
                "edit_id": edit_id,
                "id": rng.choice(["hot", "hot", "x", "y", "unknown", None]),
                "edit_kind": kind,
                "only_status": rng.choice(
                    STATUSES
                    if kind == "add_views" or rng.random() < 0.1
                    else STATUSES[1:]
                ),
                "new_status": rng.choice(STATUSES),
                "view_delta": rng.choice([None, -2, 1, 40]),
            }
        )
    return rows, edits


def replay_edits(rows, edits):
    remaining_rows = []
    for row in rows:
        status = row["status"]
        views = row["view_count"]
        applied_count = 0
        for edit in edits:
            if edit["id"] != row["id"] or edit["only_status"] not in (None, status):
                continue
            if edit["edit_kind"] == "delete":
                break
            if edit["edit_kind"] == "set_status":
                status = edit["new_status"]
                applied_count = applied_count + 1
            elif edit["edit_kind"] == "add_views":
                views = (views or 0) + (edit["view_delta"] or 0)
                applied_count = applied_count + 1
        else:
            remaining_rows.append(
                (row["row_id"], row["id"], status, views, applied_count)
            )
    return remaining_rows


@pytest.mark.parametrize(
    ("edit_ids", "fan_in_bits"),
    [(range(400), 2), ([-(2**63), *range(-150, 150), 2**63 - 1], 12)],
)
def test_aggregated_edits_match_sequential_replay(
    spark, tmp_path, monkeypatch, edit_ids, fan_in_bits
):
    monkeypatch.setattr(edit_log, "FAN_IN_BITS", fan_in_bits)
    rows, edits = generate_rows_and_edits(edit_ids)
    data_dir = write_tables(
        tmp_path, {"passages": rows, "passage_edits": edits[::-1] + edits[::7]}
    )
    expected = replay_edits(rows, edits)
    assert 0 < len(expected) < len(rows)
    assert sorted(values(replay_edit_log(spark, data_dir))) == expected


def test_rerun_applies_only_newer_edits(spark, tmp_path):
    rows, edits = generate_rows_and_edits(range(120))
    for edit_count in (50, 50, 120):
        data_dir = write_tables(
            tmp_path, {"passages": rows, "passage_edits": edits[:edit_count]}
        )
        result_df = replay_edit_log(spark, data_dir, str(tmp_path / "database"))
        assert sorted(values(result_df)) == replay_edits(rows, edits[:edit_count])
