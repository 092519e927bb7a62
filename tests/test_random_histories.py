"""Random sequences of writes and upkeep, against a list of rows in memory."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.types import StructType

from seekframe import IndexSpec, MergeRules
from seekframe.operators.postings import term_statistics
from tests.support import values


class TableModelChecker:
    """Applies each step to a table and to its model."""

    def __init__(self, table, seed):
        self.table = table
        self.rows = []
        self.dice = random.Random(seed)

    def some_rows(self):
        rows = [
            (key, self.dice.choice("abcdef")) for key in self.dice.sample(range(12), 4)
        ]
        return rows, self.table.spark.sql(
            f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS t(key, word)"
        )

    def append(self):
        rows, frame = self.some_rows()
        self.table.add(frame)
        self.rows += rows

    def upsert(self):
        rows, frame = self.some_rows()
        self.table.merge(frame, MergeRules(["key"]))
        fresh = [row for row in rows if row[0] not in dict(self.rows)]
        self.rows = [
            (key, dict(rows).get(key, word)) for key, word in self.rows
        ] + fresh

    def update(self):
        old, new = self.dice.sample("abcdef", 2)
        self.table.update({"word": new}, f"word = '{old}'")
        self.rows = [(key, new if word == old else word) for key, word in self.rows]

    def delete(self):
        remainder = self.dice.randrange(4)
        self.table.delete(f"key % 4 = {remainder}")
        self.rows = [row for row in self.rows if row[0] % 4 != remainder]

    def compact(self):
        self.table.compact(self.dice.choice([None, 100]))
        self.table.prune(timedelta(0), delete_unverified=True)

    def refresh(self):
        self.table.indexes.refresh(consolidate=self.dice.random() < 0.4)

    def step(self):
        steps = [
            self.append,
            self.upsert,
            self.update,
            self.delete,
            self.compact,
            self.refresh,
            self.refresh,
        ]
        self.dice.choice(steps)()


@pytest.mark.parametrize("seed", [0, 1])
def test_table_and_index_follow_the_model(database, seed):
    table = database.create_table("t", StructType.fromDDL("key int, word string"))
    history = TableModelChecker(table, seed)
    history.append()
    table.create_index(IndexSpec.text("word"))
    for _ in range(14):
        history.step()
        assert sorted(values(table.read(), "key", "word")) == sorted(history.rows)
        indexed = term_statistics(table.indexes["word_idx"].entries())
        assert dict(values(indexed, "term", "df")) == Counter(
            word for _, word in history.rows
        )
