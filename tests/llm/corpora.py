"""Small test corpora. All texts are synthetic, including the deliberate edge cases and corrupted samples."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "an be cor de el fi gu ha in jo ké lu mö ni os pra st th".split()
ODD_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    " leading and trailing ",
    "ÄÖÜ İstanbul ΟΔΟΣ ǅ é ﬁn",
    "no break   wide　space\u0085 next  line",
    "日本語のテキスト、句読点。 😀👩‍👩‍👧 \U0001f9ff",
    "nul\x00byte \x1c\x1f \x7f�",
    "it's 12345 they'll <|endoftext|>x <|startoftext|> <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "a\n\n\nb\r\nb\r\n \n \na",
    "#*$%&|<> !!! ... ---",
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(num_words: int, seed: int) -> str:
    """Generate synthetic sentences with a skewed word distribution."""
    rng, parts = random.Random(seed), []
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 3, 4])))
        parts.append(
            rng.choice([word] * 9 + [word.title()])
            + rng.choice([" "] * 16 + [", ", ". ", ".\n"])
        )
    return "".join(parts).rstrip()


def lower_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split a text into words, lowercasing only ASCII letters."""
    return re.findall(pattern, (text or "").translate(_LOWER))


def documents(spark, texts, ids=None, partitions=3):
    """Create a corpus DataFrame from ``texts``, with each text's list index in the ``row`` column."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, index)
        for index, (doc_id, text) in enumerate(zip(ids, texts, strict=True))
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, row int").repartition(
        partitions, "row"
    )


def collect_in_order(df):
    """Collect the rows of a corpus created by ``documents`` in their original input order."""
    return sorted(df.collect(), key=lambda row: row["row"])


def write_table(folder, name, rows, schema_ddl):
    """Write tuples as a Parquet input table for a job."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet")
