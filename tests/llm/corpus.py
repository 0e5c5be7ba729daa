"""Small synthetic corpora for tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyledger.sources.literals import literal_table

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "document key token start anchor probe part rank group features label row _key0 _found0 "
    "_fields0 _slot0 _place0 _spread a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "Ünïcödé ÉCOLE\u00a0no\u2003break 日本語 🙂🙂 \u0085 end\x1c\x00 ",
    "  it's   spaced\n\n\n  out <|endoftext|> 12345 .  ",
    "x" * 30_000,
]

# Two distinct words that collide under the fast hash function.
HASH_COLLISION_WORDS = ("internationalize", "vancmqtiyChdUmCl")


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words of one to three syllables."""
    syllables = "an er in on th re ed nd ha at en es of or nt ea ti to it st".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def random_sentences(rng: random.Random, count: int) -> str:
    """Generate capitalized sentences separated by spaces or newlines."""
    sentences = (
        " ".join(random_words(rng, rng.randint(6, 18))).capitalize()
        for _ in range(count)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Assign IDs to `texts` and append edge cases.

    These include unusual texts, a very long text, a duplicate row, a duplicate ID and null IDs.
    """
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, random_sentences(random.Random(99), 2500)])
    )
    return [
        *rows,
        rows[1],
        (2, rows[3][1]),
        (None, rows[0][1]),
        (None, None),
        (-5, rows[4][1]),
    ]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows and add the `CONFLICTING_COLUMNS`."""
    df = literal_table(spark, rows, "doc_id long, text string").repartition(partitions)
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_extra_columns_preserved(df: DataFrame) -> None:
    """Assert that each of the `CONFLICTING_COLUMNS` appears exactly once and is still a string."""
    assert [column for column in df.dtypes if column[0] in CONFLICTING_COLUMNS] == [
        (name, "string") for name in CONFLICTING_COLUMNS
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def count_row_values(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in `columns`."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in df.select(*columns).collect()
    )


def run_sql(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table().to_pylist()
