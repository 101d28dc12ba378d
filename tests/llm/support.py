"""Test helpers and small synthetic corpora."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.llm.brute_force import Documents

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """row size ticket bucket copy digest text_key line lines place start count weight score
    ids kept result slot winner label features draw language a.b""".split()


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Create a three-partition DataFrame with ``doc_id``, ``text`` and any extra string columns."""
    schema = pa.schema(
        {"doc_id": "int64"} | dict.fromkeys(("text", *extra_columns), "string")
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("theirs")))


def assert_columns_preserved(result: DataFrame, *replaced_columns: str) -> None:
    """Assert that column names are unique and conflicting columns are unchanged, except ``replaced_columns``."""
    assert len(set(result.columns)) == len(result.columns)
    preserved_columns = [
        f"`{name}`" for name in CONFLICTING_COLUMN_NAMES if name not in replaced_columns
    ]
    assert set(result.select(*preserved_columns).first()) == {"theirs"}


def generate_text(seed: object, num_words: int, alphabet: str = "abcdefghé") -> str:
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(repr(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text((seed, index), 1, "xyz")
    return " ".join(words)


def make_edge_case_documents() -> Documents:
    """Return rows with nulls, blanks, repeated and extreme ids, exact and near duplicates, shared lines and long texts."""
    base_text = generate_text("story", 120)
    footer = generate_text("footer", 14)
    long_text = generate_text("long", 60_000)
    return [
        *[
            (1, None),
            (2, ""),
            (3, " \t\n\x0b\x0c\r"),
            (4, None),
            (5, "\n"),
            (6, "One"),
            (7, "oNE"),
            (8, " one\n"),
        ],
        *[
            (9, "É"),
            (10, "é"),
            (11, "a b c\x00d 🙂"),
            (12, "ab" * 200),
            (13, "ba" * 90),
            (14, "no " * 300),
        ],
        *[
            (20, base_text),
            (20, base_text),
            (21, base_text.upper()),
            (22, replace_random_words(base_text, 1, 1)),
            (23, replace_random_words(base_text, 2, 40)),
        ],
        *[
            (None, base_text),
            (None, generate_text("nameless", 30)),
            (None, None),
            (24, base_text[:50]),
            (25, base_text[60:109]),
        ],
        *[
            (30, generate_text("twin", 20)),
            (30, f"{generate_text('twin', 20)}\n{footer}"),
            (2**63 - 1, footer),
            (-(2**62), footer),
        ],
        *[
            (
                40 + n,
                f"{generate_text(n, 25)}\n {footer.title() if n % 2 else footer}\r\nshort\n{footer}",
            )
            for n in range(6)
        ],
        *[(50, long_text), (51, replace_random_words(long_text, 3, 50))],
    ]


def read_sample_documents(data_dir: str) -> Documents:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
