"""Small test corpora for the text operators. All text defined here is synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "Salt",
    "group",
    "cell",
    "place",
    "listed_key",
    "fingerprint",
    "n_words",
    "kept",
    "row_hash",
)

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu é ß".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "a",
    "Two Words",
    "TWO\twords",
    "It's 3.14, isn't it? We'll see: 'tis ''odd'' 've",
    "x \n<|endoftext|>y <|endoftext|> <|startoftext|>z<|endoftext| <|ENDOFTEXT|>",
    "É é İ ΟΔΟΣ ǅ ﬁ 字漢 😀 ́a ≮ a  b  c   d　\u0085  e",
    "nul\0byte \x1c\x1f \x7f",
    "line\r\nline\r\n\n \nline\nline",
    "a " * 300,
    "one two three four five six one two three four five seven",
    "#*$%&|<> \\ _",
    "z" * 20_000,
    generate_text(0, 40_000),
]


def make_edge_case_documents() -> list[tuple]:
    """Return ``(doc_id, text)`` for each edge-case text, plus duplicate rows and reused, null and extreme IDs."""
    normal_text = generate_text(1, 60)
    extra_rows = [
        (100, normal_text),
        (100, normal_text),
        (100, generate_text(2, 60)),
        (None, generate_text(3, 60)),
        (None, None),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *extra_rows,
        (-(2**63), generate_text(4, 60)),
        (2**63 - 1, normal_text),
    ]


def make_documents_table(rows) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text, lang, source)`` tuples. Omitted trailing fields are null."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def documents(spark, rows, num_partitions: int = 3):
    """Build a repartitioned DataFrame from the rows, adding every column in ``CONFLICTING_COLUMN_NAMES``."""
    table = make_documents_table(rows)
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(
            name, pa.array(["theirs"] * len(table), pa.string())
        )
    return spark.createDataFrame(table).repartition(num_partitions)


def sql(statement: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def read_sample_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def read_sample_documents(data_dir: str) -> list[tuple]:
    return list(
        zip(
            *read_sample_table(data_dir, "documents")
            .select(["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
