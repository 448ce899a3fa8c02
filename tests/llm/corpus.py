"""Small test corpora. All texts, credentials and corrupted data are synthetic."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stormlake.llm.queries import SCHEMAS

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "a",
    "two words",
    "12345 678",
    "nul\x00inside and no break\x85space\x1c",
    "Ünïcödé ÉCOLE école İ 中文 текст 😀😀 é",
    "trailing line\r\ntrailing line\r\n",
    "it's  I'LL they've\n\n\n   indented <|endoftext|><|endoftext|> after <|endoftext",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "clean_text",
        "n_tokens",
        "n_words",
        "secrets",
        "token_ids",
        "kept_bytes",
        "lang_pred",
        "label",
    ),
    *(
        "row",
        "page",
        "key",
        "data",
        "document",
        "host",
        "salt",
        "hashes",
        "line",
        "lines",
        "words",
        "whole",
        "spans",
    ),
)


def random_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random words. Different seeds are unlikely to share a word sequence."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7)))
        for _ in range(num_words)
    ]
    return " ".join(
        f"{word}." if i % 9 == 8 or i == num_words - 1 else word
        for i, word in enumerate(words)
    )


def replace_random_words(text: str, seed: int, num_words: int) -> str:
    """Return the text with ``num_words`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_words):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: list,
    ids: list | None = None,
    sources: list | None = None,
) -> DataFrame:
    """Create a DataFrame with the ``documents`` schema, defaulting to IDs from 0 and a single source."""
    rows = zip(ids or range(len(texts)), texts, sources or ["site"] * len(texts))
    return spark.createDataFrame(
        [
            (doc_id, text, None, source, text and len(text) or 0)
            for doc_id, text, source in rows
        ],
        SCHEMAS["documents"],
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with edge-case and very long texts, duplicate rows and IDs, null IDs and an all-null row."""
    texts = [
        *EDGE_CASE_TEXTS,
        random_prose(1, 40_000),
        random_prose(2, 80),
        random_prose(2, 80),
        random_prose(3, 80),
        random_prose(4, 80),
        random_prose(5, 80),
    ]
    ids = [*range(len(EDGE_CASE_TEXTS) + 1), 100, 100, 100, None, None]
    null_row_df = spark.createDataFrame([(None,) * 5], SCHEMAS["documents"])
    return documents(spark, texts, ids).union(null_row_df)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with operator columns, plus one with a dot in its name."""
    return docs.selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS), "'mine' AS `a.b`"
    )


def write_corpus(output_dir, **tables: list[tuple]) -> str:
    """Write all corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def read_column(data_dir: str, table_name: str, key_col: str, value_col: str) -> dict:
    """Read a Parquet table into a dict that maps ``key_col`` to ``value_col``."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect columns sorted by ``doc_id``, as values for one column or tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
