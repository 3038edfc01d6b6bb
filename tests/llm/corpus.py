"""Helpers for building small test corpora. All texts defined here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from frostbay.llm.tables import SCHEMAS
from frostbay.statements import load_statement

SYLLABLES = "ka lo mi ne su ta ré ño bü za chi ven dor pel".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  spaces   three \n\n lines\t",
    "<s> </s> <unk> <|endoftext|>x <0x41> ▁mark▁ ▁",
    "nul\x00byte \x1c\x85\xa0 　 wide",
    "ÉCOLE école ́x İstanbul ΟΔΟΣ ﬁ ① ｆｕｌｌ ㍿ ¨",
    "汉字没有空格的句子" * 3,
    "😀👩‍👩‍👧 𓀀𓀁 don't 'tis 1234.5",
]

# Names of the operators' output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "digest Record record_ data spans kept ids n_tokens n_words rule component_id node item_id "
    "document identity row rank weight start count a.b"
).split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate random text from a vocabulary large enough to avoid accidental phrase overlap."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text: str, seed: object, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with random out-of-vocabulary tokens."""
    words = text.split(" ")
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with three partitions from a DDL schema and rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(3)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, with extra columns to expose name collisions."""
    df = make_df(spark, "doc_id long, text string", rows)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def with_edge_case_rows(
    texts: Sequence[str | None],
) -> list[tuple[int | None, str | None]]:
    """Enumerate `texts` and the edge cases; add a null ID, a duplicate ID and a duplicate row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        (None, generate_text("no id", 50)),
        (0, generate_text("same id", 50)),
        rows[0],
    ]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of `rows_of`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in `data_dir` as row tuples."""
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run a query's SQL file in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.register(
                table, pq.read_table(Path(data_dir, f"{table}.parquet"))
            )
        return connection.sql(load_statement(query_name)).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
