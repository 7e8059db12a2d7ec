"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tests.comparison import plan_of

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "12345 !!! 67",
    "  Leading and   trailing \n\n",
    "Ünï ÇÖDÉ ßİ 𝔘𝔫𝔦 😀👩‍👩‍👧 é ́ 日本語のテキスト",
    "no\xa0break\xa0   wide　 line  \x1c \x85 end\x00nul",
    "It's they're I'LL 'd <|endoftext|> and<|endoftext|>  <|endoftext|>\n<|startoftext|>",
    "a" * 3000,
    "again " * 400,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count size rank run digest shard name group root component score length start ids task place "
    "turn toxic kept keep_id fingerprint chosen docs dropped piece value part slot a.b"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ko mi tu ren sal vo ni ek dor"
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    names = [column.split()[0] for column in schema.split(",")]
    data_types = [
        pa.string() if "string" in column else pa.int64()
        for column in schema.split(",")
    ]
    arrow_table = pa.Table.from_pylist(
        [dict(zip(names, row)) for row in rows], pa.schema(zip(names, data_types))
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0 and all ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(table(spark, enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        marker in plan_of(df) for marker in ("Python", "Pandas", "Arrow", "UDF")
    )
