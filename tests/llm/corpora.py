"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an er in or us".split()

# Names that the operators use for their output or internal columns.
CONFLICTING_COLUMN_NAMES = """
    key _key _result _words _windows row rows block word words ids tokens seed position line lines host hashes score
    predicted kept clean_text n_words secrets fingerprint component_id node item_id item_ids contaminated toxic
    lang_pred
""".split()


def generate_text(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate random pseudo-words, with a full stop after every tenth word."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(words))


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with nulls, empty and very long texts, duplicate rows and IDs, and unusual characters."""
    return [
        (1, generate_text(1, 80)),
        (1, generate_text(1, 80)),
        (1, generate_text(2, 80)),
        (2, None),
        (3, ""),
        (4, " \n\t\r\x0b\x0c "),
        (5, generate_text(3, 30_000)),
        (6, "a" * 3000),
        (7, "Ünï ÇÖDE İ ẞ 漢字かな 😀 x y é \x00 <|endoftext|> <s> it's 12.5%"),
        (8, "one"),
        (None, generate_text(1, 80)),
        (None, generate_text(4, 80)),
        (None, None),
        (-(2**63), generate_text(5, 60)),
        (2**62, generate_text(5, 60)),
    ]


def table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table of documents from (doc_id, text) rows, optionally followed by language and source."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row), n_chars=len(row[1] or "")) for row in rows],
        SCHEMA,
    )


def corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(table(rows)).repartition(2)


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "odd. name"]}
    )


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of the columns that pass through any shuffle exchange in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput (.*)", plan)))
    )
