"""Small test corpora and reference implementations for the text operators."""

import random
import re
import zlib
from collections import namedtuple
from importlib import resources

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from gammatlas.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from gammatlas.llm.tokenizing import resolve_tokenizer_path

BYTE_BPE = resolve_tokenizer_path(BYTE_TOKENIZER)
WORD_BPE = resolve_tokenizer_path(WORD_TOKENIZER)

Doc = namedtuple("Doc", "doc_id text lang source n_chars", defaults=["en", "web", 0])
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score row count size start position key block digest set_id label content others ids "
    "n_tokens secrets fingerprint lang_pred a.b"
).split()


def generate_text(n_words: int, seed: int, letters: str = "aeiostnrlh") -> str:
    """Generate reproducible sentences of random synthetic words."""
    rng = random.Random(seed)
    words = ("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words))
    return " ".join(word + rng.choice([""] * 12 + [",", ".", ".\n"]) for word in words)


EDGE_CASE_DOCS = [
    Doc(1, None),
    Doc(2, ""),
    Doc(3, " \t\n\v\f\r "),
    Doc(4, "One", None, None, None),
    Doc(
        -5,
        "It's  a TEST,\r\nof\u00a0 spaces \u2003x\x1c y\x00 and É, İ, ΟΔΟΣ  e\u0301.",
    ),
    Doc(6, "\ufeff世界。\n😀 😀\u3000 привет, мир  <|endoftext|> a<|startoftext|>b"),
    Doc(7, "12 345 ... ?!"),
    Doc(8, generate_text(25_000, 1), "en", "books"),
    Doc(9, "ta" * 3000),
    *[Doc(10, generate_text(40, 2))] * 3,
    Doc(10, generate_text(30, 3)),
    Doc(2**63 - 2, generate_text(40, 2), "de", "books"),
    Doc(None, generate_text(20, 4)),
    Doc(None, None, None, None, None),
]


def frame(spark, docs, add_conflicting_columns: bool = True):
    """Create a DataFrame from `docs`, by default with extra columns to expose name collisions."""
    df = spark.createDataFrame(list(docs), SCHEMA).coalesce(3)
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES} | {
        "tags": create_map(lit(1), lit(2))
    }
    return df.withColumns(extra_columns) if add_conflicting_columns else df


def read_docs(folder: str) -> list[Doc]:
    """Read the `documents` table in `folder`."""
    return [
        Doc(**row) for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    ]


def words(text: str | None) -> list[str]:
    """Split `text` on ASCII whitespace, lowercasing only ASCII letters."""
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def sort_by_id(docs) -> list[Doc]:
    """Sort documents by ID (nulls last), then by text."""
    return sorted(
        docs, key=lambda doc: (doc.doc_id is None, doc.doc_id or 0, doc.text or "")
    )


def encode_with_reference_tokenizer(docs, path: str) -> list[list[int]]:
    """Return the token IDs for each document's full text, using the `tokenizers` library."""
    texts = [doc.text or "" for doc in docs]
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(texts, False, False)
    ]


def run_sql_statement(name: str, folder: str) -> list[tuple]:
    """Run one of the library's SQL statements in DuckDB on the `documents` table in `folder`."""
    statement = (resources.files("gammatlas.llm") / "sql" / f"{name}.sql").read_text()
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        connection.read_parquet(f"{folder}/documents.parquet").create("documents")
        return connection.sql(statement).fetchall()


def plan_uses_python(df) -> bool:
    """Return whether the physical plan of `df` contains Python, Arrow or pandas operators."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Arrow|Pandas", plan))
