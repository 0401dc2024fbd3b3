"""Synthetic test documents and the edge-case rows that every operator must handle."""

import random
import re
import string
from pathlib import Path

import duckdb
from pyspark.sql.functions import lit

from tallypoint.llm.tables import SCHEMAS
from tallypoint.operators.frames import rows_to_df

_FUNCTION_WORDS = "the of and to a in is that it for was on with as by be".split()
_SYLLABLES = "ba ke di mo lu ra se ni to vu pe ga zo fi hu la".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "record doc row keys key removed leaks line node score kept length place".split()
)
CONFLICTING_COLUMNS += (
    "part mask rank weight buckets uses words identity licenses".split()
)


def generate_prose(num_words, seed):
    """Generate sentences of random pseudowords mixed with English function words."""
    rng, words = random.Random(seed), []
    for position in range(num_words):
        if rng.random() < 0.3:
            word = rng.choices(_FUNCTION_WORDS, [1 / rank for rank in range(1, 17)])[0]
        else:
            word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        words.append({0: word.capitalize(), 11: f"{word}."}.get(position % 12, word))
    return " ".join(words)


def perturb_text(text, num_changes, seed):
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_changes):
        words[position] = "".join(rng.choices(string.ascii_lowercase, k=7))
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").translate(_ASCII_LOWER))


def split_alphanumeric_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def write_table(spark, data_dir, name, rows):
    rows_to_df(spark, rows, SCHEMAS[name]).coalesce(2).write.parquet(
        f"{data_dir}/{name}.parquet"
    )


def run_corpus_sql(sql, data_dir):
    """Run ``sql`` in DuckDB against the corpus tables in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for path in filter(
            Path.exists, (Path(data_dir, f"{name}.parquet") for name in SCHEMAS)
        ):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).fetchall()


def make_documents_df(spark, texts):
    """Build a DataFrame from ``(doc_id, text)`` pairs or plain texts, which use their index as ID."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return rows_to_df(spark, rows, "doc_id bigint, text string").coalesce(2)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b"]})


EDGE_CASE_ROWS = [
    (1000, None),
    (1001, ""),
    (1002, " \t\r\n\v\f "),
    (1003, "one"),
    (1004, "ÄRGER\u00a0İ\u2028x 😀 e\u0301 \x1c \x00 中文 <|endoftext|>"),
    (1005, generate_prose(30_000, "long")),
    (1006, "x" * 20_000),
    (1007, generate_prose(40, "repeated row")),
    (1007, generate_prose(40, "repeated row")),
    (1008, generate_prose(40, "first under one id")),
    (1008, generate_prose(40, "second under one id")),
    (None, generate_prose(40, "no id")),
]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return bool(re.search("Python|Pandas|InArrow", get_executed_plan(df)))
