"""Small test corpora. All text, names, addresses and credentials in this directory are synthetic."""

import random
import re

import pyarrow.parquet as pq

from loanloom.execution import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu ré ñu".split()


def generate_text(seed, n_words):
    """Generate sentences of random pseudo-words, up to three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def make_documents_df(spark, rows):
    """Create a documents DataFrame from (doc_id, text, source) tuples or plain strings."""
    records = [
        row if isinstance(row, tuple) else (index, row, "web")
        for index, row in enumerate(rows)
    ]
    return create_local_df(spark, records, DOCUMENT_SCHEMA)


def read_parquet_rows(data_dir, name="documents"):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "\x00 nul\x00inside \x1c\x1d\x85\xa0 spaces that　are not",
    "﻿😀😀 𝔘𝔫𝔦 İstanbul ǅ ß ſ K é 漢字かな",
    "ha " * 500,
    "line\n" * 40 + "line\r\n\n\n",
    "x" * 30_000,
]
