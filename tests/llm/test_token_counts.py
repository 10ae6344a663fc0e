"""Test token counts against the reference tokenizer libraries."""

import os
import pickle
import random
import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loanloom.llm import queries, token_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)

TEXT_FRAGMENTS = [
    *"   \n\t\r''!.-1é漢😀\xa0\x85\x1ć\x00",
    "s",
    "ll",
    "re",
    "it",
    "The",
    "2024",
    "<|endoftext|>",
    "<|end",
    "|>",
]


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(texts, path):
    if path.endswith(".model"):
        return list(
            map(
                len,
                SentencePieceProcessor(model_file=path).encode(
                    [text or "" for text in texts]
                ),
            )
        )
    tokenizer = Tokenizer.from_file(path)
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_document_token_counts_match_reference(spark, folder_with):
    corpus_dir = folder_with(
        "<|endoftext|>", "a  <|endoftext|><|endoftext|> b", generate_text(0, 50_000)
    )
    rows = read_parquet_rows(corpus_dir)
    actual = collect_by_doc_id(queries.document_token_counts(spark, corpus_dir))
    for row, n_tokens in zip(
        rows, reference_token_counts([row["text"] for row in rows], tokenizer_file())
    ):
        assert actual[row["doc_id"]][1:] == (
            len((row["text"] or "").encode()),
            n_tokens,
            n_tokens > 512,
        )


@pytest.mark.parametrize("cache_slots", [7, 2**16])
def test_edge_case_token_counts_are_exact_regardless_of_cache_size(
    monkeypatch, cache_slots
):
    monkeypatch.setattr(token_counts, "CACHE_SLOTS", cache_slots)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14))) for _ in range(6_000)
    ]
    texts += [
        f"the{chr(codepoint)}'s 1{chr(codepoint)}  {chr(codepoint)}"
        for codepoint in range(0xE000, sys.maxunicode, 499)
    ]
    counter = token_counts.ByteLevelCounter(Path(tokenizer_file()).read_text())
    counts = np.concatenate(
        [
            counter.count(pa.array(texts[start : start + 50]))
            for start in range(0, len(texts), 50)
        ]
    )
    assert counts.tolist() == reference_token_counts(texts, tokenizer_file())


def test_pre_token_lookup_prefers_first_tier_cache():
    counter = token_counts.ByteLevelCounter(Path(tokenizer_file()).read_text())
    texts = pa.array([" the the the end"])
    (frequencies,) = counter.tally([pa.record_batch({"text": texts})])
    assert frequencies["uses"].to_pylist() == [3, 1] and counter.count(texts) == 4
    counter.frequent.put(
        np.asarray(frequencies["hash"][:1]).view(np.uint64), np.array([10])
    )
    assert counter.count(texts) == 31


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizers_match_reference(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 200), "<|endoftext|> <s>"]
    actual = collect_by_doc_id(
        token_counts.count_tokens(make_documents_df(spark, texts), tokenizer_file(name))
    )
    assert [
        actual[doc_id].n_tokens for doc_id in sorted(actual)
    ] == reference_token_counts(texts, tokenizer_file(name))


def test_pickled_counter_works_without_package_installed(tmp_path):
    payload = pickle.dumps(
        token_counts.PickleByValue(
            token_counts.ByteLevelCounter(Path(tokenizer_file()).read_text())
        )
    )
    script = "import pickle, pyarrow, sys; print(pickle.load(sys.stdin.buffer).count(pyarrow.array(['a b'])))"
    worker = subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, capture_output=True
    )
    assert worker.stdout == b"[2]\n", worker.stderr
