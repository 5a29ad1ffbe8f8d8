from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from partdemand.llm.queries import COUNTING_TOKENIZER, tokenizer_path
from partdemand.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_pretokens,
)
from tests.llm.support import to_multiset, documents, generate_text, with_edge_case_rows

TEXT_FRAGMENTS = st.sampled_from(
    [*" \t\n\x0b\x85\xa0'sA1!́Σİ", "the", "'ll", "<|endoftext|>"]
)


@cache
def loaded(name: str) -> tuple[Tokenizer, TokenCounter]:
    tokenizer_json = Path(tokenizer_path(name)).read_text()
    return Tokenizer.from_str(tokenizer_json), TokenCounter(
        tokenizer_json, find_single_token_pretokens(tokenizer_json)
    )


def test_counts_match_reference_tokenizer_on_edge_case_rows(spark):
    rows = with_edge_case_rows(
        [generate_text(1, 200), "The quick brown fox.", generate_text(2, 50_000)]
    )
    reference_tokenizer, _ = loaded(COUNTING_TOKENIZER)
    counts_df = count_tokens(documents(spark, rows), tokenizer_path(COUNTING_TOKENIZER))
    assert to_multiset(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "row")
    ) == to_multiset(
        (
            doc_id,
            len((text or "").encode()),
            len(reference_tokenizer.encode(text or "")),
            "mine",
        )
        for doc_id, text in rows
    )


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_counts_match_reference_tokenizer_on_arbitrary_text(name, texts):
    reference_tokenizer, counter = loaded(name)
    counts = counter(pa.record_batch({"text": texts}))["n_tokens"]
    assert list(counts) == [
        len(reference_tokenizer.encode(text, add_special_tokens=False))
        for text in texts
    ]


def test_single_token_pretokens_exclude_tokens_unreachable_by_merges():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    assert find_single_token_pretokens(tokenizer.to_str()) == {
        "a",
        "b",
        "c",
        "ab",
        "bc",
    }


def test_rejects_tokenizer_with_dropout():
    with pytest.raises(ValueError, match="dropout"):
        find_single_token_pretokens(
            Tokenizer(models.BPE({"a": 0}, [], dropout=0.1)).to_str()
        )
