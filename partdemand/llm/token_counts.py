"""Exact token counts that skip the merges for pre-tokens which are proven to be one token."""

import json
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from partdemand.llm.batches import Columns, map_to_struct
from partdemand.llm.frames import valid_text
from partdemand.llm.words import Words

# Counts that a task remembers. Forgetting one only means merging it again.
_MAX_CACHE_ENTRIES = 1 << 18


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` of each `text`, replacing columns of those names.

    The count is that of the `tokenizers` library for the file at `tokenizer_path`, without added
    special tokens, truncation or padding; the string of a special token inside a text is one token.
    A null text is empty, and rows are counted independently. Executors need no copy of the file.
    Long texts are taken whole, and an empty table stays empty.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Both parts are bounded by the size of the vocabulary.
    shared = documents.sparkSession.sparkContext.broadcast(
        (definition, find_single_token_pretokens(definition))
    )
    counted = map_to_struct(
        lambda: TokenCounter(*shared.value), "n_tokens bigint", text=valid_text()
    )
    return documents.withColumns(
        {
            "n_bytes": F.octet_length(valid_text()).cast("bigint"),
            "n_tokens": counted["n_tokens"],
        }
    )


def find_single_token_pretokens(definition: str) -> frozenset[str]:
    """The pre-tokens that a tokenizer, given as JSON, encodes as exactly one token.

    Standing in the vocabulary is not enough: the merges may take another way through the string,
    or the entry may only occur inside words. So every entry is put through the model.
    """
    settings = json.loads(definition)["model"]
    if settings.get("dropout"):
        raise ValueError("A tokenizer with dropout has no fixed token count.")
    tokenizer = Tokenizer.from_str(definition)
    word_end = settings.get("end_of_word_suffix") or ""
    entries = {entry.removesuffix(word_end) for entry in tokenizer.get_vocab(False)}
    merge = tokenizer.model.tokenize
    return frozenset(entry for entry in entries if len(merge(entry)) == 1)


class TokenCounter:
    """Counts the tokens of the texts in one task."""

    def __init__(self, definition: str, whole_tokens: frozenset[str]):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._whole_tokens = whole_tokens
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._merge = tokenizer.model.tokenize
        added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        spellings = {*added, *map(self._normalize, added)}
        self._has_added = re.compile(
            "|".join(map(re.escape, spellings)) or "(?!)"
        ).search
        self._by_word = self._drops_white_space() and not re.search(
            r"\s", "".join(added)
        )
        self._count_word = lru_cache(_MAX_CACHE_ENTRIES)(self.count)

    def __call__(self, batch: pa.RecordBatch) -> Columns:
        if not self._by_word:
            return {
                "n_tokens": [self.count(text) for text in batch["text"].to_pylist()]
            }
        words = Words.of(batch["text"])
        distinct = words.vocabulary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(map(self._count_word, distinct), np.int64, len(distinct))
        return {"n_tokens": words.vocabulary_totals(counts)}

    def count(self, text: str) -> int:
        normalized = self._normalize(text)
        if self._has_added(text) or self._has_added(normalized):
            return len(self._tokenizer.encode(text, add_special_tokens=False))
        return sum(
            1 if pre_token in self._whole_tokens else len(self._merge(pre_token))
            for pre_token in self._pre_tokens(normalized)
        )

    def _pre_tokens(self, normalized: str) -> list[str]:
        if self._pre_tokenizer is None:
            return [normalized]
        return [
            pre_token
            for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _drops_white_space(self) -> bool:
        """If so, a text's count is the sum over its words, and each distinct word is cut once."""
        first, second = (self._pre_tokens(self._normalize(word)) for word in ("a", "!"))
        return all(
            self._pre_tokens(self._normalize(f"{gap}a{gap}a{gap}{gap}!{gap}!{gap}"))
            == 2 * first + 2 * second
            for gap in " \t\n\v\f\r"
        )
