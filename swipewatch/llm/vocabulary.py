"""The vocabulary of a byte-level BPE tokenizer, read from a rank file."""

import base64
import functools
import itertools
import os
import re
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from pathlib import Path

import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from swipewatch.llm.columns import all_matches

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex for the public 50k vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CATEGORY = re.compile(r"\\p\{[LMN][a-z]?\}")
_SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class Vocabulary:
    """Token ids, which are also the BPE merge ranks, and the pre-tokenization regex."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line, by default from the ``TOKENIZER_DIR`` directory.

        The file is only needed on the driver.
        """
        rank_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        lines = filter(None, map(bytes.split, rank_file.read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @property
    def size(self) -> int:
        """The highest token id plus one."""
        return max(self.ranks.values()) + 1

    def words(self, text: Column) -> Column:
        """Split text into pre-tokens the same way tiktoken does."""
        return all_matches(
            text,
            "(?U)"
            + _CATEGORY.sub(
                lambda category: _unicode_char_class(category[0]), self.pattern
            ),
        )

    def with_reserved(self, tokens: Sequence[str]) -> "Vocabulary":
        """Return a copy with the reserved ``tokens`` assigned to the next free ids, for decoding."""
        reserved_ranks = {
            token.encode(): token_id for token_id, token in enumerate(tokens, self.size)
        }
        return replace(self, ranks={**self.ranks, **reserved_ranks})


def make_word_encoder(ranks: Mapping[bytes, int]) -> Callable[[str], list[int]]:
    """Return a function that BPE-encodes one word into token ids, without pre-tokenization or special tokens."""
    return tiktoken.Encoding(
        "ranks", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@functools.cache
def _unicode_char_class(category: str) -> str:
    """Build a Java character class for a Unicode category, including code points newer than the JVM's tables."""
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "members", pat_str=category, mergeable_ranks=byte_ranks, special_tokens={}
    )
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if code_point not in _SURROGATES
    )
    category_chars = matcher.decode(matcher.encode_ordinary(all_chars))
    missing_in_jvm = (
        SparkSession.active()
        .range(1)
        .select(F.regexp_replace(F.lit(category_chars), category, ""))
        .first()[0]
    )
    runs = [
        list(run)
        for _, run in itertools.groupby(
            enumerate(map(ord, missing_in_jvm)), lambda pair: pair[1] - pair[0]
        )
    ]
    ranges = "".join(rf"\x{{{run[0][1]:X}}}-\x{{{run[-1][1]:X}}}" for run in runs)
    # Test for unassigned code points first so that all other characters skip the range checks.
    return rf"[{category}[\p{{Cn}}&&[{ranges}]]]" if ranges else category
