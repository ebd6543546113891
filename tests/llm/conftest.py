"""Shared vocabulary fixtures for the tokenizer tests."""

import pytest
import tiktoken

from swipewatch.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer(vocabulary):
    """Reference tiktoken encoding with the same vocabulary, used to pre-tokenize and encode whole texts."""
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
