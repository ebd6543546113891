"""Tests for the text preprocessing package. ``TOKENIZER_DIR`` must point to the directory of vocabulary files."""
