"""Fixture that provides the ``tokenizers`` library as the reference implementation for the encoder."""

import os

import pytest
from tokenizers import Tokenizer

from textsignal.llm.byte_bpe import DEFAULT_VOCABULARY

pytest.register_assert_rewrite("tests.llm.corpora")


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a list of texts to token IDs with the reference tokenizer."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )

    def encode(texts):
        encodings = tokenizer.encode_batch_fast(
            [text or "" for text in texts], add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    return encode
