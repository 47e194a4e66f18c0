"""Token counting with a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The tokenizer overflows its stack on very long runs of one character class, so text is encoded in chunks.
# A space after a word is always a token boundary; a chunk is split elsewhere only if it has no such space.
_CHUNK_PATTERN = re.compile(
    r".{1,20000}\Z|.{1,20000}(?<=\S)(?= )|.{1,20000}", re.DOTALL
)


def token_count(text: Column | str, vocab_path: str | None = None) -> Column:
    """Count the tokens in a full text, returning 0 for null or empty text.

    ``vocab_path`` points to a BPE ranks file, by default :data:`DEFAULT_VOCABULARY` in the ``TOKENIZER_DIR``
    directory. The file is read on the driver and its ranks are serialized with the query plan.
    """
    lines = (
        Path(vocab_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = tiktoken.Encoding(
            "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        for texts in batches:
            chunked_texts = (
                _CHUNK_PATTERN.findall(text.as_py() or "") for text in texts
            )
            yield pa.array(
                [
                    sum(len(bpe.encode_ordinary(chunk)) for chunk in chunks)
                    for chunks in chunked_texts
                ],
                pa.int64(),
            )

    return count_tokens(text)
