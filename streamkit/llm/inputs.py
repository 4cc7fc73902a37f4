"""What the operators of this package share: reading tables, whole texts, tokenizers."""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.session import shared_dir

RANKS_FILE = "byte_bpe_50k.tiktoken"
TEXT_END = {"<|endoftext|>": 50256}
# The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_documents(spark: SparkSession, base: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """The column's text; null counts as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def utf8(name: str = "text") -> Column:
    """The text's UTF-8 bytes, so that Python tasks need not decode them."""
    return text_or_empty(name).cast("binary")


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder, so
    that later steps read the same rows even if executors are lost."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Unicode white space, as the split pattern sees it.
BLANKS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_RUN = 100_000
_RUN = f"(?<![{BLANKS}])[{BLANKS}]{{{LONG_RUN},}}"
# The split pattern leaves a run's last blank to the word behind it, but not to a text-end mark.
_LONG_BLANKS = re.compile(f"{_RUN}(?![^{BLANKS}])")
_LONG_BLANKS_OR_MARK = re.compile(f"{_RUN}(?:(?={re.escape(next(iter(TEXT_END)))})|(?![^{BLANKS}]))")


class ByteEncoder:
    """Byte-level BPE that takes texts of any form.

    The split pattern goes back over white space step by step, which fails on runs of about a
    million blanks. Such a run is one piece in any case, so it is encoded apart.
    """

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self._words = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                        special_tokens=TEXT_END)
        self._blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        self.n_vocab = self._words.n_vocab

    def _encode(self, text: str, encode: Callable[[str], list[int]], runs: re.Pattern) -> list[int]:
        if len(text) < LONG_RUN:
            return encode(text)
        ids, start = [], 0
        for run in runs.finditer(text):
            ids += encode(text[start:run.start()])
            ids += self._blanks.encode_ordinary(run[0])
            start = run.end()
        return ids + encode(text[start:])

    def encode_ordinary(self, text: str) -> list[int]:
        """Ids of ``text``; a text-end mark in it is taken as ordinary characters."""
        return self._encode(text, self._words.encode_ordinary, _LONG_BLANKS)

    def encode_marked(self, text: str) -> list[int]:
        """Ids of ``text``; a text-end mark in it keeps its own id."""
        return self._encode(text, functools.partial(self._words.encode, allowed_special="all"), _LONG_BLANKS_OR_MARK)


@functools.cache
def byte_encoder(folder: str | None = None) -> ByteEncoder:
    """The 50k byte-level BPE. ``folder`` defaults to ``$TOKENIZER_DIR``, which must
    be readable on every executor."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return ByteEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})
