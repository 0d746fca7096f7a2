"""Token counts of whole texts under a public tokenizer file.

Each Arrow batch is encoded in ranges of rows of about equal bytes, and long texts in parts cut where the
tokenizer cuts anyway. Only lengths leave the Arrow function.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.words import slices

BATCH_BYTES = 1 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class ByteEncoder:
    """Token ids of texts under a byte-level BPE file whose merges are in the order of its ids.

    A run of white space gives its last character to the word after it, which takes a slower pattern.
    Texts in which no two white-space characters meet don't need that pattern.
    """

    PLAIN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
    RUNS = PLAIN.replace(r"|\s+", r"|\s+(?!\S)|\s+")
    OTHER_SPACE = re.compile(r"[^\S \n]")
    # The pattern for runs keeps a state for each character of a run, and fails at a million.
    LONG_RUN = re.compile(r"(?<!\s)\s{500000}")
    SAFE_CUT = re.compile(r"\S(?= \S)")

    def __init__(self, path: str):
        import tiktoken

        self.path = path
        with open(path, encoding="utf-8") as file:
            known = json.load(file)
        special = {t["content"]: t["id"] for t in known["added_tokens"]}
        alphabet = byte_alphabet()
        ranks = {bytes(alphabet[c] for c in t): i for t, i in known["model"]["vocab"].items() if t not in special}
        self.tokens = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        self.plain, self.runs = (
            tiktoken.Encoding(path, pat_str=p, mergeable_ranks=ranks, special_tokens=special) for p in (self.PLAIN, self.RUNS)
        )

    @cached_property
    def library(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, special strings included, as unsigned 32-bit integers."""
        if len(text) >= 500_000 and self.LONG_RUN.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        runs = any(x in text for x in ("  ", "\n\n", "\n ", " \n")) or self.OTHER_SPACE.search(text)
        return (self.runs if runs else self.plain).encode_to_numpy(text, allowed_special="all")

    def parts(self, text: str, most: int = BATCH_BYTES) -> Iterator[str]:
        """A long text in parts of about ``most`` characters whose ids, joined, are those of the text.

        The tokenizer never joins a character to a space after it, so a single space between two
        other characters is a safe place to cut. A text without one stays whole.
        """
        start = 0
        while len(text) - start > most and (cut := self.SAFE_CUT.search(text, start + most)):
            yield text[start:cut.end()]
            start = cut.end()
        yield text[start:]


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


@lru_cache(maxsize=2)
def sentence_pieces(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


def count_texts(texts: list[str], path: str) -> list[int]:
    """Tokens of each text, without begin, end or added special tokens."""
    if path.endswith(".model"):
        return [len(ids) for ids in sentence_pieces(path).encode(texts, num_threads=1)]
    encoder = byte_encoder(path)
    return [sum(len(encoder.encode(p)) for p in encoder.parts(t)) for t in texts]


def count_tokens(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``n_bytes`` (UTF-8) and ``n_tokens`` of its whole text.

    Null counts as the empty text, which has 0 tokens. Repeated rows are counted each. Other columns
    are ignored, whatever their names. ``path`` names a file for ``tokenizers`` (.json, byte-level
    BPE) or ``sentencepiece`` (.model) that every executor can open.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(1)
            counts: list[int] = []
            for start, stop in slices(text, BATCH_BYTES):
                counts += count_texts(text.slice(start, stop - start).to_pylist(), path)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())], names)

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    source = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    names = [id_col, "n_bytes", "n_tokens"]
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(lengths, f"`{id_col}` {kind}, n_bytes long, n_tokens long")
