"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import re
from array import array
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paysift.llm.execution import map_texts

ID_BYTES = 4
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 40

# Latin, Greek and Cyrillic letters.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
_PROBE_TEXT = (
    "It's  12 o'clock,\tThey said.\r\n\nÉté -- camelCase?! a\x0bb\x0cc ΟΔΟΣ größer, "
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize documents and return one row per chunk: ``doc_id, piece, start, length, ids``.

    Each document is encoded as its token ids followed by ``end_id``. It is split only if it exceeds
    ``max_length`` ids, into chunks of that length plus a remainder. ``ids`` holds unsigned 32-bit
    little-endian integers. Null or empty text encodes to just ``end_id``. Every row is treated as
    a separate document, even if its id is null or duplicated.

    ``tokenizer_file`` is a local ``tokenizers`` JSON file; its contents are shipped with the tasks.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    end_token = end_id.to_bytes(ID_BYTES, "little")
    chunk_bytes = max_length * ID_BYTES

    def make_chunker() -> Callable[[bytes], list[bytes]]:
        encode = make_encoder(tokenizer_json)

        def chunk_text(text: bytes) -> list[bytes]:
            ids = encode(text) + end_token
            return [
                ids[start : start + chunk_bytes]
                for start in range(0, len(ids), chunk_bytes)
            ]

        return chunk_text

    chunks = F.posexplode_outer(map_texts(make_chunker, docs["text"], "array<binary>"))
    return docs.select("doc_id", chunks.alias("piece", "ids")).selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_length}L AS start",
        f"length(ids) DIV {ID_BYTES} AS length",
        "ids",
    )


def make_encoder(tokenizer_json: str) -> Callable[[bytes], bytes]:
    """Return a function that encodes text as packed token ids, without adding special tokens.

    A tokenizer that discards whitespace and encodes runs of letters independently gives a word the
    same ids in any context. If a probe text confirms this, much faster per-word encoding is used.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cache = _WordTokenCache(tokenizer)
    token_probes = [
        f"x{token.content}x" for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " ".join(
        [_PROBE_TEXT, *token_probes, "".join(map(chr, cache.spelling))]
    ).encode()
    return (
        cache.one_by_one
        if cache.one_by_one(probe) == cache.at_once(probe)
        else cache.at_once
    )


class _WordTokenCache(dict):
    """Cache of packed token ids for the first words a task sees, which cover the frequent ones."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.spelling = {}
        for char in _LETTERS if tokenizer.pre_tokenizer else ():
            normalized = (
                tokenizer.normalizer.normalize_str(char)
                if tokenizer.normalizer
                else char
            )
            if (
                len(pre_tokens := tokenizer.pre_tokenizer.pre_tokenize_str(normalized))
                == 1
            ):
                self.spelling[ord(char)] = pre_tokens[0][0]
        self.plain = re.compile(f"([a{''.join(map(chr, self.spelling))}]+)([!-/:-@]*)")

    def at_once(self, text: bytes) -> bytes:
        """Encode text with the full tokenizer pipeline."""
        encoding = self.tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()

    def one_by_one(self, text: bytes) -> bytes:
        """Encode text by concatenating each word's cached token ids."""
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        """Encode an uncached word. Plain letters are normalized and sent directly to the model."""
        match = self.plain.fullmatch(word.decode(errors="replace"))
        if not match:
            ids = self.at_once(word)
        elif punctuation_length := len(match[2]):
            ids = self[word[:-punctuation_length]] + self[word[-punctuation_length:]]
        else:
            tokens = self.model.tokenize(match[1].translate(self.spelling))
            ids = array("I", [token.id for token in tokens]).tobytes()
        if len(self) < MAX_CACHED_WORDS and len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids
