"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

A rank file lists every token's bytes with its merge rank.  The same merges are
expressed as a sentencepiece BPE model: each byte becomes one character, a
piece's score is its negative rank, and the text is not normalised.
Sentencepiece merges the adjacent pair with the highest score first, which is
the pair with the lowest rank, so both give the same ids.
"""

from __future__ import annotations

import base64
import gc
import os
import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.sources.tables import read_table

#: The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

RANK_FILE = "byte_bpe_50k.tiktoken"

#: Chunks whose ids a worker remembers before it starts afresh, and the characters in them.  Both
#: bound its memory, to some 150 MB besides the text at hand; text without spaces has long chunks.
REMEMBERED, REMEMBERED_CHARS = 400_000, 8_000_000

# Runs of white space and words with at most one blank before them.  No pre-token
# crosses a chunk's border, and far fewer characters need the slower pattern.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNKS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+").findall

# Byte b is written as the character U+0100 + b: letters that no rule of sentencepiece touches.
_FIRST_CHAR = 0x100
_BYTE_TO_CHAR = "".join(chr(_FIRST_CHAR + b) for b in range(256))


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, placed by rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens: list[bytes] = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    out.append(n)
    return bytes(out)


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protobuf field: bytes, an integer or a 32-bit float."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def model_bytes(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model in which piece i is token i.

    The unknown piece, which sentencepiece demands, comes last; every byte is a
    token of its own, so it is never produced.
    """
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, _as_chars(token).encode()) + _field(2, float(-rank)) + _field(3, normal)
              for rank, token in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens))
    # Identity: no character map, no added or removed blanks, no escaped blanks.
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, normalizer)


# A lone surrogate is in no text, so its bytes separate words.
_SEPARATOR = "\ud800"


def _as_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _as_bytes(piece: str) -> bytes:
    return bytes(ord(char) - _FIRST_CHAR for char in piece)


_SEPARATOR_CHARS = _as_chars(_SEPARATOR.encode("utf-8", "surrogatepass"))


class ByteBpe:
    """Encodes texts to packed ids and back; one per worker process."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._known: dict[str, bytes] = {}
        self._known_chars = 0
        self._pieces = pa.array([_as_bytes(self._model.id_to_piece(i))
                                 for i in range(self._model.get_piece_size() - 1)], pa.binary())

    def encode(self, text: str) -> bytes:
        """The text's ids, each as four little-endian bytes."""
        chunks = _CHUNKS(text)
        new = [chunk for chunk in dict.fromkeys(chunks) if chunk not in self._known]
        if len(self._known) + len(new) > REMEMBERED or self._known_chars > REMEMBERED_CHARS:
            self._known.clear()
            self._known_chars = 0
            new = list(dict.fromkeys(chunks))
        if new:
            self._learn(new)
        return b"".join(map(self._known.__getitem__, chunks))

    def _learn(self, chunks: list[str]) -> None:
        """Remember the ids of chunks: those of their pre-tokens, each encoded by itself."""
        self._known_chars += sum(map(len, chunks))
        # Letters after at most one blank are one pre-token; the pattern cuts all else.
        cut = {chunk: self._split(chunk) for chunk in chunks if not chunk[chunk[0] == " ":].isalpha()}
        words = dict.fromkeys(chunk for chunk in chunks if chunk not in cut)
        words.update(dict.fromkeys(word for parts in cut.values() for word in parts))
        new = [word for word in words if word not in self._known]
        if new:
            as_chars = _SEPARATOR.join(new).encode("utf-8", "surrogatepass")
            ids = self._model.encode(_as_chars(as_chars).split(_SEPARATOR_CHARS), num_threads=1)
            self._known.update(zip(new, (struct.pack(f"<{len(x)}I", *x) for x in ids)))
        for chunk, parts in cut.items():
            self._known[chunk] = b"".join([self._known[word] for word in parts])

    def decode(self, ids: pa.BinaryArray) -> pa.BinaryArray:
        """The bytes that each row's packed ids stand for."""
        ids = pa.concat_arrays([ids.fill_null(b"")])
        ends = np.frombuffer(ids.buffers()[1], "<i4")[ids.offset:ids.offset + len(ids) + 1]
        flat = np.frombuffer(ids.buffers()[2] or b"", "<u4", ends[-1] // 4 - ends[0] // 4, ends[0])
        tokens = self._pieces.take(pa.array(flat))
        if not len(tokens):
            return pa.array([b""] * len(ids), pa.binary())
        # The taken tokens lie one after another, so a row's bytes are one slice of them.
        starts = np.frombuffer(tokens.buffers()[1], "<i4")
        bounds = np.ascontiguousarray(starts[(ends - ends[0]) // 4])
        return pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds),
                                                                   tokens.buffers()[2]])


@lru_cache(maxsize=2)
def _codec(model: bytes) -> ByteBpe:
    return ByteBpe(model)


def _shared_model(spark: SparkSession, rank_file: str | None):
    """The model as a broadcast: its size is that of the vocabulary, whatever the data."""
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return spark.sparkContext.broadcast(model_bytes(read_ranks(path)))


def encode(df: DataFrame, text: str = "text", ids: str = "ids",
           rank_file: str | None = None) -> DataFrame:
    """Add ``ids``: the token ids of each whole text as packed little-endian 32-bit integers.

    Every match of ``SPLIT_PATTERN`` is encoded by itself; special tokens are ordinary
    text.  A null or empty text has no ids (empty binary).  An existing column
    named ``ids`` is replaced.
    """
    model = _shared_model(df.sparkSession, rank_file)

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        codec = _codec(model.value)
        gc.disable()  # it would scan all short lists of ids again and again, and finds no cycles
        try:
            return pa.array([codec.encode(value or "") for value in texts.to_pylist()], pa.binary())
        finally:
            gc.enable()

    # Not deterministic to the planner, so that it is evaluated once however often its result is used.
    return df.withColumn(ids, encoded.asNondeterministic()(F.col(text)))


def decode(df: DataFrame, ids: str = "ids", decoded: str = "decoded",
           rank_file: str | None = None) -> DataFrame:
    """Add ``decoded``: the bytes of each row's packed ids; null ids give empty bytes."""
    model = _shared_model(df.sparkSession, rank_file)

    @F.arrow_udf("binary")
    def bytes_of(packed: pa.Array) -> pa.Array:
        return _codec(model.value).decode(packed)

    return df.withColumn(decoded, bytes_of(F.col(ids)))


def n_tokens(ids: str | Column = "ids") -> Column:
    """Number of ids in a packed column."""
    return (F.octet_length(ids) / 4).cast("bigint")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: token count, digest of its ids, and digest of the bytes they decode to."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokens = decode(encode(documents))
    return tokens.select("doc_id", n_tokens().alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
