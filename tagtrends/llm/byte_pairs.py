"""Byte-level BPE encoding and decoding with the tokenizers library.

A rank file lists the tokens as bytes with their ranks.  The library wants
characters and merges instead, so each byte stands for a printable character
(``byte_characters``) and every way to put a token together from two others is
a merge at the token's rank.  Decoding reverses the table byte by byte: tokens
may end inside a character, so bytes are joined before they are read as UTF-8.

Texts are encoded in Arrow batches; nothing is shuffled.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.llm.encoding import shared_encoder

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts encoded at once.
CHUNK_ROWS = 256


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it is one, else one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    table = {b: chr(b) for b in shown} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}
    return [table[b] for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def tokenizer_json(ranks: dict[bytes, int], split: str = SPLIT) -> str:
    """A tokenizer that encodes each match of ``split`` by the ranks, in the library's own format."""
    from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

    table = byte_characters()
    name = {token: "".join(table[b] for b in token) for token in ranks}
    merges = [(name[token[:k]], name[token[k:]]) for token in sorted(ranks, key=ranks.__getitem__)
              for k in range(1, len(token)) if token[:k] in name and token[k:] in name]
    tokenizer = Tokenizer(models.BPE({name[t]: rank for t, rank in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(split), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


def token_bytes(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of each id, through the table of characters that the tokenizer works with."""
    table = byte_characters()
    reverse = {c: bytes([b]) for b, c in enumerate(table)}
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = b"".join(reverse[table[b]] for b in token)
    return tokens


def token_starts(ids: np.ndarray, text: bytes, lengths: np.ndarray) -> np.ndarray:
    """The code point of the text in which each token starts; tokens that split a character share it."""
    at = np.cumsum(lengths[ids]) - lengths[ids]
    lead = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    return np.cumsum(lead)[at] - 1 if len(ids) else at


def _encoded(batches: Iterator[pa.RecordBatch], shared: dict) -> Iterator[pa.RecordBatch]:
    """``kept, ids, starts`` for batches of ``kept, text``."""
    encoder, lengths = shared_encoder(shared, spaces=True), shared["lengths"]
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            part = batch.slice(start, CHUNK_ROWS)
            texts = part["text"].to_pylist()
            ids = [np.frombuffer(coded, "<u4").astype(np.int32) for coded in encoder.encode(texts)]
            starts = [token_starts(own, (t or "").encode(), lengths).astype(np.int32) for own, t in zip(ids, texts)]
            yield pa.RecordBatch.from_arrays([part["kept"], pa.array(ids, pa.list_(pa.int32())), pa.array(starts, pa.list_(pa.int32()))],
                                             names=["kept", "ids", "starts"])


def _decoded(batches: Iterator[pa.RecordBatch], tokens: list[bytes]) -> Iterator[pa.RecordBatch]:
    """``kept, ids, decoded`` for batches of ``kept, ids``."""
    for batch in batches:
        texts = [b"".join(map(tokens.__getitem__, own.tolist())) for own in _rows_of_ids(batch["ids"])]
        yield pa.RecordBatch.from_arrays([batch["kept"], batch["ids"], pa.array(texts, pa.binary())], names=["kept", "ids", "decoded"])


def _rows_of_ids(column: pa.Array) -> list[np.ndarray]:
    """The ids of each row; none where they are null."""
    ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return np.split(column.flatten().to_numpy(zero_copy_only=False), ends[:-1]) if len(column) else []


def _shared(ranks: dict[bytes, int], split: str) -> dict:
    """What workers need to encode."""
    return {"tokenizer": tokenizer_json(ranks, split), "lengths": np.array([len(t) for t in token_bytes(ranks)], np.int64)}


def encode(docs: DataFrame, rank_file: str, text: str = "text", split: str = SPLIT, carry: tuple[str, ...] | None = None) -> DataFrame:
    """Add ``ids`` and ``starts`` (the code point where each token starts) to every row.

    Columns of these names are replaced.  Null and empty texts have no ids.  The
    rank file is read once, on the driver.  ``carry`` names the columns to keep, by
    default all; without the text, tasks hold it only once.
    """
    columns = [F.col(f"`{c}`") for c in (docs.columns if carry is None else carry) if c not in ("ids", "starts")]
    packed = docs.select(F.struct(*columns).alias("kept"), docs[f"`{text}`"].alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(_shared(read_ranks(rank_file), split))
    coded = packed.mapInArrow(lambda batches: _encoded(batches, shared.value),
                              f"kept {packed.schema['kept'].dataType.simpleString()}, ids array<int>, starts array<int>")
    return coded.select("kept.*", "ids", "starts")


def decode(coded: DataFrame, rank_file: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes of the ids, to every row; null ids count as none.

    A column of this name is replaced.  Ids cut within a character give bytes that are no valid
    UTF-8 on their own, so the result is binary.
    """
    packed = coded.select(F.struct(*[F.col(f"`{c}`") for c in coded.columns if c != "decoded"]).alias("kept"), coded[f"`{ids}`"].cast("array<int>").alias("ids"))
    shared = coded.sparkSession.sparkContext.broadcast(token_bytes(read_ranks(rank_file)))
    texts = packed.mapInArrow(lambda batches: (batch.select(["kept", "decoded"]) for batch in _decoded(batches, shared.value)),
                              f"kept {packed.schema['kept'].dataType.simpleString()}, decoded binary")
    return texts.select("kept.*", "decoded")


def round_trip(docs: DataFrame, rank_file: str, text: str = "text", key: str = "doc_id", split: str = SPLIT) -> DataFrame:
    """Encode every text as ``encode`` does, decode its ids as ``decode`` does, and return digests of both.

    ``key, n_tokens, ids_sha256`` (of the ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256``, which equals the hash of the text's UTF-8
    bytes.  Null counts as empty.  Ids and decoded texts never leave the task.
    """
    ranks = read_ranks(rank_file)
    pairs = docs.select(docs[f"`{key}`"].alias("kept"), docs[f"`{text}`"].alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(_shared(ranks, split) | {"tokens": token_bytes(ranks)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _decoded(_encoded(batches, shared.value), shared.value["tokens"]):
            ids = _rows_of_ids(batch["ids"])
            hashes = [hashlib.sha256(own.astype("<u4").tobytes()).hexdigest() for own in ids]
            texts = [hashlib.sha256(decoded.as_buffer() or b"").hexdigest() for decoded in batch["decoded"]]
            yield pa.RecordBatch.from_arrays([batch["kept"], pa.array(list(map(len, ids)), pa.int64()), pa.array(hashes, pa.string()), pa.array(texts, pa.string())],
                                             names=["key", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = f"key {pairs.schema['kept'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return pairs.mapInArrow(run, schema).withColumnRenamed("key", key)
