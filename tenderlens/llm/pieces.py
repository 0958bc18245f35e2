"""SentencePiece encoding with seeded BPE-dropout (Provilkov, Emelianenko and Voita, 2020), and decoding.

Whether a candidate merge is dropped depends on a hash of the seed, document, position and piece.
A word's segmentation therefore varies across positions and seeds, but the token ids are deterministic
for a given seed. Without dropout, the ids match the model's standard encoding.
"""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm.batches import map_columns
from tenderlens.llm.merges import ABSORBED, NO_PIECE, Merger
from tenderlens.llm.rows import select_documents, select_with_row_key

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
# Characters merged per batch, sized so that the arrays fit in the CPU cache.
_CHARS_PER_BATCH = 1 << 17
_PROBE_TEXT = " The  unbelievably\tnaïve Ａpprentices counted 1024 \U0001f9ee.\n"


class PieceModel:
    """A lossless SentencePiece BPE model, with byte fallback and no text normalisation."""

    def __init__(self, model_proto: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        symbols = {
            processor.id_to_piece(i): i + 1
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if len(set(self.byte_ids)) < 256 or not set("".join(symbols)) <= set(symbols):
            raise ValueError(
                "The model lacks pieces for single bytes or characters, so it cannot spell every text"
            )
        self.merger = Merger(symbols, np.array([processor.get_score(i) for i in ids]))

        # A literal space marker in the input uses byte fallback; otherwise it would decode as a space.
        text_to_symbol = {
            piece.replace(SPACE_MARKER, " "): symbol
            for piece, symbol in symbols.items()
        }
        char_symbols = {
            ord(text): symbol
            for text, symbol in text_to_symbol.items()
            if len(text) == 1
        }
        self.symbol_of = np.full(max(char_symbols) + 2, NO_PIECE, np.int32)
        self.symbol_of[list(char_symbols)] = list(char_symbols.values())

        id_to_bytes = {
            symbol - 1: text.encode() for text, symbol in text_to_symbol.items()
        }
        id_to_bytes |= {int(i): bytes([byte]) for byte, i in enumerate(self.byte_ids)}
        id_to_bytes |= {i: b"" for i in ids if processor.is_control(i)}
        self.spellings = pa.array(
            [id_to_bytes.get(i, "\ufffd".encode()) for i in range(len(ids) + 1)]
        )
        if self.encode([_PROBE_TEXT], np.zeros(1, np.int64), 0.0)[
            0
        ].as_py() != processor.encode(_PROBE_TEXT):
            raise ValueError(
                "Only merge-type models that add a leading space and do not normalise are supported"
            )

    def encode(
        self, texts: list[str], keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode each text as a list of token ids. ``keys`` holds one dropout hash key per text."""
        # Add the leading space and a trailing sentinel that prevents merges across texts.
        padded_texts = [f" {text}\0" if text else "\0" for text in texts]
        ends = np.cumsum([len(text) for text in padded_texts])
        code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), "<u4")
        symbols = self.symbol_of.take(code_points, mode="clip").astype(np.int64)
        symbols[ends - 1] = NO_PIECE
        lengths = np.diff(ends, prepend=0)
        character_keys = np.repeat(keys - (ends - lengths), lengths) + np.arange(
            len(code_points)
        )
        start = 0
        while start < len(symbols):
            end = self._next_cut(symbols, start + _CHARS_PER_BATCH)
            symbols[start:end] = self.merger.merge(
                symbols[start:end], character_keys[start:end], dropout
            )
            start = end
        symbols[ends - 1] = ABSORBED

        token_starts = np.flatnonzero(symbols != ABSORBED)
        symbols = symbols[token_starts]
        id_counts = np.ones(len(token_starts), np.int64)
        oov_code_points = code_points[token_starts[symbols == NO_PIECE]]
        id_counts[symbols == NO_PIECE] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], oov_code_points, side="right"
        )
        ids = np.repeat(symbols.astype(np.int32) - 1, id_counts)
        fallback_bytes = oov_code_points.tobytes().decode("utf-32-le").encode()
        ids[ids < 0] = self.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        offsets = np.append(0, np.cumsum(id_counts))[
            np.searchsorted(token_starts, np.append(0, ends))
        ]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        invalid_id = len(self.spellings) - 1
        token_bytes = self.spellings.take(
            np.where((flat_ids < 0) | (flat_ids > invalid_id), invalid_id, flat_ids)
        )
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0))).astype(
            np.int32
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
        return [
            text.removeprefix(b" ").decode(errors="replace")
            for text in joined.to_pylist()
        ]

    def _next_cut(self, symbols: np.ndarray, position: int) -> int:
        """Return the first segment boundary after ``position``, or ``len(symbols)`` if there is none."""
        for start in range(position, len(symbols), 256):
            if len(boundaries := self.merger.cuts(symbols[start : start + 257])):
                return start + boundaries[0]
        return len(symbols)


def load_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load a model from a local path or Spark-readable URL. Defaults to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    if "://" in path:
        return PieceModel(
            bytes(spark.read.format("binaryFile").load(path).first().content)
        )
    with open(path, "rb") as file:
        return PieceModel(file.read())


def encode(
    docs: DataFrame,
    model: PieceModel,
    dropout: float = 0.1,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each document, returning ``ids``, ``n_pieces`` and ``lossless`` (whether the text round-trips).

    Each candidate merge is dropped with probability ``dropout``; use a different ``seed`` for each epoch.
    Null and empty texts produce no tokens, and rows with the same id and text produce identical tokens.
    Invalid UTF-8 bytes are treated as U+FFFD.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout must lie between 0 and 1")

    def encode_batch(texts: pa.Array, keys: pa.Array) -> list[pa.Array]:
        originals = texts.to_pylist()
        ids = model.encode(originals, keys.to_numpy(), dropout)
        lossless = [
            decoded == original
            for decoded, original in zip(model.decode(ids), originals)
        ]
        return [ids, ids.value_lengths().cast(pa.int64()), pa.array(lossless)]

    key = F.xxhash64(F.lit(seed), "doc_id", "text").alias("key")
    df = select_documents(docs, id_column, text_column).select(
        "doc_id", F.make_valid_utf8("text").alias("text"), key
    )
    return map_columns(
        df,
        ["text", "key"],
        "ids array<int>, n_pieces long, lossless boolean",
        encode_batch,
    )


def decode(
    encoded_df: DataFrame,
    model: PieceModel,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Decode each row's token ids, returning ``doc_id`` and ``text``.

    Null lists and control tokens decode to an empty string. Null or unknown ids and invalid UTF-8 decode to U+FFFD.
    """
    df = select_with_row_key(encoded_df, doc_id=id_column, ids=ids_column).select(
        "doc_id", "ids"
    )
    return map_columns(
        df,
        ["ids"],
        "text string",
        lambda ids: [pa.array(model.decode(ids), pa.string())],
    )
