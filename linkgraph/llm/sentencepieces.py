"""Encoding texts with a SentencePiece model, and decoding them again.

No piece of these vocabularies goes on past the start of a word: the marker that
stands for a space only opens pieces. Each marked word is therefore cut into the
same pieces wherever it occurs. A task segments a distinct word once, keeps its
ids in a table, and joins them by position; the table starts anew when it is
full, so memory is bounded. A model whose pieces cross markers is refused.

Defined results for unusual rows: null and empty texts have no ids and decode to
an empty text; very long words are segmented like others but not kept; repeated
rows give equal results; a table without rows gives no rows.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm.texts import utf8_texts
from linkgraph.sources.tables import table

MODEL = "piece_bpe_32k.model"
MARKER = "▁"
#: Words in a task's table, and the longest word that it keeps.
TABLE_WORDS, LONGEST_KEPT = 200_000, 64


class WordPieces(dict):
    """Ids of marked words as 32-bit integers, segmented when first asked for."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError("This model has pieces that cross word starts")
        self.marker = np.array([self.model.piece_to_id(MARKER)], np.int32).tobytes()

    def __missing__(self, word: str) -> bytes:
        # The library itself puts the first marker before a text.
        ids = np.array(self.model.encode(word), np.int32).tobytes() if word else self.marker
        if len(word) <= LONGEST_KEPT:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if not text:
            return b""
        if len(self) > TABLE_WORDS:
            self.clear()
        text = text.replace(MARKER, " ")
        if "  " in text or text[0] == " ":
            words = [x[1:] for x in re.findall(" +[^ ]*", " " + text)]
        else:
            words = text.split(" ")
        return b"".join(map(self.__getitem__, words))

    def decode(self, ids) -> str:
        """The text that the library reads from an array of ids."""
        return self.model.decode(ids.tolist()) if len(ids) else ""


@lru_cache(maxsize=1)
def word_pieces(model: bytes) -> WordPieces:
    return WordPieces(model)


def _model(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return f.read()


class IdLists:
    """Collects lists of ids in one growing buffer."""

    def __init__(self):
        self.ids, self.ends = bytearray(), [0]

    def add(self, ids: bytes) -> None:
        self.ids += ids
        self.ends.append(len(self.ids) // 4)

    def array(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.ends, pa.int32()), pa.array(np.frombuffer(self.ids, np.int32)))


def encode(text: Column | str, model_path: str | None = None) -> Column:
    """The ids of each text, without begin or end ids."""
    model = _model(model_path)

    def ids(texts: pa.Array) -> pa.Array:
        found = IdLists()
        for text in utf8_texts(texts):
            found.add(word_pieces(model).encode(text.decode()))
        return found.array()

    return F.arrow_udf(ids, "array<int>")(text)


def decode(ids: Column | str, model_path: str | None = None) -> Column:
    """The text that the library reads from each list of ids."""
    model = _model(model_path)

    def texts(lists: pa.Array) -> pa.Array:
        return pa.array([word_pieces(model).decode(x.values.to_numpy() if x.is_valid else ()) for x in lists], pa.string())

    return F.arrow_udf(texts, "string")(ids)


def encode_and_decode(text: Column | str, model_path: str | None = None) -> Column:
    """Both at once, as a struct of ``ids`` and ``decoded``."""
    model = _model(model_path)

    def both(texts: pa.Array) -> pa.Array:
        pieces, found, decoded = word_pieces(model), IdLists(), []
        for text in utf8_texts(texts):
            ids = pieces.encode(text.decode())
            found.add(ids)
            decoded.append(pieces.decode(np.frombuffer(ids, np.int32)))
        return pa.StructArray.from_arrays([found.array(), pa.array(decoded, pa.string())], ["ids", "decoded"])

    return F.arrow_udf(both, "ids array<int>, decoded string")(text)


def encoded_documents(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256, ids`` of every document.

    The first digest is of the decimal ids joined by commas, the second of the
    decoded text.
    """
    return (
        documents.select("doc_id", encode_and_decode("text", model_path).alias("tokens"))
        .select("doc_id", "tokens.*")
        .select(
            "doc_id",
            F.size("ids").cast("long").alias("n_tokens"),
            F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
            "ids",
        )
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of tokens and digests of the ids and of the decoded text."""
    return encoded_documents(table(spark, tables_dir, "documents").select("doc_id", "text")).drop("ids")
