"""Token ids of a corpus in compressed binary files that can be read in parallel.

Documents are put in id order, tokenised, and written one after another. A file
holds a frequency table that all its blocks share, the blocks, and a directory:
for each block a checkpoint, with its place and its first token, and a checksum,
and for each document its id and length. A reader can start at any block.

File format, all numbers little-endian: the blocks as ``range_coding`` makes them,
the directory as compressed JSON, the length of the directory in 8 bytes, and
``TOKRANS1``.

Defined results for unusual rows: null and empty texts have only the end id;
documents without an id come first; documents that share an id keep an entry
each, in no set order; a table without rows gives no files.
"""

from __future__ import annotations

import base64
import json
import os
import uuid
import zlib
from array import array
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgraph.llm.range_coding import FrequencyTable, scaled_frequencies
from linkgraph.llm.storage import file_system, stored
from linkgraph.session import default_partitions, work_path
from linkgraph.sources.tables import table

MODEL = "word_bpe_49k.json"
END_ID = 2
BLOCK_TOKENS = 1 << 20
#: A task closes a file when it holds this many tokens.
FILE_TOKENS = 1 << 23
#: Blocks that one reading task decodes.
READ_BLOCKS = 4
#: Words in a task's table, some 300 MB, and the longest word that it keeps.
TABLE_WORDS, LONGEST_KEPT = 1_500_000, 64
MAGIC = b"TOKRANS1"


# --- token ids --------------------------------------------------------------


class ByteLetters(dict):
    """For each character the letters that stand for its UTF-8 bytes in the vocabulary."""

    def __missing__(self, character: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self[character] = level.pre_tokenize_str(chr(character))[0][0]
        return self[character]


class WordIds(dict):
    """Ids of words between white space, found once; this tokenizer's tokens never cross it."""

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.letters = Tokenizer.from_str(model), ByteLetters()
        self.split_word = self.tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        end = word[-1:] if len(word) > 1 and word.endswith((b".", b",")) else b""
        letters = word[:-1] if end else word
        if not letters.isalpha():  # not plain ASCII letters
            text = letters.decode()
            if not (text.isalpha() and text == text.lower() and is_normalized("NFC", text)):
                letters = b""
        elif not letters.islower():
            letters = b""
        # Normalising and splitting leave a word of small letters as it is.
        if not letters:
            ids = array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        elif end:
            ids = self[letters] + self[end]
        else:
            shown = word.decode() if word.isascii() else text.translate(self.letters)
            ids = array("I", [t.id for t in self.split_word(shown)]).tobytes()
        if len(word) <= LONGEST_KEPT:
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> np.ndarray:
        """The ids of a whole UTF-8 text and the end id."""
        if len(self) > TABLE_WORDS:
            self.clear()
        text = text if b"<|" in text else text.lower()  # only special tokens depend on case
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())) + END_ID.to_bytes(4, "little"), "<u4")


class TextIds:
    """Ids of whole texts, for tokenizers whose tokens reach beyond single words."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def encode(self, text: bytes) -> np.ndarray:
        """The ids of a whole UTF-8 text and the end id."""
        return np.array([*self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, END_ID], "<u4")


#: Texts that show whether white space, case, punctuation or neighbours change a word's tokens.
PROBES = ["a", " a", "a ", "the cat sat", "The Cat  sat", "on\nthe\tmat \n\n x", "end. Next, one", "don't (stop) 12 3.5", "É été naïve", "state of the art in the end of the day"]


@lru_cache(maxsize=1)
def word_ids(model: str) -> WordIds | TextIds:
    """Encodes word by word where this gives the tokenizer's own ids, else text by text."""
    words = WordIds(model)
    whole = TextIds(words.tokenizer)
    same = all(np.array_equal(words.encode(x.encode()), whole.encode(x.encode())) for x in PROBES)
    return words if same else whole


# --- one file ---------------------------------------------------------------


def write_tokens(target, doc_ids: list[int | None], documents: list[np.ndarray]) -> int:
    """Writes a file of documents; returns its number of blocks."""
    tokens = np.concatenate(documents)
    scaled = scaled_frequencies(np.bincount(tokens))
    frequencies, blocks, at = FrequencyTable(scaled), [], 0
    for start in range(0, len(tokens), BLOCK_TOKENS):
        part = tokens[start : start + BLOCK_TOKENS]
        block = frequencies.encode(part)
        target.write(block)
        blocks.append({"at": at, "bytes": len(block), "first": start, "tokens": len(part), "crc32": zlib.crc32(part)})
        at += len(block)
    packed = lambda values, kind: base64.b64encode(np.asarray(values, kind).tobytes()).decode()
    directory = {
        "blocks": blocks,
        "frequencies": packed(scaled, "<u4"),
        "lengths": packed([len(x) for x in documents], "<u8"),
        "doc_ids": packed([x or 0 for x in doc_ids], "<i8"),
        "without_id": [i for i, x in enumerate(doc_ids) if x is None],
    }
    end = zlib.compress(json.dumps(directory).encode(), 1)
    target.write(end + len(end).to_bytes(8, "little") + MAGIC)
    return len(blocks)


class TokenFile:
    """Reads documents from any place of a token file."""

    def __init__(self, source):
        self.source, size = source, source.size()
        end = source.read_at(16, size - 16)
        if end[8:] != MAGIC:
            raise ValueError("This is not a token file")
        length = int.from_bytes(end[:8], "little")
        directory = json.loads(zlib.decompress(source.read_at(length, size - 16 - length)))
        unpacked = lambda name, kind: np.frombuffer(base64.b64decode(directory[name]), kind)
        self.blocks = directory["blocks"]
        self.frequencies = FrequencyTable(unpacked("frequencies", "<u4"))
        self.lengths, self.doc_ids = unpacked("lengths", "<u8").astype(np.int64), unpacked("doc_ids", "<i8").tolist()
        for i in directory["without_id"]:
            self.doc_ids[i] = None
        self.starts = np.cumsum(self.lengths) - self.lengths

    def block(self, number: int) -> np.ndarray:
        x = self.blocks[number]
        tokens = self.frequencies.decode(self.source.read_at(x["bytes"], x["at"]), x["tokens"])
        if zlib.crc32(tokens) != x["crc32"]:
            raise ValueError(f"Block {number} does not fit its checksum")
        return tokens

    def documents(self, first_block: int, blocks: int):
        """``doc_id, start, ids`` of the documents that start in some blocks.

        The last one may go on in further blocks, which are read as well.
        """
        tokens, begin, number = np.zeros(0, np.uint32), self.blocks[first_block]["first"], first_block
        stop = first_block + blocks
        limit = self.blocks[stop]["first"] if stop < len(self.blocks) else int(self.lengths.sum())
        for i in range(*np.searchsorted(self.starts, [begin, limit]).tolist()):
            start, end = int(self.starts[i]), int(self.starts[i] + self.lengths[i])
            parts = [tokens[start - begin :]] if start < begin + len(tokens) else []
            if end > begin + len(tokens):
                while begin + len(tokens) < end:
                    fresh = self.block(number)
                    begin, tokens, number = self.blocks[number]["first"], fresh, number + 1
                    parts.append(fresh[max(start - begin, 0) :])
                ids = np.concatenate(parts)[: end - start]
            else:
                ids = parts[0][: end - start]
            yield self.doc_ids[i], start, ids


# --- files of a corpus ------------------------------------------------------


def write_token_files(documents: DataFrame, folder: str, model_path: str | None = None) -> DataFrame:
    """Tokenises ``doc_id, text`` rows into files: ``file, start, tokens, blocks``.

    ``start`` is the number of tokens in all files before. An attempt at a task
    writes files of its own, and the result names those that were finished.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), encoding="utf-8") as f:
        model = documents.sparkSession.sparkContext.broadcast(f.read())

    def run(batches):
        from pyspark import TaskContext

        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        part, number, doc_ids, held, tokens = TaskContext.get().partitionId(), 0, [], [], 0

        def close():
            name = f"{uuid.uuid4().hex}.tokens"
            with system.open_output_stream(f"{root}/{name}", compression=None) as target:
                blocks = write_tokens(target, doc_ids, held)
            row = {"file": f"{folder.rstrip('/')}/{name}", "part": part, "number": number, "tokens": tokens, "blocks": blocks}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
                ids = word_ids(model.value).encode(text.as_py() or b"")
                doc_ids.append(doc_id)
                held.append(ids)
                tokens += len(ids)
                if tokens >= FILE_TOKENS:
                    yield close()
                    number, doc_ids, held, tokens = number + 1, [], [], 0
        if held:
            yield close()

    ordered = documents.select("doc_id", "text").repartitionByRange(default_partitions(documents.sparkSession), "doc_id")
    files = ordered.sortWithinPartitions("doc_id").mapInArrow(run, "file string, part long, number long, tokens long, blocks long")
    # One row per file of some eight million tokens.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return stored(files, "token-files").select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"), "tokens", "blocks")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32, ids`` of every document in the files."""

    def run(batches):
        for batch in batches:
            for x in batch.to_pylist():
                system, path = file_system(x["file"])
                with system.open_input_file(path) as source:
                    rows, held = [], 0
                    for doc_id, start, ids in TokenFile(source).documents(x["block"], READ_BLOCKS):
                        rows.append((doc_id, x["start"] + start, len(ids), zlib.crc32(ids), ids))
                        held += len(ids)
                        if held > BLOCK_TOKENS:
                            yield _token_rows(rows)
                            rows, held = [], 0
                    if rows:
                        yield _token_rows(rows)

    parts = files.select("file", "start", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1, F.lit(READ_BLOCKS))).alias("block"))
    spread = parts.repartition(default_partitions(files.sparkSession), "file", "block")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>")


def _token_rows(rows: list[tuple]) -> pa.RecordBatch:
    *columns, ids = zip(*rows)
    ends = np.cumsum([0, *map(len, ids)])
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).view(np.int32)))
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), lists], ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the tokens of all documents to files, and returns what these hold."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return read_token_files(write_token_files(documents, work_path(spark, "tokens"))).drop("ids")
