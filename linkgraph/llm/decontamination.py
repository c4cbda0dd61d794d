"""Finding benchmark questions in documents, also with other numbers and names.

Texts are read as templates: numbers, names and units become typed slots, and
every window of 13 words is hashed. A document window that equals a benchmark
window is a match if the slots agree, that is, if slots that hold equal values
in the benchmark hold equal values in the document ("Ann had 3 pears, Ann ate
..." fits "Tom had 8 pears, Tom ate ..." but not "Tom had 8 pears, Eve ate ...").

A capital letter marks a name only inside a sentence. The first word of a
sentence may be either, so windows are compared in two readings, with first
words as words and as names. Windows with under eight plain words say too
little as templates, so they are widened until they hold eight, or to the whole
item. A third reading compares word by word; items with under three plain words
are only found this way, as their templates would fit almost any text.

A match of under eight words is reported, but marked as short: an item such as
"Yes" or "He was born in 1867." says nothing about a document that holds it, so
short matches never reject one.

The benchmark's windows are handed to the tasks in blocks of bounded size. One
block holds some 50,000 questions; further blocks take further passes.

Defined results for unusual rows: null and empty texts match nothing; items of
under 13 words count as one window; where several items hold the same window all
of them are named; items without an id are not searched for.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm.storage import stored
from linkgraph.llm.texts import utf8_texts
from linkgraph.sources.tables import table

WINDOW_WORDS = 13
MIN_PLAIN_WORDS = 8
#: Plain words that a whole item needs to be compared as a template.
MIN_ITEM_PLAIN_WORDS = 3
#: A match of fewer words than this does not reject a document.
MIN_REJECTING_WORDS = 8
#: Benchmark windows in one block, which each Python worker holds.
BLOCK_WINDOWS = 2_000_000

NUMBER_WORDS = set("zero one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred thousand million".split())
UNITS = set(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilograms ounce ounces pound pounds ton tons "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months "
    "year years cent cents dollar dollars euro euros percent degree degrees meter meters kilometer kilometers mph kmh".split()
)
NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*%?")
QUANTITY = re.compile(r"[+-]?\d[\d.,]*([a-z]+)")
EDGES = ".,;:!?\"'()[]{}«»“”‘’…"

#: The lowest bits of a word's code say what it is; the others are its hash.
NUMERIC, UNIT, CAPITAL, ENDS_SENTENCE = (np.uint64(1 << i) for i in range(4))
FLAGS = np.uint64(15)
SLOTS = {"number": np.uint64(0x6E756D626572), "unit": np.uint64(0x756E6974), "quantity": np.uint64(0x7175616E), "name": np.uint64(0x6E616D65)}
BASE = 0x9E3779B97F4A7C15


class WordCodes(dict):
    """Codes of words, worked out once; starts anew when it has grown large."""

    def __missing__(self, word: str) -> int:
        if len(self) > 100_000:
            self.clear()
        if word.isalpha() and word.islower():  # neither digits, capitals nor punctuation to look for
            code = xxhash.xxh64_intdigest(word) & ~15 | (word in NUMBER_WORDS) * 1 | (word in UNITS) * 2
            self[word] = code
            return code
        bare = word.strip(EDGES) or word
        low = bare.lower()
        quantity = QUANTITY.fullmatch(low)
        code = xxhash.xxh64_intdigest(low) & ~15
        code |= (bool(NUMBER.fullmatch(low)) or low in NUMBER_WORDS or bool(quantity and quantity[1] in UNITS)) * 1
        code |= (low in UNITS or bool(quantity and quantity[1] in UNITS)) * 2
        code |= bare[0].isupper() * 4
        code |= (word.rstrip("\"')]”’»")[-1:] in tuple(".!?")) * 8
        self[word] = code
        return code


CODES = WordCodes()
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(inverse: bool, n: int) -> np.ndarray:
    """Powers of the hash base, or of its inverse modulo 2**64."""
    if len(_powers[inverse]) < n:
        factors = np.full(2 * n, pow(BASE, -1 if inverse else 1, 1 << 64), np.uint64)
        factors[0] = 1
        _powers[inverse] = np.cumprod(factors)
    return _powers[inverse][:n]


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive symbols."""
    n = len(symbols)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * _power(False, n))])
    return (sums[width:] - sums[: n - width + 1]) * _power(True, n - width + 1)


def readings(text: str) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Word hashes, the symbols of each reading, and where it has slots."""
    split = text.split()
    codes = np.fromiter(map(CODES.__getitem__, split), np.uint64, len(split))
    words = codes & ~FLAGS
    numeric, unit, capital, ends = ((codes & flag) > 0 for flag in (NUMERIC, UNIT, CAPITAL, ENDS_SENTENCE))
    first = np.concatenate([[True], ends[:-1]])[: len(codes)]
    symbols = words.copy()
    for name, where in (("number", numeric & ~unit), ("unit", unit & ~numeric), ("quantity", unit & numeric)):
        symbols[where] = SLOTS[name]
    inside, any_name = capital & ~first & ~numeric & ~unit, capital & ~numeric & ~unit
    plain, named = np.where(inside, SLOTS["name"], symbols), np.where(any_name, SLOTS["name"], symbols)
    slots = numeric | unit
    return words, [words, plain, named], [np.zeros(len(words), bool), slots | inside, slots | any_name]


# --- benchmark --------------------------------------------------------------

WINDOWS = "hash long, width int, length int, whole long, equal array<int>, item_id long"


def template_windows(slot: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Start and end of an item's windows, widened where they hold too few plain words."""
    n, plain = len(slot), np.concatenate([[0], np.cumsum(~slot)])
    if plain[n] < MIN_PLAIN_WORDS:
        return [(0, n)] if plain[n] >= MIN_ITEM_PLAIN_WORDS else []
    last = int(np.searchsorted(plain, plain[n] - MIN_PLAIN_WORDS, "right")) - 1
    starts = np.minimum(np.arange(n - width + 1), last)
    ends = np.maximum(starts + width, np.searchsorted(plain, plain[starts] + MIN_PLAIN_WORDS))
    return sorted(set(zip(starts.tolist(), ends.tolist())))


def _benchmark_windows(batches):
    """Every window of every item, with the slot places that must agree.

    ``hash`` is that of the first ``width`` words, by which a window is looked
    up, and ``whole`` that of all its ``length`` words. ``equal`` lists pairs of
    places, one after the other, that hold one value.
    """
    for batch in batches:
        rows = []
        for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist()):
            words, symbols, slots = readings(text)
            width = min(WINDOW_WORDS, len(words))
            for reading, (s, slot) in enumerate(zip(symbols, slots)):
                if not width or reading and not slot.any():
                    continue
                hashes = window_hashes(s, width).view(np.int64).tolist()
                for at, end in template_windows(slot, width) if reading else [(i, i + width) for i in range(len(hashes))]:
                    places = np.flatnonzero(slot[at:end]).tolist()
                    if reading and not places:
                        continue
                    last, equal = {}, []
                    for place in places:
                        known = last.get(words[at + place])
                        equal += [] if known is None else [known, place]
                        last[words[at + place]] = place
                    whole = int(window_hashes(s[at:end], end - at).view(np.int64)[0])
                    rows.append({"hash": hashes[at], "width": width, "length": end - at, "whole": whole, "equal": equal, "item_id": item})
        types = {"hash": pa.int64(), "width": pa.int32(), "length": pa.int32(), "whole": pa.int64(), "equal": pa.list_(pa.int32()), "item_id": pa.int64()}
        yield pa.RecordBatch.from_pylist(rows, pa.schema(list(types.items())))


class Block:
    """Benchmark windows ready to be looked up by hash."""

    def __init__(self, windows: pa.Table):
        self.widths = {}
        widths = windows["width"].to_numpy()
        for width in np.unique(widths).tolist():
            part = windows.filter(pa.array(widths == width)).sort_by("hash")
            hashes = part["hash"].to_numpy().view(np.uint64)
            order = np.argsort(hashes, kind="stable")
            hashes, part = hashes[order], part.take(order)
            likely = np.zeros(1 << 22, bool)
            likely[hashes >> np.uint64(42)] = True
            wholes = part["whole"].to_numpy().view(np.uint64)
            self.widths[width] = likely, hashes, part["length"].to_numpy(), wholes, part["window"].to_numpy(), part["equal"].to_pylist()

    def matches(self, text: str) -> set[tuple[int, int]]:
        """The windows that the text holds, each with the place where it starts."""
        found = set()
        words, symbols, _ = readings(text)
        for width, (likely, hashes, lengths, wholes, windows, equal) in self.widths.items():
            if len(words) < width:
                continue
            for s in symbols:
                seen = window_hashes(s, width)
                places = np.flatnonzero(likely[seen >> np.uint64(42)])
                rows = np.searchsorted(hashes, seen[places])
                known = hashes[np.minimum(rows, len(hashes) - 1)] == seen[places]
                places, rows = places[known], rows[known]
                of_length = {width: seen}
                order = np.argsort(rows, kind="stable")
                places, rows = places[order], rows[order]
                for starts in np.split(places, np.flatnonzero(np.diff(rows)) + 1) if len(rows) else []:
                    row = int(np.searchsorted(hashes, seen[starts[0]]))
                    start_hash = hashes[row]
                    while row < len(hashes) and hashes[row] == start_hash:
                        length = int(lengths[row])
                        if length not in of_length:
                            of_length[length] = window_hashes(s, length) if length <= len(s) else s[:0]
                        whole = of_length[length]
                        fitting = starts[starts < len(whole)]
                        for place in fitting[whole[fitting] == wholes[row]].tolist():
                            pairs = iter(equal[row])
                            if all(words[place + a] == words[place + b] for a, b in zip(pairs, pairs)):
                                found.add((int(windows[row]), place))
                        row += 1
        return found


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Every window of the benchmark with each item that holds it; ``window`` is equal for equal ones."""
    return stored(
        benchmark.where("item_id is not null and text is not null")
        .select(F.col("item_id").cast("long").alias("item_id"), "text")
        .mapInArrow(_benchmark_windows, WINDOWS)
        .withColumn("window", F.xxhash64("hash", "width", "length", "whole", "equal"))
        .dropDuplicates(["window", "item_id"]),
        "benchmark-windows",
    )


def window_blocks(windows: DataFrame):
    """The distinct windows, broadcast in blocks of bounded size."""
    spark = windows.sparkSession
    distinct = stored(windows.drop("item_id").dropDuplicates(["window"]), "distinct-windows")
    blocks = -(-distinct.count() // BLOCK_WINDOWS)
    for block in range(blocks):
        yield spark.sparkContext.broadcast(Block(distinct.where(F.pmod("hash", F.lit(blocks)) == block).toArrow()))


# --- documents --------------------------------------------------------------


def _matches(block):
    """A column function: the benchmark windows that a text holds, and where."""

    def matches(texts: pa.Array) -> pa.Array:
        found = [[{"window": w, "place": p} for w, p in sorted(block.value.matches(t.decode()))] for t in utf8_texts(texts)]
        # The next job in this worker may need the memory.
        CODES.clear()
        pa.default_memory_pool().release_unused()
        return pa.array(found, pa.list_(pa.struct([("window", pa.int64()), ("place", pa.int64())])))

    return F.arrow_udf(matches, "array<struct<window: long, place: long>>")


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, places, short``: the documents that hold an item, and at how many places.

    ``short`` is true if no match has enough words to reject the document.
    """
    windows = benchmark_windows(benchmark)
    rows = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    none = F.lit(0).cast("long")
    found = documents.limit(0).select("doc_id", none.alias("row"), none.alias("window"), none.alias("place"))
    for block in window_blocks(windows):
        found = found.unionByName(rows.select("doc_id", "row", F.explode(_matches(block)("text")).alias("m")).select("doc_id", "row", "m.*"))
    return (
        found.join(windows.select("window", "item_id", (F.col("length") < MIN_REJECTING_WORDS).alias("short")), "window")
        .groupBy("doc_id", "row", "item_id")
        .agg(F.count_distinct("place").alias("places"), F.min("short").alias("short"))
        .groupBy("doc_id", "item_id")
        .agg(F.sum("places").alias("places"), F.min("short").alias("short"))
    )


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, short matches aside."""
    telling = benchmark_windows(benchmark).where(F.col("length") >= MIN_REJECTING_WORDS)
    for k, block in enumerate(window_blocks(telling)):
        # Each pass ends in a written table, so a task holds one block.
        documents = (stored(documents, "partly-clean") if k else documents).where(F.size(_matches(block)("text")) == 0)
    return documents


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold questions of the benchmark, re-parameterised ones included."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return benchmark_leaks(documents, table(spark, tables_dir, "benchmark"))
