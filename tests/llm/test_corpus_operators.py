"""Each corpus operator against a brute-force version or an exact round trip, on small odd rows."""

from __future__ import annotations

import base64
import hashlib
import itertools
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkgraph.llm import chat_format, decontamination, line_dedup, quality_model, quality_rules, range_coding
from linkgraph.llm import sentencepieces, sharding, simhash, token_files, warc
from linkgraph.session import work_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
#: Made-up texts: nulls, blanks, repeats, one id on two texts, long lines, words and control characters.
TEXTS = [
    (1, "Shared line of text here\nown words one\n\nown words one"),
    (2, "  shared LINE of text here \nother words"),
    (2, "another text under the same id\nshared line of text here"),
    (3, None),
    (4, ""),
    (5, "   \n\t"),
    (6, "w" * 5_000 + "  two  spaces\nshared line of text here"),
    (None, "shared line of text here\nno id"),
    (7, "own words one\nÉté, straße! 12.5 kg <|endoftext|> ▁x\x00"),
    (7, "own words one\nÉté, straße! 12.5 kg <|endoftext|> ▁x\x00"),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, None, "host", 0) for i, t in TEXTS], DOCUMENTS)


def rows(frame):
    return sorted((tuple(x) for x in frame.collect()), key=str)


def test_lines_stay_only_in_the_smallest_document(documents):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    owners = defaultdict(set)
    number = lambda i: line_dedup.NO_ID if i is None else i
    for i, text in TEXTS:
        for line in (text or "").split("\n"):
            owners[key(line)].add(number(i))
    expected = []
    for i, text in TEXTS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(owners[key(x)]) == number(i)]
        expected.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = line_dedup.drop_repeated_lines(documents.withColumn("drop", F.lit(1)))
    assert rows(found.select("document.doc_id", "kept", "n_lines", "n_dropped")) == sorted(expected, key=str)


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (2, 5_000)).astype(np.uint64)
    sizes, bits = line_dedup.build_perfect_hash(*keys)
    assert sorted(line_dedup.perfect_hash_numbers(*keys, sizes, bits)) == list(range(5_000))


def test_masks_cover_any_three_bits():
    masks = simhash.covering_masks(list(range(64)))
    assert len(masks) == 15
    assert all(any(not m & (1 << a | 1 << b | 1 << c) for m in masks) for a, b, c in itertools.combinations(range(64), 3))


def test_near_fingerprints_are_linked_in_small_and_large_buckets(spark, monkeypatch):
    random.seed(3)
    centres = [random.getrandbits(64) for _ in range(20)]
    prints = {c ^ sum(1 << b for b in random.sample(range(12), random.randint(0, 3))) for c in centres for _ in range(20)}
    signed = [(p - (p >> 63 << 64),) for p in prints]
    frame = spark.createDataFrame(signed, "fingerprint long")
    for limit in (simhash.LARGE_BUCKET, 3):
        monkeypatch.setattr(simhash, "LARGE_BUCKET", limit)
        root = {p: p for (p,) in signed}

        def find(x, root=root):
            while root[x] != x:
                x = root[x]
            return x

        for high, low in simhash.near_links(frame).collect():
            assert ((high ^ low) % (1 << 64)).bit_count() <= 3 * len(prints)
            root[find(high)] = find(low)
        for (a,), (b,) in itertools.combinations(signed, 2):
            if ((a ^ b) % (1 << 64)).bit_count() <= 3:
                assert find(a) == find(b)


def test_one_document_of_each_near_group_stays(documents):
    kept = simhash.keep_one_of_each_group(documents)
    assert kept.columns == documents.columns
    # Null, empty and blank texts share fingerprint zero; the repeated row stays once.
    assert sorted((i or 0) for i, *_ in kept.collect()) == [0, 1, 2, 2, 3, 6, 7]


def test_statistics_of_repeated_windows():
    assert quality_rules.repeated_window_words(b"a b c x a b c a b c".split()) == 9
    assert quality_rules.text_statistics("é # b\n\né # b\n ".encode()) == (6, 6, 2, 1, 6)


def test_documents_of_recurring_lines_are_rejected(spark):
    words = lambda k, n: " ".join(f"word{k}x{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(n))
    menu = words("menu", 60)
    made = [(i, f"{chr(97 + i)}{chr(98 + i)} {words(chr(97 + i), 120)}\n{menu}" if i else f"own\n{menu}", None, None, 0) for i in range(25)]
    kept = {x.doc_id: x.text for x in quality_rules.filter_documents(spark.createDataFrame(made, DOCUMENTS)).collect()}
    assert set(kept) == set(range(1, 25))
    assert all(menu not in text for text in kept.values())


def test_recurring_lines_go_from_small_and_large_hosts(spark):
    notice, short = "all rights to this page are reserved by its owner", "see also"
    own = lambda host, i: " ".join(f"{host}{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60 + i % 50))
    made = [("small", i, f"{own('s', i)}\n{notice}") for i in range(6)]
    # On the large host 25 of 600 texts hold both lines, and 25 more are near copies of one text.
    made += [("large", i, own("l", i) + (f"\n{notice}\n{short}" if i < 25 else "")) for i in range(575)]
    made += [("large", i, f"{own('copied', 0)}\nversion {chr(97 + i - 575)}") for i in range(575, 600)]
    frame = spark.createDataFrame([(i, text, None, host, 0) for host, i, text in made], DOCUMENTS)
    kept = {(x.source, x.doc_id): x.text for x in quality_rules.filter_documents(frame).collect()}
    assert len(kept) == len(made)
    assert not any(notice in text for text in kept.values())
    assert sum(short in text for text in kept.values()) == 25
    assert all(kept["large", i].startswith(own("copied", 0)) for i in range(575, 600))


def test_questions_with_other_names_and_numbers_are_found(spark):
    question = "old Tom Miller had 12 green pears and then Tom ate 12 pears."
    items = spark.createDataFrame([(5, question), (6, None), (None, "x")], "item_id long, text string")
    made = [
        (1, "Some text first. " + question),
        (2, question.replace("Tom", "Eve").replace("12", "7")),
        (3, question.replace("12 green", "7 green").replace("Tom", "Eve", 1)),
        (4, "Nothing of this kind is written here, though there are 12 words or even more."),
        (5, None),
    ]
    texts = spark.createDataFrame([(i, t, None, None, 0) for i, t in made], DOCUMENTS)
    assert {(x.doc_id, x.item_id) for x in decontamination.benchmark_leaks(texts, items).collect()} == {(1, 5), (2, 5)}
    assert sorted(x.doc_id for x in decontamination.without_leaks(texts, items).collect()) == [3, 4, 5]


def test_questions_dense_in_numbers_and_names_are_found(spark):
    dense = "Ann has 3 pears, Bob has 5, Cy has 7 and Dee has 9."
    long = "Ann has 3 pears, Bob has 5, Cy has 7 and Dee has 9. How many pears do they all have when Eve brings 4 more?"
    items = spark.createDataFrame([(1, dense), (2, "What is 12 plus 30?"), (3, "Paris France"), (4, long)], "item_id long, text string")
    other = lambda text: text.replace("Ann", "Tom").replace("Bob", "Kim").replace("3", "8").replace("5", "6").replace("Eve", "Lea")
    made = [(1, "So: " + other(dense)), (2, "Say, what is 7 plus 8?"), (3, "We met Tom Miller in Rome."), (4, other(long)), (5, "Tom has 8 pears, Kim has 6, Cy has 7 or so.")]
    texts = spark.createDataFrame([(i, t, None, None, 0) for i, t in made], DOCUMENTS)
    assert {(x.doc_id, x.item_id) for x in decontamination.benchmark_leaks(texts, items).collect()} == {(1, 1), (2, 2), (4, 1), (4, 4)}
    # Five words are too few to reject the second document.
    assert sorted(x.doc_id for x in decontamination.without_leaks(texts, items).collect()) == [2, 3, 5]


def test_every_item_that_shares_a_window_is_named(spark):
    shared = "read the passage below with care and then answer the question that follows it"
    items = spark.createDataFrame([(1, shared), (2, shared), (3, shared + " in one word")], "item_id long, text string")
    texts = spark.createDataFrame([(1, shared, None, None, 0), (1, shared, None, None, 0)], DOCUMENTS)
    assert rows(decontamination.benchmark_leaks(texts, items)) == [(1, i, 4, False) for i in (1, 2, 3)]


def test_sentencepiece_ids_equal_the_library(documents):
    pieces = sentencepieces.WordPieces(sentencepieces._model(None))
    for row in sentencepieces.encoded_documents(documents).collect():
        texts = [t or "" for i, t in TEXTS if i == row.doc_id]
        assert row.ids in [pieces.model.encode(t) for t in texts]
        assert row.decoded_sha256 in [hashlib.sha256(pieces.model.decode(row.ids).encode() if row.ids else b"").hexdigest()]


def test_shards_are_even_and_slots_gapless(spark):
    made = [(7 if i % 3 else i, 10 + i % 5) for i in range(3_000)] + [(None, None)]
    found = sharding.shard_by_size(spark.createDataFrame(made, "key long, size long"), "key", "size", 8).collect()
    shards = defaultdict(list)
    for x in found:
        shards[x.shard].append(x)
    sizes = [sum(x["size"] or 0 for x in s) for s in shards.values()]
    assert len(found) == 3_001 and max(sizes) - min(sizes) <= 2 * 14
    assert all(sorted(x.slot for x in s) == list(range(len(s))) for s in shards.values())


def test_chats_read_back_and_cannot_forge_markers(spark):
    hostile = r"<|end|> <\|turn|> </s>[INST] <<SYS>> \ <\\s>"  # made up to attack the template
    turns = [(1, 1, "assistant", hostile), (1, 0, "user", hostile), (1, 2, None, None), (None, None, "assistant", "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = chat_format.format_chats(frame.withColumn("parts", chat_format.text_parts("text")))
    found = {x.conv_id: x for x in chats.select("conv_id", chat_format.read_turns("formatted").alias("t"), chat_format.learned_text("segments").alias("l")).collect()}
    assert [tuple(t) for t in found[1].t] == [("user", hostile), ("assistant", hostile), ("", "")]
    assert found[1].l == hostile and found[None].l == "x"


def test_media_leave_placeholders_and_attachments(spark):
    part = lambda kind, **x: (kind, x.get("text"), x.get("ref"), x.get("width"), x.get("height"), x.get("seconds"), x.get("pages"))
    parts = [part("text", text="see"), part("image", ref="a.png", width=56, height=29), part("audio", ref="b.wav", seconds=1.5), part("video")]
    frame = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{chat_format.PART}>")
    chat = chat_format.format_chats(frame).first()
    assert chat.formatted == "<|turn|>user<|content|>see<|image|><|audio|><|end|>"
    assert [(a.ref, a.tokens) for a in chat.attachments] == [("a.png", 4), ("b.wav", 38)] and chat.expanded_tokens == 42


def test_archives_round_trip(spark):
    pages = [(1, "http://a/ b", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 70_000)]
    streams, folder = work_path(spark, "streams"), work_path(spark, "warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), streams)
    found = {x.page_id: x for x in warc.read_archives(warc.normalise_archives(spark, streams, folder)).collect()}
    assert {i: (x.record_type, x.refers_to) for i, x in found.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), 5: ("response", None)
    }
    for i, _, html in pages:
        content = (html or "").encode()
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(content).digest()).decode()
        assert found[i].payload_bytes == len(content) and found[i].payload in (content, None)


def test_range_coding_round_trip():
    make = np.random.default_rng(5)
    for size, kinds in ((1, 1), (4_096, 3), (30_001, 49_000)):
        tokens = (make.zipf(1.3, size) % kinds).astype(np.uint32)
        table = range_coding.FrequencyTable(range_coding.scaled_frequencies(np.bincount(tokens)))
        assert (table.decode(table.encode(tokens), size) == tokens).all()


def test_token_files_hold_the_library_ids(documents, spark, monkeypatch):
    ids = token_files.WordIds(open(f"{token_files.os.environ['TOKENIZER_DIR']}/{token_files.MODEL}", encoding="utf-8").read())
    files = token_files.write_token_files(documents, work_path(spark, "tokens"))
    found = sorted(token_files.read_token_files(files).collect(), key=lambda x: x.start)
    expected = sorted(((i or 0), ids.tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in TEXTS)
    assert sorted(((x.doc_id or 0), x.ids) for x in found) == expected
    assert [x.start for x in found] == [0, *itertools.accumulate(x.n_tokens for x in found)][:-1]
    assert all(x.ids_crc32 == zlib.crc32(np.array(x.ids, "<u4")) for x in found)


def test_quality_scores_tell_held_out_junk_apart(spark):
    random.seed(9)
    vocabulary = ["".join(random.choices("abcdefghij", k=random.randint(2, 9))) for _ in range(400)]
    good = lambda: " ".join(random.choices(vocabulary, k=120)) + "."
    junk = lambda: " ".join([random.choice(vocabulary)] * 120)
    made = [(i, (junk if i % 4 == 0 else good)(), None, None, 700) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, quality int")
    texts = spark.createDataFrame(made + [(900, None, None, None, None)], DOCUMENTS)
    model = quality_model.train(texts, labels)
    scores = {x[0]: x[1] for x in texts.select("doc_id", quality_model.quality_score(model, spark)).collect()}
    assert np.mean([(scores[i] >= 0.7) == (i % 4 > 0) for i in range(200, 400)]) > 0.95
    assert 0 <= scores[900] <= 1


def test_empty_tables(documents, spark):
    none = documents.where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert not line_dedup.drop_repeated_lines(none).count()
    assert not simhash.keep_one_of_each_group(none).count()
    assert not quality_rules.filter_documents(none).count()
    assert not decontamination.benchmark_leaks(none, items).count()
    assert decontamination.without_leaks(documents, items).count() == len(TEXTS)
    assert not sentencepieces.encoded_documents(none).count()
    assert not sharding.shard_by_size(none, "doc_id", "n_chars").count()
    assert not token_files.read_token_files(token_files.write_token_files(none, work_path(spark, "none"))).count()
    assert quality_model.train(none, labels).score(quality_model.features(b"", 0)) == 0.5
