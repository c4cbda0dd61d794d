"""All stages of the corpus pipeline on odd, repeated and missing rows."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from linkgraph.llm.quality_rules import MIN_WORDS


def run_stages(spark, documents, tables_dir):
    """What each stage keeps."""
    kept = [documents]
    for _, stage in corpus_pipeline.STAGES:
        kept.append(stage(spark, kept[-1], tables_dir).cache())
    return kept[1:]


def test_stages_on_copies_scraps_and_odd_rows(spark, data_root):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 9))) for _ in range(3000)]
    line = lambda: " ".join(draw.choices(words, k=12))
    clean = ["\n".join(line() for _ in range(8)) for _ in range(12)]
    near = clean[0].rsplit("\n", 1)[0] + "\n" + line()
    one_line = " ".join(draw.choices(words, k=300))
    texts = [*clean, clean[1], near, one_line, None, "", " \n ", "too short"]
    rows = [(i, t, "en", f"host{i % 5}", len(t or ""), "x") for i, t in enumerate(texts)]
    rows += [rows[2], (None, "\n".join(line() for _ in range(8)), None, None, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, left string")
    tables = os.path.join(data_root, "odd")
    *stages, tokens = run_stages(spark, frame, tables)
    assert all(s.columns == frame.columns for s in stages)
    final = stages[-1].collect()
    assert all(len(r.text.split()) >= MIN_WORDS and r.n_chars == len(r.text) for r in final)
    assert sorted(str(r.doc_id) for r in final) == sorted(map(str, [*range(12), 14, None]))
    assert sorted(str(r.doc_id) for r in tokens.collect()) == sorted(str(r.doc_id) for r in final)
    assert not any(s.count() for s in run_stages(spark, frame.where("false"), tables))
