"""The corpus pipeline, stage by stage, on small made-up tables with null ids, shared ids, repeated rows and extra columns."""

import random

import numpy as np
import pytest

import corpus_pipeline as pipeline

RNG = random.Random(8)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank string, _row int"


def prose(n, sounds="abdeiklmnorstu"):
    return " ".join("".join(RNG.choice(sounds) for _ in range(RNG.randint(2, 8))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "site", len(t or ""), "extra", 1) for i, t, lang in rows], SCHEMA)


def kept(docs, columns=("doc_id", "text")):
    return sorted((tuple(r[c] for c in columns) for r in docs.collect()), key=repr)


@pytest.fixture(scope="module")
def benchmark(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("benchmark"))
    item = prose(25)
    spark.createDataFrame([(1, item), (None, prose(20)), (3, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_language_drops_what_has_none_and_corrects_labels(spark, benchmark):
    rows = [(i, prose(60, "aeioulmn" if i % 2 else "krtzsgup"), "xx" if i % 2 else "yy") for i in range(200)]
    wrong = [(i, t, "yy") if i == 3 else (i, t, lang) for i, t, lang in rows]
    got = pipeline.known_language(spark, table(spark, [*wrong, (None, rows[0][1], None), (900, None, "xx"), (901, "12 !", "xx")]), benchmark)
    assert got.columns == [f.split()[0] for f in SCHEMA.split(", ")]
    assert kept(got, ("doc_id", "lang")) == sorted([(i, lang) for i, _, lang in rows] + [(None, "yy")], key=repr)


def test_near_duplicates_keep_every_different_text(spark, benchmark):
    a, b, c = prose(80), prose(80), prose(80)
    rows = [(7, a), (7, b), (7, b), (None, c), (None, a), (None, prose(50)), (9, c), (10, prose(3)), (11, None), (12, "")]
    got = kept(pipeline.one_of_each(spark, table(spark, [(*r, "xx") for r in rows]), benchmark))
    assert len(got) == 6 and {t for _, t in got} - {None, ""} == {t for _, t in rows} - {None, ""}
    assert (7, b) in got and (None, c) in got and (None, a) in got


def test_benchmark_passages_go_whatever_the_ids(spark, benchmark):
    items = [r.text for r in spark.read.parquet(f"{benchmark}/benchmark.parquet").collect() if r.text]
    clean = prose(60)
    rows = [(None, f"{prose(9)} {items[0]} {prose(9)}", "xx"), (None, clean, "xx"), (5, f"{prose(4)} {items[1]}", "xx"), (5, clean + " more", "xx"), (6, None, "xx")]
    got = kept(pipeline.without_benchmarks(spark, table(spark, rows), benchmark))
    assert got == sorted([(None, clean), (5, clean + " more"), (6, None)], key=repr)


def test_lines_keep_clean_documents(spark, benchmark):
    rows = [(i if i % 5 else None, f"{prose(9)}\nsame footer", "xx") for i in range(40)] + [(99, "same footer", "xx"), (100, None, "xx"), (101, prose(5), "xx")]
    got = pipeline.unrepeated_lines(spark, table(spark, rows), benchmark)
    texts = [r.text for r in got.collect()]
    assert sum("footer" in (t or "") for t in texts) == 1
    assert {(t or "").split("\n")[0] for t in texts} - {"same footer"} == {(t or "").split("\n")[0] for _, t, _ in rows} - {"same footer"}


def test_whole_run_and_empty_table(spark, benchmark):
    root = benchmark + "/corpus"
    rows = [(i, prose(70, "aeioulmn" if i % 2 else "krtzsgup"), "xx" if i % 2 else "yy") for i in range(60)]
    table(spark, [*rows, (None, None, None)]).write.parquet(f"{root}/documents.parquet")
    spark.read.parquet(f"{benchmark}/benchmark.parquet").write.parquet(f"{root}/benchmark.parquet")
    pieces = pipeline.run(spark, root).collect()
    assert {p.doc_id for p in pieces} == set(range(60))
    assert sum(p.length for p in pieces) == sum({p.doc_id: p.doc_tokens for p in pieces}.values())
    used = np.bincount([p.sequence_id for p in pieces], [p.length for p in pieces])
    assert used.max() <= 2048
    docs = table(spark, []).limit(0)
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, root)
        assert docs.count() == 0
