"""Fill-in-the-middle examples against string slicing, on made-up texts."""

import hashlib
import random

from pyspark.sql import functions as F

from opsframe.llm.infill import SENTINELS, arranged, fill_in_middle, joined, original, restored

RNG = random.Random(3)


def test_pieces_equal_slices_and_come_back():
    for _ in range(2000):
        text = "".join(RNG.choice("ab<>é😀PSM") for _ in range(RNG.randint(1, 12)))
        if any(mark in text for mark in SENTINELS):
            continue
        a, b = sorted(RNG.randint(0, len(text)) for _ in range(2))
        outputs = {"psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}
        for form, output in outputs.items():
            assert joined(arranged(text, form, a, b)) == output
            assert joined(original(output, form)) == text


def expected(doc_id, text):
    text, digits = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_examples_and_round_trip(spark):
    texts = ["".join(RNG.choice("abc é😀\n\0") for _ in range(RNG.randint(0, 90))) for _ in range(300)]
    rows = list(enumerate([*texts, "long é" * 400_000, None, "", "holds <S> itself", "x"]))
    rows += [rows[4], (None, "no id"), (None, None)]
    table = spark.createDataFrame([(*r, "extra", 1) for r in rows], "doc_id long, text string, output string, n int")
    made = fill_in_middle(table)
    got = made.select("*", restored(F.col("output"), F.col("form")).alias("back"), F.sha2("output", 256).alias("hash")).collect()
    assert all(r.hash == r.output_sha256 for r in got)
    key = lambda r: (str(r[0]), r[1])
    assert sorted(((r.doc_id, r.back) for r in got), key=key) == sorted(((i, t or "") for i, t in rows), key=key)
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got), key=key) == sorted(((i, *expected(i, t)) for i, t in rows), key=key)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(table.limit(0)).count() == 0
