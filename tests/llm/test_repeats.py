import random
from collections import defaultdict

from opsframe.llm.repeats import maximal_repeats, without_repeats


def brute_kept(texts, length):
    """Every window of the corpus by its content; bytes of those found twice go."""
    data = [(t or "").encode() for t in texts]
    places = defaultdict(list)
    for i, text in enumerate(data):
        for at in range(len(text) - length + 1):
            places[text[at:at + length]].append((i, at))
    gone = [set() for _ in data]
    for found in places.values():
        if len(found) > 1:
            for i, at in found:
                gone[i].update(range(at, at + length))
    return [bytes(b for at, b in enumerate(t) if at not in gone[i]) for i, t in enumerate(data)], gone


def made_up_texts(rng, letters="abcdé \n"):
    """Random texts that share passages, with copies, edits, periodic and odd rows."""
    new = lambda n: "".join(rng.choice(letters) for _ in range(n))
    passage, other = new(300), new(90)
    texts = [new(rng.randint(0, 200)) + passage[rng.randint(0, 80):rng.randint(180, 300)] + new(rng.randint(0, 200)) for _ in range(25)]
    texts += [texts[0], texts[0], texts[1][:150] + "x" + texts[1][150:], other + new(5) + other, "ab" * 300, "a" * 500, "a" * 99, None, "", "é"]
    return texts


def test_removal_equals_brute_force(spark):
    texts = made_up_texts(random.Random(3))
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    for length in (60, 100):
        kept, gone = brute_kept(texts, length)
        got = {r.doc_id: r for r in without_repeats(docs, length).collect()}
        assert len(got) == len(texts)
        for i, expected in enumerate(kept):
            assert bytes(got[i].kept) == expected, (length, i)
            assert got[i].n_removed == len(gone[i])
            assert got[i].n_spans == sum(at - 1 not in gone[i] for at in gone[i])


def test_maximal_repeats_equal_brute_force():
    rng = random.Random(5)
    for _ in range(60):
        texts = ["".join(rng.choice("ab") for _ in range(rng.randint(1, 40))).encode() for _ in range(4)]
        joined, ends = b"".join(texts), []
        for t in texts:
            ends += [(ends[-1] if ends else 0) + len(t)] if not ends else [ends[-1] + len(t)]
        starts = [0, *ends[:-1]]
        end_of = {at: e for s, e in zip(starts, ends) for at in range(s, e)}
        places = defaultdict(list)
        for at, end in end_of.items():
            for stop in range(at + 4, end + 1):
                places[joined[at:stop]].append(at)
        expected = set()
        for string, found in places.items():
            after = {joined[at + len(string)] if at + len(string) < end_of[at] else -at - 1 for at in found}
            before = {joined[at - 1] if at not in starts else -at - 1 for at in found}
            if len(found) > 1 and len(after) > 1 and len(before) > 1:
                expected.add((len(string), tuple(sorted(found))))
        got = {(size, tuple(sorted(found.tolist()))) for size, found in maximal_repeats(texts, 4)}
        assert got == expected


def test_crowded_anchors_give_the_same_result(spark):
    rng = random.Random(11)
    passage = "".join(rng.choice("abcdé") for _ in range(150))
    around = lambda: "".join(rng.choice("xyz") for _ in range(rng.randint(0, 90)))
    texts = [around() + passage + around() for _ in range(60)] + made_up_texts(rng)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept, _ = brute_kept(texts, 100)
    for crowd_bytes in (0, 2000):
        got = {r.doc_id: bytes(r.kept) for r in without_repeats(docs, 100, crowd_bytes).collect()}
        assert [got[i] for i in range(len(texts))] == kept


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_without_an_id_take_part(spark):
    texts = made_up_texts(random.Random(8))
    docs = spark.createDataFrame([(None if i % 2 else i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    kept, _ = brute_kept(texts, 60)
    assert sorted(bytes(r.kept) for r in without_repeats(docs, 60).collect()) == sorted(kept)
