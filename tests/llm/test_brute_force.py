"""Search operators against plain versions that try every window, line or position, on random made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from opsframe.llm.decontaminate import benchmark_matches
from opsframe.llm.licenses import license_matches
from opsframe.llm.lines import without_boilerplate
from opsframe.llm.secrets import find_secrets

RNG = random.Random(21)
WORDS = ["".join(RNG.choice("abcdeéö") for _ in range(RNG.randint(2, 8))) for _ in range(400)]


def prose(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def altered(text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[RNG.randrange(len(words))] = RNG.choice(WORDS)
    return " ".join(words)


def texts_around(passages):
    """Passages with no, one or two changed words, alone, inside other words, cut or repeated; and texts without any."""
    texts = [None, "", " \n", "one", prose(3), *(prose(RNG.randint(1, 80)) for _ in range(20))]
    for passage in passages:
        for changes in (0, 1, 2):
            changed = altered(passage, changes)
            texts += [changed, f"{prose(RNG.randint(0, 30))} {changed.upper()}. {prose(RNG.randint(0, 30))}", f"{changed}, {changed}"]
        words = passage.split(" ")
        texts += [" ".join(words[len(words) // 8:]), " ".join(words[:len(words) // 2])]
    return texts


def shingles(words):
    return [tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))] if words else []


def windows(text, length):
    parts = shingles(re.findall(r"\w+", (text or "").lower()))
    return [(i, parts[i:i + length]) for i in range(max(1, len(parts) - length + 1))] if parts else []


def test_benchmark_items_in_every_window(spark):
    items = [prose(n) for n in (8, 12, 20, 33, 60)]
    items.append(f"{items[3]} {prose(2)}")  # near-equal items are both found
    texts = texts_around(items)
    expected = {}
    for d, text in enumerate(texts):
        for n, item in enumerate(items):
            wanted = Counter(shingles(item.lower().split(" ")))
            best = 0.0, 0
            for at, parts in windows(text, wanted.total()):
                got = Counter(parts)
                best = max(best, ((got & wanted).total() / (got | wanted).total(), -at))
            if best[0] >= 0.8:
                expected[d, n] = round(best[0], 9), -best[1]
    found = benchmark_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                              spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id): (round(r.similarity, 9), r.first_word) for r in found.collect()} == expected
    assert len(expected) > 30


def test_license_notices_in_every_window(spark):
    notices = [(f"L{n % 4}", prose(size)) for n, size in enumerate((9, 14, 22, 40, 70))]  # the first and last are of one license
    texts = texts_around([notice for _, notice in notices])
    expected = {}
    for d, text in enumerate(texts):
        for name, notice in notices:
            template = set(shingles(notice.split(" ")))
            for at, parts in windows(text, len(template)):
                score = len(template.intersection(parts)) / len(template)
                if score >= 0.8:
                    expected[d, name] = max(expected.get((d, name), (0.0, 0)), (round(score, 9), -at))
    found = license_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), notices)
    assert {(r.doc_id, r.license): (round(r.containment, 9), -r.first_word) for r in found.collect()} == expected
    assert len(expected) > 30


@pytest.mark.parametrize("ratio", [0.05, 0.3])
def test_boilerplate_by_counting_pages(spark, ratio):
    common = ["menu", " menu", "footer ", "", "  ", "\ttab", "é"]
    rows = [(RNG.choice([None, *range(60)]), RNG.choice([None, "", "\n".join(RNG.choice([*common, prose(1)]) for _ in range(RNG.randint(1, 6)))]),
             RNG.choice([None, "a", "a", "a", "b", "c"])) for _ in range(150)]
    rows += rows[:20]
    pages, holders = defaultdict(set), defaultdict(list)
    for doc, text, site in rows:
        if text is not None:
            pages[site].add(text)
            for line in {x.strip(" ") for x in text.split("\n")} - {""}:
                holders[site, line].append((doc, text))
    first = {}
    for (site, line), held in holders.items():
        share = len({text for _, text in held})
        if share > 1 and share > ratio * len(pages[site]):
            first[site, line] = min((doc for doc, _ in held if doc is not None), default=None)
    expected = []
    for doc, text, site in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if first.get((site, x.strip(" "))) in (None, doc)]
        expected.append((doc, None if text is None else "\n".join(kept), site, len(lines) - len(kept)))
    got = without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, site string"), ratio=ratio).collect()
    assert sorted(((r.doc_id, r.text, r.site, r.lines_removed) for r in got), key=repr) == sorted(expected, key=repr)
    assert sum(r[3] for r in expected) > 20


LETTERS = "abcdefghijklmnopqrstuvwxyz"
VALUE = set(LETTERS + LETTERS.upper() + "0123456789+/_.=-")


def run_end(text, at, allowed):
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def assignment(text, at):
    """``(end, value)`` of an assignment that starts here, read character by character."""
    for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
        if "".join(c.lower() if c.isascii() else c for c in text[at:at + len(name)]) == name:
            end = at + len(name)
            end += text[end:end + 1] in ("'", '"')
            end = run_end(text, end, " ")
            if text[end:end + 1] not in (":", "="):
                return None
            end = run_end(text, end + 1, " ")
            end += text[end:end + 1] in ("'", '"')
            last = run_end(text, end, VALUE)
            return (last, text[end:last]) if last > end else None
    return None


def plain_spans(text):
    readers = {"assign": (assignment, 6),
               "access": (lambda t, at: (end := run_end(t, at + 4, LETTERS.upper() + "0123456789")) > at + 4 and t.startswith("AKIA", at) and (end, t[at:end]), 20),
               "hex": (lambda t, at: (end := run_end(t, at, "0123456789abcdef")) > at and (end, t[at:end]), 24)}
    spans = []
    for order, (kind, (read, least)) in enumerate(readers.items()):
        at = 0
        while at < len(text):
            hit = read(text, at)
            if hit and len(hit[1]) >= least:
                spans.append((at, order, kind, hit[0], hit[1]))
            at = hit[0] if hit else at + 1
    return [(kind, start, end, value) for start, _, kind, end, value in sorted(spans)]


def test_secrets_by_reading_every_character(spark):
    # Made-up credentials, whole and broken.
    pieces = ["password", "PassWd", "secret", "ToKen", "api_key", "APIKEY", "toKen", "'", '"', " ", "  ", ":", "=", "==", "é", "\n", "hunter22", "abc", "AKIA",
              "AKIA" + "Q7" * 8, "0a" * 12, "f" * 23, "AKIAAKIA", "x.y/z+1_=", "0123456789abcdef" * 2]
    texts = [None, ""] + ["".join(RNG.choice(pieces) for _ in range(RNG.randint(1, 40))) for _ in range(400)]
    rows = [(i, t, RNG.choice([None, "r1", "r2", "r3"]), RNG.choice([None, "o1", "o2", "o3"])) for i, t in enumerate(texts)]
    owners = defaultdict(set)
    for _, text, _, owner in rows:
        for *_, value in plain_spans(text or ""):
            owners[value].update({owner} - {None})
    expected = {i: [(kind, start, end, len(owners[value]), len(owners[value]) < 3) for kind, start, end, value in plain_spans(t or "")] for i, t, *_ in rows}
    got = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, repository string, owner string")).collect()
    assert {r.doc_id: [(s.kind, s.start, s.end, s.owners, s.live) for s in r.spans] for r in got} == expected
    assert {live for spans in expected.values() for *_, live in spans} == {True, False}
