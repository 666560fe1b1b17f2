"""Document operators against brute force on small made-up tables that hold nulls, empty texts, copies and extra columns."""

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from opsframe.llm.components import components
from opsframe.llm.decontaminate import benchmark_matches
from opsframe.llm.language import fit, identify
from opsframe.llm.licenses import license_matches
from opsframe.llm.lines import without_boilerplate
from opsframe.llm.packing import pack, plan_packs, token_pieces
from opsframe.llm.secrets import find_secrets
from opsframe.llm.sharding import schedule, shard_by_size
from opsframe.llm.simhash import near_duplicates, near_links, tree_links

RNG = random.Random(4)
WORDS = ["".join(RNG.choice("abcdeéö") for _ in range(RNG.randint(1, 8))) for _ in range(300)]


def prose(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


LONG = prose(4000)
TEXTS = [prose(RNG.randint(0, 60)) for _ in range(40)] + [LONG, LONG, LONG + " end", None, "", " \n\t", "<|endoftext|> it's 12 x  y", "x" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra", i % 3, None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, rank string, length int, lang string")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, site string, repository string, owner string")


def test_packing_round_trip(docs, empty):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    rows = pack(token_pieces(docs, f"{folder}/byte_bpe_50k.tiktoken")).collect()
    for i, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(bytes(r.ids), "<u4") for r in pieces]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert pack(token_pieces(empty, f"{folder}/byte_bpe_50k.tiktoken")).count() == 0


def test_added_tokens_and_long_white_space(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    long_space = "a" + " " * 2_000_000 + "b", "\n" * 2_000_000, "é" + " " * 49_999 + "x", "\t" * 50_000 + "<|endoftext|> c"
    texts = ["a <|endoftext|> b", *long_space, "  <|endoftext|><|endoftext|>\n\n c  ", "<|endoftext|", "it<|endoftext|>'s"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = defaultdict(list)
    for r in token_pieces(table, f"{folder}/byte_bpe_50k.tiktoken").orderBy("doc_id", "start").collect():
        got[r.doc_id] += np.frombuffer(bytes(r.ids), "<u4").tolist()
    assert got[0] == [64, 220, 50256, 275, 1]
    assert got == {i: tokenizer.encode(t, add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}


def test_packs_hold_every_piece_once():
    for _ in range(100):
        histogram = {RNG.randint(1, 50): RNG.randint(1, 40) for _ in range(RNG.randint(1, 20))}
        used, ranks = defaultdict(list), defaultdict(list)
        for length, first, end, each, sequence, offset in plan_packs(histogram, 50):
            ranks[length] += range(first, end)
            for n in range(end - first):
                used[sequence + n // each] += range(offset + n % each * length, offset + (n % each + 1) * length)
        assert all(sorted(places) == list(range(len(places))) and len(places) <= 50 for places in used.values())
        assert {length: len(r) for length, r in ranks.items()} == histogram
        assert all(sorted(r) == list(range(len(r))) for r in ranks.values())


def test_shards_are_even_and_keep_equal_texts_together(docs, empty):
    rows = shard_by_size(docs, 4).collect()
    assert len(rows) == len(TEXTS)
    shards = defaultdict(list)
    for r in rows:
        data = (TEXTS[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        shards[r.shard].append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    where = defaultdict(set)
    for r in rows:
        where[TEXTS[r.doc_id] or ""].add(r.shard)
    assert all(len(found) == 1 for found in where.values())
    assert shard_by_size(empty, 4).count() == 0


def test_schedule_is_longest_first_to_the_least_loaded():
    for _ in range(50):
        sizes = [RNG.randint(1, 30) for _ in range(RNG.randint(1, 200))]
        loads = [0] * 5
        for size in sorted(sizes, reverse=True):
            loads[loads.index(min(loads))] += size
        got = [0] * 5
        for size, ends in schedule([(s, sizes.count(s), s * sizes.count(s)) for s in set(sizes)], 5):
            for shard, (low, high) in enumerate(zip([0, *ends], ends)):
                got[shard] += size * (high - low)
        assert sum(got) == sum(loads) and max(got) - min(got) <= max(sizes)


def plain_simhash(text):
    """The signed fingerprint of 4-word shingles, bit by bit."""
    words = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - 2**64 if value >> 63 else value


def test_near_duplicates_equal_all_pairs(docs, empty):
    prints = [plain_simhash(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        group = [min(group[j] for j, b in enumerate(prints) if ((a ^ b) % 2**64).bit_count() <= 4) for a in prints]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs, 4, 4).collect()}
    assert got == {i: (prints[i], group[i]) for i in range(len(TEXTS))}
    assert near_duplicates(empty, 4, 4).count() == 0


def test_tree_links_and_components(spark):
    center = RNG.getrandbits(64)
    values = [center ^ sum(1 << b for b in RNG.sample(range(64), RNG.randint(0, 9))) for _ in range(150)]
    values = sorted({v - 2**64 if v >> 63 else v for v in values})
    label = {v: v for v in values}
    for _ in values:
        label = {v: min(label[w] for w in values if ((v ^ w) % 2**64).bit_count() <= 4) for v in values}
    whole, divided = ([[(e ^ 1 << 63) - (1 << 63) for e in link] for link in tree_links([v % 2**64 for v in values], 4, most)] for most in (1000, 5))
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for links in (spark.createDataFrame(whole + [[7, 7]], "a long, b long"), spark.createDataFrame(divided, "a long, b long"), near_links(prints, 4)):
        roots = {r.node: r.root for r in components(links).collect()}
        assert {v: roots.get(v, v) for v in values} == label
    path = spark.createDataFrame([(i, i + 1) for i in range(200)], "a long, b long")
    assert {r.root for r in components(path).collect()} == {0}


def test_benchmark_passages(spark, docs, empty):
    items = [(n, prose(n)) for n in (6, 14, 20, 45)] + [(100, "two words"), (101, None), (102, "")]
    item = dict(items)
    rows = [(0, prose(30) + " " + item[45].upper() + ", " + prose(9)), (1, item[20]), (2, item[14].rsplit(" ", 1)[0] + " zz " + prose(30)),
            (3, "Two  words!"), (4, " ".join(item[45].split()[:20])), (5, None), (6, prose(50) + item[6]), (None, item[20])]
    items.append((None, prose(12)))
    rows.append((7, prose(5) + " " + items[-1][1]))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    got = {(r.doc_id, r.item_id): round(r.similarity, 2) for r in found.collect()}
    assert got[0, 45] == got[1, 20] == got[3, 100] == 1.0
    assert got[2, 14] == 0.82
    assert not {d for d, _ in got} & {4, 5}
    assert got[None, 20] == got[7, None] == 1.0
    assert benchmark_matches(empty, benchmark).count() == 0 == benchmark_matches(docs, benchmark.where("false")).count()


def test_boilerplate_lines(spark, empty):
    rows = [(i, f"page {i} own\nshared footer \n\nend {i}", "a" if i < 40 else None) for i in range(60)]
    rows += [(100 + i, "copied page\nof two lines", "a") for i in range(30)] + [(200, None, "a"), (201, "", "b"), (202, "shared footer", "b")]
    got = {r.doc_id: r for r in without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, site string")).collect()}
    assert len(got) == len(rows)
    for i, text, site in rows:
        gone = i < 60 and i not in (0, 40)  # the first page of a site keeps its line
        assert got[i].text == (text.replace("shared footer \n", "") if gone else text)
        assert (got[i].lines_removed, got[i].site) == (int(gone), site)
    assert without_boilerplate(empty).count() == 0


def test_boilerplate_depends_on_the_share_of_pages(spark):
    sizes = {"tiny": 2, "small": 9, "middle": 60, "large": 300}
    rows = [(1000 * n + i, f"own {i}" + "\nfooter" * (i % 3 == 0 or size == 2) + "\nrare" * (i % 30 == 0), site)
            for n, (site, size) in enumerate(sizes.items()) for i in range(size)]
    got = without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, site string")).collect()
    for site, size in sizes.items():
        texts = [r.text for r in got if r.site == site]
        assert len(texts) == size and sum("footer" in t for t in texts) == 1
        assert sum("rare" in t for t in texts) == -(-size // 30)


def test_secrets(spark, empty):
    # Made-up credentials.
    key, token = "AKIA" + "Q7" * 8, "ghp_" + "aB3" * 12
    rows = [(0, f"é password: 'hunter22' {key} " + "0a" * 14, "r0", "o0"), (1, f"token=abc TOKEN = abcdef {token}", "r1", "o1"), (2, None, None, None)]
    rows += [(10 + i, f"api_key={'f00' * 9} {'ghp_' + 'Zz9' * 12}", f"r{i}", f"o{i}") for i in range(5)]
    got = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.spans]
           for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string, repository string, owner string")).collect()}
    assert got[0] == [("assign", 2, 21, True), ("access", 23, 43, True), ("hex", 44, 72, True)]
    assert got[1] == [("assign", 10, 24, True), ("github", 25, 65, True)]
    assert got[2] == []
    assert all(got[10 + i] == [("assign", 0, 35, False), ("hex", 8, 35, False), ("github", 36, 76, False)] for i in range(5))
    assert find_secrets(empty).count() == 0


def test_secrets_that_many_owners_hold_are_listed(spark):
    # Made-up credentials.
    text = f"Bearer {'aB3.' * 5} https://me:hunter22@host {'gho_' + 'Zz9' * 12} -----BEGIN PRIVATE KEY-----{'Ab1+' * 20}"
    for owners in (2, 3, 6):
        rows = [(i, text, f"r{i}", f"o{i}") for i in range(owners)]
        for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string, repository string, owner string")).collect():
            assert [(s.kind, s.owners, s.live) for s in r.spans] == [(k, owners, owners < 3) for k in ("bearer", "url", "github", "private")]


def test_license_notices(spark, docs, empty):
    texts = [prose(20) + " Released under the MIT license! " + prose(9), "This work is licensed under the GNU General Public License, version 2.", None, "", "MIT"]
    rows = license_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.first_word, round(r.containment, 2)) for r in rows} == {(0, "MIT", len(re.findall(r"\w+", texts[0].split("Released")[0])), 1.0), (1, "GPL-2.0", 0, 1.0)}
    assert license_matches(empty).count() == 0


def test_near_equal_and_short_license_notices(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published "
           "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    texts = {"Copyright 2020 Someone. All rights reserved.": {"All-Rights-Reserved"}, gnu.format("General", 2): {"GPL-2.0"}, gnu.format("General", 3): {"GPL-3.0"},
             gnu.format("Lesser General", "2.1"): {"LGPL-2.1"}, gnu.format("Affero General", 3): {"AGPL-3.0"}, gnu.format("General", 1): set(),
             gnu.format("General", 2) + " " + prose(50) + " " + gnu.format("General", 3): {"GPL-2.0", "GPL-3.0"},
             "Licensed under CC BY-SA 4.0.": {"CC-BY-SA-4.0"}, "a Creative Commons Attribution 3.0 Unported License": {"CC-BY-3.0"},
             "SPDX-License-Identifier: BSD-2-Clause": {"BSD-2-Clause"}, "all rights": set(),
             "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that "
             "the above copyright notice and this permission notice appear in all copies.": {"ISC"}}
    found = defaultdict(set)
    for r in license_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        found[r.doc_id].add(r.license)
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_languages(spark, empty):
    sounds = {"xx": "aeiou", "yy": "öüßkz", "zz": "pqrst"}
    rows = [(i, " ".join("".join(RNG.choice(sounds[lang]) for _ in range(6)) for _ in range(RNG.randint(3, 200))), lang)
            for i, lang in enumerate(RNG.choices(list(sounds), k=240))]
    table = spark.createDataFrame(rows + [(900, None, "xx"), (901, "12 !?", "xx"), (902, "", None)], "doc_id long, text string, lang string")
    network = fit(table.where("doc_id % 5 > 0"))
    got = table.select("doc_id", "lang", identify(F.col("text"), network).alias("p")).select("doc_id", "lang", "p.*").collect()
    held = [r for r in got if r.doc_id < 900 and r.doc_id % 5 == 0]
    assert sum(r.lang_pred == r.lang for r in held) / len(held) > 0.95
    assert all(0 <= r.score <= 1 for r in got) and {r.lang_pred for r in got if r.doc_id >= 900} == {"und"}
    assert fit(empty) is None and table.select(identify(F.col("text"), None).lang_pred).distinct().count() == 1
