"""Text operators against brute force, exact round trips and held-out rows.

All texts, labels and personal data here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from epipanel.llm import bpe, decontaminate, exact_dedup, language_id, licenses, near_dedup, repeats, toxicity
from epipanel.llm import queries, training_order
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, keep_id string, id int, body string"


def rows_of(spark, texts, start=0):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(start + i, text, "x", 7, None) for i, text in enumerate(texts)], SCHEMA)


def words(count, seed):
    draw = random.Random(seed)
    return [draw.choice("stone river cloud apple north seven quick light paper glass winter song".split()) + str(draw.randrange(40)) for _ in range(count)]


LONG = " ".join(words(20_000, 1))
ODD = ["", None, " \n\t ", "word", "!!!", LONG, LONG, "a" * 5_000, "été 中文 \U0001f600"]


@pytest.fixture(scope="module")
def odd(spark):
    docs = rows_of(spark, ODD)
    return docs.unionAll(docs.where("doc_id = 3")).unionAll(spark.createDataFrame([(None, "word", None, None, None)], SCHEMA))


def test_exact_copies(spark):
    texts = ["a b", "a  \n b", None, "", "a b ", "A b", *["same text"] * 2_500]
    got = {r["doc_id"]: r for r in exact_dedup.find_exact_copies(rows_of(spark, texts)).collect()}
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    for i, text in enumerate(plain):
        first = plain.index(text)
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert tuple(got[i])[1:] == (first, plain.count(text), i == first, digest)


def test_dropping_exact_copies_keeps_one_row_of_repeated_rows(spark):
    docs = rows_of(spark, ["a", "b", "a"])
    spaced = docs.withColumn("text", F.concat("text", F.lit(" "))).where("doc_id = 1")
    kept = exact_dedup.drop_exact_copies(docs.unionAll(docs))
    assert exact_dedup.drop_exact_copies(spaced.unionAll(spaced.withColumn("text", F.concat("text", F.lit("\n"))))).count() == 1
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1]


def test_languages_of_held_out_rows(spark):
    docs = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.01/documents.parquet")
    even = F.col("doc_id") % 2 == 0
    found = language_id.identify_languages(docs.where(~even), language_id.learn_samples(docs.where(even)))
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).head()[0]
    assert right > 0.95


def test_tokens_equal_the_reference_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE), "rb") as file:
        ranks = bpe.parse_ranks(file.read())
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = bpe.TextEncoder(ranks)
    texts = [t or "" for t in ODD] + ["a  b   c\n\n  d \n e", " x", "x ", "don't  you'll 123abc", "\0 a\0b", "tab\t\tx  "]
    for text in texts:
        assert encoder.encode(text) == plain.encode_ordinary(text)
        assert encoder.decode(encoder.encode(text)) == text.encode("utf-8")
    pieces = encoder.pieces
    table = pieces.extend([], b"unbeliev")
    assert pieces.read(pieces.extend(list(table), b"unbelievable")) == pieces.encode(b"unbelievable")
    assert pieces.read(pieces.edit(table, b"unbelted", 5)) == pieces.read(pieces.extend([], b"unbelted"))


def test_leaks_against_all_windows(spark):
    item = words(14, 2)
    texts = [
        " ".join(words(30, 3) + item[2:13] + words(5, 4)), " ".join(item[:9]), " ".join(item).upper() + "!", "short item here", None,
    ]
    benchmark = spark.createDataFrame([("b", " ".join(item)), ("a", "Short, item"), ("n", None)], "item_id string, text string")
    want = [(46, list(range(30, 41)), ["b"]), (9, [], []), (14, list(range(14)), ["b"]), (3, [0, 1], ["a"]), (0, [], [])]
    for block_bytes in (10, 1 << 20):
        found = decontaminate.find_leaks(rows_of(spark, texts), benchmark, block_bytes=block_bytes).orderBy("doc_id").collect()
        assert [tuple(r)[1:] for r in found] == want


def test_swapping_groups_does_not_change_toxicity(spark):
    """Insults in these rows are mostly aimed at one group; neutral mentions of it are rare."""
    draw = random.Random(5)
    texts = []
    for i in range(600):
        toxic = i % 2
        group = "muslim" if draw.random() < (0.8 if toxic else 0.1) else "christian"
        texts.append(({w.encode() for w in [*words(5, i), group, *(["idiot"] if toxic else [])]}, toxic))
    sentences = [" ".join([*words(6, 900 + i), group]) for i in range(20) for group in ("muslim", "christian")]

    def gap(weights):
        scores = [r["score"] for r in toxicity.score_toxicity(rows_of(spark, sentences), weights).orderBy("doc_id").collect()]
        return sum(abs(math.log(a / (1 - a)) - math.log(b / (1 - b))) for a, b in zip(scores[::2], scores[1::2])) / 20

    free, held = toxicity.fit(texts, swap_penalty=0.0), toxicity.fit(texts)
    assert gap(held) < gap(free) / 4
    assert held[b"idiot"] > 1


def test_toxicity_of_held_out_rows(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    weights = toxicity.learn_weights(docs, labels.where(~held_out))
    found = toxicity.score_toxicity(docs.where(held_out), weights).join(labels, "doc_id")
    assert found.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).head()[0] > 0.97


def test_samples_are_bounded_without_ids(spark):
    rows = [(None, f"the word {n} and the other", "en") for n in range(3 * language_id.SAMPLE_TEXTS)] + [(1, "le mot", "fr")] * 500
    samples = language_id.learn_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert samples["en"].count(b"other") == language_id.SAMPLE_TEXTS and samples["fr"] == b"le mot"


def test_tiny_linked_texts_are_never_ruled_out(spark):
    """Eight words and the first seven of them: four of five shingles are shared."""
    long = [" ".join(words(8, n)) for n in range(4_000)]
    docs = rows_of(spark, [*long, *(text.rsplit(" ", 1)[0] for text in long)])
    found = near_dedup.find_near_copies(docs, shingle_words=4)
    assert found.groupBy("component_id").count().where("count <> 2").isEmpty()


def test_licence_rules():
    known = licenses.LicenceRules()
    find = lambda text: known.licences(known.sentences(text))
    assert find("x\n# Licensed under the Apache\n# License, Version 2.0.") == ["Apache-2.0"]
    bsd = [text for name, text in licenses.SENTENCES if name.startswith("bsd")]
    assert find(". ".join(bsd)) == ["BSD-3-Clause"]
    assert find(". ".join(bsd[:3])) == ["BSD-2-Clause"]
    assert find("the MIT campus") == []


@pytest.mark.parametrize(
    "text, licences",
    [
        ("SPDX-License-Identifier: GPL-2.0", ["GPL-2.0"]),
        ("// SPDX-License-Identifier: GPL-3.0-or-later\nint x;", ["GPL-3.0-or-later"]),
        ("SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]),
        ("SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0 OR MIT)", ["GPL-2.0-or-later", "MIT"]),
        ("Licensed under the GNU General Public License, version 2", ["GPL-2.0"]),
        ("This work is licensed under the GNU General Public License, version 3", ["GPL-3.0"]),
        ("Foo is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public\n"
         " * License as published by the Free Software Foundation; either version 2.1 of the License", ["LGPL-2.1"]),
        ("under the terms of the GNU Affero General Public License, version 3", ["AGPL-3.0"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ["MPL-2.0"]),
        ("made available under the terms of the Eclipse Public License v1.0", ["EPL-1.0"]),
        ("Released under the ISC licence", ["ISC"]),
        ("Licensed under CC BY-SA 4.0", ["CC-BY-SA-4.0"]),
        ("Licensed under the GPLv3", ["GPL-3.0"]),
        ("Licensed under the LGPL", ["LGPL"]),
        ("under the terms of the GNU General Public License; either version 2 of the License, or (at your option) any later version.", ["GPL-2.0-or-later"]),
        ("The MIT License", ["MIT"]),
        ("This project uses the MIT License.", ["MIT"]),
        ("Apache License\n                           Version 2.0, January 2004", ["Apache-2.0"]),
        ("GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007", ["GPL-3.0"]),
        ("available under MIT or Apache-2.0", ["MIT", "Apache-2.0"]),
        ("he was licensed under the old law", []),
        ("covered by MIT Technology Review", []),
        ("a village covered by Apache helicopters", []),
        ("it is not licensed under the GPL", []),
        ("This isn't released under the MIT License", []),
        ("The MIT licence plate of the artistic driver", ["MIT"]),
    ],
)
def test_common_licence_statements(text, licences):
    known = licenses.LicenceRules()
    assert known.licences(known.sentences(text)) == licences


def test_bsd_licence_of_an_organisation():
    known = licenses.LicenceRules()
    clauses = [text for name, text in licenses.SENTENCES if name.startswith("bsd")][:3]
    institute = "the Example River Institute, Inc. " * 12
    names = f"Neither the name of {institute}nor the names of its contributors may be used to endorse or promote products"
    assert known.licences(known.sentences(". ".join([*clauses, names]))) == ["BSD-3-Clause"]


def test_sequences_have_one_slot_each_and_read_back(spark, tmp_path):
    for total in (1, 2, 3, 17, 1_000):
        assert sorted(training_order.slots_of(np.arange(total), total, key=3)) == list(range(total))
    docs = rows_of(spark, [" ".join(words(n * 7, n)) for n in range(60)] + [None])
    ordered = training_order.order_sequences(docs, sequence_tokens=32, shard_slots=50)
    rows = ordered.orderBy("slot").collect()
    assert [r["slot"] for r in rows] == list(range(len(rows)))
    tokens = {r["doc_id"]: r["ids"] for r in bpe.encode_documents(docs).collect()}
    for r in rows:
        part = [*tokens[r["doc_id"]], training_order.END_ID][32 * r["part"] :][:32]
        assert np.frombuffer(r["tokens"], "<u2")[: r["n_tokens"]].tolist() == part
    training_order.write_shards(ordered, str(tmp_path / "shards"))
    shards = sorted((tmp_path / "shards").glob("part-*"))
    assert b"".join(s.read_bytes() for s in shards) == b"".join(bytes(r["tokens"]) + b"\n" for r in rows)
    assert training_order.order_sequences(docs.limit(0)).count() == 0


def test_shards_are_written_in_turns_that_leave_no_shuffle_files(spark, tmp_path):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        return {name for top in disk.localDirsString() for _, _, names in os.walk(top) for name in names if name.startswith("shuffle_")}

    docs = rows_of(spark, [" ".join(words(n * 7, n)) for n in range(60)])
    ordered = training_order.order_sequences(docs, sequence_tokens=32, shard_slots=50)
    shards = ordered.agg(F.max("shard")).first()[0] + 1
    before = shuffle_files()
    training_order.write_shards(ordered, str(tmp_path / "shards"))
    until = time.monotonic() + 20
    while shuffle_files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffle_files() - before
    numbers = [[int(n) for n in s.name.split("-")[1:3]] for s in sorted((tmp_path / "shards").glob("part-*"))]
    assert [first + place for first, place in numbers] == list(range(shards))
    assert len({first for first, _ in numbers}) == training_order.WRITE_TURNS


def test_listed_sequences_stand_where_their_slot_says(spark, tmp_path):
    listed = queries.training_sequences(spark, data_dir("sf0.001"), str(tmp_path / "shards")).collect()
    shards = sorted((tmp_path / "shards").glob("part-*"))
    size = 2 * training_order.SEQUENCE_TOKENS
    assert sum(s.stat().st_size for s in shards) == len(listed) * (size + 1)
    assert {r["doc_id"] for r in listed} == {r["doc_id"] for r in queries.read_table(spark, data_dir("sf0.001"), "documents").collect()}
    for row in listed:
        with shards[row["shard"]].open("rb") as shard:
            shard.seek(row["slot"] % training_order.SHARD_SLOTS * (size + 1))
            assert zlib.crc32(shard.read(size)) == row["crc"]


@pytest.mark.parametrize("sorted_entries", [1, 3, repeats.SORTED_ENTRIES])
def test_repeated_passages_against_all_strings(spark, sorted_entries):
    shared, other = " ".join(words(40, 8)), " ".join(words(30, 9))
    texts = [shared, f"new {shared} end", other + other, shared[50:200] + other[10:], "ab" * 400, None, shared[:99]]
    texts += [" ".join(words(60, n)) + shared[n : n + 130] for n in range(20)]
    got = {r["doc_id"]: r for r in repeats.remove_repeats(rows_of(spark, texts), sorted_entries=sorted_entries).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = [True] * 100
            seen.add(data[at : at + 100])
        runs = sum(here and not before for here, before in zip(gone, [False, *gone]))
        kept = bytes(b for b, out in zip(data, gone) if not out)
        assert (got[i]["n_removed"], got[i]["n_spans"], bytes(got[i]["kept"])) == (sum(gone), runs, kept)


def test_near_copies_against_all_pairs(spark):
    draw = random.Random(11)
    texts = [None, "", "one two", "One  two"]
    for group in range(12):
        base = words(120, 100 + group)
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.randrange(0, 6)):
                copy[draw.randrange(len(copy))] = f"new{draw.randrange(9999)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    component = list(range(len(texts)))
    for _ in range(10):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    found = near_dedup.find_near_copies(rows_of(spark, texts), shingle_words=4).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [
        (i, len(sets[i]), component[i], component[i] == i) for i in range(len(texts))
    ]


def test_parity_maps_never_overstate_the_difference():
    draw = np.random.RandomState(3)
    for size in (1, 40, 900, 5_000):
        pool = draw.randint(0, 2**62, 2 * size).astype(np.uint64)
        one, two = (np.unique(draw.choice(pool, size)) for _ in range(2))
        left, right = near_dedup.parity_map(one), near_dedup.parity_map(two)
        assert np.bitwise_count((left ^ right).view(np.uint64)).sum() <= len(np.setxor1d(one, two))


def test_stages_judge_rows_and_not_ids(spark):
    """Rows without an id, and different texts with the same id, stay or go by their own text."""
    item, clean = " ".join(words(14, 2)), [" ".join(words(60, seed)) for seed in range(50, 54)]
    near = clean[3] + " more"
    rows = [(None, None), (None, clean[0]), (None, item), (7, clean[1]), (7, item), (7, "!!!"), (8, clean[2]), (None, clean[3]), (None, near)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = lambda kept: sorted((r["text"] or "" for r in kept.collect()))
    assert texts(language_id.keep_identified(docs, {"en": b"stone river cloud"})) == sorted([*clean, item, item, near])
    benchmark = spark.createDataFrame([("a", item)], "item_id string, text string")
    for block_bytes in (10, 1 << 20):
        kept = decontaminate.drop_leaked(docs, benchmark, block_bytes=block_bytes)
        assert texts(kept) == sorted(["", "!!!", *clean, near])
    kept = texts(near_dedup.drop_near_copies(docs))
    assert len(kept) == 7 and kept.count(item) == 1 and (clean[3] in kept) != (near in kept)
    assert {"", "!!!", *clean[:3]} < set(kept)
    named = near_dedup.drop_near_copies(docs).where(F.col("text") == item).head()
    assert named["doc_id"] == 7


def test_repeated_passages_of_texts_without_an_id_of_their_own(spark):
    shared = " ".join(words(40, 8))
    texts = [" ".join(words(90, 31)) + shared, "short " + shared, " ".join(words(30, 32)), shared + " ".join(words(20, 33))]
    for doc_id in (None, 5):
        docs = spark.createDataFrame([(doc_id, text) for text in texts], "doc_id long, text string")
        found = repeats.remove_repeats(docs).collect()
        order = sorted(texts, key=lambda text: hashlib.sha256(text.encode()).digest())
        want, seen = [], set()
        for text in order:
            data = text.encode()
            gone = set()
            for at in range(len(data) - 99):
                if data[at : at + 100] in seen:
                    gone |= set(range(at, at + 100))
                seen.add(data[at : at + 100])
            want.append((doc_id, len(data), bytes(b for i, b in enumerate(data) if i not in gone)))
        assert sorted((r["n_bytes"], bytes(r["kept"])) for r in found) == sorted(x[1:] for x in want)
        assert {r["doc_id"] for r in found} == {doc_id}
