"""The whole pipeline over a small folder of made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = {
    "en": "the river and stone of north winter that light over quick song with paper".split(),
    "fr": "la rivière et pierre du nord hiver que lumière sur vite chanson avec papier".split(),
}


def prose(lang, seed, size=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) + str(draw.randrange(30)) * (draw.random() < 0.5) for _ in range(size))


def run(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    item = prose("en", 999, 20)
    spark.createDataFrame([("item", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder)), item


def test_planted_rows_go_and_clean_ones_stay(spark, tmp_path):
    item = prose("en", 999, 20)
    clean = {n: prose("en" if n % 2 else "fr", n) for n in range(40)}
    planted = {
        100: clean[1], 101: clean[1].replace(" ", "  "),  # exact copies up to white space
        102: clean[2].rsplit(" ", 1)[0] + " autre",  # a near copy
        103: prose("en", 500) + " " + item + " " + prose("en", 501),  # a benchmark passage
        104: "12345 67890", 105: None,  # no language
    }
    rows = [(n, text, "en" if n % 2 else "fr", "made", 0) for n, text in {**clean, **planted}.items()]
    rows += [(100, clean[1] + " ", "en", "made", 0)]
    result, _ = run(spark, tmp_path, rows)
    found = {r["doc_id"]: r for r in result.collect()}
    assert result.count() == len(found) and set(found) == set(clean)
    assert all(found[n]["text"] == text and found[n]["n_tokens"] == len(found[n]["ids"]) for n, text in clean.items())


def test_an_empty_table_passes_through(spark, tmp_path):
    result, _ = run(spark, tmp_path, [])
    assert result.count() == 0
