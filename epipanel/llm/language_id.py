"""Language identification by compression.

For each language a zstandard dictionary of raw sample text is kept.  A text is
compressed with each dictionary, and the language whose dictionary gives the
smallest result is the prediction.  Long texts are compressed in blocks, so the
dictionary, and not the text's own beginning, explains every part of them.

The relative gap between the two smallest results is the score.  Where it is
narrow, no language explains the text better than another, and the prediction
is marked as not reliable.
"""

from __future__ import annotations

import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.llm.common import keep_rows, map_texts

#: Training texts for each language, so its dictionary does not grow with the corpus.
SAMPLE_TEXTS = 80

BLOCK_BYTES = 4_096
LEVEL = 3
UNKNOWN = "und"

#: Below this gap between the best and the second-best size, relative to the
#: latter, a prediction is not reliable.
NARROW = 0.01

_ASCII_TO_LETTERS = bytes(c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_LETTER = regex.compile(r"\p{L}")


def letters_only(text: str) -> bytes:
    """Lower-case words without digits and ASCII signs, one space between them."""
    return b" ".join(text.lower().encode("utf-8").translate(_ASCII_TO_LETTERS).split())


class CompressionClassifier:
    """Predicts the label whose sample text compresses a text best."""

    def __init__(self, samples: dict[str, bytes]):
        self.compressors = []
        for label, sample in sorted(samples.items()):
            raw = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=LEVEL)
            compressor = zstandard.ZstdCompressor(dict_data=raw, write_checksum=False, write_content_size=False)
            self.compressors.append((label, compressor.compress))

    def predict(self, text: str | None, narrow: float = NARROW) -> tuple[str, float, bool]:
        """The label, its score, and whether to rely on it.

        Without a letter or without labels: ``und``, 0 and false.
        """
        if not text or not self.compressors or not _LETTER.search(text):
            return UNKNOWN, 0.0, False
        data = letters_only(text)
        blocks = [data[at : at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
        sizes = sorted((sum(len(compress(block)) for block in blocks), label) for label, compress in self.compressors)
        if len(sizes) == 1:
            return sizes[0][1], 1.0, True
        score = 1 - sizes[0][0] / sizes[1][0]
        return sizes[0][1], score, score >= narrow


def learn_samples(
    labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang"
) -> dict[str, bytes]:
    """Sample text for each language: up to ``SAMPLE_TEXTS`` whole texts, chosen by a hash of id and text.

    Rows without text or language are not used, and repeated rows count once, so no more
    than that many texts of a language reach the driver.
    """
    rows = labelled.where(F.col(lang_column).isNotNull() & (F.length(text_column) > 0))
    rows = rows.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text"), F.xxhash64(id_column, text_column).alias("place"))
    order = Window.partitionBy("lang").orderBy("place")
    chosen = rows.select("lang", "place").withColumn("n", F.dense_rank().over(order)).where(F.col("n") <= SAMPLE_TEXTS)
    chosen = F.broadcast(chosen.select("lang", "place").distinct())
    texts = rows.join(chosen, ["lang", "place"], "left_semi").groupBy("lang", "place").agg(F.min("text").alias("text"))
    texts = texts.select("lang", "text", "place")
    samples: dict[str, list[tuple[int, bytes]]] = {}
    for lang, text, place in texts.collect():
        samples.setdefault(lang, []).append((place, letters_only(text)))
    return {lang: b" ".join(text for _, text in sorted(found)) for lang, found in samples.items()}


def identify_languages(
    docs: DataFrame,
    samples: dict[str, bytes],
    id_column: str = "doc_id",
    text_column: str = "text",
    narrow: float = NARROW,
) -> DataFrame:
    """For each row of ``docs``: id, ``lang_pred``, ``score`` (0 to 1) and ``reliable``.

    Null texts and texts without a letter are ``und`` with score 0, and not
    reliable.  Equal sizes go to the language that sorts first.  Repeated rows are
    classified each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def per_task():
        predict = CompressionClassifier(shared.value).predict

        def handle(doc_id, text):
            return doc_id, *predict(text, narrow)

        return handle

    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {id_type}, lang_pred string, score double, reliable boolean"
    return map_texts(docs, [id_column, text_column], per_task, schema)


def keep_identified(
    docs: DataFrame, samples: dict[str, bytes], text_column: str = "text", narrow: float = NARROW
) -> DataFrame:
    """The rows of ``docs`` with a reliable language, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def per_task():
        predict = CompressionClassifier(shared.value).predict
        return lambda text: predict(text, narrow)[2]

    return keep_rows(docs, text_column, per_task)
