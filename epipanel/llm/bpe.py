"""Byte-level BPE encoding by dynamic programming over prefixes.

For each prefix of a piece of text there is exactly one token that the BPE
encoding of that prefix ends with.  Storing it for each prefix length gives the
encoding of every prefix at once: read the last token, step back by its length,
and repeat.  The entry of a longer prefix depends on shorter prefixes only, so
appending text extends the table, and an edit recomputes it from the edited byte.

A token may follow another one if the merge rules, applied to the bytes of both,
give back exactly these two tokens.  That test is remembered for each pair.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import lru_cache
from itertools import chain

import ahocorasick
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm.common import keep_in_worker, map_texts

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPACE_AFTER_SPACE = re.compile(r"\s ")

#: Pieces and token pairs that a Python worker remembers.
PIECES_KEPT = 300_000
PAIRS_KEPT = 300_000


class PrefixEncoder:
    """Encodes bytes by the unique last token of each prefix."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks), default=1)
        #: Finds every token that ends at each byte (bytes stand as latin-1 characters).
        self.endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.endings.add_word(token.decode("latin-1"), (len(token), rank))
        self.endings.make_automaton()
        self.may_follow = lru_cache(PAIRS_KEPT)(self._may_follow)

    def _may_follow(self, left: int, right: int) -> bool:
        first, second = self.tokens[left], self.tokens[right]
        return self.merge(first + second) == [first, second]

    def merge(self, data: bytes) -> list[bytes]:
        """Plain BPE: join the adjacent pair of lowest rank until none is known."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            known = [(self.ranks.get(parts[i] + parts[i + 1]), i) for i in range(len(parts) - 1)]
            best = min((pair for pair in known if pair[0] is not None), default=None)
            if best is None:
                break
            at = best[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def extend(self, table: list[int], data: bytes) -> list[int]:
        """Bring ``table`` up to the prefixes of ``data``, of which it holds the first ones.

        ``table[i]`` is the last token of the encoding of ``data[: i + 1]``.
        """
        may_follow = self.may_follow
        first = max(0, len(table) + 1 - self.longest)
        done = len(table)
        for end, (length, token) in self.endings.iter(data.decode("latin-1"), first):
            if end == done:  # else an earlier match was the valid one
                before = end - length
                if before < 0 or may_follow(table[before], token):
                    table.append(token)
                    done += 1
        if len(table) != len(data):
            raise ValueError(f"no token ends at byte {len(table)}: the rank file lacks single bytes")
        return table

    def edit(self, table: list[int], data: bytes, first_changed: int) -> list[int]:
        """The table of ``data``, given that of a text equal to it before ``first_changed``."""
        return self.extend(table[:first_changed], data)

    def read(self, table: list[int]) -> list[int]:
        """The encoding of the whole text that ``table`` belongs to."""
        ids, end = [], len(table)
        while end:
            ids.append(table[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode(self, data: bytes) -> list[int]:
        whole = self.ranks.get(data)
        return [whole] if whole is not None else self.read(self.extend([], data))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class TextEncoder:
    """Splits a text by a pattern and encodes each match separately.

    No match of the pattern holds a space after another character.  So where
    spaces stand only between other characters, a text may be cut before each
    space first, and the words found there are remembered with their ids.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.pieces = PrefixEncoder(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self._encode_piece = lru_cache(PIECES_KEPT)(lambda piece: tuple(self.pieces.encode(piece.encode("utf-8"))))
        self._encode_word = lru_cache(PIECES_KEPT)(self._encode_matches)

    def _encode_matches(self, text: str) -> tuple[int, ...]:
        return tuple(chain.from_iterable(map(self._encode_piece, self.split(text))))

    def encode(self, text: str | None) -> list[int]:
        if not text:
            return []
        if SPACE_AFTER_SPACE.search(text) or text[0] == " ":
            return list(self._encode_matches(text))
        words = text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text]
        return list(chain.from_iterable(map(self._encode_word, words)))

    def decode(self, ids: list[int]) -> bytes:
        return self.pieces.decode(ids)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their rank, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


def read_ranks(spark: SparkSession, tokenizer_dir: str | None = None, name: str = RANKS_FILE) -> bytes:
    """A rank file's content, from any folder Spark can read; default: ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bytes(spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/{name}").head()["content"])


def worker_encoder(content: bytes) -> TextEncoder:
    """The encoder of a rank file, built once in each Python worker."""
    return keep_in_worker(hashlib.sha256(content).hexdigest(), lambda: TextEncoder(parse_ranks(content)))


def encode_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Token ids of each text, and the bytes these ids decode to.

    Returns the id column, ``ids`` (array of int) and ``decoded`` (binary).  A null
    text counts as empty and has no ids.  Repeated rows are encoded each; other
    columns are ignored.  The rank file is under a megabyte, so it is broadcast.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(spark, tokenizer_dir))

    def per_task():
        encoder = worker_encoder(ranks.value)

        def handle(doc_id, text):
            ids = encoder.encode(text)
            return doc_id, ids, encoder.decode(ids)

        return handle

    id_type = docs.schema[id_column].dataType.simpleString()
    return map_texts(
        docs.select(F.col(id_column), F.col(text_column)),
        [id_column, text_column],
        per_task,
        f"`{id_column}` {id_type}, ids array<int>, decoded binary",
    )
