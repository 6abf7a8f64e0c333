"""DuckDB expression text mirroring the column functions, for reference SQL.

The reference SQL kept beside each query states the query's result in plain
SQL so tests can compare the Spark plan against an independent engine.
"""

from __future__ import annotations

from epipanel.functions.text import COUNTRY_ALIASES, COUNTRY_CONTAINS, MISSING_TOKENS, STATE_ALIASES

FLOOR = "DATE '2020-01-01'"
_SPACE = r"[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]"


def q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def tokens_null(x: str) -> str:
    return f"(CASE WHEN {x} IN ({', '.join(q(t) for t in MISSING_TOKENS)}) THEN NULL ELSE {x} END)"


def clean(x: str) -> str:
    c = f"regexp_replace(lower({x}), '\\[[^\\]]*\\]', '', 'g')"
    c = f"replace(replace({c}, '†', ''), '(more)', '')"
    return f"regexp_replace({c}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def state(x: str) -> str:
    c = clean(x)
    whens = " ".join(f"WHEN {c} = {q(k)} THEN {q(v)}" for k, v in STATE_ALIASES.items())
    return f"(CASE {whens} ELSE {c} END)"


def country(x: str) -> str:
    c = clean(x)
    subs = " ".join(f"WHEN contains({c}, {q(k)}) THEN {q(v)}" for k, v in COUNTRY_CONTAINS.items())
    exact = " ".join(f"WHEN {c} = {q(k)} THEN {q(v)}" for k, v in COUNTRY_ALIASES.items())
    return f"(CASE {subs} {exact} ELSE {c} END)"


def clamp(d: str) -> str:
    return f"(CASE WHEN {d} < {FLOOR} THEN {FLOOR} WHEN {d} > current_date THEN current_date ELSE {d} END)"


def day(x: str, fmt: str) -> str:
    """Parse with a strptime format and clamp."""
    return clamp(f"CAST(strptime({x}, {q(fmt)}) AS DATE)")


def pad(x: str, width: int) -> str:
    s = f"CAST(CAST(trunc({x}) AS BIGINT) AS VARCHAR)"
    return f"(CASE WHEN {x} IS NULL THEN NULL WHEN length({s}) < {width} THEN lpad({s}, {width}, '0') ELSE {s} END)"


DAILY = "%m/%d/%Y"
SLASHED = "%Y/%m/%d"
ISO = "%Y-%m-%d"
