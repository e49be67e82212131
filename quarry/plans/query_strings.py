"""Searches written as query strings, such as ``title:pump^2 AND price:[1 TO 5]``.

=================  ===============================================================
``pump``           documents with the word; each of them, if a word holds several
``"steel pump"``   the words in a row; with ``~2`` up to two moves apart
``pu?p*``          ``?`` stands for one character, ``*`` for any run
``[1 TO 5}``       a range; ``[ ]`` take in a bound, ``{ }`` do not, ``*`` is open
``*:*``            every document
``( )``            a group
``price:``         the field of the clause or group after it
``^2``             multiplies the score of the clause or group before it
=================  ===============================================================

In each group, clauses after ``NOT`` or ``-`` must not match; others next to
``AND`` or after ``+`` must; the rest should (``OR`` may stand between them).
A backslash makes the next character an ordinary one.  A string turns into the
clauses of :mod:`quarry.operators.match`, which Spark runs.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import distinct_tokens
from quarry.operators import match
from quarry.operators.results import sort_order, top_k
from quarry.operators.scoring import empty_matches, scale
from quarry.plans.search import Collection
from quarry.sources.tables import COLLECTION_SCHEMA, TEXT_FIELDS

_PLAIN = r"(?:\\.|[^\\\s\"()\[\]{}:^~])+"
_BOUND = r"\"(?:\\.|[^\\\"])*\"|(?:\\.|[^\\\s\]}])+"
_TOKEN = re.compile(rf"""\s*(?:
    (?P<field>{_PLAIN}):
  | (?P<range>(?P<open>[\[{{])\s*(?P<low>{_BOUND})\s+TO\s+(?P<high>{_BOUND})\s*(?P<close>[\]}}]))
  | "(?P<phrase>(?:\\.|[^\\"])*)"
  | \^(?P<boost>\d+(?:\.\d+)?)
  | ~(?P<slop>\d+)
  | (?P<mark>[()])
  | (?P<word>{_PLAIN})
)""", re.VERBOSE | re.DOTALL)


class QuerySyntaxError(ValueError):
    """A query string that cannot be read."""


@dataclass(frozen=True)
class Clause:
    """``kind`` is word, phrase, range or all; a group has ``must``, ``should`` and ``must_not`` instead of text."""

    kind: str
    field: str
    text: str = ""
    bounds: tuple[str | None, str | None, bool, bool] = (None, None, True, True)
    slop: int = 0
    boost: float = 1.0
    must: list[Clause] = field(default_factory=list)
    should: list[Clause] = field(default_factory=list)
    must_not: list[Clause] = field(default_factory=list)


def _plain(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _bound(text: str) -> str | None:
    return None if text == "*" else _plain(text[1:-1] if text.startswith('"') else text)


def _tokens(query: str) -> Iterator[re.Match]:
    at = 0
    while query[at:].strip():
        found = _TOKEN.match(query, at)
        if not found:
            raise QuerySyntaxError(f"cannot read {query[at:].strip()!r}")
        yield found
        at = found.end()


class _Reader:
    def __init__(self, query: str):
        self.tokens, self.at = list(_tokens(query)), 0

    def take(self, kind: str, *values: str) -> str | None:
        """The next token if it is of this kind (and one of ``values``)."""
        if self.at < len(self.tokens):
            found = self.tokens[self.at].group(kind)
            if found is not None and (not values or found in values):
                self.at += 1
                return found
        return None

    def group(self, field: str, inner: bool) -> Clause:
        """Clauses up to the closing parenthesis, or to the end."""
        found: list[tuple[str, Clause]] = []
        operator = None
        while not self.take("mark", ")") if inner else self.at < len(self.tokens):
            if self.at == len(self.tokens):
                raise QuerySyntaxError("a parenthesis is not closed")
            operator = self.take("word", "AND", "OR")
            if operator and not found:
                raise QuerySyntaxError(f"{operator} without a clause before it")
            if operator == "AND" and found[-1][0] == "should":
                found[-1] = ("must", found[-1][1])
            sign = self.take("word", "NOT", "-", "+")
            clause, own_sign = self.clause(field)
            signs = {sign, own_sign}
            role = "must_not" if signs & {"NOT", "-"} else "must" if "+" in signs or operator == "AND" else "should"
            found.append((role, clause))
        roles = {name: [c for role, c in found if role == name] for name in ("must", "should", "must_not")}
        if not found:
            raise QuerySyntaxError("an empty group")
        return Clause("group", field, **roles)

    def clause(self, field: str) -> tuple[Clause, str]:
        """One clause with its field, slop and boost, and the sign at its start."""
        sign = ""
        if self.at < len(self.tokens):
            start = self.tokens[self.at]
            kind = "field" if start.group("field") else "word"
            text = start.group(kind) or ""
            if text[:1] in ("+", "-") and len(text) > 1:
                sign, text = text[0], text[1:]
            if kind == "field":
                self.at += 1
                name = _plain(text)
                if name == "*" and self.take("word", "*"):
                    return self.boosted(Clause("all", field)), sign
                if name not in COLLECTION_SCHEMA.names:
                    raise QuerySyntaxError(f"unknown field {name!r}")
                return self.clause_in(name), sign
            if text:
                if text in ("AND", "OR", "NOT"):
                    raise QuerySyntaxError(f"{text} where a clause should stand")
                self.at += 1
                return self.boosted(Clause("word", field, text)), sign
        return self.clause_in(field), sign

    def clause_in(self, field: str) -> Clause:
        if self.take("mark", "("):
            return self.boosted(self.group(field, inner=True))
        if (phrase := self.take("phrase")) is not None:
            return self.boosted(Clause("phrase", field, _plain(phrase), slop=int(self.take("slop") or 0)))
        if self.take("range") is not None:
            t = self.tokens[self.at - 1]
            return self.boosted(Clause("range", field, bounds=(_bound(t["low"]), _bound(t["high"]), t["open"] == "[", t["close"] == "]")))
        if (word := self.take("word")) is not None:
            return self.boosted(Clause("word", field, word))
        raise QuerySyntaxError("a clause is missing")

    def boosted(self, clause: Clause) -> Clause:
        boost = self.take("boost")
        return replace(clause, boost=float(boost)) if boost else clause


def parse_query(query: str, default_field: str = "subject") -> Clause | None:
    """The clauses of a query string; None for a blank one."""
    return _Reader(query).group(default_field, inner=False) if query and query.strip() else None


def _value(name: str, text: str):
    """A bound or value in the type of its field."""
    kind = COLLECTION_SCHEMA[name].dataType.typeName()
    try:
        if kind in ("double", "float"):
            return float(text)
        if kind == "long":
            return int(text) if re.fullmatch(r"[+-]?\d+", text) else float(text)
        if kind == "timestamp":
            moment = dt.datetime.fromisoformat(text)
            return moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)
        if kind == "boolean":
            return {"true": True, "false": False}[text]
    except (KeyError, ValueError):
        raise QuerySyntaxError(f"{text!r} does not fit the field {name}") from None
    return text


def _like(word: str) -> str | None:
    """A LIKE pattern for a word with wildcards; None if it has none."""
    parts = re.findall(r"\\.|.", word, re.DOTALL)
    if not {"*", "?"} & set(parts):
        return None
    return "".join({"*": "%", "?": "_"}.get(p) or re.sub(r"([%_\\])", r"\\\1", _plain(p)) for p in parts)


def _matches(coll: Collection, core: str, clause: Clause) -> DataFrame:
    name, docs = clause.field, coll.docs
    hits = lambda test: coll.core(core).where(F.coalesce(test, F.lit(False))).select("id", F.lit(1.0).alias("score"))
    exact = name in TEXT_FIELDS or name in ("category", "tags")
    if clause.kind == "group":
        parts = [[clause_matches(coll, core, c) for c in x] for x in (clause.must, clause.should, clause.must_not)]
        return match.bool_query(docs, core, *parts)
    if clause.kind == "all":
        return match.match_all(docs, core)
    if clause.kind == "range":
        if name in TEXT_FIELDS or name in ("tags", "in_stock"):
            raise QuerySyntaxError(f"{name} has no ranges")
        low, high, *closed = clause.bounds
        return match.range_query(docs, core, name, *(None if x is None else _value(name, x) for x in (low, high)), *closed)
    if clause.kind == "phrase" and name in TEXT_FIELDS:
        return match.phrase_query(coll.index, core, name, clause.text, clause.slop)
    pattern = _like(clause.text) if clause.kind == "word" else None
    if pattern is not None:
        if name in TEXT_FIELDS:
            return match.pattern_query(coll.index, core, name, pattern, "like")
        if pattern == "%":
            return hits(F.col(name).isNotNull())
        if COLLECTION_SCHEMA[name].dataType.typeName() not in ("string", "array"):
            raise QuerySyntaxError(f"{name} has no wildcards")
        fits = lambda c: c.like(pattern)
        return hits(F.exists(name, fits) if name == "tags" else fits(F.col(name)))
    text = _plain(clause.text) if clause.kind == "word" else clause.text
    return match.term_query(coll.index, docs, core, name, text) if exact else hits(F.col(name) == F.lit(_value(name, text)))


def _terms(clause: Clause) -> Column:
    """Whether a term of the index (``field, term``) plays a part in the clause."""
    if clause.kind == "group":
        found = F.lit(False)
        for c in (*clause.must, *clause.should, *clause.must_not):
            found = found | _terms(c)
        return found
    if clause.field not in TEXT_FIELDS or clause.kind not in ("word", "phrase"):
        return F.lit(False)
    pattern = _like(clause.text) if clause.kind == "word" else None
    words = distinct_tokens(clause.text if clause.kind == "phrase" else _plain(clause.text))
    return (F.col("field") == clause.field) & (F.col("term").isin(words) if pattern is None else F.col("term").like(pattern.lower()))


def clause_matches(coll: Collection, core: str, clause: Clause) -> DataFrame:
    """``id, score`` of a clause's matches."""
    found = _matches(coll, core, clause).select("id", "score")
    return found if clause.boost == 1 else scale(found, clause.boost)


def search_query_string(coll: Collection, core: str, query: str | None, filter_query: str | None = None, max_items: int = 500,
                        default_field: str = "subject") -> DataFrame:
    """``rank, id, score`` of the best matches of a query string.

    ``filter_query``, in the same form, restricts the matches and leaves their
    scores alone.  A blank query gives no rows; one that cannot be read, or
    names an unknown field, raises :class:`QuerySyntaxError`.
    """
    clause, restriction = parse_query(query, default_field), parse_query(filter_query, default_field)
    if clause is None:
        return top_k(empty_matches(coll.docs.sparkSession), sort_order(None), max_items).select("rank", "id", "score")
    needed = _terms(clause) | _terms(restriction) if restriction else _terms(clause)
    coll = Collection(coll.docs, coll.index.of_core(core).with_terms(needed))  # every clause reads it
    found = clause_matches(coll, core, clause)
    if restriction:
        found = found.join(clause_matches(coll, core, restriction).select("id"), "id", "left_semi")
    return top_k(found, sort_order(None), max_items).select("rank", "id", "score")
