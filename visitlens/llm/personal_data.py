"""Personal data in texts, found by anchors and grown by local parsers.

One Aho-Corasick pass over a text finds its anchors: at-signs, plus signs,
digits, address schemes and the cues that announce an account number. Each
anchor is handed to the parser of its kind, which grows it to the left and
right, checks the result and gives an exact span. Text without anchors costs
no more than that one pass.

Kinds: ``email``, ``ip``, ``card`` (12 to 19 digits passing Luhn), ``phone``
(international, 9 to 15 digits), ``url`` (a scheme followed by a host) and
``account`` (a cue such as ``IBAN`` followed by a number that passes its check).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")
SCHEMES = ("http://", "https://", "ftp://")
ACCOUNT_CUES = ("iban", "account", "acct", "konto", "compte", "cuenta")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
URL_REST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+(?::[0-9]+)?(?:[/?#][^\s<>\"'|]*)?")
ACCOUNT_REST = re.compile(r"(?:\s?(?:no|nr|number|nummer)\.?)?[\s:#=]{1,3}([A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]){11,30}|[0-9]{6,18})(?![A-Za-z0-9])")
#: Characters of the shortest international account number.
LEAST_IBAN = 15
NOT_DIGIT = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """The check sum of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def passes_mod97(account: str) -> bool:
    """The check sum of international bank account numbers."""
    account = account.replace(" ", "").upper()
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _email(text: str, at: int, free: int) -> tuple[int, int] | None:
    start = at
    while start > free and text[start - 1] in LOCAL:
        start -= 1
    domain = DOMAIN.match(text, at + 1) if start < at else None
    return (start, domain.end()) if domain else None


def _url(text: str, start: int, end: int) -> tuple[int, int] | None:
    rest = URL_REST.match(text, end)
    return (start, start + len(text[start : rest.end()].rstrip(".,;:!?)"))) if rest else None


def _account(text: str, start: int, end: int) -> tuple[int, int] | None:
    if start and text[start - 1].isalnum():
        return None
    rest = ACCOUNT_REST.match(text, end)
    if not rest:
        return None
    start, end = rest.span(1)
    if text[start].isdigit():
        return start, end
    # The match may run on into the words that follow: drop them one by one.
    while end - start >= LEAST_IBAN:
        if passes_mod97(text[start:end]):
            return start, end
        end = text.rfind(" ", start, end)
    return None


def _anchors():
    """The automaton of all anchors; values name the kind and the anchor's length."""
    import ahocorasick

    anchors = ahocorasick.Automaton()
    anchors.add_word("@", ("email", 1))
    anchors.add_word("+", ("phone", 1))
    for digit in "0123456789":
        anchors.add_word(digit, ("digit", 1))
    for scheme in SCHEMES:
        anchors.add_word(scheme, ("url", len(scheme)))
    for cue in ACCOUNT_CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            anchors.add_word(form, ("account", len(form)))
    anchors.make_automaton()
    return anchors


class PersonalDataFinder:
    """Finds all spans of a text as (start, kind, end), in code points."""

    def __init__(self):
        self.anchors = _anchors()

    def find(self, text: str) -> list[tuple[int, str, int]]:
        found: list[tuple[int, str, int]] = []
        # Where the next span of a kind may begin: a match, kept or dropped, uses up its text.
        free = dict.fromkeys(KINDS, 0)
        for last, (kind, length) in self.anchors.iter(text):
            start = last - length + 1
            if kind == "digit":
                if start >= free["ip"]:
                    match = IP.match(text, start)
                    if match:
                        free["ip"] = match.end()
                        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match[0].split(".")):
                            found.append((start, "ip", match.end()))
                    else:
                        # A later digit of the same run can't open an address either.
                        free["ip"] = _run_end(text, start)
                if start >= free["card"]:
                    match = CARD.match(text, start)
                    if match:
                        free["card"] = match.end()
                        digits = NOT_DIGIT.sub("", match[0]) if len(match[0]) < 40 else ""
                        if 12 <= len(digits) <= 19 and passes_luhn(digits):
                            found.append((start, "card", match.end()))
            elif kind == "phone":
                match = PHONE.match(text, start) if start >= free["phone"] else None
                if match:
                    free["phone"] = match.end()
                    if 9 <= len(NOT_DIGIT.sub("", match[0])) <= 15:
                        found.append((start, "phone", match.end()))
            elif start >= free[kind]:
                span = (
                    _email(text, start, free["email"])
                    if kind == "email"
                    else _url(text, start, last + 1)
                    if kind == "url"
                    else _account(text, start, last + 1)
                )
                if span:
                    free[kind] = span[1]
                    found.append((span[0], kind, span[1]))
        found.sort(key=lambda s: (s[0], KINDS.index(s[1]), s[2]))
        return found


def _run_end(text: str, start: int) -> int:
    end = start
    while end < len(text) and text[end] in "0123456789":
        end += 1
    return end


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``personal_data``, its spans in text order.

    Spans are structs of kind, start and end (code points, end exclusive). Null
    and empty texts have none. Repeated rows stay, an empty table stays empty,
    and an input column named ``personal_data`` is replaced.
    """
    docs = docs.drop("personal_data")

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = PersonalDataFinder()
        for texts in batches:
            yield pd.Series(
                [[{"kind": k, "start": s, "end": e} for s, k, e in finder.find(t)] if t else [] for t in texts],
                dtype=object,
            )

    return docs.withColumn("personal_data", spans(F.col(text)))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans, and all spans as text."""
    found = find_personal_data(docs.select("doc_id", "text")).drop("text")
    base = F.filter("personal_data", lambda s: s["kind"].isin(*BASE_KINDS))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("personal_data", lambda s: s["kind"])
    counts = [F.size(kinds).cast("long") - F.size(F.array_remove(kinds, k)).cast("long") for k in BASE_KINDS]
    counts = [count.alias(f"n_{kind}") for count, kind in zip(counts, BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("personal_data")).alias("spans"))
