"""Finds credentials in texts: by known forms, and by how random a string looks.

Known forms are assignments such as ``token = ...``, access key ids and long
hexadecimal runs. Other secrets have no form, but their characters are spread more
evenly than those of words. A window slides over every long string that mixes
letters and digits; its Shannon entropy is kept up to date from the counts of the
character that enters and the one that leaves. Hexadecimal digits, letters with
digits, and base64 characters can be spread over 16, 62 and 64 values, so each class
has its own threshold. Strings on an allow-list, such as joined words and numbers or
UUIDs, are not reported for their entropy alone.
"""

from __future__ import annotations

import math
import re
import string

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.common import read


def _marking(chars: str) -> bytes:
    """A table for ``bytes.translate`` that turns the given characters into ``x`` and all others into spaces."""
    return bytes(ord("x") if chr(b) in chars else 32 for b in range(256))


HEX_DIGITS = "0123456789abcdef"
#: Known forms in order, and the group and number of characters a match must have.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]{16,}"), 0, 16),
}
#: One of these stands in every text with an assignment.
NAMES = ("passw", "secret", "token", "api")
ENTROPY = "entropy"

#: Characters whose entropy is measured at a time, and the least length of a string that is looked at.
WINDOW = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")
_HEX, _CANDIDATE = _marking(HEX_DIGITS), _marking(string.ascii_letters + string.digits + "+/_=-")
#: Character classes and the bits per character from which a window of one looks random.
CLASSES = {re.compile("[0-9a-f]+|[0-9A-F]+"): 3.1, re.compile("[A-Za-z0-9]+"): 3.7, re.compile("[A-Za-z0-9+/_=-]+"): 3.8}
#: Strings that are no secrets, however evenly their characters are spread.
ALLOWED = (
    r"[+/_=-]*(?:[A-Za-z]+|[0-9]+)(?:[+/_=-]+(?:[A-Za-z]+|[0-9]+))*[+/_=-]*",
    r"[A-Za-z]+[0-9]{1,4}",
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"sha(?:1|256|384|512)-.*",
)

#: Sum of ``count * log2(count)`` over the characters of a window, by count.
_WEIGHT = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def highest_entropy(run: str) -> float:
    """Bits per character of the most evenly spread window of ``WINDOW`` characters; 0 for a shorter string."""
    if len(run) < WINDOW:
        return 0.0
    counts: dict[str, int] = {}
    repeated = least = 0.0
    for i, char in enumerate(run):
        n = counts[char] = counts.get(char, 0) + 1
        repeated += _WEIGHT[n] - _WEIGHT[n - 1]
        if i >= WINDOW:
            n = counts[run[i - WINDOW]]
            counts[run[i - WINDOW]] = n - 1
            repeated += _WEIGHT[n - 1] - _WEIGHT[n]
        if i == WINDOW - 1 or i >= WINDOW and repeated < least:
            least = repeated
    return math.log2(WINDOW) - least / WINDOW


def looks_random(candidate: str) -> bool:
    """Whether a window of some character class in ``candidate`` is spread at least as evenly as its class's threshold asks."""
    return any(highest_entropy(run) >= bits for chars, bits in CLASSES.items() for run in chars.findall(candidate) if len(run) >= WINDOW)


def _may_hold(text: str) -> dict[str, bool]:
    """Which kinds a text can hold at all. Plain searches, much faster than the patterns, rule most texts out."""
    raw, low = text.encode("utf-8", "replace"), text.lower()
    return {
        "assign": any(name in low for name in NAMES), "access": "AKIA" in text,
        "hex": b"x" * FORMS["hex"][2] in raw.translate(_HEX), ENTROPY: b"x" * WINDOW in raw.translate(_CANDIDATE)}


def _find(text: str, allowed: re.Pattern) -> list[tuple[str, int, int]]:
    may_hold = _may_hold(text)
    known = sorted(
        (m.start(), order, m.end(), kind) for order, (kind, (form, group, least)) in enumerate(FORMS.items()) if may_hold[kind]
        for m in form.finditer(text) if m.end(group) - m.start(group) >= least)
    spans = [(start, order, end, kind) for start, order, end, kind in known]
    at = covered = 0
    for m in CANDIDATE.finditer(text) if may_hold[ENTROPY] else ():
        while at < len(known) and known[at][0] <= m.start():
            covered = max(covered, known[at][2])
            at += 1
        if covered < m.end() and not allowed.fullmatch(m.group()) and looks_random(m.group()):
            spans.append((m.start(), len(FORMS), m.end(), ENTROPY))
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def secrets(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """The secrets of a text as an array of ``kind, start, end``, by start, then kind; none for null.

    Positions count code points, ``end`` is exclusive. Matches of the known forms are
    always reported. A string that only looks random is reported unless it lies within
    one of those or matches a pattern of ``allowed`` as a whole.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def find(texts: pd.Series) -> pd.Series:
        known_good = re.compile("|".join(f"(?:{p})" for p in allowed) or r"(?!)")
        return pd.Series([_find(t, known_good) for t in texts], dtype=object)

    return find(F.coalesce(text, F.lit("")))


def without_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``. Overlapping ones become one; null stays null."""

    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        known_good = re.compile("|".join(f"(?:{p})" for p in ALLOWED))

        def clean(text: str | None) -> str | None:
            if text is None:
                return None
            parts, at = [], 0
            for _, start, end in _find(text, known_good):
                if start >= at:
                    parts += [text[at:start], mask]
                at = max(at, end)
            return "".join(parts) + text[at:]

        return texts.map(clean)

    return docs.withColumn("text", replace("text"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets: counts by form, all places, and a digest of the places with known forms."""
    found = read(spark, folder, "documents").select("doc_id", secrets(F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    base = F.filter("found", lambda s: s["kind"] != ENTROPY)
    return found.select("doc_id", *[count(k) for k in FORMS], F.sha2(places(base), 256).alias("base_sha256"), places(F.col("found")).alias("spans"), count(ENTROPY))
