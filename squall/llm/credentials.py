"""Find credentials in texts: a keyword automaton, anchored patterns at its hits, embedded checksums.

One Aho-Corasick pass looks for the literal that every kind of secret must begin with.  The text is
folded first: ASCII letters to lower case, and hexadecimal digits to ``0``, which turns "32 or more
hexadecimal digits" into a plain keyword too.  A pattern is tried only where a keyword begins, anchored
there, so the rest of the text is never matched against any pattern.  Tokens that carry a checksum count
only if it is right.
"""

from __future__ import annotations

import re
import string
import zlib

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm.texts import map_texts
from squall.sources.tables import read_table

BASE_KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase

#: Keyword -> kind.  ``checked`` are access tokens that end in a checksum.
_KEYWORDS = {
    **dict.fromkeys(("password", "passwd", "secret", "token", "apikey", "api_key"), "assign"),
    "akia": "access",
    "0" * 32: "hex",
    **dict.fromkeys(("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"), "checked"),
}
_PATTERNS = {"assign": _ASSIGN, "access": _ACCESS, "hex": _HEX, "checked": _CHECKED}
_ORDER = {kind: i for i, kind in enumerate(_PATTERNS)}
_FOLD = bytes.maketrans(b"123456789abcdef", b"0" * 15)


def _folded(text: str) -> str:
    """The same number of code points, so positions in it are positions in ``text``."""
    return text.encode("utf-8", "replace").lower().translate(_FOLD).decode("utf-8")


def checksum62(body: str) -> str:
    """CRC-32 of ``body`` in six base-62 digits, the ending of tokens that carry a checksum."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


def _valid(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 8
    if kind == "access":
        return len(match[0]) >= 16
    return kind == "hex" or match[2] == checksum62(match[1])


def scanner():
    """A function from a text to its secrets (kind, start, end) in order of start, then kind.

    Matches of one kind never overlap: the leftmost is taken, and the search goes on behind it,
    whether or not it is long enough to count.
    """
    automaton = ahocorasick.Automaton()
    for word, kind in _KEYWORDS.items():
        folded = _folded(word)
        automaton.add_word(folded, (kind, len(folded)))
    automaton.make_automaton()

    def scan(text: str | None) -> list[tuple[str, int, int]]:
        if not text:
            return []
        found, behind = [], dict.fromkeys(_PATTERNS, 0)
        # Keywords of one kind never contain each other, so their hits come in order of start.
        for last, (kind, length) in automaton.iter(_folded(text)):
            start = last + 1 - length
            if start >= behind[kind] and (match := _PATTERNS[kind].match(text, start)):
                behind[kind] = match.end()
                if _valid(kind, match):
                    found.append((kind, start, match.end()))
        return sorted(found, key=lambda span: (span[1], _ORDER[span[0]]))

    return scan


def find_secrets(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``secrets``, an array of (kind, start, end) in code points, end exclusive.

    Null and empty texts have none.  Every row of ``docs`` gives one row, repeated ones too; other
    columns are not read.
    """
    def prepare():
        scan = scanner()
        return lambda value: ([dict(zip(("kind", "start", "end"), span)) for span in scan(value)],)

    return map_texts(docs, text, [key], "secrets array<struct<kind:string,start:int,end:int>>", prepare)


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping ones share one mark.

    Null texts stay null, and texts without a secret stay as they are.
    """
    def prepare():
        scan = scanner()

        def redact(value):
            parts, at = [], 0
            for _, start, end in scan(value):
                if start >= at:
                    parts += [value[at:start], mark]
                at = max(at, end)
            return (value if not parts else "".join(parts) + value[at:],)
        return redact

    others = [c for c in docs.columns if c != text]
    return map_texts(docs, text, others, f"`{text}` string", prepare).select(*docs.columns)


def _listed(spans) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: how many of each basic kind, a digest of their spans, and all spans.

    The digest lets two scans be compared without moving the spans.
    """
    found = find_secrets(read_table(spark, root, "documents"))
    secrets = F.col("secrets")
    count = lambda kind: F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long")
    base = F.filter(secrets, lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(secrets).alias("spans"))
