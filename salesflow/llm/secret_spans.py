"""Spans of secrets in texts: known shapes, and strings that compress badly.

Known shapes are found by pattern.  For the rest, each string near a sensitive
word, before or after it, is compressed behind common words and its surroundings,
with a dictionary of common identifiers: what it adds, in bytes, is its novelty.
Words, names, paths and repeated strings cost little; keys and passwords cost
their length or more, whatever characters they are made of.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

SENSITIVE_WORDS = ("auth", "bearer", "credential", "passphrase", "private", "secret", "token", "passw", "_key", "api key", "apikey")
SENSITIVE = re.compile("|".join(map(re.escape, SENSITIVE_WORDS)), re.I | re.A)
RUN = re.compile(r"""[^\s"'`]+""")
NAME_PARTS = re.compile(r"[\w.-]+|[:=]+|[^\w.:=-]+", re.A)
OPENING = re.compile(r"[(\[{<,;:=]*")
LEAST = 8  # characters; shorter strings can't be told from abbreviations and numbers
REACH = 48  # characters from a sensitive word to a string that it speaks of
SURROUNDINGS = 512  # characters to compress behind
PIECE = 64  # characters measured at once: over longer ones the compressor learns the alphabet of a key

# Identifiers that configuration and code are full of.
IDENTIFIERS = zstandard.ZstdCompressionDict("\n".join("""
access_token refresh_token authorization_code client_credentials client_id client_secret redirect_uri grant_type
private_key public_key certificate BEGIN RSA PRIVATE KEY END CERTIFICATE ssh-rsa ssh-ed25519 Bearer Basic
application/json application/x-www-form-urlencoded Content-Type Content-Length Authorization User-Agent
database_url connection_string username password_hash session_id user_id created_at updated_at description
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 localhost 127.0.0.1 example.com
https://api.example.com/v1/users https://www.example.com/index.html import return function class const
""".split()).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)

# Frequent words of prose, so that letters of ordinary words are cheap and other characters are not.
PROSE = " ".join("""
the of and to in is that it was for on are as with his they at be this from have or by one had not but what all were when
we there can an your which their said if do will each about how up out them then she many some so these would other into
has more her two like him see time could no make than first been its who now people my made over did down only way find use
may water long little very after words called just where most know get through back much before go good new write our used
because does part even place well such here take why things help put years different away again off went old number great
between should name home big give air line set own under read last never us left end along while might next sound below
something thought both few those always looked show large often together asked house world going want school important
de la que el en los se del las un por con una su para es al lo como más pero sus le ya este porque esta entre cuando muy sin
sobre también hasta hay donde quien desde todo nos durante contra otros der die und den von zu das mit sich des auf für ist
im dem nicht ein eine als auch er hat dass sie nach wird bei einer um am sind noch wie einem über einen zum war haben nur
oder aber vor zur bis mehr durch man sein wurde les est dans qui pour pas sur au plus par avec ce il sont
""".split()).encode() + b" "


def value_start(run: str) -> int:
    """Where the value begins in a run such as ``api_token=value``: after the last name
    that holds a sensitive word and its sign, and after opening brackets."""
    at, name = 0, ""
    for part in NAME_PARTS.finditer(run):
        if part[0][0] in ":=" and SENSITIVE.search(name):
            at = part.end()
        name = part[0]
    return OPENING.match(run, at).end()


class SecretFinder:
    """Finds spans (start, end, kind) in one text after another.

    Strings of at least ``least`` characters within ``reach`` characters of a sensitive
    word are measured; those that add ``novelty`` bytes for each of their own are novel.
    """

    def __init__(self, novelty: float = 0.8, least: int = LEAST, reach: int = REACH):
        self.novelty, self.least, self.reach = novelty, least, reach
        self._packer = zstandard.ZstdCompressor(level=3, dict_data=IDENTIFIERS, write_content_size=False)

    def marginal_bytes(self, before: str, candidate: str) -> int:
        """Compressed bytes that ``candidate`` adds to the text before it."""
        context = PROSE + before.encode("utf-8")
        return len(self._packer.compress(context + candidate.encode("utf-8"))) - len(self._packer.compress(context))

    def is_novel(self, text: str, start: int, end: int) -> bool:
        """Whether a candidate, measured piece by piece to its end, costs nearly its length."""
        before = text[max(0, start - SURROUNDINGS):start]
        cost = sum(self.marginal_bytes(before, text[a:min(a + PIECE, end)]) for a in range(start, end, PIECE))
        return cost >= self.novelty * len(text[start:end].encode("utf-8"))

    def spans(self, text: str | None) -> list[tuple[int, int, int]]:
        """(start, kind index, end) in code points, sorted; none for a null text."""
        text = text or ""
        lower = text.lower()
        found = []
        if any(w in lower for w in ASSIGN_WORDS):
            found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        if "AKIA" in text:
            found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        if any(w in lower for w in SENSITIVE_WORDS):
            found += self._novel(text, found)
        return sorted(found)

    def _novel(self, text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        known = sorted(known)
        starts, ends = [a for a, _, _ in known], list(accumulate((b for _, _, b in known), max))
        out, done = [], 0
        for word in SENSITIVE.finditer(text):
            if done > word.end() + self.reach:
                continue
            at = max(done, word.start() - self.reach)
            while at > done and RUN.match(text, at - 1, at):  # a string that reaches into the surroundings counts from its start
                at -= 1
            for m in RUN.finditer(text, at):
                if m.start() > word.end() + self.reach:
                    break
                done = m.end()
                a = m.start() + value_start(m[0])
                b = a + len(text[a:done].rstrip(",;:.)]}>"))
                before = bisect_right(starts, a)  # spans that start no later; one that ends no earlier covers the string
                if b - a >= self.least and not (before and ends[before - 1] >= b) and self.is_novel(text, a, b):
                    out.append((a, 3, b))
        return out


def find_secrets(docs: DataFrame, novelty: float = 0.8, least: int = LEAST, reach: int = REACH) -> DataFrame:
    """``doc_id`` and ``found``, the secret spans of each row's whole text as
    structs (``start``, ``kind``, ``end``), sorted; empty for a null text.  The
    parameters are those of ``SecretFinder``."""
    span = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SecretFinder(novelty, least, reach)
        for batch in batches:
            found = [[{"start": a, "kind": KINDS[k], "end": b} for a, k, b in finder.spans(t.as_py())] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(span))], ["doc_id", "found"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(scan, "doc_id long, found array<struct<start:long,kind:string,end:long>>"))
