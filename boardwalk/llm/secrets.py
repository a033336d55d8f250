"""Find credentials in text by their form and by the randomness of their characters.

Three patterns find secrets that announce themselves.  Beyond them, every long
run of token characters is a candidate.  Words, numbers and UUIDs between its
separators are left out.  A window slides over the rest while counts by character
keep the Shannon entropy of the window up to date, with a limit for each class of
characters (hexadecimal, base 64).  Camel case can exceed it too, so a window must
also lack the pairs of letters that words are made of.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwalk.sources.tables import table_path

ASSIGNMENT = re.compile(r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED = 12
# What a text must contain for the first pattern to match it.
NAMES_A_SECRET = r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=]"
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Bits per character that a window of each class has to exceed.
CLASSES = ((re.compile(r"[0-9a-fA-F]+"), 2.9), (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.7))
PART = re.compile(r"[A-Za-z0-9]+")
# Parts that are no secrets, however random: plain words and numbers.
PLAIN = re.compile(r"[A-Za-z]?[a-z]*|[A-Z]*|[0-9]*")
UUID = re.compile(r"(?<![A-Za-z0-9])[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}(?![A-Za-z0-9])")
ALPHABET = re.compile(r"(?i:0123456789|abcdefghij)")
# Plain parts this short also occur inside random strings, between two separators.
BRIDGED = 4
# The letters that often follow each letter in words.
FOLLOWERS = {
    "a": "bcdgilmnprstuvy", "b": "aeiloru", "c": "aehiklortu", "d": "aeiou", "e": "acdelmnprstvwx", "f": "aefioru", "g": "aehilor", "h": "aeiot", "i": "acdefglmnorstvz",
    "j": "aou", "k": "ein", "l": "adeilosuy", "m": "abeiopu", "n": "acdegiostu", "o": "bcdfglmnoprstuvw", "p": "aehiloprtu", "q": "u", "r": "adeikmnorstuy",
    "s": "acehiopstu", "t": "aehiorstuwy", "u": "bcdegilmnprst", "v": "aeio", "w": "aehino", "x": "aipty", "y": "epst", "z": "aeio",
}
# Pairs of characters as they follow each other in words, also in capitals.
WORDLY = frozenset(x for a, after in FOLLOWERS.items() for b in after for x in (a + b, a.upper() + b, (a + b).upper()))
# From this share of such pairs on, a string is made of words.  Pairs of digits do not count.
WORDS_SHARE = 0.6
FOUND = "doc_id long, kinds array<string>, starts array<long>, ends array<long>"

Span = tuple[int, int, int]  # start, place in KINDS, end


def _pair(a: str, b: str) -> tuple[int, int]:
    """Whether a pair of neighbours counts, and whether it looks like a word's."""
    return int(a.isalnum() and b.isalnum() and not (a.isdigit() and b.isdigit())), int(a + b in WORDLY)


def _wordlike(part: str) -> bool:
    """Whether a part between separators reads as words or a number, camel case included."""
    if PLAIN.fullmatch(part):
        return True
    if len(part) >= WINDOW:
        return False  # its windows decide
    counted, wordly = map(sum, zip(*map(_pair, part, part[1:])))
    return wordly >= WORDS_SHARE * counted


def _stretches(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """What is left of a candidate without its words, numbers and UUIDs.

    One short plain part on either side goes with it, as it may belong to it; a name before "=" does not.
    """
    known = [m.span() for m in UUID.finditer(text, start, end)]
    begun = last = tail = near = None  # near: where a short plain part right before starts
    for part in PART.finditer(text, start, end):
        a, b = part.span()
        harmless = any(x <= a < y for x, y in known)
        short = not harmless and b - a <= BRIDGED
        if not harmless and not _wordlike(part[0]):
            if begun is None:
                begun = a if near is None or text[a - 1] == "=" else near
            last, tail = b, b
        elif begun is not None and short:
            tail = b if tail == last else tail
        elif begun is not None:
            yield begun, tail
            begun = None
        near = a if short else None
    if begun is not None:
        yield begun, tail


def _is_random(stretch: str, window: int) -> bool:
    """Whether some window of the stretch is too random for language."""
    if len(stretch) < window or ALPHABET.search(stretch):
        return False
    limit = next(limit for kind, limit in CLASSES if kind.fullmatch(stretch))
    pairs = [_pair(a, b) for a, b in zip(stretch, stretch[1:])]
    counts: dict[str, int] = {}
    total, counted, wordly = 0.0, 0, 0  # total: sum of count * log2(count)
    terms = [0.0] + [k * math.log2(k) for k in range(1, window + 2)]
    for end, char in enumerate(stretch, 1):
        n = counts.get(char, 0)
        total += terms[n + 1] - terms[n]
        counts[char] = n + 1
        if end > 1:
            counted, wordly = counted + pairs[end - 2][0], wordly + pairs[end - 2][1]
        if end > window:
            gone = stretch[end - window - 1]
            n = counts[gone]
            total += terms[n - 1] - terms[n]
            counts[gone] = n - 1
            counted, wordly = counted - pairs[end - window - 1][0], wordly - pairs[end - window - 1][1]
        if end >= window and math.log2(window) - total / window > limit and wordly < WORDS_SHARE * counted:
            return True
    return False


def random_spans(text: str, window: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Stretches with a window of ``window`` characters that is too random for language.

    Such a stretch is told from end to end, with the padding that follows it.
    """
    for found in CANDIDATE.finditer(text):
        if PLAIN.fullmatch(found[0]):
            continue
        for start, end in _stretches(text, *found.span()):
            if _is_random(text[start:end], window):
                while end < found.end() and text[end] == "=":
                    end += 1
                yield start, end


def _without(text: str, start: int, end: int, known: list[Span]) -> Iterator[tuple[int, int]]:
    """The parts of a random stretch outside ``known`` secrets.

    What a separator sets apart from them has to be random by itself.
    """
    at = start
    for a, _, b in [*sorted(x for x in known if x[0] < end and start < x[2]), (end, 0, end)]:
        if at < min(a, end):
            rest = text[at:a]
            joined = (at > start and rest[0].isalnum()) or (a < end and rest[-1].isalnum())
            if joined or (at, a) == (start, end):
                yield at, a
            else:
                yield from ((at + x, at + y) for x, y in random_spans(rest))
        at = max(at, b)


def find_secrets(text: str, assigned: bool = True) -> list[Span]:
    """All secrets of ``text`` by start; ``assigned`` is false if none can be named there.

    Of a random stretch only what lies outside the secrets found by their form is told.
    """
    spans = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= LEAST_ASSIGNED] if assigned else []
    spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    more = [(a, 3, b) for start, end in random_spans(text) for a, b in _without(text, start, end, spans)]
    return sorted(spans + more)


def _spans(column: pa.Array) -> Iterator[list[Span]]:
    column = column.fill_null("")
    assigned = pc.match_substring_regex(column, NAMES_A_SECRET)
    for text, named in zip(column, assigned.to_pylist()):
        yield find_secrets(text.as_py(), named)


def scan(docs: DataFrame) -> DataFrame:
    """The secrets of every document: ``kinds``, ``starts`` and ``ends`` in code points.

    Null and empty texts have none.  A document without any keeps its row.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = list(_spans(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([[KINDS[k] for _, k, _ in x] for x in spans], pa.list_(pa.string())),
                    pa.array([[a for a, _, _ in x] for x in spans], pa.list_(pa.int64())),
                    pa.array([[b for _, _, b in x] for x in spans], pa.list_(pa.int64())),
                ],
                ["doc_id", "kinds", "starts", "ends"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(found, FOUND)


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret of ``text`` replaced by ``mark``; overlapping ones by one mark.

    All columns and rows stay.  ``n_chars``, where there is one, is set for
    changed texts.
    """
    schema = docs.schema

    def clean(text: str, spans: list[Span]) -> str:
        parts, at = [], 0
        for start, _, end in spans:
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, columns = batch.column("text"), list(batch.columns)
            texts = [clean(t.as_py(), s) if s else t.as_py() for t, s in zip(column, _spans(column))]
            columns[batch.schema.get_field_index("text")] = pa.array(texts, column.type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    out = docs.mapInArrow(redacted, schema)
    return out.withColumn("n_chars", F.length("text").cast(schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document the number of secrets by form, and the place of every secret."""
    found = scan(spark.read.parquet(table_path(folder, "documents")))
    count = lambda kind: F.size(F.filter("kinds", lambda k: k == kind)).cast("long")
    told = F.transform(F.arrays_zip("kinds", "starts", "ends"), lambda s: F.concat_ws(":", s["kinds"], s["starts"], s["ends"]))
    base = F.filter(told, lambda s: ~s.startswith("entropy"))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(F.concat_ws(",", base), 256).alias("base_sha256"),
        F.concat_ws(",", told).alias("spans"),
    )
