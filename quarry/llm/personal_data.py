"""Personal data in whole texts: plain patterns first, then identifiers that stand in the same contexts.

E-mail and IP addresses, card and phone numbers are the seeds.  The words in
front of them are lexical patterns, and everything with a digit in front of which a
pattern stands is one of its instances.  Patterns and instances lend each
other their confidence over a few rounds; trusted patterns then mark
identifiers that no plain pattern describes, but not the ordinary numbers
that stand behind many other words too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import documents, stored

#: Kinds of spans in the order in which equal starts are listed; the last is found by context.
KINDS = ["email", "ip", "card", "phone", "id"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: Letters of scripts that put blanks between words; in others the words in front would be part of an identifier.
_REST = re.compile(r"(?:[^\W_\u0E00-\U0010FFFF]++|[-./()\[\]]++|(?<=[0-9)\]])\x20(?=[(\[]?[0-9]))*+")
_PARTNER = {"(": ")", ")": "(", "[": "]", "]": "["}
_LETTERS = re.compile(r"[^\W\d_]+")

Span = tuple[int, int]


def emails(text: str) -> Iterator[Span]:
    """Addresses from left to right; the part before ``@`` reaches back as far as it can.

    Looking back from each ``@`` takes one pass, where a search from the left
    would start again at every letter of a long word.
    """
    last = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            last = domain.end()
            yield start, last


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of everything the plain patterns find."""
    found = [(start, 0, end) for start, end in emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    cards = ((m, _digits(m[0])) for m in _CARD.finditer(text) if m.end() - m.start() >= 14)
    found += [(m.start(), 2, m.end()) for m, digits in cards if 14 <= len(digits) <= 19 and _luhn(digits)]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _unpaired(inside: str, bracket: str) -> bool:
    """Whether the partner of ``bracket`` comes before another such bracket."""
    partner = inside.find(_PARTNER[bracket])
    return partner >= 0 and bracket not in inside[:partner]


def identifiers(text: str, start: int, stop: int) -> Iterator[Span]:
    """Everything with a digit between two places: letters, digits, ``-./``, brackets, and blanks between digits.

    If letters come first, the part from the first digit on follows as a span of
    its own: ``AB123`` is an identifier, but ``tel.123`` a word and a number.
    """
    while digit := _DIGIT.search(text, start, stop):
        first, last = digit.start(), _REST.match(text, digit.start(), stop).end()
        after = last
        while first > start and (text[first - 1] in "-./()[]" or text[first - 1] < "\u0e00" and text[first - 1].isalnum()):
            first -= 1
        while text[first] in "-./()[]":
            first += 1
        while text[last - 1] in "-./()[]":
            last -= 1
        # an outer bracket belongs to the identifier if its partner stands inside
        if text[max(start, first - 1) : first] in _PARTNER and _unpaired(text[first:last], text[first - 1]):
            first -= 1
        if text[last : min(after, last + 1)] in _PARTNER and _unpaired(text[first:last][::-1], text[last]):
            last += 1
        yield first, last
        if text[first : digit.start()].strip("(["):
            yield digit.start(), last
        start = after


def mentions(text: str, base: list[tuple[int, int, int]]) -> list[dict]:
    """Every seed and everything else that holds a digit, with the two words in front of it."""
    spans = [(start, end, True) for start, _, end in base]
    free = 0
    for start, _, end in [*base, (len(text), 0, len(text))]:
        spans += [(*span, False) for span in identifiers(text, free, start)]
        free = max(free, end)
    found = []
    for start, end, seed in spans:
        words = _LETTERS.findall(text[max(0, start - 40) : start].lower())[-2:]
        if words:
            found.append({"pattern": " ".join(words), "instance": text[start:end], "start": start, "end": end, "seed": seed})
    return found


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
MENTIONS = pa.list_(
    pa.struct([("pattern", pa.string()), ("instance", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("seed", pa.bool_())])
)
SCHEMA = (
    "base array<struct<start: long, kind: int, end: long>>, "
    "mentions array<struct<pattern: string, instance: string, start: long, end: long, seed: boolean>>"
)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        base, near = [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            spans = base_spans(text)
            base.append([{"start": s, "kind": k, "end": e} for s, k, e in spans])
            near.append(mentions(text, spans))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, SPANS), pa.array(near, MENTIONS)], ["doc_id", "base", "mentions"])


def trusted_instances(mentioned: DataFrame, rounds: int = 2, confidence: float = 0.6, seeds: int = 3, ordinary: float = 0.1) -> DataFrame:
    """``pattern`` and ``instance`` of the identifiers that trusted patterns show to be personal data.

    ``mentioned`` holds ``pattern``, ``instance`` and ``seed``.  A seed is certain.  A pattern is worth
    the mean of its distinct instances, one unknown instance added; any other
    instance is worth the mean of its patterns.  A trusted pattern is worth at least ``confidence`` and has
    ``seeds`` distinct seeds.  Instances worth less than ``ordinary`` stand nearly always
    behind other words, as small numbers and years do, and don't count.
    """
    edges = stored(mentioned.groupBy("pattern", "instance").agg(F.max(F.col("seed").cast("double")).alias("seed")))
    scored = edges.withColumn("worth", F.col("seed"))
    for _ in range(rounds + 1):
        patterns = stored(
            scored.groupBy("pattern").agg((F.sum("worth") / (F.count(F.lit(1)) + 1)).alias("trust"), F.sum("seed").alias("seeds"))
        )
        instances = edges.join(patterns, "pattern").groupBy("instance").agg(F.greatest(F.max("seed"), F.avg("trust")).alias("worth"))
        scored = edges.join(instances, "instance")
    trusted = patterns.filter((F.col("trust") >= confidence) & (F.col("seeds") >= seeds)).select("pattern")
    return scored.filter(F.col("worth") >= ordinary).join(trusted, "pattern").select("pattern", "instance")


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def _number(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def find_personal_data(docs: DataFrame, **trust) -> DataFrame:
    """Where each row of ``docs`` holds personal data; ``trust`` goes to :func:`trusted_instances`.

    Returns ``doc_id``, the numbers of base spans ``n_email``, ``n_ip``,
    ``n_card`` and ``n_phone``, and ``base`` and ``spans``: lists of
    ``kind:start:end`` in characters, the latter with the identifiers found by
    context.  Null and empty texts have none; repeated rows are searched each; other columns play no part.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(_extract, f"doc_id {id_type}, {SCHEMA}")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()))
    mentioned = found.select("row", F.inline("mentions"))
    more = (
        mentioned.filter(~F.col("seed"))
        .join(trusted_instances(mentioned, **trust), ["pattern", "instance"])
        .groupBy("row", "end")
        .agg(F.min("start").alias("start"))
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", F.lit(len(KINDS) - 1).alias("kind"), "end")).alias("more"))
    )
    both = found.join(more, "row", "left")
    counts = [_number(F.col("base"), k).alias(f"n_{KINDS[k]}") for k in range(4)]
    every = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", "more")))
    return both.select("doc_id", *counts, _listed(F.col("base")).alias("base"), _listed(every).alias("spans"))


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in all documents; a digest stands for the list of base spans."""
    found = find_personal_data(documents(spark, data_dir))
    return found.select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans"
    )
