"""Finding personal data, and words that give it away.

Patterns find e-mail addresses, network addresses, card and phone numbers. Masking these may not be
enough: a word that occurs almost only in texts with one address reveals it. For each protected value
and each word of the texts that hold it, the corpus tells how much of the value's information the word
carries: their pointwise mutual information as a share of the information of the value itself. Words
above a threshold are disclosed terms and are masked wherever they stand in a text with the value.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..lake import read_table
from .spans import Span, digest, joined
from .tasks import flat_map_rows, improbable, keeps_columns, map_rows, probable, stored, without

KINDS = ("email", "ip", "card", "phone", "term")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
#: Characters before the sign of an address.
NAME = string.ascii_letters + string.digits + "._%+-"
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]+")

#: Characters on either side of a value that are its context.
NEAR = 60
#: A word must share texts with a value in so many different contexts to count.
CONTEXTS = 3
#: Share of a value's information that a word may carry.
DISCLOSED = 0.8


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def emails(text: str) -> Iterator[re.Match]:
    """The matches of EMAIL as finditer gives them, in a time that grows with the text alone.

    Only the characters before a sign can begin an address, so no other start is tried.
    """
    free, sign = 0, text.find("@")
    while sign >= 0:
        name = text[free:sign]
        start = free + len(name.rstrip(NAME))
        match = EMAIL.match(text, start) if start < sign else None
        if match:
            yield match
        free = match.end() if match else sign + 1
        sign = text.find("@", free)


def personal_spans(text: str) -> list[Span]:
    """Spans of the first four kinds; a match that fails its check is dropped, not tried again."""
    found = [(m.start(), 0, m.end()) for m in emails(text)]
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _key(*parts: str) -> int:
    return int.from_bytes(blake2b("\n".join(parts).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _words(text: str, spans: list[Span]) -> Iterator[tuple[str, int, int]]:
    """(word, start, end) of each word of three letters or more outside the spans, which rise by start."""
    at, reach = 0, 0
    for m in WORD.finditer(text):
        while at < len(spans) and spans[at][0] < m.end():
            at, reach = at + 1, max(reach, spans[at][2])
        if m.end() - m.start() > 2 and m.start() >= reach:
            yield m[0].lower(), m.start(), m.end()


def _held(key: int, text: str | None) -> Iterator[tuple[int, list[dict], list[str]]]:
    """The text's values, each with its first context, and its words; nothing if it has no value."""
    text = text or ""
    spans = personal_spans(text)
    values = {}
    for start, _, end in spans:
        context = text[max(0, start - NEAR) : start] + "\n" + text[end : end + NEAR]
        values.setdefault(_key(text[start:end].lower()), _key(context.lower()))
    if values:
        yield key, [{"value": v, "context": c} for v, c in values.items()], list({word for word, _, _ in _words(text, spans)})


def _distinct(texts: DataFrame) -> DataFrame:
    """One row for each different text; only texts that may have copies are shuffled."""
    copied = stored(texts.groupBy("key").count().filter("count > 1").select("key"))
    return without(texts, copied, "key").unionByName(probable(texts, copied, "key").join(copied, "key", "left_semi").dropDuplicates(["key"]))


def disclosing_terms(texts: DataFrame, threshold: float = DISCLOSED) -> DataFrame:
    """For each text with a value that some of its words disclose: its key and these terms.

    `texts` has key, equal for equal texts only, and text. Equal texts count once, and a word needs
    different contexts of the value, so copies are no evidence.
    """
    different = _distinct(texts)
    held = stored(flat_map_rows(different.select("key", "text"), _held, "key long, held array<struct<value:long,context:long>>, words array<string>"))
    values = held.select("key", F.inline("held"))
    mentions = values.groupBy("value").agg(F.count(F.lit(1)).alias("mentions"), F.count_distinct("context").alias("contexts"))
    mentions = stored(mentions.filter(F.col("contexts") >= CONTEXTS).drop("contexts"))
    values = stored(probable(values, mentions, "value").join(mentions, "value"))
    if values.isEmpty():
        return values.select("key", F.array(F.lit("")).alias("terms"))
    words = probable(held, values, "key").select("key", F.explode("words").alias("word"))
    known = stored(words.groupBy("word").count().filter(F.col("count") >= CONTEXTS).select("word"))
    spoken = different.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"\P{L}+"))).alias("word"))
    counts = stored(known.join(probable(spoken, known, "word").groupBy("word").agg(F.count(F.lit(1)).alias("texts")), "word", "left"))
    total = different.count()
    # Even a word in all texts of the value discloses it only if few other texts have the word.
    most = values.agg(F.max("mentions")).first()[0]
    rare = stored(counts.filter(F.coalesce("texts", F.lit(0)) <= most**threshold * total ** (1 - threshold) + 1))
    enough = F.log(total * F.col("together") / (F.col("mentions") * F.greatest("texts", "together"))) >= threshold * F.log(F.lit(total) / F.col("mentions"))
    bound = F.pow("mentions", F.lit(threshold)) * total ** (1 - threshold) + 1
    both = stored(probable(words, rare, "word").join(rare, "word").join(values, "key").filter(F.coalesce("texts", F.lit(0)) <= bound))
    pairs = both.groupBy("value", "word", "mentions", "texts").agg(F.count(F.lit(1)).alias("together"), F.count_distinct("context").alias("contexts"))
    pairs = stored(pairs.filter((F.col("contexts") >= CONTEXTS) & enough).select("value", "word"))
    return both.join(pairs, ["value", "word"], "left_semi").groupBy("key").agg(F.collect_set("word").alias("terms"))


def with_spans(documents: DataFrame, threshold: float = DISCLOSED) -> DataFrame:
    """The rows of `documents` with their personal spans added, as an array of start, kind and end.

    Kinds are places in KINDS. Only texts that may have disclosed terms are shuffled.
    """
    place = documents.columns.index("text")
    keyed = documents.withColumn("_key", F.xxhash64("text"))
    terms = stored(disclosing_terms(keyed.select(F.col("_key").alias("key"), "text"), threshold)).withColumnRenamed("key", "_key")
    joined_terms = probable(keyed, terms, "_key").join(terms, "_key", "left").select(*documents.columns, "terms")
    clear = improbable(keyed, terms, "_key").select(*documents.columns, F.lit(None).cast("array<string>").alias("terms"))

    def search(*row):
        text, terms = row[place] or "", set(row[-1] or ())
        spans = personal_spans(text)
        found = [(start, 4, end) for word, start, end in _words(text, spans) if word in terms] if terms else []
        return *row[:-1], [dict(zip(("start", "kind", "end"), s)) for s in sorted({*spans, *found})]

    schema = documents.withColumn("spans", F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")).schema
    return map_rows(clear.unionByName(joined_terms), search, schema)


@keeps_columns
def masked(documents: DataFrame, threshold: float = DISCLOSED) -> DataFrame:
    """The documents with each personal span replaced by its kind, such as [email].

    Overlapping spans are replaced together, by the kind of the first. Columns stay as they are,
    whatever their names; n_chars, where it exists, follows the text. Null texts stay null, and of
    repeated rows each is masked.
    """
    place = documents.columns.index("text")

    def mask(*row):
        text, spans, kept, at = row[place], row[-1], [], 0
        for span in spans:
            if span["start"] >= at:
                kept += [text[at : span["start"]], f"[{KINDS[span['kind']]}]"]
            at = max(at, span["end"])
        return *row[:place], "".join(kept) + text[at:] if spans else text, *row[place + 1 : -1]

    found = map_rows(with_spans(documents, threshold), mask, documents.schema)
    return found.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in documents.columns else found


def personal_data(documents: DataFrame, threshold: float = DISCLOSED) -> DataFrame:
    """One row for each row of `documents` (doc_id, text): its count of each kind and its spans.

    base_sha256 is the digest of the spans that patterns found, written as in `spans`: kind, start
    and end in characters. A null or empty text has none. Other columns are ignored.
    """

    def summed(doc, text, spans):
        every = [(s["start"], s["kind"], s["end"]) for s in spans]
        base = [s for s in every if s[1] < 4]
        return doc, *(sum(s[1] == kind for s in base) for kind in range(4)), digest(base, KINDS), joined(every, KINDS)

    found = with_spans(documents.select(F.col("doc_id").cast("long"), "text"), threshold)
    return map_rows(found, summed, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(read_table(spark, root, "documents"))
