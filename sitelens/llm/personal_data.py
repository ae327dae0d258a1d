"""Personal data: known kinds by their form, and further identifiers by their context.

E-mail addresses, IP addresses, card numbers and phone numbers have a form of their own. They
are also the seeds of a search for identifiers without one. A value is a seed or any other
word with a digit. The two words before a value, the two words after it, and a word that
introduces it with a colon or an equals sign are its patterns. Patterns and values of all
texts form a graph. In each round a pattern is scored by the share of its values that are
known, and a value by the share of its patterns that are trusted; what passes raises the
scores of its neighbours, until nothing changes. Patterns with too few values to be judged do not count. A value
that becomes known is personal data wherever it stands.

Positions are in code points, with the end excluded. A null or empty text has no spans.
Repeated rows have equal spans. A found value that overlaps one of a known kind is not
reported again. Of the table only the key and the text are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.operators.iterative import RoundStore

# In order of rank for spans that begin at the same place. Possessive quantifiers keep the
# matches but never go back, and no match is tried from within a run that has failed.
MAIL_CHARS = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{MAIL_CHARS})){MAIL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A cheap sign that a text can hold the kind at all.
SIGNS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
# Scripts without spaces have words of one character.
SINGLE = r"[\p{IsIdeographic}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]"
LETTER = rf"[\p{{L}}\p{{M}}&&[^{SINGLE[1:]}]"
CHAR = rf"[0-9_{LETTER}]"
# Signs inside a word: most of them between any two characters, a colon only after a digit.
INNER = rf"(?:[@./+#%&~*-]|(?<=[0-9]):)(?={CHAR})"
VALUE = "|".join([
    PATTERNS["email"], PATTERNS["phone"], rf"(?<!{CHAR})[0-9](?:[\x20-]?[0-9]){{11,18}}+(?!{CHAR})",
    rf"(?<!{CHAR}|{CHAR}[@./+#%&~*-])(?:[_{LETTER}]|(?<={CHAR}){INNER})*+[0-9](?:{CHAR}|{INNER})*+"])
WORD = rf"(?:{SINGLE}|{LETTER}++)"
BEFORE = rf"(?<!{LETTER})(?:{WORD}[^\p{{L}}\p{{M}}]*+){{1,2}}$"
AFTER = rf"^(?:[^\p{{L}}\p{{M}}]*+{WORD}){{1,2}}"
INTRODUCER = rf"""(?<!{LETTER}){WORD}\s?[:=]\s?["']?$"""
CONTEXT = 64  # characters on each side that can hold these words
FOUND = "identifier"

MIN_KNOWN = 3  # values of a pattern
MIN_SHARE = 0.5
SPAN = "struct<start: int, rank: int, end: int, kind: string, value: string>"


def _matches(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """All matches with their positions, from the lengths of the matches and of what is between them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["value"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    spans = F.filter(F.aggregate(pairs, begin, step)["spans"], lambda s: s["value"].isNotNull())
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits have a right check digit: every second one from the right counts double."""
    each = F.transform(F.split(F.reverse(digits), "(?<=.)(?=.)"), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str) -> Callable[[Column], Column]:
    """Whether a span of the kind has parts or digits as it must."""
    def ip(s: Column) -> Column:
        return F.forall(F.split(s["value"], r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
            r"^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))

    def card(s: Column) -> Column:
        digits = _digits(s["value"])
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)

    def phone(s: Column) -> Column:
        return F.length(_digits(s["value"])).between(9, 15)

    return {"ip": ip, "card": card, "phone": phone}.get(kind, lambda s: s["value"].isNotNull())


def known_spans(text: Column) -> Column:
    """The spans of all known kinds, by start and then in the order of ``PATTERNS``."""
    digit, parts = text.rlike("[0-9]"), []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        valid = F.filter(_matches(text, pattern, kind, rank), _valid(kind))
        sign = F.contains(text, F.lit(SIGNS[kind])) if SIGNS[kind] else digit
        parts.append(F.when(sign if kind == "email" else sign & digit, valid).otherwise(
            F.array().cast(f"array<{SPAN}>")))
    return F.array_sort(F.concat(*parts))


def _values(documents: DataFrame, key: str, text: str) -> DataFrame:
    """One row per value: its position, hash and patterns, and whether it is of a known kind."""
    body = F.col(text)
    gaps = F.split(body, VALUE, -1)
    around = F.arrays_zip(
        _matches(body, VALUE, FOUND, len(PATTERNS)).alias("s"),
        F.transform(gaps, lambda g: F.right(g, F.lit(CONTEXT))).alias("left"),
        F.transform(F.slice(gaps, F.lit(2), F.size(gaps)), lambda g: F.left(g, F.lit(CONTEXT))).alias("right"))
    rows = documents.where(body.rlike("[0-9@]")).select(
        F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.explode(around).alias("v"))
    rows = rows.select("key", "text_hash", "v.s.start", "v.s.end", "v.s.value", "v.left", "v.right").where("end > start")

    def pattern(place: str, side: str, form: str) -> Column:
        words = F.lower(F.regexp_replace(F.regexp_extract(side, form, 0), r"\s+", " "))
        return F.when(words != "", F.xxhash64(F.lit(place), F.trim(words)))

    whole = F.exists(known_spans(F.col("value")), lambda s: (s["start"] == 0) & (s["end"] == F.length("value")))
    patterns = F.array(pattern("before", "left", BEFORE), pattern("after", "right", AFTER),
                       pattern("sign", "left", INTRODUCER))
    return rows.select("key", "text_hash", "start", "end", "value", F.xxhash64("value").alias("instance"),
                       F.array_compact(patterns).alias("patterns"), whole.alias("seed"))


def _known_values(values: DataFrame) -> DataFrame:
    """Hashes of the values that are known when a round adds no trusted pattern, the seeds included."""
    graph, store = (RoundStore(values.sparkSession, name, keep) for name, keep in (("patterns", None), ("trust", 2)))
    edges = graph.save(values.select(F.explode("patterns").alias("pattern"), "instance", "seed").distinct())
    judged = edges.groupBy("pattern").count().where(F.col("count") >= MIN_KNOWN)
    edges = graph.save(edges.join(judged, "pattern", "left_semi"))
    known = edges.where("seed").select("instance").distinct()
    before = 0
    while True:
        score = edges.join(known.withColumn("known", F.lit(1)), "instance", "left").groupBy("pattern").agg(
            F.count("known").alias("known"), F.count("*").alias("all"))
        trusted = store.save(score.where((F.col("known") >= MIN_KNOWN) & (F.col("known") >= MIN_SHARE * F.col("all")))
                             .select("pattern"))
        count = trusted.count()
        if count == before:
            return known
        before = count
        score = edges.join(trusted.withColumn("trusted", F.lit(1)), "pattern", "left").groupBy("instance").agg(
            F.max("seed").alias("seed"), F.count("trusted").alias("trusted"), F.count("*").alias("all"))
        known = store.save(score.where(F.col("seed") | (F.col("trusted") >= MIN_SHARE * F.col("all")))
                           .select("instance"))


def contextual_spans(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, text_hash, found)``: the values known by their context, for texts that have any.

    The values are written once, as both the graph and the result read them."""
    values = RoundStore(documents.sparkSession, "values").save(_values(documents, key, text))
    span = F.struct("start", F.lit(len(PATTERNS)).alias("rank"), "end", F.lit(FOUND).alias("kind"), "value").cast(SPAN)
    return (values.where(~F.col("seed")).join(_known_values(values), "instance", "left_semi")
            .groupBy("key", "text_hash").agg(F.collect_set(span).alias("found")))


def find_personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, known, spans)`` for every row: the spans of the known kinds, and all spans."""
    rows = documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"),
                            known_spans(F.coalesce(F.col(text), F.lit(""))).alias("known"))
    return _with_found(rows, contextual_spans(documents, key, text)).select(F.col("key").alias(key), "known", "spans")


def _with_found(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Add ``spans``: those in ``known``, and the found ones that overlap none of them."""
    found = found.select(F.col("key").alias("found_key"), F.col("text_hash").alias("found_hash"), "found")
    more = F.filter(F.coalesce("found", F.array().cast(f"array<{SPAN}>")), lambda f: ~F.exists(
        "known", lambda s: (s["start"] < f["end"]) & (f["start"] < s["end"])))
    same = F.col("key").eqNullSafe(F.col("found_key")) & (F.col("text_hash") == F.col("found_hash"))
    return rows.join(found, same, "left").withColumn("spans", F.array_sort(F.concat("known", more)))


def redact(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows with each span of their text replaced by its kind in angle brackets."""
    rows = documents.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"),
                            known_spans(F.coalesce(F.col(text), F.lit(""))).alias("known"))
    body = F.col(f"row.`{text}`")

    def step(done: Column, s: Column) -> Column:
        begins = F.greatest(s["start"], done["at"])
        piece = F.concat(F.substring(body, done["at"] + 1, begins - done["at"]), F.lit("<"), s["kind"], F.lit(">"))
        return F.when(s["end"] > done["at"], F.struct(
            s["end"].alias("at"), F.array_append(done["parts"], piece).alias("parts"))).otherwise(done)

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate("spans", begin, step, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substr(body, done["at"] + 1)))
    return _with_found(rows, contextual_spans(documents, key, text)).select(
        *[(F.when(F.size("spans") > 0, clean).otherwise(body) if c == text else F.col(f"row.`{c}`")).alias(c)
          for c in documents.columns])


def span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
