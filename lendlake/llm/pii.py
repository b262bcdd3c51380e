"""Personal data in text: patterns propose spans, validators confirm them, context scores them.

Everything here is a Spark SQL expression, so the work stays inside the JVM. Offsets count code
points from 0; ends are exclusive. A null text is treated as an empty one and has no spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"
_HIT = "array<struct<start:int,end:int,hit:string>>"

# Each pattern finds what its plain form finds, leftmost first. The look-behind and \G only keep
# the search from starting again inside a run that has already failed, which would take time in
# the square of the run's length.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Countries by the length of their account numbers, so that a match ends before capitals or digits that follow.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
_KNOWN = "|".join(rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, codes in IBAN_LENGTHS.items())
_OTHER = rf"(?!{'|'.join(IBAN_LENGTHS.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}(?![A-Za-z0-9])"
IBAN = rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_KNOWN}|{_OTHER})"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"

# Kinds whose valid matches are always reported, in the order of the report.
BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 48
CONTEXT_BONUS = 0.3
MIN_SCORE = 0.5

# Words shortly before a span that make its kind likelier.
CONTEXT = {
    "email": "e-?mail|contact|write to|correo|courriel",
    "ip": r"\bip\b|address|server|host|login",
    "card": "card|visa|mastercard|amex|credit|carte|karte|tarjeta",
    "phone": r"phone|\btel|call|mobile|fax|telefon|téléphone|teléfono",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "social": "ssn|social security|tax id|national id",
}


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _mod97(hit: Column) -> Column:
    """The ISO 7064 check of an account number: letters count as 10 to 35, the head goes last."""
    plain = F.replace(hit, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))
    value = F.aggregate(
        F.split(turned, ""),
        F.lit(0),
        lambda acc, ch: F.when(ch == "", acc)
        .when(ch.between("0", "9"), (acc * 10 + F.ascii(ch) - 48) % 97)
        .otherwise((acc * 100 + F.ascii(ch) - 55) % 97),
    )
    return value == 1


# kind: (pattern, text that must be there for a match, validator, score of a valid match)
_RULES = {
    "email": (EMAIL, "@", lambda hit: F.lit(True), 0.7),
    "ip": (IP, ".", lambda hit: hit.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), 0.6),
    "card": (CARD, "", lambda hit: F.length(_digits(hit)).between(13, 19) & F.call_function("luhn_check", _digits(hit)), 0.7),
    "phone": (PHONE, "+", lambda hit: F.length(_digits(hit)).between(9, 15), 0.6),
    "iban": (IBAN, "", _mod97, 0.7),
    "social": (SOCIAL, "-", lambda hit: ~hit.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3),
}


def _located(text: Column, pattern: str) -> Column:
    """All matches with their offsets, from the texts between the matches and the matches."""
    parts = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")),
    )

    def add(acc: Column, part: Column) -> Column:
        start = acc["at"] + part["gap"]
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        found = F.array(F.struct(start.alias("start"), end.alias("end"), part["hit"].alias("hit")))
        return F.struct(
            end.alias("at"),
            F.when(part["hit"].isNull(), acc["out"]).otherwise(F.concat(acc["out"], found)).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_HIT).alias("out"))
    return F.aggregate(parts, start, add, lambda acc: acc["out"])


def _scored(text: Column, kind: str) -> Column:
    pattern, needed, valid, score = _RULES[kind]
    hits = F.filter(_located(text, pattern), lambda x: valid(x["hit"]))

    def span(x: Column) -> Column:
        begin = F.greatest(x["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.lower(F.substring(text, begin + 1, x["start"] - begin))
        bonus = F.when(before.rlike(CONTEXT[kind]), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(
            F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
            (F.lit(score) + bonus).alias("score"),
        )

    spans = F.filter(F.transform(hits, span), lambda x: x["score"] >= MIN_SCORE)
    return F.when(text.contains(needed), spans).otherwise(F.array().cast(_SPAN)) if needed else spans


def find_spans(text: Column) -> Column:
    """Spans of personal data as ``array<struct<kind, start, end, score>>``, by kind, then start.

    Valid e-mail addresses, IPv4 addresses, payment cards (Luhn) and phone numbers are always
    reported. Bank accounts need their mod-97 check; social security numbers, which have no
    checksum, need a context word. Spans of different kinds may overlap.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.concat(*[_scored(text, kind) for kind in _RULES])


def redact_text(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind, such as ``[EMAIL]``; null stays null.

    Overlapping spans become one replacement, named for the span that starts first.
    """
    ordered = F.array_sort(F.transform(
        spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))
    ))

    def add(acc: Column, x: Column) -> Column:
        label = F.concat(
            acc["out"], F.substring(text, acc["at"] + 1, x["start"] - acc["at"]),
            F.lit("["), F.upper(x["kind"]), F.lit("]"),
        )
        return F.struct(
            F.greatest(acc["at"], x["end"]).alias("at"),
            F.when(x["start"] < acc["at"], acc["out"]).otherwise(label).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cut = F.aggregate(
        ordered, start, add, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text)))
    )
    return F.when(F.size(spans) > 0, cut).otherwise(text)


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data masked in column ``text``; every row and column stays."""
    found = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), find_spans(docs[text]).alias("spans"))
    columns = [
        (redact_text(F.col("row")[c], F.col("spans")) if c == text else F.col("row")[c]).alias(c)
        for c in docs.columns
    ]
    return found.select(*columns)


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """One row per document: its number of spans by kind, all spans, and a digest of the base kinds."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    found = docs.select("doc_id", find_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda x: x["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"),
        F.transform("found", lambda x: x["score"]).alias("scores"),
    )
