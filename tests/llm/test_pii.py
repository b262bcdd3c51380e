"""Personal data spans against a plain Python version. All addresses and numbers are made up."""

import hashlib
import re

from pyspark.sql import functions as F

from lendlake.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

TEXTS = [
    None,
    "",
    "écrire à a.b@x.example.com_y@z.example.org, 😀 c@d",
    "a@b.c.d@e.f x@@y.z .@-.-",
    "ip 1.2.3.4 256.1.1.1 001.002.003.255 1.2.3.4.5.6.7.8 1.2.3",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112 or 5500005555555559 12 34",
    "tel +1 (555) 010-9999 +12 +1234567890123456 +49 30 1234567.",
    "IBAN GB82 WEST 1234 5698 7654 32 not GB82 WEST 1234 5698 7654 33",
    "ssn 123-45-6789, elsewhere and far away from any such word at all we read 123-45-6789",
    "9" * 4000 + " " + "a" * 4000 + " x@y.zz",
]


def luhn(digits):
    total = 0
    for i, ch in enumerate(reversed(digits)):
        d = int(ch) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or "", re.ASCII):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {
                "email": lambda: True,
                "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 13 <= len(digits) <= 19 and luhn(digits),
                "phone": lambda: 9 <= len(digits) <= 15,
            }[kind]()
            if ok:
                yield f"{kind}:{m.start()}:{m.end()}"


def test_spans_equal_plain_version(spark, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, found string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in pii.personal_data(spark, str(tmp_path)).collect()}
    for i, text in enumerate(TEXTS):
        base = list(plain(text))
        assert [s for s in got[i]["spans"].split(",") if s.split(":")[0] in PLAIN] == base, text
        assert got[i]["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert got[i]["n_email"] == sum(s.startswith("email") for s in base)
    assert "iban:5:32" in got[7]["spans"] and got[7]["spans"].count("iban") == 1
    assert got[8]["spans"] == "social:4:15"


def test_account_numbers_end_at_their_country_s_length(spark):
    # Specimen account numbers from the standard's documentation, in made-up lines.
    texts = {
        "DE89370400440532013000 BIC: COBADEFFXXX": "[IBAN] BIC: COBADEFFXXX",
        "GB82 WEST 1234 5698 7654 32 EUR 500": "[IBAN] EUR 500",
        "DE89370400440532013000 2024": "[IBAN] 2024",
        "DE89370400440532013001 2024": "DE89370400440532013001 2024",
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    spans = F.filter(pii.find_spans(F.col("text")), lambda x: x["kind"] == "iban")
    assert [r[0] for r in docs.select(pii.redact_text(F.col("text"), spans)).collect()] == list(texts.values())


def test_redaction_masks_spans_and_keeps_the_rest(spark):
    docs = spark.createDataFrame(
        [(1, "Mail a@b.cc, 1.2.3.4!", "s"), (2, None, None), (3, "ünïcode", "t")], "doc_id long, text string, row string"
    )
    out = pii.redact(docs)
    assert out.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {1: "Mail [EMAIL], [IP]!", 2: None, 3: "ünïcode"}
    assert pii.redact(docs.where(F.lit(False))).count() == 0
