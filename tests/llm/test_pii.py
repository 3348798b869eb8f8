import re

from estatelake.llm.pii import find_pii, mask_pii
from tests.llm.rows import documents, odd_documents

# All personal data here is made up for the tests.
TEXT = ("Mail jo@ex.org or a.b@c.d_e@f.gh, call +44 (20) 7946-0958 now; host 10.0.0.255 not 10.0.0.256. "
        "Card 4111 1111 1111 1111, not 4111 1111 1111 1112. IBAN GB82 WEST 1234 5698 7654 32 für Ümit: x@y.z")
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def confirmed(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
        return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
    return True


def test_spans_equal_those_of_the_plain_patterns(spark):
    texts = [TEXT, "1.2.3.4.5.6.7.8", "+1 2 3 4 5 6 7 8 9 0", "a@b.c@d.e.f", "9" * 5000, "1 2-" * 3000, "%@%@a.b", "0" * 16]
    for row in find_pii(documents(spark, texts)).collect():
        want = {(m.start(), m.end(), k) for k, p in PLAIN.items() for m in re.finditer(p, row.text) if confirmed(k, m[0])}
        assert {(s.start, s.end, s.kind) for s in row.pii if s.kind != "iban"} == want


def test_iban_checksum_and_context_score(spark):
    texts = ["IBAN GB82 WEST 1234 5698 7654 32.", "IBAN GB83 WEST 1234 5698 7654 32.", "xx GB82WEST12345698765432 yy"]
    good, bad, bare = (r.pii for r in find_pii(documents(spark, texts)).orderBy("doc_id").collect())
    assert [s.kind for s in good] == ["iban"] and bad == []
    assert good[0].score > bare[0].score


def test_ibans_end_at_the_length_of_their_country(spark):
    german, british, norwegian = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947"
    texts = {f"{german} Please pay": [german], f"{german} PAY NOW": [german], f"{german} 2024 and": [german],
             f"{german} {british} {norwegian} A": [german, british, norwegian], f"SE12 {german} X": [german],
             f"{german}0": [], german[:-1]: [], f"Ref ZZ12 {german} Ü": [german]}
    for row in find_pii(documents(spark, list(texts))).collect():
        spans = [s for s in row.pii if s.kind == "iban"]
        assert [s.value for s in spans] == texts[row.text] == [row.text[s.start : s.end] for s in spans]
    masked = mask_pii(documents(spark, [f"To {german} Please"])).first().text
    assert masked == "To <iban> Please"


def test_masking_replaces_spans_and_keeps_the_rest(spark):
    masked = mask_pii(documents(spark, [TEXT, None, "clean"])).orderBy("doc_id").collect()
    assert masked[0].text.startswith("Mail <email> or <email><email>, call <phone> now; host <ip> not 10.0.0.256. Card <card>,")
    assert masked[0].text.endswith("für Ümit: <email>")
    assert [r.text for r in masked[1:]] == [None, "clean"]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = find_pii(docs)
    assert found.count() == docs.count() and found.where("pii IS NULL").count() == 0
    assert mask_pii(docs).columns == docs.columns
    assert find_pii(docs.limit(0)).count() == 0
