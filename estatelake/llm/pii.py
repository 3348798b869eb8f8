"""Find and mask personal data, inside the JVM.

Regular expressions propose spans, validators confirm them (address parts up
to 255, the Luhn checksum of card numbers, digit counts of phone numbers, the
mod-97 checksum of IBANs), and words near a span adjust its score.  Everything
is a projection over the text: no shuffle, no Python, one pass over a document.

NULL text counts as empty; a NULL ``doc_id`` and repeated rows pass through
unchanged, one output row per input row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One kind of personal data: what proposes a span, what confirms ``value``, and what makes it likelier.

    With ``ahead``, a match takes up only that many characters and looks ahead for the value, its first group,
    so a proposal that is not confirmed hides no other one that starts within it.
    """

    kind: str
    pattern: str
    confirm: str
    score: float
    context: str
    ahead: int = 0


#: Country codes by the length of their IBANs.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
IBAN_BODY = "|".join([
    *(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_COUNTRIES.items()),
    # Other countries: as far as the run goes.
    rf"(?!{'|'.join(IBAN_COUNTRIES.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}"])

# Patterns start only where a run of their first characters starts (or where the
# previous match ended), and repeat possessively: the matches are those of the
# plain patterns, without their quadratic time or deep recursion on long runs.
BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
RULES = (
    Rule("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "true", 0.8, "mail|contact|write|reach"),
    Rule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         rf"value RLIKE r'^{BYTE}(\.{BYTE}){{3}}$'", 0.5, r"\bip\b|address|host|server|login"),
    Rule("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
         "luhn_check(translate(value, ' -', ''))", 0.6, "card|visa|credit|debit|payment"),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         "length(translate(value, '+ ().-', '')) BETWEEN 9 AND 15", 0.6, "phone|call|tel|mobile|fax"),
    Rule("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=((?:{IBAN_BODY})(?![A-Za-z0-9])))[A-Z0-9]{{4}}",
         """aggregate(split(concat(substring(replace(value, ' ', ''), 5), left(value, 4)), ''), 0, (rest, c) ->
              CASE WHEN c = '' THEN rest WHEN c <= '9' THEN (rest * 10 + ascii(c) - 48) % 97
                   ELSE (rest * 100 + ascii(c) - 55) % 97 END) = 1""", 0.8, "iban|bank|account|transfer", ahead=4),
)
BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.2
SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string,score:double>"


def _spans(rule: Rule, rank: int) -> Column:
    """Confirmed spans of one rule: the text between matches gives their positions and their context."""
    taken = rule.ahead or "length(x.value)"
    return F.expr(f"""
        CASE WHEN size(found_{rule.kind}) = 0 THEN CAST(array() AS array<{SPAN}>) ELSE
        filter(aggregate(
            zip_with(found_{rule.kind}, sequence(0, size(found_{rule.kind}) - 1), (value, i) -> struct(value, i)),
            struct(0 AS at, CAST(array() AS array<{SPAN}>) AS spans),
            (done, x) -> struct(
                done.at + length(between_{rule.kind}[x.i]) + {taken} AS at,
                array_append(done.spans, CAST(struct(
                    done.at + length(between_{rule.kind}[x.i]), {rank},
                    done.at + length(between_{rule.kind}[x.i]) + length(x.value), '{rule.kind}', x.value,
                    {rule.score} + IF(lower(concat(right(between_{rule.kind}[x.i], {CONTEXT_CHARS}), ' ',
                        substring(between_{rule.kind}[x.i + 1], length(x.value) - {taken} + 1, {CONTEXT_CHARS}))) RLIKE r'{rule.context}',
                        {CONTEXT_BONUS}, 0)) AS {SPAN})) AS spans),
            done -> done.spans), span -> {rule.confirm.replace("value", "span.value")}) END""")


def find_pii(docs: DataFrame, text: str = "text", output: str = "pii") -> DataFrame:
    """Add ``output``: the document's spans by start, as (start, rank, end, kind, value, score).

    Positions are code points, the end is exclusive.  Spans of different kinds may overlap.
    An existing column named ``output``, in large or small letters, is replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != output.lower()]
    row = docs.select(F.struct(*kept).alias("row"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("body"))
    found = row.select("*", *(F.regexp_extract_all("body", F.lit(r.pattern), F.lit(int(r.ahead > 0))).alias(f"found_{r.kind}")
                              for r in RULES))
    between = found.select("*", *(F.when(F.size(f"found_{r.kind}") > 0, F.split("body", r.pattern, -1))
                                  .alias(f"between_{r.kind}") for r in RULES))
    spans = between.select("row", F.array_sort(F.concat(*(_spans(r, i) for i, r in enumerate(RULES)))).alias("spans"))
    return spans.select("row.*", F.col("spans").alias(output))


def mask_pii(docs: DataFrame, text: str = "text", min_score: float = 0.5) -> DataFrame:
    """Replace every span scored ``min_score`` or more by its kind in angle brackets; other columns stay.

    Where spans overlap, the first one names the placeholder and all covered text goes.  NULL text stays NULL.
    """
    name = "pii_spans"
    while name in map(str.lower, docs.columns):
        name += "_"
    masked = F.expr(f"""
        aggregate(filter(`{name}`, s -> s.score >= {min_score}), struct(0 AS at, '' AS out),
            (done, s) -> struct(greatest(done.at, s.end) AS at,
                CASE WHEN s.start < done.at THEN done.out
                     ELSE concat(done.out, substring(`{text}`, done.at + 1, s.start - done.at), '<', s.kind, '>') END
                     AS out),
            done -> concat(done.out, substring(`{text}`, done.at + 1)))""")
    return (find_pii(docs, text, name)
            .withColumn(text, F.when(F.size(name) > 0, masked).otherwise(F.col(f"`{text}`"))).drop(name))


def _joined(spans: str) -> Column:
    return F.expr(f"concat_ws(',', transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)))")


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, a digest of the basic kinds, and all spans."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = find_pii(docs).select("doc_id", "pii")
    basic = ", ".join(f"'{k}'" for k in BASE_KINDS)
    return found.select(
        "doc_id",
        *(F.expr(f"CAST(size(filter(pii, s -> s.kind = '{k}')) AS bigint)").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(_joined(f"filter(pii, s -> s.kind IN ({basic}))"), 256).alias("base_sha256"),
        _joined("pii").alias("spans"),
        F.expr("array_max(transform(pii, s -> s.score))").alias("top_score"))
