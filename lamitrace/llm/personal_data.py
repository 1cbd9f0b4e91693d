"""Personal data in texts: patterns propose spans, checks confirm them, nearby words raise their score.

Everything is a Spark expression over the whole text; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters before a span that are searched for context words.
CONTEXT_CHARS = 40
# Spans are numbered in runs of this length, so that texts with very many stay cheap.
RUN = 256


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    pattern: what proposes a span. Repetitions that nothing can make give back
    characters are possessive, and starts inside a run that has already failed are
    skipped, so that very long runs take linear time.
    marks: a character each span must contain, to skip texts without one.
    context: words that make a span likelier.
    score, checked: the chance given to a span, without and with a passed checksum.
    """

    name: str
    pattern: str
    context: str
    score: float
    base: bool = True


# The countries with IBANs of each length. The length tells where one ends, also when capitals or digits follow.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU"}
IBAN = "|".join(rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_LENGTHS.items())
EMAIL_CHARS = "[A-Za-z0-9._%+-]"
KINDS = (
    Kind("email", rf"(?:\G|(?<!{EMAIL_CHARS})){EMAIL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "mail|contact|write|correo|courriel", 0.9),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "ip|host|server|address|serveur|servidor", 0.6),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "card|visa|credit|payment|karte|tarjeta|carte", 0.8),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "phone|call|tel|mobile|fax|anruf|llame", 0.7),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{IBAN})(?![A-Za-z0-9])", "iban|account|bank|konto|cuenta|compte", 0.8, base=False),
)


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _mod_97(iban: Column) -> Column:
    """Remainder of an IBAN read as a number, its first four characters last and letters as 10 to 35."""
    plain = F.replace(iban, F.lit(" "), F.lit(""))
    chars = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), "")
    digit = lambda c: F.when(c >= "A", F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    return F.aggregate(F.filter(chars, lambda c: c != ""), F.lit(0),
                       lambda rest, c: (F.when(c >= "A", rest * 100).otherwise(rest * 10) + digit(c)) % 97)


def _confirmed(kind: str, span: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return span.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(span)).between(14, 19) & F.call_function("luhn_check", _digits(span))
    if kind == "phone":
        return F.length(_digits(span)).between(10, 15)
    if kind == "iban":
        return _mod_97(span) == 1
    return F.lit(True)


def _located(kind: Kind, order: int, gaps: Column, matches: Column) -> Column:
    """Confirmed spans of one kind as structs (start, order, kind, end, score), in code points.

    gaps are the texts before, between and after the matches, so that their lengths
    add up to each match's place.
    """
    place = "struct<start:int,order:int,kind:string,end:int,score:double>"

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        near = F.lower(F.right(pair["gap"], F.lit(CONTEXT_CHARS))).rlike(rf"\b(?:{kind.context})")
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(kind.name).alias("kind"),
                        (start + F.length(pair["match"])).alias("end"), F.when(near, kind.score + 0.1).otherwise(kind.score).alias("score"))
        return F.struct((start + F.length(pair["match"])).alias("at"),
                        F.when(_confirmed(kind.name, pair["match"]), F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    pairs = F.transform(matches, lambda m, i: F.struct(F.get(gaps, i).alias("gap"), m.alias("match")))
    empty = F.array().cast(f"array<{place}>")
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / RUN).cast("int")),
                       lambda k: F.slice(pairs, k * RUN + 1, F.lit(RUN)))
    # Each run starts at 0 and is then moved behind the ones before it.
    local = F.transform(runs, lambda run: F.aggregate(run, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step))
    moved = F.aggregate(local, F.struct(F.lit(0).alias("at"), empty.alias("spans")), lambda state, run: F.struct(
        (state["at"] + run["at"]).alias("at"),
        F.concat(state["spans"], F.transform(run["spans"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), s["order"].alias("order"), s["kind"].alias("kind"),
            (s["end"] + state["at"]).alias("end"), s["score"].alias("score")))).alias("spans")))
    return F.when(F.size(matches) > 0, moved["spans"]).otherwise(empty)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id and `found`, its spans as structs (start, order, kind, end, score) by start and kind.

    start and end are code points, end exclusive. Spans of one kind do not overlap;
    those of different kinds may. Null and empty texts have no spans; repeated rows are
    each returned; other columns are not read.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    found = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    found = found.withColumns({f"_gaps_{k.name}": F.split(text, k.pattern, -1) for k in KINDS})
    # Most texts are one gap; only the others are searched for the matches between.
    found = found.withColumns({f"_{k.name}": F.when(F.size(f"_gaps_{k.name}") > 1, F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)))
                               .otherwise(F.array().cast("array<string>")) for k in KINDS})
    spans = [_located(k, i, F.col(f"_gaps_{k.name}"), F.col(f"_{k.name}")) for i, k in enumerate(KINDS)]
    return found.select(id_col, F.array_sort(F.concat(*spans)).alias("found"))


def summarise_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: counts of each base kind, a digest of its base spans, and all spans as kind:start:end."""
    found = F.col("found")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = [k.name for k in KINDS if k.base]
    kinds = F.transform(found, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("bigint").alias(f"n_{n}") for n in base]
    return find_personal_data(docs, id_col, text_col).select(
        id_col, *counts, F.sha2(listed(F.filter(found, lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(found).alias("spans"), F.array_max(F.transform(found, lambda s: s["score"])).alias("top_score"))
