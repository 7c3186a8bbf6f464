"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is built from Spark SQL functions. A pattern's matches are set off with a marker character
and split out, so each text is scanned once per kind and positions are running lengths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARK, _STAND_IN = "\u0001", "\u0002"
_CHUNK = 256
_CONTEXT = 40
_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,text:string,score:double>>"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: pattern, test of a match, score, and words that raise the score."""

    name: str
    pattern: str
    confirm: str
    score: float
    context: str


# Possessive quantifiers and the assertions in front match what plain patterns match, but never retry
# inside a run of characters: time stays in proportion to the text. \G stands for the end of the last match.
_DIGITS = "regexp_replace(m, '[^0-9]', '')"
_LUHN = (f"length({_DIGITS}) between 12 and 19 and aggregate(split(reverse({_DIGITS}), ''), "
         "named_struct('sum', 0, 'double', false), (s, d) -> named_struct("
         "'sum', s.sum + if(s.double, int(d) * 2 - if(int(d) > 4, 9, 0), int(d)), 'double', not s.double), "
         "s -> s.sum % 10 = 0)")
# A bank account number, with its first four characters moved to the end and letters read as 10 to 35.
_MOD_97 = ("aggregate(split(concat(substr(replace(m, ' ', ''), 5), substr(m, 1, 4)), ''), 0, (r, c) -> "
           "if(c between '0' and '9', r * 10 + int(c), r * 100 + ascii(c) - 55) % 97, r -> r = 1)")
# Countries and territories by the length of their bank account numbers. A match ends where the number does, so
# capitals and digits that follow are not taken for a part of it.
_ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
_ACCOUNT = "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
                    for length, countries in _ACCOUNT_LENGTHS.items())
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "true", 0.8, "mail|contact|write|kontakt|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         "forall(split(m, '[.]'), p -> length(ltrim('0', p)) <= 3 and int(right(p, 3)) <= 255)",
         0.6, "address|host|server|login|adresse|servidor"),
    Kind("card", r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++", _LUHN, 0.7, "card|visa|credit|pay|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", f"length({_DIGITS}) between 9 and 15",
         0.7, "phone|call|tel|mobil|fax|anruf"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNT})(?![A-Za-z0-9])", _MOD_97,
         0.8, "iban|bank|account|konto|compte|cuenta"),
)
BASE_KINDS = KINDS[:4]


def _parts(text: Column, kind: Kind) -> Column:
    """The text cut at the matches of a kind: every second part is a match."""
    marked = F.regexp_replace(F.translate(text, _MARK, _STAND_IN), kind.pattern, f"{_MARK}$0{_MARK}")
    return F.split(marked, _MARK, -1)


def _spans(parts: str, kind: Kind, rank: int) -> Column:
    """Confirmed matches of a kind from its ``parts``: struct of start, rank, end, kind, text and score.

    Parts are folded in chunks, so a text with very many matches copies no long arrays.
    """
    span = ("named_struct('start', p.at, 'rank', {rank}, 'end', p.at + length(m), 'kind', '{name}', 'text', m, "
            "'score', {score}D + if(p.before rlike '(?i){context}', 0.15D, 0D))").format(rank=rank, **vars(kind))
    empty = f"cast(array() as {_SPANS})"
    fold = f"""
        aggregate(slice({parts}, i, {_CHUNK}),
            named_struct('at', s.at, 'match', false, 'before', s.before, 'found', {empty}),
            (p, m) -> named_struct('at', p.at + length(m), 'match', not p.match,
                'before', if(p.match, p.before, right(m, {_CONTEXT})),
                'found', if(p.match and {kind.confirm}, concat(p.found, array({span})), p.found)))"""
    return F.expr(f"""
        if(size({parts}) = 1, {empty}, aggregate(sequence(1, size({parts}), {_CHUNK}),
            named_struct('at', 0, 'before', '', 'found', cast(array() as array<{_SPANS}>)),
            (s, i) -> transform(array({fold}), r -> named_struct(
                'at', r.at, 'before', r.before, 'found', concat(s.found, array(r.found))))[0],
            s -> flatten(s.found)))""")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every whole text: ``doc_id`` and ``found``, an array in order of start, then kind.

    Each entry has ``start`` and ``end`` (exclusive) in code points, ``kind``, ``text`` and ``score``.
    Matches of one kind are the leftmost ones that do not overlap; those that fail their checksum
    or length test are left out. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    cut = docs.select("doc_id", *[_parts(text, kind).alias(f"_{kind.name}") for kind in KINDS])
    spans = [_spans(f"_{kind.name}", kind, rank) for rank, kind in enumerate(KINDS)]
    return cut.select("doc_id", F.array_sort(F.concat(*spans)).alias("found"))


def span_digests(found: DataFrame) -> DataFrame:
    """Counts per base kind, a hash of the base spans, all spans as ``kind:start:end`` text, and their ``scores``."""
    listed = lambda spans: f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    base = f"filter(found, x -> x.rank < {len(BASE_KINDS)})"
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(found, x -> x.kind = '{k.name}')) as bigint)").alias(f"n_{k.name}")
          for k in BASE_KINDS],
        F.sha2(F.expr(listed(base)), 256).alias("base_sha256"), F.expr(listed("found")).alias("spans"),
        F.expr("transform(found, x -> round(x.score, 2))").alias("scores"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind in brackets; null texts stay null.

    Kinds are replaced one after the other, so overlapping spans of two kinds leave nothing readable. Everything else
    stays as it is, and so do repeated rows and all other columns.
    """
    # Other columns wait in a struct, so no name of theirs can clash. The marker is spelled out meanwhile. Each step names
    # the text once: Spark computes an expression anew for every mention.
    spelled = F.replace(F.replace("text", F.lit(_STAND_IN), F.lit(_STAND_IN + "s")), F.lit(_MARK), F.lit(_STAND_IN + "m"))
    work = docs.select(F.struct("*").alias("row"), spelled.alias("text"))
    for kind in KINDS:
        work = work.withColumn("parts", _parts(F.col("text"), kind)).select("row", F.expr(
            f"array_join(transform(parts, (m, i) -> if(i % 2 = 1 and {kind.confirm}, '[{kind.name.upper()}]', m)), '')").alias("text"))
    clean = F.replace(F.replace("text", F.lit(_STAND_IN + "m"), F.lit(_MARK)), F.lit(_STAND_IN + "s"), F.lit(_STAND_IN))
    return work.select(*[clean.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
