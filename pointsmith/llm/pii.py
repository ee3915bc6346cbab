"""Personal data: patterned identifiers, and the terms that give them away.

Identifiers (e-mail and IP addresses, payment cards, phone numbers) are found by
pattern. Counts over the corpus then tell how strongly any other term reveals one of
them: with the surprise of an identifier e as ``-log2 P(e)`` and the pointwise mutual
information ``log2 P(e,t) / (P(e) P(t))``, a term that takes away nearly the whole
surprise names e as well as e itself. Such terms are generalised to a label.

Most identifiers occur once, which proves nothing about the words beside them. So evidence is
also pooled: addresses of one domain, IP addresses of one network and numbers of one issuer
or area count together as one more entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointsmith.llm.words import bind
from pointsmith.session import cut_lineage

KINDS = ["email", "ip", "card", "phone", "term"]
TERM = KINDS.index("term")

# Each search starts at the end of the last match or at the start of a run, never inside one: the matches are the
# same, and long runs without a match take time in proportion to their length.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
# A sign without which a kind cannot occur: texts without it are not searched.
SIGNS = {"email": "@", "ip": ".", "phone": "+"}

SPAN = "struct<start:int,kind:int,end:int,value:string>"

# A term is disclosing when it takes away this share of an identifier's surprise, in at least so many different lines.
DISCLOSURE = 0.95
SUPPORT = 3
# The part of an identifier that it shares with others of its pool.
POOLS = {"email": r"@.*", "ip": r"\A[0-9]+\.[0-9]+\.[0-9]+\.", "card": r"\A(?:[0-9][\x20-]?){6}", "phone": r"\A\+(?:[^0-9]*[0-9]){5}"}
LABELS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]"}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"\A{BYTE}(?:\.{BYTE}){{3}}\z")
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def matches(text: Column, pattern: Column, kind: int) -> Column:
    """Start, kind, end and value of every match, in code points, end exclusive.

    Splitting at the matches gives the gaps between them; running sums over gaps
    and matches give the positions.
    """
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"))
    return F.aggregate(
        found, F.struct(F.lit(0).alias("at"), _no_spans().alias("spans")),
        lambda acc, x: bind(acc["at"] + F.length(x["gap"]), lambda start: F.when(x["hit"].isNull(), acc).otherwise(
            F.struct((start + F.length(x["hit"])).alias("at"),
                     F.concat(acc["spans"], F.array(F.struct(
                         start.alias("start"), F.lit(kind).alias("kind"),
                         (start + F.length(x["hit"])).alias("end"), x["hit"].alias("value"))))
                     .alias("spans")))),
        lambda acc: acc["spans"])


def identifiers(text: Column) -> Column:
    """All valid identifiers of a text by start, then kind; none in a null or empty text."""
    per_kind = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        may = text.contains(SIGNS[kind]) & text.rlike(pattern) if kind in SIGNS else text.rlike(pattern)
        found = F.filter(matches(text, F.lit(pattern), k), _checks(kind))
        per_kind.append(F.when(may, found).otherwise(_no_spans()))
    return F.sort_array(F.concat(*per_kind))


def _checks(kind: str):
    return lambda s: _valid(kind, s["value"])


def _terms(line: Column) -> Column:
    """The distinct lower-cased runs of letters of a line, three letters or more."""
    return F.array_distinct(F.filter(F.split(F.lower(line), r"[^\p{L}]+"), lambda x: F.length(x) >= 3))


def _pool(span: Column) -> Column:
    """The pool of an identifier, told apart from any identifier by its kind in front."""
    out = F.lit(None).cast("string")
    for i, (kind, pattern) in enumerate(POOLS.items()):
        shared = F.regexp_extract(span["value"], pattern, 0)
        out = F.when(span["kind"] == i, F.concat(F.lit(f"{kind} "), F.lower(shared))).otherwise(out)
    return out


def disclosing_terms(docs: DataFrame, disclosure: float = DISCLOSURE, support: int = SUPPORT) -> DataFrame:
    """``term`` and its highest ``disclosure`` for the terms that give an identifier, or a pool of them, away.

    ``docs`` has ``text`` and ``spans``. Lines are the contexts. The co-occurrences
    of an identifier count once per different line, so copies of a document prove nothing.
    Every line of the corpus counts for how common a term is.
    """
    lines = docs.select("spans", F.explode(F.split("text", "\n")).alias("line"))
    known = F.array_distinct(F.transform("spans", lambda s: F.named_struct(
        F.lit("value"), s["value"], F.lit("pool"), _pool(s))))
    near = (docs.filter(F.size("spans") > 0)
            .select(known.alias("known"), F.explode(F.split("text", "\n")).alias("line"))
            .select(F.filter("known", lambda e: F.col("line").contains(e["value"])).alias("held"), "line")
            .filter(F.size("held") > 0)
            .select(F.explode(F.array_distinct(F.concat("held.value", "held.pool"))).alias("entity"),
                    F.xxhash64("line").alias("line_key"),
                    F.aggregate("held", F.col("line"), lambda acc, e: F.replace(acc, e["value"], F.lit(" "))).alias("line")))
    # One row per different line of an entity, with the number of times it occurs.
    contexts = cut_lineage(near.groupBy("entity", "line_key").agg(
        F.count(F.lit(1)).alias("n"), F.first("line").alias("line")), "pii-contexts")
    entity = contexts.groupBy("entity").agg(F.sum("n").alias("n_e"))
    # Terms are counted before they meet their entity, so a pool with very many lines is no hot key.
    shared = (contexts.select("entity", "n", F.explode(_terms(F.col("line"))).alias("term"))
              .groupBy("entity", "term").agg(F.sum("n").alias("n_et"), F.count(F.lit(1)).alias("lines"))
              .filter(F.col("lines") >= support).join(entity, "entity"))
    shared = cut_lineage(shared, "pii-shared")
    if shared.isEmpty():
        return shared.select("term", F.lit(0.0).alias("disclosure"))
    total = lines.count()
    common = lines.select(F.explode(_terms(F.col("line"))).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("n_t"))
    surprise = F.log2(F.lit(float(total)) / F.col("n_e"))
    share = 1 - F.log2(F.col("n_t") / F.col("n_et")) / surprise
    return cut_lineage(
        shared.join(common, "term").filter(surprise > 0).groupBy("term").agg(F.max(share).alias("disclosure"))
        .filter(F.col("disclosure") >= disclosure), "pii-terms")


def find(docs: DataFrame, text: str = "text", disclosure: float = DISCLOSURE, support: int = SUPPORT) -> DataFrame:
    """``docs`` with ``spans``: every identifier and disclosing term as (start, kind, end, value).

    Kinds count through ``KINDS``. A null text has no spans. Repeated rows get equal
    spans. A column named ``spans`` is replaced.
    """
    rest = [c for c in docs.columns if c != "spans"]
    own = docs.select(*(F.col(f"`{c}`").alias(f"_in_{i}") for i, c in enumerate(rest)),
                      F.coalesce(F.col(text), F.lit("")).alias("text"))
    own = own.withColumn("spans", identifiers(F.col("text")))
    terms = disclosing_terms(own.select("text", "spans"), disclosure, support)
    back = [F.col(f"_in_{i}").alias(c) for i, c in enumerate(rest)]
    if terms.isEmpty():
        return own.select(*back, "spans")
    # Terms meet documents by the hash of the text; a chance equality adds terms that the text then does not hold.
    key = F.xxhash64("text")
    held = (own.select(key.alias("_k"), F.explode(_terms(F.col("text"))).alias("term"))
            .join(terms, "term").groupBy("_k").agg(F.collect_set("term").alias("_terms")))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("_terms", "|"), F.lit(r")(?!\p{L})"))
    inside = F.filter(matches(F.col("text"), pattern, TERM), lambda s: ~F.exists(
        F.col("spans"), lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"])))
    return (own.withColumn("_k", key).join(held, "_k", "left")
            .select(*back, F.when(F.col("_terms").isNull(), F.col("spans"))
                    .otherwise(F.sort_array(F.concat("spans", inside))).alias("spans")))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined in order."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, text: str = "text", disclosure: float = DISCLOSURE, support: int = SUPPORT) -> DataFrame:
    """``docs`` with identifiers replaced by their kind's label and disclosing terms by ``[TERM]``.

    Where spans overlap, the first one's label stands for all. Other columns stay as
    they are, and a text without spans is unchanged, null included.
    """
    names = {c: f"_own_{i}" for i, c in enumerate(docs.columns)}
    labels = F.array(*(F.lit(LABELS.get(k, "[TERM]")) for k in KINDS))
    raw = F.col(names[text])
    parts = F.aggregate(
        F.col("spans"), F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] < acc["at"], acc["parts"]).otherwise(F.concat(acc["parts"], F.array(
                F.substring(raw, acc["at"] + 1, s["start"] - acc["at"]), F.get(labels, s["kind"])))).alias("parts")),
        lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(raw, acc["at"] + 1, F.length(raw))))
    clean = F.when(F.size("spans") > 0, parts).otherwise(raw)
    own = docs.select(*(F.col(f"`{c}`").alias(a) for c, a in names.items()))
    return find(own, names[text], disclosure, support).select(*(
        (clean if c == text else F.col(a)).alias(c) for c, a in names.items()))
