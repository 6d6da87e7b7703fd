"""Personal data in texts, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Corpus
statistics then tell which words disclose such a value: a term whose pointwise
mutual information with the value comes close to the value's own information
content nearly names it. The estimate is a careful one, so words that met a
value by chance, or in copies of one text, stay as they are. Disclosing terms
are generalised wherever they stand, or removed if they are sure to tell as
much as the value itself.

Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroutes.llm.rows import row_key
from skyroutes.operators.lineage import materialize

#: Kinds of personal data in the order of their numbers, and the kind of a disclosing term.
KINDS = ("email", "ip", "card", "phone")
TERM = "term"

#: Possessive quantifiers and the conditions on what comes before keep each
#: search linear in the text; they match what the plain patterns match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: A term discloses a value if it tells this share of the value's information
#: and the value stands in at least this share of the term's documents, both by
#: the lower confidence bound; above a higher share the term is removed.
DISCLOSURE, SHARE, SURE = 0.8, 0.5, 0.8
#: Square of the normal quantile of that bound (95 %, one-sided).
CONFIDENCE = 1.645**2
#: Fewest different texts in common that can reach the bound.
SUPPORT = 3
#: Tables of up to this many rows are sent to every task instead of dealing out texts and words.
SENT_ROWS = 500_000


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a string of at most 19 digits is right."""
    backwards = F.reverse(digits)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(backwards, place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda part: F.when(F.length(part) <= 3, part.cast("int") <= 255).otherwise(False))
    if kind == "card":
        return F.when(F.length(_digits(value)).between(16, 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _running_starts(sizes: Column) -> Column:
    """For an array of whole numbers, the sum of those before each.

    Sums are appended within blocks, because appending copies an array.
    """
    block = 256
    starts = F.sequence(F.lit(0), F.size(sizes) - 1, F.lit(block))

    def sums(first: Column) -> Column:
        base = F.aggregate(F.slice(sizes, F.lit(1), first), F.lit(0), lambda total, x: total + x)
        until = F.slice(sizes, first + 1, F.least(F.lit(block), F.size(sizes) - first) - 1)
        return F.aggregate(until, F.array(base), lambda out, x: F.array_append(out, F.element_at(out, -1) + x))

    return F.flatten(F.transform(starts, sums))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, not again for every element that ``use`` visits."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost matches as structs of start, end (in characters) and value."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)

    def spans(parts: Column) -> Column:
        values, before = parts["values"], F.slice(parts["gaps"], F.lit(1), F.size(parts["values"]))
        sizes = F.zip_with(before, values, lambda gap, value: gap + F.length(value))

        def span(starts: Column) -> Column:
            return F.transform(values, lambda value, at: F.struct(
                (F.get(starts, at) + F.get(parts["gaps"], at)).alias("start"),
                (F.get(starts, at) + F.get(parts["gaps"], at) + F.length(value)).alias("end"), value.alias("value")))

        return F.when(F.size(values) > 0, _once(_once(sizes, _running_starts), span))

    return _once(F.struct(found.alias("values"), gaps.alias("gaps")), spans)


def personal_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``found``: every valid match of each kind, in order of kind and start.

    Matches are leftmost and do not overlap within a kind; a match that fails
    its check is dropped without another try. Each has ``kind`` (number),
    ``start`` and ``end`` in characters, and ``value``. A null text has none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    hints = {"email": "@", "phone": "+", "ip": ".", "card": ""}
    by_kind = {kind: F.when(whole.contains(hints[kind]), _matches(whole, PATTERNS[kind])) for kind in KINDS}
    docs = docs.withColumns({f"_{kind}": spans for kind, spans in by_kind.items()})

    def checked(number: int, kind: str) -> Column:
        right = F.filter(f"_{kind}", lambda span: _valid(kind, span["value"]))
        fields = ("start", "end", "value")
        return F.coalesce(F.transform(right, lambda span: F.struct(
            F.lit(number).alias("kind"), *(span[field].alias(field) for field in fields))), F.array())

    return docs.withColumn("found", F.concat(*(checked(k, kind) for k, kind in enumerate(KINDS)))).drop(*(f"_{kind}" for kind in KINDS))


#: Words that could identify somebody: four letters or more.
WORD = r"\p{L}{4,}+"


def _sent_if_small(rows: DataFrame) -> DataFrame:
    """``rows``, written once, marked to be sent to every task if there are few."""
    rows = materialize(rows)
    return F.broadcast(rows) if rows.count() <= SENT_ROWS else rows


def _distinct_words(text: str) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))


def _lower_bound(hits: Column, trials: Column) -> Column:
    """Lower end of the confidence interval (Wilson) of a share."""
    share = hits / trials
    spread = F.sqrt(CONFIDENCE * (share * (1 - share) / trials + CONFIDENCE / (4 * trials * trials)))
    return (share + CONFIDENCE / (2 * trials) - spread) / (1 + CONFIDENCE / trials)


def disclosing_terms(texts: DataFrame, holders: DataFrame) -> DataFrame:
    """Terms that disclose a value: ``term`` and ``remove``.

    ``texts`` has the ``text`` of every document; ``holders`` has one row for
    each different text with a value: its number ``same``, the ``copies`` of
    it, ``values`` (distinct structs of ``kind`` and ``value``) and ``words``
    (distinct). A term and a value belong together as far as they stand in the
    same documents. Copies of a text with both count once in favour, while
    every document with the term alone counts against. Only terms that go with
    one value among the documents with any are counted in all documents.
    """
    values = holders.select("same", "copies", F.explode("values").alias("value"))
    # Values that stand in the same documents have the same terms, so one stands for all.
    alike = values.groupBy("value").agg(F.count("*").alias("different"), F.sum("copies").alias("holders"),
                                        F.bit_xor(F.xxhash64("same")).alias("group"))
    groups = values.join(alike.where(F.col("different") >= SUPPORT), "value").select("same", "group", "holders").distinct()
    near = (groups.join(holders.select("same", "copies", "words"), "same")
            .select("group", "holders", "copies", F.explode("words").alias("term")).groupBy("group", "holders", "term")
            .agg(F.count("*").alias("near"), F.sum("copies").alias("met")).where(F.col("near") >= SUPPORT))

    def share(documents: str) -> Column:
        return _lower_bound(F.col("near"), F.col("near") + F.col(documents) - F.col("met"))

    # Most words that met a value are common ones; the documents with any value already tell them.
    among = holders.select("copies", F.explode("words").alias("term")).groupBy("term").agg(F.sum("copies").alias("among"))
    near = _sent_if_small(near.join(among, "term").where(share("among") >= SHARE).drop("among"))
    words = texts.select(F.explode(_distinct_words("text")).alias("term"))
    frequency = words.join(near.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.count("*").alias("documents"))
    total = texts.agg(F.count("*").alias("total"))
    rate = F.col("holders") / F.col("total")
    return (near.join(frequency, "term").crossJoin(F.broadcast(total)).withColumn("share", share("documents"))
            .where((rate < 1) & (F.col("share") >= SHARE) & (F.log2(F.col("share") / rate) >= -DISCLOSURE * F.log2(rate)))
            .groupBy("term").agg((F.max("share") >= SURE).alias("remove")))


def _places(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Every place of every term in the texts: ``row`` and ``terms``, structs in order of start."""
    terms = _sent_if_small(terms)
    holders = (docs.select("row", F.explode(_distinct_words("text")).alias("term")).join(terms, "term", "left_semi")
               .select("row").distinct())
    texts = docs.join(_sent_if_small(holders), "row", "left_semi").dropDuplicates(["row"])
    places = texts.select("row", F.explode(_matches(F.col("text"), WORD)).alias("place"))
    return (places.select("row", "place.start", "place.end", F.lower("place.value").alias("term")).join(terms, "term")
            .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end", "remove"))).alias("terms")))


def _personal_data(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``found`` and ``terms`` as in ``find_personal_data``."""
    docs = docs.select("doc_id", "text", row_key().alias("row"))
    words = F.when(F.size("found") > 0, _distinct_words("text"))
    found = materialize(personal_spans(docs).withColumns({"words": words, "same": F.xxhash64("text")}).drop("text"))
    values = F.array_distinct(F.transform("found", lambda span: F.struct(span["kind"].alias("kind"), span["value"].alias("value"))))
    holders = (found.where("words IS NOT NULL").groupBy("same")
               .agg(F.count("*").alias("copies"), F.first("words").alias("words"), F.first(values).alias("values")))
    terms = _places(docs, disclosing_terms(docs.select("text"), holders))
    apart = F.filter("terms", lambda term: ~F.exists(
        "found", lambda span: (span["start"] < term["end"]) & (term["start"] < span["end"])))
    none = F.array().cast("array<struct<start:int,end:int,remove:boolean>>")
    return found.join(terms, "row", "left").select("row", "doc_id", "found", F.coalesce(apart, none).alias("terms"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document, personal data and all places of terms that disclose any.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``found`` (see
    ``personal_spans``) and ``terms``, structs of ``start``, ``end`` and
    ``remove`` in order of start, none of which overlaps a found span. A row
    with a null text has neither.
    """
    return _personal_data(docs).drop("row")


def sanitised(text: Column, found: Column, terms: Column) -> Column:
    """The text with found values and general terms replaced by their kind in brackets, other terms removed.

    Where spans overlap, the text they cover together is replaced once, by the
    kind that starts first.
    """
    labels = F.array(*(F.lit(f"[{kind}]") for kind in KINDS))
    spans = F.array_sort(F.concat(
        F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                              F.get(labels, s["kind"]).alias("label"))),
        F.transform(terms, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                              F.when(s["remove"], "").otherwise(f"[{TERM}]").alias("label")))))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        parts = F.when(span["start"] >= done["at"], F.concat(done["parts"], F.array(gap, span["label"])))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.otherwise(done["parts"]).alias("parts"))

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, finish)).otherwise(text)


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and the terms that disclose it replaced in ``text``; a null text stays null.

    All other columns stay, whatever their names; repeated rows are each kept.
    """
    whole = F.struct(*(F.col(f"`{name}`") for name in docs.columns))
    found = _personal_data(docs).where((F.size("found") > 0) | (F.size("terms") > 0)).dropDuplicates(["row"])
    joined = docs.select(whole.alias("doc"), row_key().alias("row")).join(found.drop("doc_id"), "row", "left")
    text = F.col("doc")["text"]
    clean = F.when(F.col("found").isNotNull(), sanitised(text, F.col("found"), F.col("terms"))).otherwise(text)
    return joined.select(*(clean.alias(name) if name == "text" else F.col("doc")[name].alias(name) for name in docs.columns))
