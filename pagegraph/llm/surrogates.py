"""Personal data and secrets replaced by keyed surrogates of the same kind.

E-mail addresses, card, phone and account numbers, network addresses, secrets
and names after a title each get a made-up value of the same format: digits
stay digits, letters keep their case and script, card numbers pass their check
digit, and names follow the gender of their title.  Where a text names someone
with a title, it also has that name replaced where it stands without one, and
parts of the name by the same parts of its surrogate.  The value depends on a
secret key and on the entity alone, so the same entity reads the same
everywhere.  Surrogates that would meet, or that equal an entity of the texts,
are drawn again, so different entities stay different.  Only built-in
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagegraph.lineage import cut_lineage
from pagegraph.llm.components import sent_if_small

# Titles that show a name; those of a "person" tell no gender.
TITLES = {
    "woman": "Mrs|Ms|Miss|Mme|Frau|Señora|Sra|Г-жа",
    "man": "Mr|Herr|Monsieur|Señor|Sr|Г-н",
    "person": "Dr|Prof|Doctor|Professor",
}
# A word of a name ends before a possessive 's.
_WORD = r"\p{Lu}(?:[\p{L}-]|'(?!s(?!\p{L})))+"
NAME = rf"(?!(?:{TITLES['person']})(?!\p{{L}})){_WORD}(?: {_WORD})?"

# What counts as an entity, by kind; where several could match, the first does.
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "address": r"(?<![\p{L}\p{N}.])(?:\d{1,3}\.){3}\d{1,3}(?![\p{L}\p{N}])",
    "card": r"(?<![\p{L}\p{N}])\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])",
    "phone": r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{2,4}(?:[ .-]\d{2,4}){1,3}(?![\p{L}\p{N}])",
    "secret": r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])"
    r"|(?<=(?i:password|passwd|secret|token|api_key|apikey)[ ]{0,3}[=:][ ]{0,3}[\"']?)[^\s\"'=:][^\s\"']{5,}"
    r"|(?<![A-Za-z0-9])[0-9A-Fa-f]{32,}(?![A-Za-z0-9])",
    **{kind: rf"(?<=(?<!\p{{L}})(?:{titles})\.?[ ]){NAME}" for kind, titles in TITLES.items()},
}
ENTITY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
#: A text without any of these characters or titles holds no entity; most texts are passed over by it.
HINT = rf"[@\d]|(?:{'|'.join(TITLES.values())})\.? " r"|(?i:password|passwd|secret|token|api_key|apikey) {0,3}[=:]|AKIA|[A-Fa-f]{32}"

# Letters of each script, and the endings that make a name of it read as a woman's or a man's.
SCRIPTS = {
    "latin": ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "a", "o"),
    "cyrillic": ("абвгдежзиклмнопрстуфхцчшэюя", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", "а", "в"),
    "greek": ("αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ", "α", "ο"),
}


def kind_of(entity: Column, before: Column | None = None) -> Column:
    """Kind of an entity; names are told apart by the ending of the text before them."""
    whole = lambda kind: entity.rlike(f"^(?:{PATTERNS[kind]})$")
    kind = F.when(whole("email"), "email").when(whole("address"), "address").when(whole("card"), "card").when(whole("phone"), "phone")
    named = entity.rlike(f"^{NAME}$")
    if before is None:
        return kind.when(named, "name").otherwise("secret")
    title = lambda names: before.rlike(rf"(?<!\p{{L}})(?:{names})\.? $")
    for who, titles in TITLES.items():
        kind = kind.when(named & title(titles), who)
    return kind.otherwise("secret")


def _mentions(names: Column) -> Column:
    """Pattern of all entities and of whole or partial mentions of ``names``, longer ones first."""
    values = F.transform(names, lambda n: n["value"])
    words = F.flatten(F.transform(values, lambda v: F.split(v, " ")))
    listed = F.array_join(F.array_distinct(F.concat(values, words)), "|")
    return F.concat(F.lit(ENTITY + r"|(?<![\p{L}\p{N}])(?:"), listed, F.lit(r")(?![\p{L}\p{N}])"))


def _named(found: Column, names: Column) -> Column:
    """``found`` as (kind, value, part): the name that it mentions, and which word of it (0: all)."""
    words = lambda n: F.split(n["value"], " ")
    fits = lambda n: (found["kind"] == "secret") | (n["kind"] == found["kind"]) | (n["kind"] == "person") | (found["kind"] == "person")
    told = found["kind"].isin("secret", *TITLES)
    meant = F.filter(names, lambda n: told & fits(n) & ((n["value"] == found["value"]) | F.array_contains(words(n), found["value"])))
    part = lambda n: F.when(n["value"] == found["value"], 0).otherwise(F.array_position(words(n), found["value"])).cast("int")
    name = F.get(F.transform(meant, lambda n: F.struct(n["kind"].alias("kind"), n["value"].alias("value"), part(n).alias("part"))), 0)
    return F.coalesce(name, _whole(found))


def _whole(found: Column) -> Column:
    return F.struct(found["kind"].alias("kind"), found["value"].alias("value"), F.lit(0).alias("part"))


def surrogate(entity: Column, kind: Column, attempt: Column, key: str) -> Column:
    """The made-up value of an entity; another ``attempt`` gives another one."""
    let = lambda value, body: F.transform(F.array(value), body)[0]
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, attempt.cast("string"), entity).cast("binary"), 512)

    def drawn(seed: Column) -> Column:
        number = lambda i: F.conv(F.substring(seed, (i % 31) * 4 + 1, F.lit(4)), 16, 10).cast("int") + F.floor(i / 31).cast("int") * 7

        def letter(c: Column, i: Column) -> Column:
            pick = lambda letters: F.substring(F.lit(letters), (number(i) % len(letters)) + 1, F.lit(1))
            out = F.when(c.rlike("[0-9]"), (number(i) % 10).cast("string"))
            for low, high, _, _ in SCRIPTS.values():
                out = out.when(F.contains(F.lit(low), c), pick(low)).when(F.contains(F.lit(high), c), pick(high))
            return out.when(c.rlike(r"\p{Lu}"), pick(SCRIPTS["latin"][1])).when(c.rlike(r"\p{L}"), pick(SCRIPTS["latin"][0])).otherwise(c)

        alike = lambda text: F.array_join(F.transform(F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0)), letter), "")
        octet = lambda i: (number(F.lit(i)) % 254 + 1).cast("string")
        country = F.regexp_extract(entity, r"^\+\d{1,3}(?=[ .-])", 0)

        def ended(name: Column) -> Column:
            """Last letter by gender, in the script of the name."""
            end = name
            for low, _, woman, man in SCRIPTS.values():
                mark = F.when(kind == "woman", woman).otherwise(man)
                end = F.when(name.rlike(f"[{low}]$"), F.concat(F.regexp_replace(name, ".$", ""), mark)).otherwise(end)
            return end

        return (
            F.when(
                kind == "email",
                F.concat(alike(F.substring_index(entity, "@", 1)), F.lit("@"), F.lower(F.substring(seed, 120, 8)), F.lit(".example.com")),
            )
            .when(kind == "address", F.concat_ws(".", *[octet(i) for i in (1, 2, 3, 4)]))
            .when(kind == "card", let(alike(entity), _with_check_digit))
            .when(kind == "phone", F.concat(country, alike(F.regexp_replace(entity, r"^\+\d{1,3}(?=[ .-])", ""))))
            .when(kind.isin("woman", "man"), let(alike(entity), ended))
            .otherwise(alike(entity))
        )

    return let(digest, drawn)


def _with_check_digit(number: Column) -> Column:
    """The number with its last digit set so that the check sum of card numbers holds."""
    digits = F.reverse(F.regexp_extract_all(F.regexp_replace(number, ".$", ""), F.lit("[0-9]"), F.lit(0)))
    double = lambda d: F.when(d * 2 > 9, d * 2 - 9).otherwise(d * 2)
    parts = F.transform(digits, lambda d, i: F.when(i % 2 == 0, double(d.cast("int"))).otherwise(d.cast("int")))
    total = F.aggregate(parts, F.lit(0), lambda a, b: a + b)
    return F.concat(F.regexp_replace(number, ".$", ""), ((10 - total % 10) % 10).cast("string"))


def replace_entities(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text_col`` and a new last column ``entities``: (kind, start, surrogate) of each.

    ``start`` counts code points of the new text from 0.  Null and empty texts
    stay as they are and have no entities.  An existing column of that name is replaced.
    """
    text = F.col(text_col)
    hinted = F.coalesce(text.rlike(HINT), F.lit(False))
    pieces = F.when(hinted, F.split(text, ENTITY, -1))
    values = F.when(hinted, F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)))
    # Entities and the texts between them alternate.
    found = lambda: F.transform(
        F.col("_values"),
        lambda value, i: F.struct(kind_of(value, F.right(F.get(F.col("_pieces"), i), F.lit(10))).alias("kind"), value.alias("value")),
    )
    parsed = docs.withColumns({"_pieces": pieces, "_values": values}).withColumn("_found", found())
    # Texts with names are parted again, also at mentions without a title; full names go before single words.
    names = F.array_distinct(F.filter("_found", lambda e: e["kind"].isin(*TITLES)))
    full = lambda yes: F.filter("_names", lambda n: F.contains(n["value"], F.lit(" ")) == yes)
    parsed = parsed.withColumn("_names", names).withColumn("_names", F.concat(full(True), full(False)))
    some_names = F.size("_names") > 0
    parsed = parsed.withColumn("_mentions", F.when(some_names, _mentions(F.col("_names")))).withColumns(
        {
            "_pieces": F.when(some_names, F.split(text, F.col("_mentions"), -1)).otherwise(F.col("_pieces")),
            "_values": F.when(some_names, F.regexp_extract_all(text, F.col("_mentions"), F.lit(0))).otherwise(F.col("_values")),
        }
    )
    parsed = parsed.withColumn("_found", F.when(some_names, found()).otherwise(F.col("_found"))).withColumn(
        "_found",
        F.when(some_names, F.transform("_found", lambda e: _named(e, F.col("_names")))).otherwise(F.transform("_found", _whole)),
    )
    # An outer explode keeps its filter above the search; below it, the search would run again for the filter.
    listed = lambda *columns: parsed.select(*columns, F.explode_outer("_found").alias("e")).where("e IS NOT NULL")
    entities = cut_lineage(listed().select("e.kind", "e.value").distinct())
    # Draw again whatever meets another surrogate or an entity of the texts.
    drawn = cut_lineage(entities.withColumn("attempt", F.lit(0)))
    while True:
        named = drawn.withColumn("surrogate", surrogate(F.col("value"), F.col("kind"), F.col("attempt"), key))
        owners = (
            named.select(F.col("surrogate").alias("text"), F.struct("attempt", "kind", "value").alias("owner"), F.lit(0).alias("real"))
            .unionByName(entities.select(F.col("value").alias("text"), F.lit(None).cast("struct<attempt:int,kind:string,value:string>").alias("owner"), F.lit(1).alias("real")))
            .groupBy("text")
            .agg(F.min("owner").alias("first"), F.count("owner").alias("owners"), F.max("real").alias("real"))
            .where("owners > 1 OR (owners = 1 AND real = 1)")
        )
        owners = cut_lineage(owners)
        if owners.isEmpty():
            break
        again = (F.col("real") == 1) | (F.struct("attempt", "kind", "value") != F.col("first"))
        drawn = cut_lineage(
            named.join(sent_if_small(owners), F.col("surrogate") == F.col("text"), "left").select(
                "kind", "value", (F.col("attempt") + F.when(again, 1).otherwise(0)).alias("attempt")
            )
        )
    redrawn = drawn.where("attempt > 0")
    attempts = F.lit(None).cast("map<string,int>")
    if not redrawn.isEmpty():
        # Texts that hold a redrawn entity learn its attempt; the others need no lookup.
        parsed = parsed.withColumn("_node", F.xxhash64(text))
        lookup = cut_lineage(
            listed("_node")
            .distinct()
            .join(sent_if_small(redrawn), (F.col("e.kind") == F.col("kind")) & (F.col("e.value") == F.col("value")))
            .groupBy("_node")
            .agg(F.map_from_entries(F.collect_set(F.struct(F.concat_ws(":", "kind", "value"), "attempt"))).alias("_attempts"))
        )
        parsed = parsed.join(sent_if_small(lookup), "_node", "left")
        attempts = F.col("_attempts")
    attempt = lambda e: F.coalesce(F.element_at(attempts, F.concat_ws(":", e["kind"], e["value"])), F.lit(0))
    part_of = lambda value, part: F.when(part == 0, value).otherwise(F.get(F.split(value, " "), part - 1))
    made = F.transform(
        "_found",
        lambda e: F.struct(
            e["kind"].alias("kind"),
            F.transform(
                F.array(surrogate(e["value"], e["kind"], attempt(e), key)), lambda value: part_of(value, e["part"])
            )[0].alias("surrogate"),
        ),
    )
    some = F.size("_values") > 0
    joined = F.array_join(
        F.flatten(F.transform("_pieces", lambda piece, i: F.array(piece, F.coalesce(F.get("_made", i)["surrogate"], F.lit(""))))), ""
    )
    lengths = lambda i: F.aggregate(
        F.slice("_pieces", F.lit(1), i + 1), F.lit(0), lambda total, piece: total + F.char_length(piece)
    ) + F.aggregate(F.slice("_made", F.lit(1), i), F.lit(0), lambda total, m: total + F.char_length(m["surrogate"]))
    placed = F.transform(
        "_made", lambda m, i: F.struct(m["kind"].alias("kind"), lengths(i).alias("start"), m["surrogate"].alias("surrogate"))
    )
    none = F.array().cast("array<struct<kind:string,start:int,surrogate:string>>")
    return (
        parsed.withColumn("_made", F.when(some, made))
        .withColumns({"_text": F.when(some, joined).otherwise(text), "_entities": F.when(some, placed).otherwise(none)})
        .select(
            *[F.col("_text").alias(c) if c == text_col else F.col(c) for c in docs.columns if c != "entities"],
            F.col("_entities").alias("entities"),
        )
    )
