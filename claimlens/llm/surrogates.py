"""Replace personal data by made-up data of the same kind.

Mail addresses, phone and card numbers, IP addresses, secret keys and names
get replacements that depend on a secret key and on the original alone, so one
person stays one person in all documents. Replacements keep type and format:
digits stay digits, separators stay where they are, given names keep their
gender and surnames their script. A dictionary of all distinct originals
settles collisions before anything is replaced, so two originals never become
one. Once a text has named a person in full, the surname or given name alone is
replaced there too. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.tables import written

#: Given names whose gender and script a replacement keeps.
GIVEN_NAMES = {
    "female": ["Alice", "Anna", "Carmen", "Claire", "Emma", "Helga", "Ingrid", "Julia", "Laura", "Linda", "Maria", "Mary", "Sarah", "Sophie"],
    "male": ["Carlos", "David", "Hans", "Jacques", "James", "John", "Juan", "Karl", "Michael", "Peter", "Pierre", "Robert", "Thomas", "William"],
    "female, Cyrillic": ["Анна", "Елена", "Мария", "Наталья", "Ольга", "Татьяна"],
    "male, Cyrillic": ["Алексей", "Борис", "Дмитрий", "Иван", "Михаил", "Сергей"],
}
TITLES = ["Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora"]
#: Syllables of made-up surnames.
SYLLABLES = {"Latin": "ba den fol gar hin kel lor mun ner pas rit sol tam ver wil zan".split(), "Cyrillic": "ба ден вол гар кин лев мор нов пас рин сол там вер зин лук дан".split()}

_GIVEN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_NAME_PART = r"(?:\p{Lu}['’]\p{L}{3,}|\p{Lu}[\p{L}\p{M}]+)"
#: A whole name, also one like McDonald, O'Brien or Smith-Jones.
_NAME = rf"{_NAME_PART}(?:-{_NAME_PART})*+"
#: What each kind of personal data looks like. A text is searched for all of them at once, so each
#: pattern first looks at one character that rules out most places.
PATTERNS = {
    "mail": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "address": r"(?=\d)(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)",
    "secret": r"(?=[0-9a-f])(?<![0-9A-Za-z])[0-9a-f]{32,128}(?![0-9A-Za-z])",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3}[ .-]?\d{3,4}(?!\d)|\(\d{3}\) ?\d{3}-\d{4}(?!\d)"
    r"|(?=\d)(?<![\d.-])(?:1[ .-])?\d{3}(?<gap>[ .-])\d{3}\k<gap>\d{4}(?![\d-])",
    "card": r"(?=\d)(?<!\d)\d{4}(?:[ -]?\d{4}){3}(?!\d)",
    "surname": rf"(?=\p{{Lu}})(?<=(?<!\p{{L}})(?:{_GIVEN}|(?:{'|'.join(TITLES)})\.?) ){_NAME}",
    "given": rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{_GIVEN})(?= {_NAME_PART})",
}
_ANY = "|".join(PATTERNS.values())
#: What may be a name by itself; it is one if the text holds it in a full mention.
_SHORT_MENTION = rf"(?=\p{{Lu}})(?<!\p{{L}}){_NAME}"
#: Draws that keep an original's length; where few values of that length exist, later ones are longer.
SAME_LENGTH_DRAWS = 2
#: Kinds from the loosest pattern to the strictest.
_BY_CHANCE = ["surname", "given", "card", "phone", "secret", "address", "mail"]


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return each text with its personal data replaced.

    ``key`` is the secret that replacements depend on; the same key gives the
    same replacements for the same documents. Returns ``id_col``, ``text`` and
    ``n_replaced``. A NULL text stays NULL and an empty one empty, both with 0.
    Repeated ids stay separate rows; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = texts.withColumn("originals", F.coalesce(F.regexp_extract_all("text", F.lit(_ANY), F.lit(0)), F.array()))
    # Rows that agree in id and text hold the same originals.
    row = [F.col("id"), F.xxhash64("text").alias("of_text")]
    mentions = written(found.select(*row, F.explode(F.array_distinct("originals")).alias("original")), "mentions")
    known = replacements(mentions.select("original").distinct(), key)
    by_row = mentions.join(known, "original").groupBy("id", "of_text").agg(F.map_from_entries(F.collect_list(F.struct("original", "replacement"))).alias("known"))
    by_row = by_row.withColumnRenamed("id", "of_id")
    same_row = F.col("id").eqNullSafe(F.col("of_id")) & (F.xxhash64("text") == F.col("of_text"))
    joined = texts.join(by_row, same_row, "left")
    originals = F.regexp_extract_all("text", F.lit(_ANY), F.lit(0))
    between = F.split("text", _ANY, -1)
    renewed = F.transform(originals, lambda original: F.col("known")[original])
    pieces = F.zip_with(F.transform(between, _without_known_names), renewed, lambda text, new: F.concat(text, F.coalesce(new, F.lit(""))))
    text = F.when(F.col("known").isNull(), F.col("text")).otherwise(F.array_join(pieces, ""))
    n_replaced = F.when(F.col("known").isNull(), 0).otherwise(F.size(originals) + F.size(F.filter(F.flatten(F.transform(between, _short_mentions)), lambda name: _renamed(name) != name)))
    return joined.select(F.col("id").alias(id_col), text.alias("text"), n_replaced.alias("n_replaced"))


def _short_mentions(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_SHORT_MENTION), F.lit(0))


def _renamed(name: Column) -> Column:
    """The replacement of a name that the same text holds in a full mention, also within a compound."""
    part = lambda p: F.coalesce(F.col("known")[p], p)
    return F.coalesce(F.col("known")[name], F.array_join(F.transform(F.split(name, "-"), part), "-"))


def _without_known_names(text: Column) -> Column:
    names = F.transform(_short_mentions(text), _renamed)
    return F.array_join(F.zip_with(F.split(text, _SHORT_MENTION, -1), names, lambda rest, name: F.concat(rest, F.coalesce(name, F.lit("")))), "")


def replacements(originals: DataFrame, key: str) -> DataFrame:
    """Pair each distinct ``original`` with a ``replacement`` that is neither taken nor an original itself.

    Originals whose first choice is taken draw again, and their replacements
    grow longer with each draw, so there is room for all. Given names move along
    their own list instead, which keeps them distinct by itself.
    """
    kinds = reduce(lambda rest, kind: F.when(F.col("original").rlike(f"^(?:{_alone(kind)})$"), kind).otherwise(rest), _BY_CHANCE, F.lit("surname"))
    waiting = written(originals.withColumn("kind", kinds), "originals")
    given = waiting.where("kind = 'given'").select("original", _other_given_name(F.col("original"), key).alias("replacement"))
    taken = waiting.select(F.col("original").alias("replacement"))
    settled, waiting = [given], waiting.where("kind <> 'given'")
    for attempt in count():
        drawn = waiting.withColumn("replacement", _draw(F.col("original"), F.col("kind"), key, attempt))
        turn = F.row_number().over(Window.partitionBy("replacement").orderBy("original"))
        free = drawn.withColumn("turn", turn).where("turn = 1").drop("turn").join(taken, "replacement", "left_anti")
        free = written(free.select("original", "replacement"), "replacements")
        settled.append(free)
        taken = taken.unionByName(free.select("replacement"))
        waiting = waiting.join(free.select("original"), "original", "left_anti")
        if waiting.isEmpty():
            return reduce(DataFrame.unionByName, settled)


def _alone(kind: str) -> str:
    """The pattern of a kind for a string cut out of its text."""
    return {"surname": _NAME, "given": _GIVEN}.get(kind, PATTERNS[kind])


def _other_given_name(name: Column, key: str) -> Column:
    lists = F.array(*(F.array(*map(F.lit, names)) for names in GIVEN_NAMES.values()))
    own = F.filter(lists, lambda names: F.array_contains(names, name))[0]
    shift = F.pmod(F.xxhash64(F.lit(key), own), F.size(own) - 1) + 1
    return F.element_at(own, (F.pmod(F.array_position(own, name) - 1 + shift, F.size(own)) + 1).cast("int"))


def _draw(original: Column, kind: Column, key: str, attempt: int) -> Column:
    """A keyed replacement of the same kind and format; later attempts add letters or digits."""
    more = max(0, attempt - SAME_LENGTH_DRAWS)
    seeded = lambda part: F.sha2(F.concat_ws("|", F.lit(key), F.lit(f"{attempt}/{part}"), original), 256)
    noise = F.concat(seeded(0), seeded(1))
    at = lambda i: F.substring(noise, (i % 128 + 1).cast("int"), 1)
    digit = lambda i: F.translate(at(i), "abcdef", "123456")
    letter = lambda i: F.translate(at(i), "0123456789abcdef", "bcdfghklmnprstvw")

    def like(c: Column, i: Column) -> Column:
        return F.when(c.rlike("[0-9]"), digit(i)).when(c.rlike("[a-z]"), letter(i)).when(c.rlike("[A-Z]"), F.upper(letter(i))).otherwise(c)

    def renewed(text: Column) -> Column:
        return F.array_join(F.transform(F.split(text, ""), like), "")

    # What tells the kind stays: the country code, the card's issuer, the top-level domain.
    start = F.regexp_extract(original, r"^(?:\+\d{1,3}(?=[ .(-])|\d(?=\d{3}[ -]?\d{4}))", 0)
    end = F.regexp_extract(original, r"\.[A-Za-z]+$", 0)
    address = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (F.conv(F.substring(noise, i * 8 + 1, 7), 16, 10).cast("long") % (999 if more else 254) + 1).cast("string")), ".")
    secret = F.substring(noise, F.lit(1), F.length(original) + more)
    extra = lambda one: F.array_join(F.transform(F.sequence(F.lit(1), F.lit(more)), lambda i: one(64 + i)), "") if more else F.lit("")
    scripts = {name: F.array(*map(F.lit, parts)) for name, parts in SYLLABLES.items()}
    parts = F.when(original.rlike(r"\p{IsCyrillic}"), scripts["Cyrillic"]).otherwise(scripts["Latin"])
    syllable = lambda i: F.element_at(parts, (F.conv(F.substring(noise, i * 8 + 1, 7), 16, 10).cast("long") % 16 + 1).cast("int"))
    surname = F.initcap(F.array_join(F.transform(F.sequence(F.lit(0), F.lit(2 + min(attempt, 10))), syllable), ""))
    return (
        F.when(kind == "address", address)
        .when(kind == "secret", secret)
        .when(kind == "surname", surname)
        .when(kind == "mail", F.concat(extra(letter), renewed(F.substring(original, F.lit(1), F.length(original) - F.length(end))), end))
        .otherwise(F.concat(start, renewed(F.substring(original, F.length(start) + 1, F.length(original))), extra(digit)))
    )
