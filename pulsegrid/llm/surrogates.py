"""Replacing personal data by keyed surrogates of the same type and format.

The same person, address or number gets the same surrogate wherever it occurs,
however it is written; different ones get different surrogates, which is checked
over the whole corpus.  Digits stay digits and letters stay letters of their
case, card numbers keep their check sum, and names keep title, gender and script.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.stages import read_corpus, written

_MALE = "Mr|Herr|Monsieur|Señor|Sr|г-н|κ"
_FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|г-жа|κα"
_NAME = r"\p{Lu}[\p{L}'’-]{1,40}"

#: Kinds of personal data, each with its pattern; the first that fits decides.
PATTERNS = {
    "email": r"(?<![\w\p{L}.+-])[\w\p{L}.+-]{1,64}+@(?:[\w-]{1,63}\.){1,8}\p{L}{2,24}",
    "secret": r"(?<![0-9A-Za-z])[0-9a-fA-F]{32,64}(?![0-9A-Za-z])",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<!\d)[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?!\d)",
    "person": rf"(?<!\p{{L}})(?:{_MALE}|{_FEMALE})\.? {_NAME}(?: {_NAME})?",
}
#: Any kind.  Cheap tests of the first character come first, as most positions of a text start nothing.
ANY = (rf"(?:(?<![a-z])|(?=[0-9]))(?:{PATTERNS['email']}"
       rf"|(?=[0-9a-fA-F+(])(?:{'|'.join(PATTERNS[k] for k in ('secret', 'address', 'card', 'phone'))})"
       rf"|(?=[\p{{Lu}}гκ]){PATTERNS['person']})")

#: Syllables of invented names by script, and given-name endings by gender.
_SYLLABLES = {"latin": "ba de fi go lu ma ne ri so ta ve wi ha ke no zu".split(),
              "cyrillic": "ба де фи го лу ма не ри со та ве ви ха ке но зу".split(),
              "greek": "βα δε φι γο λυ μα νε ρι σο τα βε ζι χα κε νο θυ".split()}
_ENDINGS = {"latin": ("n", "na"), "cyrillic": ("н", "на"), "greek": ("ς", "να")}


def _kind(surface: Column) -> Column:
    return F.coalesce(*(F.when(surface.rlike(f"^(?:{pattern})$"), kind) for kind, pattern in PATTERNS.items()),
                      F.lit("phone"))


def _number(digest: Column, at: Column) -> Column:
    """A number below 65536 from the digest, another one at each position."""
    return F.conv(F.substring(F.sha2(F.concat(digest, at.cast("string")), 256), 1, 4), 16, 10).cast("int")


def _characters(value: Column) -> Column:
    return F.array_remove(F.split(value, ""), "")


def _luhn(digits: Column) -> Column:
    """Check sum of a card number: every second digit from the right counts twice."""
    size = F.length(digits)
    return F.aggregate(F.transform(_characters(digits), lambda c, i: F.when(
        (size - i) % 2 == 0, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int"))),
        F.lit(0), lambda a, b: a + b) % 10


def _spelled(kind: Column, value: Column, digest: Column, attempt: int) -> Column:
    """A surrogate for a canonical value, from the bits of ``digest``.

    Names get one more syllable with each attempt, and addresses of mail boxes one
    more letter from the fourth on, so that they never run out.
    """
    fixed = F.length(F.when(kind == "email", F.regexp_extract(value, r"\.\p{L}+$", 0)).otherwise(""))
    same = F.array_join(F.transform(_characters(value), lambda c, i: (
        F.when(i >= F.length(value) - fixed, c)
        .when((kind == "card") & (i == 0) | (kind == "phone") & (i < F.length(value) - 10), c)
        .when(kind == "secret", F.lower(F.conv((_number(digest, i) % 16).cast("string"), 10, 16)))
        .when(c.rlike("[0-9]"), (_number(digest, i) % 10).cast("string"))
        .when(c.rlike(r"\p{L}"), F.char(_number(digest, i) % 26 + 97)).otherwise(c))), "")
    head = F.substring(same, F.lit(1), F.length(value) - 1)
    card = F.concat(head, ((_luhn(value) - _luhn(F.concat(head, F.lit("0"))) + 10) % 10).cast("string"))
    address = F.concat_ws(".", *((_number(digest, F.lit(i)) % 254 + 1).cast("string") for i in range(4)))
    names = F.lit(None).cast("string")
    for script, syllables in _SYLLABLES.items():
        table = F.array(*map(F.lit, syllables))
        stem = F.initcap(F.concat(*(F.get(table, _number(digest, F.lit(i)) % len(syllables)) for i in range(5 + attempt))))
        male, female = _ENDINGS[script]
        name = F.concat(stem, F.when(kind.startswith("given_f"), female).when(kind.startswith("given_m"), male).otherwise(""))
        names = F.when(kind.endswith(script), name).otherwise(names)
    longer = F.concat(*(F.char(_number(digest, F.lit(i)) % 26 + 97) for i in range(attempt - 3)), same) if attempt > 3 else same
    return (F.when(kind == "address", address).when(kind == "card", card).when(kind == "email", longer)
            .when(kind.startswith("given") | kind.startswith("surname"), names).otherwise(same))


def _parts(kind: Column, surface: Column) -> Column:
    """What a match is made of: kind and canonical value of each part."""
    digits = F.regexp_replace(surface, r"\D", "")
    words = F.split(F.regexp_extract(surface, rf"^\S+ ({_NAME}(?: {_NAME})?)$", 1), " ")
    script = F.when(surface.rlike(r"\p{IsCyrillic}"), "cyrillic").when(surface.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    gender = F.when(surface.rlike(rf"^(?:{_FEMALE})\.? "), "given_f_").otherwise("given_m_")
    part = lambda k, v: F.struct(k.alias("kind"), v.alias("value"))
    surname = part(F.concat(F.lit("surname_"), script), F.lower(F.element_at(words, -1)))
    return (F.when(kind != "person", F.array(part(kind, F.when(kind.isin("phone", "card"), digits).otherwise(F.lower(surface)))))
            .when(F.size(words) > 1, F.array(part(F.concat(gender, script), F.lower(words[0])), surname))
            .otherwise(F.array(surname)))


def _written_as(kind: Column, surface: Column, parts: Column) -> Column:
    """The surrogate parts in the format of ``surface``."""
    before = lambda i: F.length(F.regexp_replace(F.substring(surface, F.lit(1), i + 1), r"\D", ""))
    number = F.array_join(F.transform(_characters(surface), lambda c, i: F.when(
        c.rlike("[0-9]"), F.substring(parts[0], before(i), F.lit(1))).otherwise(c)), "")
    cased = F.array_join(F.transform(_characters(surface), lambda c, i: F.when(
        c.rlike(r"\p{Lu}"), F.upper(F.substring(parts[0], i + 1, F.lit(1)))).otherwise(F.substring(parts[0], i + 1, F.lit(1)))), "")
    return (F.when(kind.isin("phone", "card"), number).when(kind == "address", parts[0])
            .when((kind == "secret") & (surface == F.upper(surface)) & (surface != F.lower(surface)), F.upper(parts[0]))
            .when((kind == "email") & (F.length(parts[0]) > F.length(surface)), parts[0])
            .when(kind == "person", F.concat(F.regexp_extract(surface, r"^\S+ ", 0), F.array_join(parts, " ")))
            .otherwise(cased))


def distinct_surrogates(values: DataFrame, secret: str) -> DataFrame:
    """Give each distinct (kind, value) a ``surrogate`` that no other one has.

    A surrogate that is taken, or is itself a value of the corpus, is drawn
    again with the next attempt number until none collide.
    """
    waiting = written(values.select("kind", "value").distinct(), "personal-values")
    real, done, attempt = waiting, None, 0
    while not waiting.isEmpty():
        digest = F.sha2(F.concat_ws("\n", F.lit(secret), F.lit(str(attempt)), "kind", "value"), 256)
        drawn = waiting.withColumn("surrogate", _spelled(F.col("kind"), F.col("value"), digest, attempt))
        drawn = written(drawn, "surrogate-draws")
        free = drawn.join(real.select("kind", F.col("value").alias("surrogate")), ["kind", "surrogate"], "left_anti")
        if done is not None:
            free = free.join(done.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        won = written(free.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
                      .select("kind", "value", "surrogate"), "surrogates")
        done = won if done is None else done.unionByName(won)
        waiting = written(waiting.join(won, ["kind", "value"], "left_anti"), "personal-values")
        attempt += 1
    return done if done is not None else waiting.withColumn("surrogate", F.col("value"))


def replace_personal_data(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``.

    Null and empty texts stay as they are, as does all text around the matches.
    Long numbers whose check sum is not that of a card are left alone.  Repeated
    rows all stay and get equal results; a column ``n_replaced`` of ``docs`` is
    overwritten.
    """
    found = F.coalesce(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), F.array().cast("array<string>"))
    rows = written(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"),
                               found.alias("found")), "personal-data")
    matches = rows.select("row", F.posexplode("found").alias("at", "surface"))
    surfaces = (matches.select("surface").distinct().withColumn("as", _kind(F.col("surface")))
                .filter((F.col("as") != "card") | (_luhn(F.regexp_replace("surface", r"\D", "")) == 0)))
    surfaces = written(surfaces.select("surface", "as", F.posexplode(_parts(F.col("as"), F.col("surface"))).alias("n", "part"))
                       .select("surface", "as", "n", "part.*"), "personal-surfaces")
    replaced = (surfaces.join(distinct_surrogates(surfaces, secret), ["kind", "value"]).groupBy("surface", "as")
                .agg(F.sort_array(F.collect_list(F.struct("n", "surrogate")))["surrogate"].alias("parts"))
                .select("surface", _written_as(F.col("as"), F.col("surface"), F.col("parts")).alias("new")))
    by_row = (matches.join(replaced, "surface").groupBy("row")
              .agg(F.map_from_entries(F.collect_list(F.struct("at", "new"))).alias("new")))
    between = F.split(F.col("doc")[text], ANY)
    joined = F.array_join(F.flatten(F.zip_with(between, F.transform("found", lambda old, at: F.coalesce(
        F.col("new")[at], old)), lambda before, new: F.array(before, new))), "")
    others = [c for c in docs.columns if c != "n_replaced"]
    result = lambda part, new, n: part.select(*(
        (new if c == text else F.col("doc")[c]).alias(c) for c in others), n.cast("int").alias("n_replaced"))
    has_any = F.size("found") > 0
    return result(rows.filter(~has_any), F.col("doc")[text], F.lit(0)).unionByName(
        result(rows.filter(has_any).join(by_row, "row", "left"), F.when(F.col("new").isNull(), F.col("doc")[text])
               .otherwise(joined), F.coalesce(F.size("new"), F.lit(0))))


def documents_with_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    docs = read_corpus(spark, sf_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, secret="pulsegrid")
