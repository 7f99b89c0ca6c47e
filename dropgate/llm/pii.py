"""Replacing personal data by keyed surrogates. Built-in functions only.

A surrogate looks like what it replaces, so the text stays natural to a model: a card number passes
the Luhn check, a phone number keeps its layout, and a name its script and gender. It is derived
from a secret key and the entity, so one entity has one surrogate in the whole corpus, however it is
spaced or cased. A surrogate that is taken, or that is itself an entity of the corpus, is drawn
again, so different entities stay different and no real value comes back in another place.

A mention is a stretch of text that a pattern finds. It consists of parts: literal text that stays,
such as ``token =``, and entities. Given and family names are separate entities, which is what keeps
"Mary Smith", "Mrs Smith" and "Smith" the same person.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    contains,
    conv,
    count,
    explode,
    expr,
    flatten,
    get,
    initcap,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    lpad,
    min_by,
    nullif,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha2,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from dropgate.functions.arrays import evaluate_once
from dropgate.llm import name_finding
from dropgate.llm import personal_names as names
from dropgate.llm.documents import DOCUMENT_KEY_COLUMNS, document_key, stored
from dropgate.operators.skew import join_salted

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX = r"\p{XDigit}{1,4}+"
_SECRET_WORD = r"(?i:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key)"
_SECRET_LABEL = _SECRET_WORD + r"[\"']? {0,3}[:=] {0,3}"
# A quoted secret runs to its closing quote, and any other to white space or a separator.
_SECRET = r"""(?:"(?:\\.|[^"\\\n]){4,}+|'(?:\\.|[^'\\\n]){4,}+|[^\s"',;]{8,}+)"""
_KEY_PREFIX = r"(?:AKIA|gh[pousr]_|sk-|xox[abp]-)"

# The first pattern that matches at a place decides the kind.
PII_PATTERNS = {
    "email": r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+",
    "secret": rf"{_SECRET_LABEL}{_SECRET}|{_KEY_PREFIX}[A-Za-z0-9_-]{{16,}}+",
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": (
        rf"(?={_HEX}:)(?=[a-fA-F:]*+\d)"
        rf"(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})"
    ),
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d[A-Z\d]{0,2})?",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "card": r"[2-6]\d{12,18}+|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}"
    ),
}
_BEFORE = r"(?<![\p{L}\p{N}])"
_AFTER = r"(?![\p{L}\p{N}])"
_COMBINED_PII_PATTERN = "|".join(PII_PATTERNS.values())

# Each character is replaced by one of its own class, and the first class that has it counts.
_HEX_CLASSES = ("0123456789", "abcdef", "ABCDEF")
_LOWER_CASE = (
    "abcdefghijklmnopqrstuvwxyz",
    "абвгдежзиклмнопрстуфхцчшэюя",
    "αβγδεζηθικλμνξοπρστυφχψω",
)
_CHAR_CLASSES = ("0123456789", *_LOWER_CASE, *map(str.upper, _LOWER_CASE))
# Names come from the lists in the first draws. After the last, a format counts as used up.
_NAME_LIST_DRAWS = 2
_DRAWS_PER_PASS = 4
_MAX_DRAWS = 24
_ENTITY_KEY_COLUMNS = ["kind", "entity"]


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with emails, phone, card, account and social security numbers, IP addresses, secrets
    and names in ``text`` replaced.

    Card and account numbers must have right check digits. A name is found as ``name_finding`` says,
    and then also wherever its parts stand alone in that document. Texts are read whole, however
    long, and all else in them is unchanged. A null text stays null. Every row is returned, repeated
    ones and those with a null id too, and an empty table gives no rows. Should a format run out of
    values, the surrogate gets a suffix that keeps it distinct.

    All columns are kept, whatever their names. ``replacements`` is added or replaced: per mention
    that changed, its ``kind`` and ``surrogate``, in order.

    Args:
        key: The secret. Another key gives unrelated surrogates. It is part of the query plan, so
            protect event logs as you do the key.
    """
    found, people = _extract_mentions(docs)
    parts = stored(_split_mentions(found, people), "parts")
    entities = (
        parts.filter("entity IS NOT NULL")
        .groupBy(*_ENTITY_KEY_COLUMNS)
        .agg(F.min("role").alias("role"))
    )
    surrogates = _assign_surrogates(entities, key)
    edits = stored(_build_replacements(parts, surrogates), "edits")

    rows = docs.select(*document_key(), struct("*").alias("row"))
    joined = rows.join(edits.hint("shuffle_hash"), DOCUMENT_KEY_COLUMNS, "left")
    gaps = F.split("row.text", _build_mention_pattern("names"))
    woven = zip_with(gaps, "edits.surrogate", lambda gap, new: concat_ws("", gap, new))
    text = when(isnull("edits"), col("row.text")).otherwise(array_join(woven, ""))
    changed = transform(
        F.filter("edits", lambda edit: edit.changed), lambda e: e.dropFields("changed")
    )
    none = array().cast("array<struct<kind:string,surrogate:string>>")
    row = (
        col("row")
        .withField("text", text)
        .withField("replacements", coalesce(changed, none))
    )
    return joined.select(row.alias("row")).select("row.*")


def _extract_mentions(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per distinct document its own ``names`` and its ``mentions``; and the corpus's people."""
    pattern = f"{_BEFORE}(?:{_COMBINED_PII_PATTERN}|{name_finding.NAME_CANDIDATE_PATTERN}){_AFTER}"
    first_look = evaluate_once(regexp_extract_all("text", lit(pattern), 0)).alias(
        "mentions"
    )
    candidates = array_distinct(
        F.filter("mentions", lambda mention: _classify_mention(mention) == "name")
    )
    rows = (
        docs.select(*document_key(), "text")
        .select("*", first_look)
        .filter("size(mentions) > 0")
    )
    rows = rows.withColumn("candidates", candidates)
    # Only a text that may hold a name is needed again.
    rows = stored(
        rows.withColumn("text", when(F.size("candidates") > 0, col("text"))), "looks"
    )

    runs = rows.select(*DOCUMENT_KEY_COLUMNS, explode("candidates").alias("mention"))
    texts = docs.select("text").filter(lit(not runs.isEmpty()))
    words = stored(
        name_finding.extract_names(runs.select("mention").distinct(), texts), "names"
    )
    by_run = words.groupBy("mention").agg(
        collect_list(array("part", "word")).alias("forms")
    )
    forms = array_distinct(flatten(collect_list(flatten("forms"))))
    # Backwards in the alphabet, "Smith-Jones" is tried before "Smith".
    choices = replace(array_join(sort_array(forms, False), "|"), lit("."), lit(r"\."))
    own = (
        join_salted(runs, by_run, ["mention"], "digest")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(choices.alias("names"))
    )

    named = rows.join(own, DOCUMENT_KEY_COLUMNS, "left").fillna("", ["names"])
    second_look = regexp_extract_all("text", _build_mention_pattern("names"), 0)
    found = named.select(
        *DOCUMENT_KEY_COLUMNS,
        "names",
        coalesce(second_look, "mentions").alias("mentions"),
    )
    return stored(found.distinct(), "mentions"), name_finding.resolve_name_entities(
        words
    )


def _build_mention_pattern(own_names: str) -> Column:
    """One of ``PATTERNS``, or else one of the document's own names."""
    choices = concat_ws(
        "|", lit(_COMBINED_PII_PATTERN), nullif(col(own_names), lit(""))
    )
    return concat(lit(f"{_BEFORE}(?:"), choices, lit(f"){_AFTER}"))


def _classify_mention(mention: Column) -> Column:
    whole = [
        when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in PII_PATTERNS.items()
    ]
    return coalesce(*whole, lit("name"))


def _split_mentions(found: DataFrame, people: DataFrame) -> DataFrame:
    """One row per part of a mention: a ``prefix`` that stays and the ``value`` of an ``entity``.

    ``entity`` is the value in its canonical spelling, and null if the value is to stay as well.
    """
    rows = found.select(
        *DOCUMENT_KEY_COLUMNS,
        "names",
        posexplode("mentions").alias("mention_no", "mention"),
    )
    mention = col("mention")
    kind = col("kind")
    value = col("value")
    kept = {
        "secret": f"^(?:{_SECRET_LABEL}[\"']?|{_KEY_PREFIX})",
        "phone": r"^\+(?:[17]|\d{2,3}(?=\D)|\d\d)",
    }
    prefixes = [
        when(kind == name, regexp_extract(mention, start, 0))
        for name, start in kept.items()
    ]
    rest = substr(mention, length("prefix") + 1)
    values = when(kind == "name", F.split(rest, " ")).otherwise(array(rest))
    split = (
        rows.withColumn("kind", _classify_mention(mention))
        .withColumn("prefix", coalesce(*prefixes, lit("")))
        .select("*", posexplode(values).alias("part_no", "value"))
    )
    known = people.select(
        col("word").alias("value"), "role", col("entity").alias("person")
    )
    split = join_salted(stored(split, "values"), known, ["value"], "digest", "left")
    digits = regexp_replace(value, r"\D", "")
    unspaced = replace(value, lit(" "))
    entity = (
        when(
            kind == "card",
            when(expr("luhn_check(regexp_replace(value, '[ -]', ''))"), digits),
        )
        .when(kind.isin("phone", "ssn"), digits)
        .when(kind == "iban", when(_iban_mod97(unspaced) == 1, unspaced))
        .when(kind.isin("email", "ipv6"), lower(value))
        .when(kind == "name", coalesce("person", value))
        .otherwise(value)
    )
    prefix = when(col("part_no") == 0, col("prefix")).otherwise(" ").alias("prefix")
    own = ["names", "mention_no", "part_no", "kind", "role", "value"]
    return split.select(*DOCUMENT_KEY_COLUMNS, *own, prefix, entity.alias("entity"))


def _assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Give each entity a ``surrogate`` that is no other's, and no entity itself.

    In a pass, every waiting entity draws a few values. A free value goes to the smallest entity
    that drew it, and an entity takes the earliest that it won.
    """
    waiting = stored(entities, "entities")
    taken = waiting.select("kind", col("entity").alias("surrogate"))
    assigned = waiting.select(*_ENTITY_KEY_COLUMNS, lit("").alias("surrogate")).limit(0)
    for first in range(0, _MAX_DRAWS, _DRAWS_PER_PASS):
        draws = waiting.withColumn(
            "draw", explode(lit(list(range(first, first + _DRAWS_PER_PASS))))
        )
        free = _with_surrogate(draws, key).join(
            taken, ["kind", "surrogate"], "left_anti"
        )
        won = free.groupBy("kind", "surrogate").agg(
            F.min(struct("draw", "entity")).alias("winner")
        )
        earliest = won.groupBy("kind", "winner.entity").agg(
            min_by("surrogate", "winner.draw").alias("surrogate")
        )
        new = stored(earliest, "surrogates")
        assigned = assigned.unionByName(new)
        taken = taken.unionByName(new.drop("entity"))
        waiting = stored(
            waiting.join(new, _ENTITY_KEY_COLUMNS, "left_anti"), "entities"
        )
        if waiting.isEmpty():
            return assigned
    last = _with_surrogate(waiting.withColumn("draw", lit(_MAX_DRAWS)), key)
    suffixed = concat("surrogate", lit("-"), substring("seed", 1, 32))
    return assigned.unionByName(
        last.select(*_ENTITY_KEY_COLUMNS, suffixed.alias("surrogate"))
    )


def _with_surrogate(draws: DataFrame, key: str) -> DataFrame:
    """Add the ``seed`` of each entity's ``draw``, a keyed digest, and its ``surrogate``."""
    inner = sha2(
        concat_ws("\x00", lit(key), "kind", col("draw").cast("string"), "entity"), 256
    )
    kind, entity = col("kind"), col("entity")
    octets = [
        pmod(_seeded_hash(place), lit(size)) + 1
        for place, size in enumerate((223, 254, 254, 254))
    ]
    mailbox = _randomize_characters(
        regexp_extract(entity, r"^(.*)\.", 1), _CHAR_CLASSES
    )
    surrogate = (
        when((kind == "name") & isnotnull("role"), _generate_name(entity))
        .when(kind == "iban", _generate_iban(entity))
        .when(kind == "ip", concat_ws(".", *(octet.cast("string") for octet in octets)))
        .when(kind == "card", _generate_card_number(entity))
        .when(kind == "email", concat(mailbox, regexp_extract(entity, r"\.[^.]*$", 0)))
        .when(
            entity.rlike(r"^[\p{XDigit}:]+$"),
            _randomize_characters(entity, _HEX_CLASSES),
        )
        .otherwise(_randomize_characters(entity, _CHAR_CLASSES))
    )
    return draws.withColumn("seed", sha2(concat(lit(key), inner), 256)).withColumn(
        "surrogate", surrogate
    )


def _seeded_hash(place: Column | int) -> Column:
    return xxhash64("seed", lit(place))


def _split_characters(value: Column) -> Column:
    return regexp_extract_all(value, lit("(?s)."), 0)


def _randomize_characters(value: Column, classes: tuple[str, ...]) -> Column:
    """``value`` with each letter and digit drawn anew from its class, by default Latin."""

    def redraw(character: Column, place: Column) -> Column:
        own = [when(contains(lit(members), character), members) for members in classes]
        members = coalesce(
            *own, when(character.rlike(r"[\p{L}\p{N}]"), _LOWER_CASE[0]), character
        )
        return substr(
            members,
            (pmod(_seeded_hash(place), length(members)) + 1).cast("int"),
            lit(1),
        )

    return array_join(transform(_split_characters(value), redraw), "")


def _generate_card_number(digits: Column) -> Column:
    """A number of the same length and network, with the last digit that makes it valid."""
    middle = _randomize_characters(
        substr(digits, lit(2), length(digits) - 2), _CHAR_CLASSES
    )
    stem = concat(substring(digits, 1, 1), middle)
    completed = flatten(
        transform(
            array(stem), lambda s: array(*(concat(s, lit(str(d))) for d in range(10)))
        )
    )
    return get(
        F.filter(completed, lambda number: call_function("luhn_check", number)), 0
    )


def _iban_mod97(number: Column) -> Column:
    """An IBAN as one long number modulo 97, which is 1 if its check digits are right."""

    def append(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    turned = concat(substr(number, lit(5)), substring(number, 1, 4))
    return aggregate(_split_characters(turned), lit(0), append)


def _generate_iban(number: Column) -> Column:
    """An IBAN of the same country and layout, with right check digits."""
    country = substring(number, 1, 2)
    rest = _randomize_characters(substr(number, lit(5)), _CHAR_CLASSES)
    check = 98 - _iban_mod97(concat(country, lit("00"), rest))
    return concat(country, lpad(check.cast("string"), 2, "0"), rest)


def _generate_name(name: Column) -> Column:
    """A name of the same script and ``role``."""

    def pick(words: str, place: Column | int = -1) -> Column:
        options = words.split()
        return get(
            lit(options), pmod(_seeded_hash(place), lit(len(options))).cast("int")
        )

    def invent(style: names.NameStyle) -> Column:
        places = sequence(lit(0), (col("draw") / _DRAWS_PER_PASS).cast("int") + 1)
        stem = initcap(
            array_join(
                transform(places, lambda place: pick(style.syllables, place)), ""
            )
        )

        def one_of(listed: str, ending: str) -> Column:
            return when(col("draw") < _NAME_LIST_DRAWS, pick(listed)).otherwise(
                concat(stem, lit(ending))
            )

        return (
            when(
                col("role") == name_finding.FEMALE,
                one_of(style.female, style.endings[0]),
            )
            .when(
                col("role") == name_finding.MALE, one_of(style.male, style.endings[1])
            )
            .otherwise(one_of(style.family, style.family.split()[0][-2:]))
        )

    return name_finding.dispatch_by_script(name, invent)


def _build_replacements(parts: DataFrame, surrogates: DataFrame) -> DataFrame:
    """Per document its ``names``, and what replaces each of its mentions as ``edits``."""
    kind = col("kind")
    value = col("value")
    new = col("surrogate")

    def in_old_case(character: Column, place: Column) -> Column:
        old = substr(value, place + 1, lit(1))
        return when(old != lower(old), upper(character)).otherwise(character)

    # The new digits go where the old ones stood; the last takes any suffix along.
    gaps = F.split(value, r"[\dA-Z]")
    digits = regexp_extract_all(new, lit(r"[\dA-Z](?:-.*)?"), 0)
    laid_out = array_join(
        zip_with(gaps, digits, lambda gap, digit: concat_ws("", gap, digit)), ""
    )
    recased = array_join(transform(_split_characters(new), in_old_case), "")
    spelled = (
        when(isnull("entity"), value)
        .when(kind.isin("phone", "card", "ssn", "iban"), laid_out)
        .when(kind.isin("email", "ipv6"), recased)
        .when(
            (kind == "name") & (value != col("entity")),
            name_finding.to_female_form(new),
        )
        .otherwise(new)
    )
    piece = struct("part_no", concat("prefix", spelled).alias("text"))
    mentions = (
        parts.join(stored(surrogates, "surrogates"), _ENTITY_KEY_COLUMNS, "left")
        .groupBy(*DOCUMENT_KEY_COLUMNS, "names", "mention_no", "kind")
        .agg(
            sort_array(collect_list(piece)).alias("pieces"),
            (count("entity") > 0).alias("changed"),
        )
    )
    edit = struct(
        "mention_no",
        "kind",
        array_join("pieces.text", "").alias("surrogate"),
        "changed",
    )
    ordered = transform(
        sort_array(collect_list(edit)), lambda e: e.dropFields("mention_no")
    )
    return mentions.groupBy(*DOCUMENT_KEY_COLUMNS, "names").agg(ordered.alias("edits"))
