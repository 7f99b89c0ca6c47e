"""Which capitalized words are personal names, judged by the whole corpus. Built-in functions only.

A candidate is a run of capitalized words, with initials between them. Its words are names if a
title stands before them, if they start at a given name, or if two neighbors never occur in lower
case anywhere in the corpus. Given names are the listed ones and all that the corpus shows after a
title. The last rule also takes some places and firms, which errs on the safe side.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    when,
)

from dropgate.llm import personal_names as names
from dropgate.llm.documents import stored
from dropgate.operators.skew import join_salted

FEMALE, MALE, FAMILY = "female", "male", "family"

_TITLES = "|".join(
    f"{names.FEMALE_TITLES} {names.MALE_TITLES} {names.NEUTRAL_TITLES}".split()
)
_NO_TITLE = rf"(?!(?:{_TITLES})(?!\p{{L}}))"
_WORD = _NO_TITLE + r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:[-']?\p{Lu}\p{Ll}++)?+"
_INITIALS = r"(?:\p{Lu}\. ){0,3}"
_PART = _INITIALS + _WORD
NAME_CANDIDATE_PATTERN = (
    rf"(?=\p{{Lu}})(?:(?:(?:{_TITLES})\.? ){{1,3}}|{_WORD} ){_PART}(?: {_PART}){{0,7}}"
)
# A word on its own; the same letters in an email address or a path prove nothing.
_LOWER_CASE_WORD = r"(?<!\S)\p{Punct}*+(\p{Ll}++)\p{Punct}*+(?!\S)"

_FEMALE_NAMES = [name for style in names.STYLES for name in style.female.split()]
_MALE_NAMES = [name for style in names.STYLES for name in style.male.split()]


def extract_names(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """For the distinct values of ``mention``, each ``word`` that is a name.

    ``part`` is the word with its initials. ``role`` is what the mention says it is, and ``doubt``
    is the lower the surer that is.
    """
    mention = col("mention")
    word = col("word")
    place = col("place")
    parts = regexp_extract_all(mention, lit(_PART), 0)
    words = candidates.select(
        mention, posexplode(parts).alias("place", "part")
    ).withColumns(
        {
            "word": substring_index("part", " ", -1),
            "title": regexp_extract(mention, rf"^({_TITLES})\.? ", 1),
            "is_last": place == size(parts) - 1,
        }
    )
    words = stored(words, "capitalized")
    known = join_salted(
        words,
        stored(_compute_word_evidence(words, texts), "evidence"),
        ["word"],
        "mention",
    )

    run = Window.partitionBy("mention").orderBy("place")
    rare = when(~col("is_ordinary"), word)
    is_rare_pair = (rare != lag(rare).over(run)) | (rare != lead(rare).over(run))
    from_given = bool_or(col("is_given") & ~col("is_last")).over(run)
    judged = known.withColumn(
        "is_name", (col("title") != "") | from_given | is_rare_pair
    )
    guessed = judged.filter("is_name").withColumn("guess", _infer_role())
    return guessed.select("mention", "part", "word", "guess.*")


def resolve_name_entities(found: DataFrame) -> DataFrame:
    """Per ``word`` of ``names_in`` its surest ``role``, and the ``entity`` that relatives share."""
    roles = found.groupBy("word").agg(
        F.min(struct("doubt", "role"))["role"].alias("role")
    )
    word = col("word")
    male_form = _replace_suffix(
        word, lambda style: {f: m for m, f in style.family_endings.items()}
    )
    return roles.withColumn(
        "entity", when(col("role") == FAMILY, male_form).otherwise(word)
    )


def to_female_form(family_name: Column) -> Column:
    return _replace_suffix(family_name, lambda style: style.family_endings)


def dispatch_by_script(
    name: Column, build: Callable[[names.NameStyle], Column]
) -> Column:
    """``build`` for the script of the name's first letter; an unlisted one counts as Latin."""
    others = [
        when(name.rlike(f"^{style.letters}"), build(style))
        for style in names.STYLES[1:]
    ]
    return coalesce(*others, build(names.LATIN))


def _replace_suffix(
    name: Column, endings: Callable[[names.NameStyle], dict[str, str]]
) -> Column:
    changed = [
        when(name.endswith(old), regexp_replace(name, f"{old}$", new))
        for style in names.STYLES
        for old, new in endings(style).items()
    ]
    return coalesce(*changed, name)


def _compute_word_evidence(words: DataFrame, texts: DataFrame) -> DataFrame:
    """Per distinct word, whether it ``is_given`` and whether it ``is_ordinary``."""
    word = col("word")
    follows_title = (col("title") != "") & (col("place") == 0) & ~col("is_last")
    is_given = bool_or(follows_title) | word.isin(_FEMALE_NAMES + _MALE_NAMES)
    distinct = words.groupBy("word").agg(is_given.alias("is_given"))

    # Cutting at spaces is far cheaper than a pattern, which then sees each token only once.
    tokens = texts.select(explode(split("text", " ")).alias("token")).distinct()
    in_lower_case = regexp_extract_all("token", lit(_LOWER_CASE_WORD), 1)
    ordinary = tokens.select(explode(in_lower_case).alias("lowered")).distinct()
    is_ordinary = isnotnull("lowered") | word.isin(names.COMMON_WORDS.split())
    joined = distinct.join(ordinary, lower(word) == col("lowered"), "left")
    return joined.select("word", "is_given", is_ordinary.alias("is_ordinary"))


def _infer_role() -> Column:
    word, title = col("word"), col("title")
    female_endings = "|".join(
        f for style in names.STYLES for f in style.family_endings.values()
    )
    has_female_family = col("mention").rlike(f"(?:{female_endings})$")
    guesses = [
        (word.isin(_FEMALE_NAMES), FEMALE),
        (word.isin(_MALE_NAMES), MALE),
        (~col("is_last") & title.isin(names.FEMALE_TITLES.split()), FEMALE),
        (~col("is_last") & title.isin(names.MALE_TITLES.split()), MALE),
        (col("is_last"), FAMILY),
        (has_female_family | word.rlike(names.FEMALE_ENDING), FEMALE),
        (lit(True), MALE),
    ]
    return coalesce(
        *[
            when(applies, struct(lit(doubt).alias("doubt"), lit(role).alias("role")))
            for doubt, (applies, role) in enumerate(guesses)
        ]
    )
