"""Small synthetic corpora for tests."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.tables import make_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that collide with the operators' own columns or require quoting.
CONFLICTING_COLUMNS = [
    *[
        "row",
        "digest",
        "order_id",
        "size",
        "copies",
        "node",
        "score",
        "lang_pred",
        "removed",
    ],
    *[
        "removed_lines",
        "replacements",
        "edits",
        "names",
        "group",
        "place",
        "is_target",
        "a.b c",
    ],
]


def random_text(rng: Random, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(n_words))


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text) tuples with optional language and source."""
    padded = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return make_dataframe(
        spark, DOCUMENTS_SCHEMA, [(*row, len(row[1] or "")) for row in padded]
    )


def template_lines(rng: Random, n_pairs: int) -> list[str]:
    """Generate 10-word lines with a common prefix, in pairs that are two word edits apart.

    The pairs are otherwise unrelated, and the two lines of a pair share no word trigrams other
    than those in the common prefix.
    """
    prefix, lines = random_text(rng, 5), []
    for _ in range(n_pairs):
        words = random_text(rng, 5).split()
        lines.append(" ".join([prefix, *words]))
        words[0], words[3] = random_text(rng, 2).split()
        lines.append(" ".join([prefix, *words]))
    return lines


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, and duplicate ids, texts and rows."""
    rng = Random(5)
    text = random_text(rng, 40)
    long_text = random_text(rng, 70_000)
    return [
        (1, text, "en", "web"),
        (1, text, "en", "web"),
        (1, random_text(rng, 30), "en", "web"),
        (2, text, None, None),
        (3, None, "en", "web"),
        (4, "", "en", "empty"),
        (5, " \t\n\r\x0b\x0c ", None, "empty"),
        (6, long_text, "en", "books"),
        (7, "İstanbul ΟΔΟΣ é 日本語 😀 it's <|endoftext|> a b \x00 12", "tr", "web"),
        (None, random_text(rng, 20), "en", "web"),
        (None, None, None, None),
        (-(2**62), "one", "en", "web"),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_documents(spark, edge_case_rows()))


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
