"""Customer account balances: a small feed that also serves as a template for custom feeds."""

from pyspark.sql.functions import col

from dropgate.feeds.feed import Feed, Output
from dropgate.feeds.rules import rule_any_present, rule_digits
from dropgate.functions.numbers import digits_to_int
from dropgate.functions.text import clean_name, fill_constant

ACCOUNTS_FEED = Feed(
    headers=("Name", "Segment", "Balance"),
    mandatory=("Name", "Segment"),
    rules=(
        rule_any_present(
            "missing_mandatory", "Missing mandatory fields", ("name", "segment")
        ),
        rule_digits("bad_balance", "Invalid Balance", "balance"),
    ),
    outputs=(
        Output("Name", "string", lambda: clean_name(col("name"))),
        Output("Segment", "string", lambda: fill_constant(col("segment"), "Unknown")),
        Output("Balance", "int", lambda: digits_to_int(col("balance"), 0)),
    ),
)
