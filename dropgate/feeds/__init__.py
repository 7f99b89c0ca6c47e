"""Feed definitions: the schema, validation rules and cleaning logic for each type of input."""

from dropgate.feeds.feed import Feed, Output, Rule

__all__ = ["Feed", "Output", "Rule"]
