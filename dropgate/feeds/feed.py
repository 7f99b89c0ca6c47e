"""The feed specification passed to every file validation, row validation and cleaning step.

Expressions are zero-argument callables because Spark needs an active session to build a ``Column``.
They refer to raw values by normalized column name: ``Guest Limit`` becomes ``guest_limit``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from dropgate.functions.text import BYTE_ORDER_MARK, WHITE_SPACE

# Row provenance metadata. These columns aren't part of any feed and pass through unchanged.
PROVENANCE_COLUMNS = ("row_id", "object_key", "batch_date", "file_name", "landed_at")

_RESERVED_COLUMNS = {*PROVENANCE_COLUMNS, "reject_reason", "date_folder"}


def column_name(header: str) -> str:
    """Normalize a header to its DataFrame column name, ignoring case and surrounding whitespace."""
    return header.lstrip(BYTE_ORDER_MARK).strip(WHITE_SPACE).lower().replace(" ", "_")


@dataclass(frozen=True)
class Rule:
    """A row validation rule: a failure condition and its reject reason.

    A row passes if the condition is false or null. ``name`` identifies the rule in report column
    names. For single-column rules, ``column`` is the raw column being validated.
    """

    name: str
    reason: str
    broken: Callable[[], Column]
    column: str | None = None


def first_reject_reason(rules: Sequence[Rule]) -> Column:
    """Return the reject reason of the first failing rule, or null if the row passes all rules."""
    reasons = [when(rule.broken(), rule.reason) for rule in rules]
    return coalesce(*reasons, lit(None).cast("string"))


@dataclass(frozen=True)
class Output:
    """A cleaned column, defined by its output file header, data type and expression."""

    header: str
    data_type: str
    value: Callable[[], Column]

    @property
    def name(self) -> str:
        return column_name(self.header)


@dataclass(frozen=True)
class Feed:
    """The input schema, validation rules and output columns of a feed.

    Attributes:
        headers: The raw columns. Each must appear once in a file's header, in any order.
        mandatory: A file must contain a record with a value in at least one of these columns.
        rules: Evaluated in order on raw values. The first failure sets the row's reject reason.
        outputs: The columns produced for valid rows.
    """

    headers: tuple[str, ...]
    mandatory: tuple[str, ...]
    rules: tuple[Rule, ...]
    outputs: tuple[Output, ...]

    def __post_init__(self) -> None:
        for names in (self.columns, [output.name for output in self.outputs]):
            if not names or len(set(names)) < len(names):
                raise ValueError(f"A feed needs distinct column names, got {names}")
            if invalid_names := [
                name
                for name in names
                if name in _RESERVED_COLUMNS or {*name} & {".", "`"}
            ]:
                raise ValueError(
                    f"These names are reserved or hold a dot or backtick: {invalid_names}"
                )
        if not self.mandatory or not set(self.mandatory) <= set(self.headers):
            raise ValueError(
                f"Mandatory headers {self.mandatory} must be among {self.headers}"
            )

    @property
    def columns(self) -> list[str]:
        return [column_name(header) for header in self.headers]

    def reject_reason(self) -> Column:
        return first_reject_reason(self.rules)

    def is_valid(self) -> Column:
        return self.reject_reason().isNull()

    def cleaned(self, *names: str) -> list[Column]:
        """Return the named output expressions (all by default) for a ``select`` on raw rows."""
        outputs_by_name = {output.name: output for output in self.outputs}
        selected = [outputs_by_name[name] for name in names or outputs_by_name]
        return [
            output.value().cast(output.data_type).alias(output.name)
            for output in selected
        ]
