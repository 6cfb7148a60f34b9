"""Rules for filtering tags and normalizing their values."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    least,
    lit,
    regexp_replace,
    substr,
    substring_index,
    when,
)

from streetmill.model import DEFAULT_TAG_TYPE

# Characters that make a tag value invalid for the output tables.
PROBLEM_CHARS = "=+/&<>;'\"?%#$@,.\t\r\n"

# Raw keys whose values have dedicated cleaning rules.
PHONE_KEYS = ("phone", "fax")
HOURS_KEY = "opening_hours"

# Keys whose values are business names.
NAME_KEYS = ("name", "brand", "operator")

# Variants of "always open" and the canonical value they are normalized to.
ALL_DAY_SPELLINGS = ("0:00-24:00", "00:00-24:00")
ALWAYS_OPEN = "24/7"

# Company names and their canonical spellings, used when a job is given no name fixes table.
NAME_FIXES = (
    ("Grimminger", "Grimminger Bäckerei"),
    ("Görtz", "Bäckerei Görtz"),
    ("Penny Markt", "Penny"),
)
# Legacy exports set the first of these names to null and left the second unchanged.
LEGACY_NAME_FIXES = (("Grimminger", None), ("Penny Markt", "Penny"))


def extract_ascii_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def tag_type(raw_key: Column) -> Column:
    """Return the namespace before a raw key's first colon, or ``regular`` if it has no colon."""
    return when(raw_key.contains(":"), substring_index(raw_key, ":", 1)).otherwise(
        DEFAULT_TAG_TYPE
    )


def tag_key(raw_key: Column) -> Column:
    """Return the part of a raw key after its first colon, or the whole key if it has no colon."""
    return substr(raw_key, instr(raw_key, ":") + 1)


def build_raw_key(namespace: Column, key: Column) -> Column:
    """Rebuild a raw key from its ``tag_type`` and ``tag_key`` parts."""
    return when(
        namespace != DEFAULT_TAG_TYPE, concat(namespace, lit(":"), key)
    ).otherwise(key)


@dataclass(frozen=True)
class CleaningRules:
    """Standard cleaning rules that normalize recognised values and leave the rest unchanged."""

    problem_chars: str = PROBLEM_CHARS
    phone_keys: tuple[str, ...] = PHONE_KEYS
    country_code: str = "49"
    area_code_digits: int = 3
    default_name_fixes: tuple[tuple[str, str | None], ...] = NAME_FIXES

    @property
    def problem_pattern(self) -> str:
        """A regex matching any single character in ``problem_chars``."""
        escaped_chars = "".join(rf"\x{{{ord(char):x}}}" for char in self.problem_chars)
        return f"[{escaped_chars}]" if escaped_chars else "(?!)"

    def has_problem(self, value: Column) -> Column:
        return value.rlike(self.problem_pattern)

    def keeps(self, key: Column, value: Column) -> Column:
        """Return whether a raw tag is included in the output tables. The result is never null."""
        return (
            key.isNotNull()
            & value.isNotNull()
            & (self._is_exempt(key) | ~self.has_problem(value))
        )

    def clean_value(self, key: Column, value: Column, fixed_name: Column) -> Column:
        """Return a retained tag's cleaned value. ``fixed_name`` is the raw value with company name fixes applied."""
        return (
            when(key.isin(*self.phone_keys), self.phone(value))
            .when(key == HOURS_KEY, self.hours(value))
            .otherwise(fixed_name)
        )

    def phone_outcome(self, value: Column) -> Column:
        """Return ``formatted``, or the reason a number is left unchanged: ``list``, ``no_digits`` or ``unmatched``."""
        digits = extract_ascii_digits(value)
        return (
            when(value.rlike("[,;]"), "list")
            .when(digits == "", "no_digits")
            .when(digits.rlike(self._national_number), "formatted")
            .otherwise("unmatched")
        )

    def phone(self, value: Column) -> Column:
        """A national number as ``(+49) 621 123456``; lists and foreign numbers stay as they are."""
        formatted = regexp_replace(
            extract_ascii_digits(value),
            self._national_number,
            f"(+{self.country_code}) $1 $2",
        )
        return when(self.phone_outcome(value) == "formatted", formatted).otherwise(
            value
        )

    def hours(self, value: Column) -> Column:
        return when(value.isin(*ALL_DAY_SPELLINGS), ALWAYS_OPEN).otherwise(value)

    def member_position(self, index: Column) -> Column:
        """Return the output position of a way member, given its zero-based index."""
        return index

    def _is_exempt(self, key: Column) -> Column:
        # Plus signs, slashes and semicolons are valid in phone numbers and opening hours.
        return key.isin(*self.phone_keys, HOURS_KEY)

    @property
    def _national_number(self) -> str:
        area_code_pattern = f"[1-9][0-9]{{{self.area_code_digits - 1}}}"
        return f"^(?:(?:00)?{self.country_code}0?|0)({area_code_pattern})([0-9]+)$"


@dataclass(frozen=True)
class LegacyRules(CleaningRules):
    """Lossy cleaning rules for users whose output must match legacy exports.

    The problem character filter also applies to phone numbers and opening hours, numbers are split at fixed offsets,
    hours other than "always open" are set to null, and member positions are capped at 1.
    """

    default_name_fixes: tuple[tuple[str, str | None], ...] = LEGACY_NAME_FIXES

    def phone(self, value: Column) -> Column:
        digits = extract_ascii_digits(value)
        replacement = f"(+{self.country_code}) $1 $2"
        formatted_national = regexp_replace(digits, "^0(.{0,3}).{0,2}(.*)", replacement)
        formatted_international = regexp_replace(
            digits, "^.{1,2}(.{0,3})(.*)", replacement
        )
        return when(digits.startswith("0"), formatted_national).when(
            digits != "", formatted_international
        )

    def hours(self, value: Column) -> Column:
        return when(value.isin(*ALL_DAY_SPELLINGS), ALWAYS_OPEN)

    def member_position(self, index: Column) -> Column:
        return least(index, lit(1))

    def _is_exempt(self, key: Column) -> Column:
        return lit(False)


STANDARD_RULES = CleaningRules()
LEGACY_RULES = LegacyRules()
