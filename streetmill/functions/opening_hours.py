"""Parse and evaluate opening hours such as ``Apr-Oct Mo-Fr 08:00-12:30,14:00-18:00; Sa[1] 09:00-sunset; PH off``.

A value is a list of rules. Each rule may select years, dates, Easter offsets, weeks, weekdays and holiday offsets, and
defines the time spans that start on the matching days. A later rule overrides earlier rules on the days it matches,
unless it is joined to them by a comma. Spans marked ``off`` also override overnight spans from the previous day. Rules
after ``||`` are fallbacks that apply only when the preceding rules evaluate to closed. A rule with a quoted comment and
no explicit state evaluates to unknown.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    array,
    array_append,
    array_contains,
    array_max,
    array_remove,
    asin,
    ceil,
    coalesce,
    concat,
    cos,
    date_add,
    date_diff,
    dayofyear,
    degrees,
    element_at,
    exists,
    find_in_set,
    flatten,
    floor,
    forall,
    get,
    getbit,
    greatest,
    last_day,
    least,
    lit,
    lower,
    make_date,
    month,
    next_day,
    pmod,
    radians,
    regexp_extract,
    regexp_replace,
    sequence,
    sin,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    weekofyear,
    when,
)

from streetmill.functions.cleaning import ALL_DAY_SPELLINGS, ALWAYS_OPEN
from streetmill.functions.text import lower_case, matches

DAY_MINUTES = 24 * 60
WEEK_MINUTES = 7 * DAY_MINUTES

# Maximum number of days before or after a holiday that a rule can select.
MAX_HOLIDAY_OFFSET_DAYS = 7

# Possible states, in ascending precedence for when today's and yesterday's open spans overlap.
STATES = ("closed", "unknown", "open")
_CLOSED, _UNKNOWN, _OPEN = range(3)

# Maps a sun event index and a day of the year to the event's local time, in minutes after midnight.
SunTime = Callable[[Column, Column], Column]

# Weekdays and months in calendar order, mapped to their alternative English and German spellings.
_WEEKDAYS = {
    "mo": "mon|mondays?|montags?",
    "tu": "tues?|tuesdays?|di|dienstags?",
    "we": "wed|wednesdays?|mi|mittwochs?",
    "th": "thu|thurs?|thursdays?|do|donnerstags?",
    "fr": "fri|fridays?|freitags?",
    "sa": "sat|saturdays?|samstags?",
    "su": "sun|sundays?|so|sonntags?",
}
_MONTHS = {
    "jan": "january?",
    "feb": "february?",
    "mar": "march|märz?",
    "apr": "april",
    "may": "mai",
    "jun": "jun[ei]",
    "jul": "jul[yi]",
    "aug": "august",
    "sep": "sept|september",
    "oct": "okt|o[ck]tober",
    "nov": "november",
    "dec": "dez|de[cz]ember",
}
_KEYWORD_PATTERNS = {
    **_WEEKDAYS,
    **_MONTHS,
    "ph": "holidays?|feiertag[es]?",
    "sh": "(?:schul)?ferien",
    "easter": "ostern|ostersonntag",
    "mo-su": "daily|täglich",
    "off": "closed|geschlossen|ruhetag",
    "24/7": "24 ?(?:hours|stunden)|always open|durchgehend|(?<![-–] ?)24 ?h",
    "-": "to|bis",
    ",": "and|und",
}

# Sun events, mapped to their solar elevation in degrees and direction from solar noon (-1 before, 1 after).
_SUN_EVENTS = {
    "dawn": (-6.0, -1),
    "sunrise": (-0.833, -1),
    "sunset": (-0.833, 1),
    "dusk": (-6.0, 1),
}
_FIRST_EVENING_EVENT = 3

_DAY = f"(?:{'|'.join(_WEEKDAYS)})"
_MONTH = f"(?:{'|'.join(_MONTHS)})"
_DAY_OF_MONTH = "(?:[12][0-9]|3[01]|0?[1-9])"
_YEAR = "(?:19|20)[0-9]{2}"
_HOLIDAY = "(?:ph|sh)"
_SUN_EVENT = f"(?:{'|'.join(_SUN_EVENTS)})"
_WEEKS_IN_MONTH = 5
_HOLIDAY_BITS = 2 * MAX_HOLIDAY_OFFSET_DAYS + 2
_FIRST_HOLIDAY_CODE = 200

# Integer date encodings: MMDD, YYYYMMDD, or days since Easter.
_IN_ANY_YEAR, _IN_ONE_YEAR, _FROM_EASTER = range(3)


def _list_pattern(item: str, separator: str = ",") -> str:
    return f"(?:{item})(?:{separator}(?:{item}))*+"


def _time_pattern(hour_pattern: str) -> str:
    return rf"(?:(?:{hour_pattern})(?::[0-5][0-9])?(?:am|pm)?|{_SUN_EVENT}|\({_SUN_EVENT}[-+][0-2]?[0-9]:[0-5][0-9]\))"


# Grammar for a normalized rule with a trailing space. The capture groups are all optional: additive marker, years,
# dates, weeks, holidays that the weekdays must fall on, days, times, state and comment.
_YEARS = _list_pattern(rf"{_YEAR}(?:-{_YEAR}|\+)?") + f"(?! {_MONTH}[ 0-9]*[-,]{_YEAR})"
_WEEKS = _list_pattern("[0-5]?[0-9](?:-[0-5]?[0-9](?:/[1-9][0-9]?)?)?")
_DATE = f"(?:(?:{_YEAR} )?{_MONTH} {_DAY_OF_MONTH}|easter(?:[-+][0-9]{{1,2}} days?)?)"
_MONTH_RANGE = f"(?:{_YEAR} )?{_MONTH}(?:-(?:{_YEAR} )?{_MONTH})?"
_ADDITIONAL_DAYS = f"(?:,{_DAY_OF_MONTH}(?:-{_DAY_OF_MONTH})?)*"
_DATE_RANGE = (
    f"{_DATE}-{_DATE}|(?!easter){_DATE}(?:-{_DAY_OF_MONTH})?{_ADDITIONAL_DAYS}|{_DATE}"
)
_DATES = _list_pattern(f"(?:{_DATE_RANGE})(?=[, ].|(?<=[a-z]) )|{_MONTH_RANGE}")
_WEEKDAY_ORDINALS = _list_pattern("[1-5](?:-[1-5])?|-[1-5]")
_DAYS = _list_pattern(
    rf"{_DAY}(?:-{_DAY}|\[{_WEEKDAY_ORDINALS}\])?|{_HOLIDAY}(?:[-+][1-{MAX_HOLIDAY_OFFSET_DAYS}] days?)?"
)
_SPANS = _list_pattern(
    f"{_time_pattern('2[0-4]|[01]?[0-9]')}(?:-{_time_pattern('4[0-8]|[0-3]?[0-9]')}\\+?|\\+)"
)
_RULE = (
    f"(&?)(?:({_YEARS}) )?(?:({_DATES}) )?(?:week ({_WEEKS}) )?(?:({_list_pattern(_HOLIDAY)}) (?={_DAY}))?"
    f'(?:({_DAYS}) )?(?:({_SPANS}) )?(?:(open|off|unknown) )?(?:("") )?'
)

# Grammar for a simple weekday and time rule, matched against the raw value.
_CLOCK_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SIMPLE_DAY = f"(?:{'|'.join(day.title() for day in _WEEKDAYS)})"
_SIMPLE_RULE = f"{_list_pattern(f'{_SIMPLE_DAY}(?:-{_SIMPLE_DAY})?')} (?:off|{_list_pattern(f'{_CLOCK_TIME}-(?:{_CLOCK_TIME}|24:00)')})"

# Regex replacements, applied in order to the lowercased text.
_REWRITES = (
    # Strip comment text and prefixes such as "from" before a time, and normalize whitespace.
    (r'"[^"]*"', ' "" '),
    (r"\b(?:from|von|open|geöffnet)\b(?=\s*[0-9])", " "),
    (r"[\s\p{Z}]+", " "),
    # Map synonyms to canonical keywords and normalize dashes.
    *(
        (rf"(?U)\b(?:{spellings})\b", keyword)
        for keyword, spellings in _KEYWORD_PATTERNS.items()
    ),
    (r"\p{Pd}", "-"),
    # Normalize forms such as "Sa.", "Mo:", "8.30", "18 Uhr" and "9 am".
    (r"(?<=[a-z])[.:]", " "),
    (r"(?<=[0-9])[.h](?=[0-9]{2})", ":"),
    (r"(?<=[0-9]) ?(?:uhr|h)\b", ""),
    (r"(?<=[0-9]) (?=[ap]m\b)", ""),
    # Normalize separators and the whitespace around them.
    (r"&", ","),
    (r" *([-,;]|\|\||\+(?= ?[0-9])) *", "$1"),
    (r" +", " "),
    (r"^[ ;]+|[ ;]+$", ""),
    ("24/7", "0-24"),
    # A weekday after a time starts a new rule. After a comma, the rule is additive and is marked with "&".
    (
        rf'(?<=[0-9")]|[ap]m|off|open|unknown|{_SUN_EVENT}),(?=(?:{_DAY}|{_HOLIDAY})\b)',
        ";&",
    ),
    (rf"(?<=:[0-9]{{2}}|[ap]m|off) (?=(?:{_DAY}|{_HOLIDAY})\b)", ";"),
)


def is_simple_hours(value: Column) -> Column:
    """Return whether a value means "always open" or uses only weekdays and clock times in standard notation."""
    return value.isin(ALWAYS_OPEN, *ALL_DAY_SPELLINGS) | matches(
        value, _list_pattern(_SIMPLE_RULE, "; ?")
    )


def normalize_hours(value: Column) -> Column:
    """Normalize case, whitespace, dashes, time formats and English or German keywords to a canonical notation."""
    text = lower_case(value)
    for pattern, replacement in _REWRITES:
        text = regexp_replace(text, pattern, replacement)
    return text


def parse_rules(normalized: Column) -> Column:
    """Parse a normalized value into one array of rules per ``||``-separated group, or null if it is unparseable."""

    def split_rules(group: Column, separator: str = ";") -> Column:
        return transform(split(group, separator), lambda rule: concat(rule, lit(" ")))

    is_valid = forall(
        split_rules(normalized, r";|\|\|"), lambda text: matches(text, _RULE)
    )
    rule_groups = transform(
        split(normalized, r"\|\|"),
        lambda group: transform(split_rules(group), _parse_rule),
    )
    return when(is_valid, rule_groups)


def _parse_rule(text: Column, number: Column) -> Column:
    parts = (regexp_extract(text, rf"\A{_RULE}\z", group) for group in range(1, 10))
    additive_marker, years, dates, weeks, holidays, days, times, modifier, comment = (
        parts
    )
    is_unknown = (modifier == "unknown") | ((modifier == "") & (comment != ""))
    state = when(modifier == "off", _CLOSED).when(is_unknown, _UNKNOWN).otherwise(_OPEN)
    spans = when(times != "", times).when(modifier == "off", "").otherwise("0-24")
    return struct(
        # "off" rules are additive, so a partial closure leaves the rest of the day unchanged.
        ((additive_marker != "") | (modifier == "off")).alias("adds"),
        transform(_split_items(years), _parse_numeric_range).alias("years"),
        flatten(
            transform(_split_items(dates, f",(?=[a-z]|{_YEAR})"), _parse_dates)
        ).alias("dates"),
        transform(_split_items(weeks), _parse_numeric_range).alias("weeks"),
        transform(_split_items(holidays), _holiday_code).alias("holidays"),
        flatten(transform(_split_items(days, ",(?=[a-z])"), _parse_days)).alias("days"),
        transform(
            _split_items(spans), lambda item: _parse_span(item, state, number)
        ).alias("spans"),
    )


def _parse_numeric_range(item: Column) -> Column:
    """Parse a range such as ``7``, ``1-53/2`` or ``2024+`` into a struct of ``first``, ``last`` and ``step``."""
    first, last, step = (
        get(split(item, "[-/+]"), index).try_cast("int") for index in range(3)
    )
    last = coalesce(last, when(item.endswith("+"), 9999), first)
    return struct(
        first.alias("first"), last.alias("last"), coalesce(step, lit(1)).alias("step")
    )


def holiday_bit(holiday_type: Column, days_ago: Column) -> Column:
    """Return the index in the ``build_day_struct`` bitmask for a ``PH`` or ``SH`` holiday ``days_ago`` days earlier."""
    return (
        (lower(holiday_type) == "sh").cast("int") * _HOLIDAY_BITS
        + MAX_HOLIDAY_OFFSET_DAYS
        + days_ago
    )


def _holiday_code(item: Column) -> Column:
    return _FIRST_HOLIDAY_CODE + holiday_bit(substring(item, 1, 2), _day_offset(item))


def _day_offset(item: Column) -> Column:
    return coalesce(regexp_extract(item, "[-+][0-9]+", 0).try_cast("int"), lit(0))


def _split_items(text: Column, separator: str = ",") -> Column:
    return array_remove(split(text, separator), "")


def _find_position(names: Collection[str], name: Column) -> Column:
    return find_in_set(name, lit(",".join(names)))


def _parse_dates(item: Column) -> Column:
    """Parse ``apr-oct``, ``dec 24,26-27`` or ``easter-2 days`` into date ranges with ``first`` and ``last`` bounds."""
    month_prefix = regexp_extract(item, f"(?:{_YEAR} )?{_MONTH} ", 0)

    def build_bound(encoding: int, number: Column, month_day: Column) -> Column:
        return struct(
            lit(encoding).alias("way"),
            number.alias("number"),
            month_day.alias("season"),
        )

    def parse_bound(text: Column, default_day: int) -> Column:
        text = when(text.rlike("[a-z]"), text).otherwise(concat(month_prefix, text))
        year, name, day = (
            regexp_extract(text, "([0-9]*) ?([a-z]+) ?([0-9]*)", group)
            for group in (1, 2, 3)
        )
        month_day = 100 * _find_position(_MONTHS, name) + coalesce(
            day.try_cast("int"), lit(default_day)
        )
        return (
            when(
                name == "easter",
                build_bound(
                    _FROM_EASTER,
                    _day_offset(text),
                    _easter_offset_date(_day_offset(text)),
                ),
            )
            .when(year == "", build_bound(_IN_ANY_YEAR, month_day, month_day))
            .otherwise(
                build_bound(
                    _IN_ONE_YEAR, 10_000 * year.try_cast("int") + month_day, lit(None)
                )
            )
        )

    def parse_range(text: Column) -> Column:
        bounds = split(text, "-(?![0-9]+ day)")
        return struct(
            parse_bound(bounds[0], 1).alias("first"),
            parse_bound(element_at(bounds, -1), 31).alias("last"),
        )

    return transform(split(item, ","), parse_range)


def _easter_offset_date(offset_days: Column) -> Column:
    """Return the date ``offset_days`` after Easter in a typical year, encoded as MMDD."""
    reference_date = date_add(lit("2023-04-09").cast("date"), offset_days)
    return 100 * month(reference_date) + F.day(reference_date)


def _parse_days(item: Column) -> Column:
    """Parse ``fr``, ``fr-mo``, ``sa[1,3-4,-1]`` or ``ph-1 day`` into the day codes used by ``build_day_struct``."""
    first, last = (
        _find_position(_WEEKDAYS, substring(item, start, 2)) - 1 for start in (1, -2)
    )
    weekdays = transform(
        sequence(lit(0), pmod(last - first, lit(7))),
        lambda offset: (first + offset) % 7,
    )

    def parse_ordinals(ordinals: Column) -> Column:
        low, high = (
            regexp_extract(ordinals, pattern, 0).cast("int")
            for pattern in ("[1-5]", "[1-5]$")
        )
        base_code = first + 10 * when(
            ordinals.startswith("-"), _WEEKS_IN_MONTH
        ).otherwise(0)
        return transform(sequence(low, high), lambda ordinal: base_code + 10 * ordinal)

    return (
        when(item.rlike(_HOLIDAY), array(_holiday_code(item)))
        .when(
            item.contains("["),
            flatten(
                transform(
                    _split_items(regexp_extract(item, r"\[(.+)\]", 1)), parse_ordinals
                )
            ),
        )
        .otherwise(weekdays)
    )


def _parse_span(item: Column, state: Column, rule_no: Column) -> Column:
    """Parse a time span into ``opens`` and ``closes``, in minutes relative to midnight or the sun event in ``follows``.

    A span with no closing time is assumed to end at midnight.
    """
    opens, closes = (
        regexp_extract(item, r"(\(.*?\)|[^-+]+)-?(\(.*?\)|[^-+]*)", group)
        for group in (1, 2)
    )
    events = (
        _find_position(_SUN_EVENTS, regexp_extract(time, _SUN_EVENT, 0))
        for time in (opens, closes)
    )
    return struct(
        _parse_minutes(opens).alias("opens"),
        when(closes == "", DAY_MINUTES)
        .otherwise(_parse_minutes(closes))
        .alias("closes"),
        array(*events).alias("follows"),
        state.alias("state"),
        rule_no.alias("rule_no"),
    )


def _parse_minutes(text: Column) -> Column:
    hour = coalesce(regexp_extract(text, "[0-9]+", 0).try_cast("int"), lit(0))
    hour = (
        when(text.endswith("am"), hour % 12)
        .when(text.endswith("pm"), hour % 12 + 12)
        .otherwise(hour)
    )
    minute = coalesce(regexp_extract(text, ":([0-9]+)", 1).try_cast("int"), lit(0))
    return (60 * hour + minute) * when(text.contains("-"), -1).otherwise(1)


def easter_sunday(year: Column) -> Column:
    """Compute the date of Easter in the Gregorian calendar using Lichtenberg's form of Gauss's algorithm."""
    century = floor(year / 100)
    metonic_year = year % 19
    skipped_leap_days = floor((3 * century + 3) / 4)
    lunar_offset = (
        19 * metonic_year + 15 + skipped_leap_days - floor((8 * century + 13) / 25)
    ) % 30
    days_to_full_moon = lunar_offset - floor(
        (lunar_offset + floor(metonic_year / 11)) / 29
    )
    return next_day(
        date_add(make_date(year, lit(3), lit(21)), days_to_full_moon.cast("int")),
        "Sunday",
    )


def build_day_struct(day: Column, holiday_bits: Column) -> Column:
    """Build the day struct for ``state_at`` from a date and a bitmask of nearby holidays (see ``holiday_bit``).

    ``codes`` lists the day selectors that match the date: its weekday, that weekday's ordinal from the start and end of
    the month, and any holiday offsets. ``numbers`` holds the date in each supported integer encoding.
    """
    weeks_left = floor(date_diff(last_day(day), day) / 7)
    ordinals = array(
        lit(0), ceil(F.day(day) / 7), _WEEKS_IN_MONTH + 1 + weeks_left
    ).cast("array<int>")
    set_bits = F.filter(
        lit(list(range(2 * _HOLIDAY_BITS))), lambda bit: getbit(holiday_bits, bit) == 1
    )
    holiday_codes = transform(set_bits, lambda bit: _FIRST_HOLIDAY_CODE + bit)
    month_day = 100 * month(day) + F.day(day)
    easter_offset = date_diff(day, easter_sunday(F.year(day)))
    return struct(
        concat(
            transform(ordinals, lambda ordinal: F.weekday(day) + 10 * ordinal),
            holiday_codes,
        ).alias("codes"),
        F.year(day).alias("year"),
        array(month_day, 10_000 * F.year(day) + month_day, easter_offset).alias(
            "numbers"
        ),
        weekofyear(day).alias("week"),
        dayofyear(day).alias("day_of_year"),
    )


def _resolve_day_spans(rules: Column, predicate: Callable[[Column], Column]) -> Column:
    def apply_rule(spans: Column, rule: Column) -> Column:
        is_additive = rule["adds"] & (size(rule["spans"]) > 0)
        return (
            when(~predicate(rule), spans)
            .when(is_additive, concat(spans, rule["spans"]))
            .otherwise(rule["spans"])
        )

    empty_spans = array().cast(
        "array<struct<opens: int, closes: int, follows: array<int>, state: int, rule_no: int>>"
    )
    return aggregate(rules, empty_spans, apply_rule)


def weekly_minutes(rules: Column) -> Column:
    """Count the minutes of a regular week covered by at least one span. Assumes rules have no dates or sun times."""

    def get_day_intervals(weekday: Column) -> Column:
        spans = _resolve_day_spans(
            rules,
            lambda rule: (size(rule["days"]) == 0)
            | array_contains(rule["days"], weekday),
        )

        def to_week_intervals(span: Column) -> Column:
            start = weekday * DAY_MINUTES + span["opens"]
            end = start + pmod(span["closes"] - span["opens"] - 1, lit(DAY_MINUTES)) + 1
            # The second interval wraps any time past Sunday midnight to the start of the week, and is otherwise empty.
            return array(
                array(start, least(end, lit(WEEK_MINUTES))),
                array(lit(0), end - WEEK_MINUTES),
            )

        return flatten(transform(spans, to_week_intervals))

    def accumulate_coverage(acc: Column, interval: Column) -> Column:
        total_minutes, max_end = acc[0], acc[1]
        added_minutes = greatest(interval[1] - greatest(interval[0], max_end), lit(0))
        return array(total_minutes + added_minutes, greatest(max_end, interval[1]))

    intervals = sort_array(
        flatten(transform(sequence(lit(0), lit(6)), get_day_intervals))
    )
    return aggregate(intervals, array(lit(0), lit(0)), accumulate_coverage)[0]


def state_at(
    rule_groups: Column, days: Column, minute: Column, sun_time: SunTime
) -> Column:
    """Evaluate parsed rules to one of ``STATES`` at a given minute of today. ``days`` holds today, then yesterday."""

    def build_result(rule_no: Column | int, state: Column | int) -> Column:
        return struct(lit(rule_no).alias("rule_no"), lit(state).alias("state"))

    def evaluate_day(rules: Column, day: Column, days_ago: Column) -> Column:
        def apply_span(acc: Column, span: Column) -> Column:
            opens, closes = (
                span[field]
                + when(event > 0, sun_time(event, day["day_of_year"])).otherwise(0)
                for field, event in (
                    ("opens", span["follows"][0]),
                    ("closes", span["follows"][1]),
                )
            )
            is_overnight = (closes <= opens) & (
                span["follows"][1] < _FIRST_EVENING_EVENT
            )
            target_minute = minute + days_ago * DAY_MINUTES
            in_span = (opens <= target_minute) & (
                target_minute < closes + is_overnight.cast("int") * DAY_MINUTES
            )
            state = when(in_span, span["state"]).otherwise(_UNKNOWN)
            return when(~in_span, acc).otherwise(build_result(span["rule_no"], state))

        return aggregate(
            _resolve_day_spans(rules, lambda rule: _rule_applies(rule, day)),
            build_result(-1, _CLOSED),
            apply_span,
        )

    def resolve_state(day_results: Column) -> Column:
        """Merge both days' results. Today's ``off`` spans always apply, yesterday's only if their rule comes later."""
        today = day_results[0]
        latest = array_max(day_results)
        is_off = ((today["rule_no"] >= 0) & (today["state"] == _CLOSED)) | (
            latest["state"] == _CLOSED
        )
        return when(is_off, _CLOSED).otherwise(array_max(day_results["state"]))

    results = transform(
        rule_groups,
        lambda rules: transform(
            days, lambda day, days_ago: evaluate_day(rules, day, days_ago)
        ),
    )
    first_not_closed = array_append(
        array_remove(transform(results, resolve_state), _CLOSED), _CLOSED
    )[0]
    return lit(list(STATES))[coalesce(first_not_closed, lit(_UNKNOWN))]


def _rule_applies(rule: Column, day: Column) -> Column:
    def matches_selector(field: str, predicate: Callable[[Column], Column]) -> Column:
        return (size(rule[field]) == 0) | exists(rule[field], predicate)

    def make_range_predicate(number: Column) -> Callable[[Column], Column]:
        return lambda bounds: _in_cyclic_range(
            number, bounds["first"], bounds["last"]
        ) & ((number - bounds["first"]) % bounds["step"] == 0)

    def in_date_range(date_range: Column) -> Column:
        first = date_range["first"]
        last = date_range["last"]
        has_started = day["numbers"][first["way"]] >= first["number"]
        not_ended = day["numbers"][last["way"]] <= last["number"]
        return when(
            first["season"] > last["season"], has_started | not_ended
        ).otherwise(has_started & not_ended)

    return (
        matches_selector("years", make_range_predicate(day["year"]))
        & matches_selector("dates", in_date_range)
        & matches_selector("weeks", make_range_predicate(day["week"]))
        & matches_selector("holidays", lambda code: array_contains(day["codes"], code))
        & matches_selector("days", lambda code: array_contains(day["codes"], code))
    )


def _in_cyclic_range(value: Column, first: Column, last: Column) -> Column:
    return when(first <= last, value.between(first, last)).otherwise(
        (value >= first) | (value <= last)
    )


def sun_times(lat: Column, lon: Column, utc_offset_hours: Column) -> SunTime:
    """Return a function that computes local sun event times for a location, accurate to within a few minutes."""
    elevations, directions = (
        lit(list(values)) for values in zip(*_SUN_EVENTS.values())
    )

    def compute_event_minute(event: Column, day_of_year: Column) -> Column:
        day_angle = 2 * math.pi * (day_of_year - 81) / 365
        declination = asin(math.sin(math.radians(23.44)) * sin(day_angle))
        equation_of_time = (
            9.87 * sin(2 * day_angle) - 7.53 * cos(day_angle) - 1.5 * sin(day_angle)
        )
        solar_noon = (
            DAY_MINUTES / 2 - 4 * lon - equation_of_time + 60 * utc_offset_hours
        )
        elevation = radians(element_at(elevations, event))
        latitude = radians(lat)
        cosine = (sin(elevation) - sin(latitude) * sin(declination)) / (
            cos(latitude) * cos(declination)
        )
        hour_angle = degrees(acos(greatest(lit(-1), least(cosine, lit(1)))))
        return solar_noon + element_at(directions, event) * 4 * hour_angle

    return compute_event_minute
