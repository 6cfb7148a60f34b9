"""Tests for opening hours against a per-minute reference implementation and hand-computed cases."""

import random
import re
from collections import Counter
from datetime import UTC, date, datetime

from dateutil.easter import easter
from pyspark.sql.functions import col

from streetmill.functions.opening_hours import easter_sunday
from streetmill.plans.opening_hours import (
    evaluate_hours_by_region,
    evaluate_opening_hours,
    status_at,
    weekly_opening_minutes,
)
from tests.support import assert_same_rows, read_table, write_tables

DAYS = ["Mo", "Tu", "We", "Th", "Fr", "Sa", "Su"]


def open_minutes(value):
    """Return the set of open minutes of the week, or None if the value is not in basic opening_hours syntax."""
    if value in ("24/7", "0:00-24:00", "00:00-24:00"):
        return set(range(10080))
    minutes_by_day = {}
    for rule in re.split("; ?", value):
        days, _, times = rule.partition(" ")
        minutes = []
        for span in [] if times == "off" else times.split(","):
            if not (
                match := re.fullmatch(
                    "([0-9]{2}):([0-5][0-9])-([0-9]{2}):([0-5][0-9])", span
                )
            ):
                return None
            start, end = (
                60 * int(match[group]) + int(match[group + 1]) for group in (1, 3)
            )
            if start >= 1440 or end > 1440:
                return None
            minutes += range(start, end if end > start else end + 1440)
        for day_range in (item.split("-") for item in days.split(",")):
            if len(day_range) > 2 or set(day_range) - set(DAYS):
                return None
            first, last = DAYS.index(day_range[0]), DAYS.index(day_range[-1])
            minutes_by_day |= {
                (first + offset) % 7: minutes
                for offset in range((last - first) % 7 + 1)
            }
    return {
        (1440 * day + minute) % 10080
        for day, minutes in minutes_by_day.items()
        for minute in minutes
    }


def random_value(rng):
    def join_random(generate, separator):
        return separator.join(generate() for _ in range(rng.randint(1, 3)))

    def random_span():
        return "-".join(
            rng.choices(
                ["00:00", "02:30", "09:00", "18:00", "23:59", "24:00"],
                [4] * 5 + [1],
                k=2,
            )
        )

    def random_rule():
        days = join_random(
            lambda: "-".join(rng.choices(DAYS, k=rng.randint(1, 2))), ","
        )
        return (
            f"{days} {'off' if rng.random() < 0.2 else join_random(random_span, ',')}"
        )

    return join_random(random_rule, rng.choice([";", "; "]))


def test_weekly_minutes_match_reference(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    values = [
        row["tag_value"]
        for row in read_table(sample_dir, "nodes_tags")
        if row["tag_key"] == "opening_hours"
    ]
    values += [random_value(rng) for _ in range(400)] + [
        "; ".join(["Mo 08:00-09:00"] * 3000)
    ]
    values += [
        "",
        "off",
        "Mo off;",
        "Mo off\n",
        "mo off",
        "Mo  off",
        "Mo 08:00-24:01",
        "Mo 8:00-9:00",
        "Mo-Tu-We off",
    ]
    data_dir = write_tables(
        tmp_path, nodes_tags=[(None, "opening_hours", value) for value in values]
    )
    parsed = [
        (value, count, open_minutes(value))
        for value, count in Counter(values).items()
        if value is not None
    ]
    expected = [
        (value, count, None if minutes is None else len(minutes))
        for value, count, minutes in parsed
    ]
    assert_same_rows(weekly_opening_minutes(spark, data_dir), expected)


def test_statuses_match_reference_with_low_unknown_rate(spark, sample_dir):
    rows = evaluate_opening_hours(spark, sample_dir).collect()
    minutes_by_value = {
        value: open_minutes(value) for value in {row.opening_hours for row in rows}
    }
    for row in rows:
        if minutes_by_value[row.opening_hours] is not None:
            local_time = datetime.fromisoformat(row.local_time)
            minute = (
                1440 * local_time.weekday() + 60 * local_time.hour + local_time.minute
            )
            assert row.status == (
                "open" if minute in minutes_by_value[row.opening_hours] else "closed"
            ), row
    assert sum(row.status == "unknown" for row in rows) < 0.03 * len(rows)


# Maps each value to its open, closed and (optionally) unknown timestamps in 2024. 4 March is a Monday.
CASES = {
    "mo-fr 9-18": (["03-04 09:00", "03-08 17:59"], ["03-04 18:00", "03-09 12:00"]),
    "Mo–Fr 08:00–18:00": (["03-04 09:00"], ["03-09 12:00"]),
    "0:00 - 24:00 ": (["03-04 18:00", "03-10 01:00"], []),
    "Montag bis Freitag: 8.30 - 18 Uhr, Sa. 9-13 Uhr": (
        ["03-04 09:00", "03-09 12:00"],
        ["03-10 12:00"],
    ),
    "Mon-Fri 9am-6pm Sat 12pm-2am": (
        ["03-08 17:59", "03-09 12:00", "03-10 01:00"],
        ["03-04 18:00"],
    ),
    "täglich 10-22; Mo Ruhetag": (["03-10 12:00"], ["03-04 18:00"]),
    "Mo-Fr 08:00-12:00, Mo 17:00-19:00": (
        ["03-04 09:00", "03-04 18:00"],
        ["03-08 17:59"],
    ),
    "Mo-Fr 08:00-18:00; PH off": (["03-04 09:00"], ["05-01 12:00"]),
    "Su,PH 10:00-14:00": (["05-01 12:00", "03-10 12:00"], ["03-09 12:00"]),
    "Apr-Oct Mo-Su 10:00-19:00": (["05-01 12:00"], ["03-09 12:00"]),
    "Nov-Mar: 10:00-19:00; Dec 24-26 off": (
        ["03-09 12:00", "12-21 17:00"],
        ["05-01 12:00", "12-25 12:00"],
    ),
    "24/7; Dec 24-Mar 08 closed": (
        ["03-09 12:00", "12-21 17:00"],
        ["03-08 17:59", "12-25 12:00"],
    ),
    "Sa[2] 09:00-26:00": (["03-09 12:00", "03-10 01:00"], ["03-30 12:00"]),
    "Sa[-1]": (["03-30 12:00"], ["03-09 12:00"]),
    'Sa 11:00+ open "ring the bell"': (["03-09 12:00"], ["03-10 12:00"]),
    "sunrise-sunset": (
        ["06-21 19:50", "03-04 09:00"],
        ["06-21 20:30", "12-21 17:00", "03-10 01:00"],
    ),
    "dusk-dawn": (["12-21 17:00", "03-10 01:00"], ["06-21 20:30"]),
    "closed": ([], ["03-04 09:00"]),
    "Mo-Fr 08:00-18:00; SH off": (["03-04 09:00", "05-01 12:00"], ["03-08 17:59"]),
    "SH Mo-Fr 08:00-18:00": (["03-08 17:59"], ["03-04 09:00", "03-09 12:00"]),
    "Mar-May Mo-Fr 10:00-19:00 || Sa,Su 10:00-18:00": (
        ["03-04 18:00", "03-09 12:00"],
        ["03-04 09:00", "12-25 12:00"],
    ),
    "week 01-53 Mo 08:00-10:00": (["03-04 09:00"], ["03-04 18:00"]),
    "week 02-52/2 Sa": (["03-09 12:00"], ["03-30 12:00", "12-21 17:00"]),
    "2024 Mo-Fr 08:00-18:00; 2025+ Sa; 2020-2024 Dec off": (
        ["03-04 09:00"],
        ["03-09 12:00", "12-25 12:00"],
    ),
    "Mo-Fr 14:00-18:00 open; Sa,Su open": (
        ["03-08 17:59", "03-10 01:00"],
        ["03-04 09:00"],
    ),
    "(sunrise+03:00)-(sunset-01:00)": (["05-01 12:00"], ["03-04 09:00", "06-21 19:50"]),
    "08:00-20:00; Mo 08:30-09:30 off": (["03-04 18:00"], ["03-04 09:00"]),
    'Mo-Fr 08:00-18:00; Sa "by appointment"': (
        ["03-04 09:00"],
        ["03-10 12:00"],
        ["03-09 03:00"],
    ),
    'Sa 11:00+ "ring the bell"': ([], ["03-10 12:00"], ["03-09 12:00"]),
    'Mo-Fr 08:00-18:00 || "ring; yard, left"': (["03-04 09:00"], [], ["03-04 18:00"]),
    "Sa 10:00-02:30 unknown": ([], ["03-10 12:00"], ["03-09 12:00", "03-10 01:00"]),
    "Fr 22:00-06:00; Sa 02:00-05:00 off": (
        ["03-09 01:00", "03-09 05:00"],
        ["03-09 03:00"],
    ),
    "00:00-24:00; Fr 22:00-04:00 off": (
        ["03-08 17:59", "03-09 05:00"],
        ["03-09 03:00"],
    ),
    "Fr 22:00-04:00 off; Sa 02:00-05:00": (["03-09 03:00"], ["03-09 01:00"]),
    "Sa[1,3] 10:00-18:00": (
        ["03-02 12:00", "12-21 17:00"],
        ["03-09 12:00", "03-30 12:00"],
    ),
    "Sa[4-5,-2],Su 10:00-18:00": (
        ["03-30 12:00", "12-21 17:00", "03-10 12:00"],
        ["03-02 12:00", "03-09 12:00"],
    ),
    "24/7; Dec 24,25 off": (
        ["12-21 17:00", "12-26 12:00"],
        ["12-24 12:00", "12-25 12:00"],
    ),
    "Mar 02,08-09,Dec 25 10:00-18:00": (
        ["03-02 12:00", "03-09 12:00", "12-25 12:00"],
        ["03-10 12:00", "12-24 12:00"],
    ),
    "easter": (["03-31 12:00"], ["03-30 12:00"]),
    "24/7; easter -2 days-easter +1 day off": (
        ["03-10 12:00", "04-30 12:00"],
        ["03-30 12:00", "03-31 12:00"],
    ),
    "Oct 01-easter -1 day 10:00-18:00": (
        ["03-30 12:00", "12-25 12:00"],
        ["03-31 12:00", "05-01 12:00"],
    ),
    "PH -1 day 10:00-14:00": (["04-30 12:00"], ["05-01 12:00", "03-08 17:59"]),
    "SH +1 day 22:00-02:00": (["03-10 01:00"], ["03-09 01:00"]),
    "24/7; 2024 Dec 24-2025 Jan 02 off": (
        ["01-02 12:00", "12-21 17:00"],
        ["12-24 12:00", "12-26 12:00"],
    ),
    "2023 Dec 24-2024 Jan 02 10:00-14:00": (
        ["01-02 12:00"],
        ["03-02 12:00", "12-25 12:00"],
    ),
}


def test_status_for_syntax_variants(spark):
    expected = {
        (value, f"2024-{timestamp.replace(' ', 'T')}"): status
        for value, timestamps_by_status in CASES.items()
        for status, timestamps in zip(
            ("open", "closed", "unknown"), timestamps_by_status
        )
        for timestamp in timestamps
    }
    unknown_values = ["nach Absprache", "", "Mo-Fr 25:00-26:00", "08:00-sunset", None]
    expected |= {(value, "2024-03-09T12:00"): "unknown" for value in unknown_values}
    rows = [(value, 50.0, 0.0) for value in CASES] + [
        (value, None, None) for value in unknown_values
    ]
    places = spark.createDataFrame(rows, "opening_hours string, lat double, lon double")
    local_times = sorted(
        {datetime.fromisoformat(timestamp) for _, timestamp in expected}
    )
    holidays = [
        (date(2024, 5, 1), "PH"),
        (date(2024, 3, 8), "SH"),
        (date(2024, 3, 9), "SH"),
    ]
    rows = status_at(places, local_times, "UTC", holidays).collect()
    actual = {(row.opening_hours, row.local_time): row.status for row in rows}
    assert {case: actual[case] for case in expected} == expected


def test_easter_sunday_matches_dateutil(spark):
    result = spark.range(1700, 2500).select("id", easter_sunday(col("id").cast("int")))
    assert_same_rows(result, [(year, easter(year)) for year in range(1700, 2500)])


def hours_tags(*values):
    return [(id, "opening_hours", value, "regular") for id, value in values]


def test_dst_and_movable_holidays_apply_by_default(spark, tmp_path):
    tags = hours_tags((1, "sunrise-sunset"), (1, "Mo-Fr 08:00-18:00; PH off"))
    data_dir = write_tables(tmp_path, nodes=[(1, 49.49, 8.47)], nodes_tags=tags)
    before_sunset = "2024-07-06T21:00"
    after_sunset = "2024-07-06T21:45"
    good_friday = "2024-03-29T10:00"
    local_times = list(
        map(datetime.fromisoformat, [before_sunset, after_sunset, good_friday])
    )
    result = evaluate_opening_hours(spark, data_dir, local_times).filter(
        "status != 'closed'"
    )
    expected = [
        ("sunrise-sunset", before_sunset, "open"),
        ("sunrise-sunset", good_friday, "open"),
    ]
    assert_same_rows(result.select("opening_hours", "local_time", "status"), expected)


def test_uses_time_zone_and_holidays_of_smallest_containing_region(spark, tmp_path):
    regions = [
        (1, 0, 3, 0, 3, "Europe/Berlin"),
        (2, 1, 2, 1, 2, "Europe/London"),
        (3, 5, 6, 5, 6, "Mars/Olympus"),
    ]
    regions += [(4, -1, 0, -1, 0, "Europe/Berlin")]
    invalid_holidays = [
        (2, "2024-3-31", "PH"),
        (4, "2024-03-31", "ph"),
        (4, "2024-02-30", "PH"),
    ]
    data_dir = write_tables(
        tmp_path,
        nodes=[(1, 2, 2), (2, 1, 1), (3, 5, 5), (4, -1, -1), (5, None, None)],
        nodes_tags=hours_tags((5, "24/7")),
        hours_tags=hours_tags(
            *((id, "Su 20:00-01:00; PH off") for id in (1, 1, 2, 3, 4, 5, 6, None))
        ),
        calendar_regions=regions,
        holidays=[(1, "2024-03-31", "PH")] * 2 + invalid_holidays,
        moments=[(7, datetime(2024, 3, 31, 22, 30, tzinfo=UTC))],
    )
    assert_same_rows(
        evaluate_hours_by_region(spark, data_dir).select(
            "id", "region_id", "local_time", "status"
        ),
        [
            (1, 1, "2024-04-01T00:30", "closed"),
            (2, 2, "2024-03-31T23:30", "open"),
            (3, 3, None, "unknown"),
            (4, 4, "2024-04-01T00:30", "open"),
            (5, None, None, "open"),
            (5, None, None, "unknown"),
        ],
    )
