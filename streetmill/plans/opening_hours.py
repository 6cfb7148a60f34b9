"""Parse and evaluate opening hours on nodes. Each distinct value is parsed once, however many places share it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    convert_timezone,
    count,
    date_sub,
    expr,
    hour,
    inline,
    lit,
    minute,
    shiftright,
    struct,
    timestamp_diff,
    to_date,
    when,
)

from streetmill.functions import opening_hours as hours
from streetmill.functions.cleaning import ALL_DAY_SPELLINGS, ALWAYS_OPEN, HOURS_KEY
from streetmill.functions.geo import is_located
from streetmill.operators.calendars import (
    build_holiday_bitmasks,
    national_holidays,
    with_region,
)
from streetmill.operators.sizing import (
    broadcast_if_small,
    spread,
    with_column_computed_once,
)
from streetmill.operators.skew import salted_join
from streetmill.operators.tag_queries import has_key, pivot_tags, get_tag_values
from streetmill.sources.scratch import materialize
from streetmill.sources.tables import Tables

# A weekday morning, a Sunday just after midnight, a public holiday and a summer evening.
DEFAULT_CHECK_TIMES = (
    datetime(2024, 3, 13, 10, 0),
    datetime(2024, 3, 17, 0, 30),
    datetime(2024, 5, 1, 13, 0),
    datetime(2024, 7, 6, 18, 30),
)


def _with_rules(df: DataFrame, column: str) -> DataFrame:
    normalized = with_column_computed_once(
        spread(df), "tidied", hours.normalize_hours(col(column))
    )
    return with_column_computed_once(
        normalized, "rules", hours.parse_rules(col("tidied"))
    ).drop("tidied")


def weekly_opening_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each opening-hours value with its count and, for simple notation, its open minutes per week."""
    value = col("tag_value")
    tags = Tables(spark, data_dir)["nodes_tags"].filter(
        (col("tag_key") == HOURS_KEY) & value.isNotNull()
    )
    parsed = _with_rules(
        tags.groupBy("tag_value").agg(count("*").alias("num")), "tag_value"
    )
    minutes = when(hours.is_simple_hours(value), hours.weekly_minutes(col("rules")[0]))
    return parsed.select("tag_value", "num", minutes.alias("minutes"))


def status_at(
    places: DataFrame,
    check_times: Sequence[datetime],
    time_zone: str,
    holidays: Sequence[tuple[date, str]] = (),
) -> DataFrame:
    """Return a ``status`` row per place and ``local_time``. Requires ``opening_hours``, ``lat`` and ``lon`` columns.

    The status is ``open``, ``closed`` or ``unknown``. It is unknown for free text, explicitly unknown rules, and sun
    times without coordinates. ``check_times`` are wall-clock times in ``time_zone``. Each holiday is a (date, kind)
    pair, where kind is ``PH`` or ``SH``.
    """
    spark = places.sparkSession
    local_ts = col("local_time").cast("timestamp_ntz")

    def create_string_df(**columns: list[str]) -> DataFrame:
        return spark.createDataFrame(
            pa.table(
                {
                    name: pa.array(values, pa.string())
                    for name, values in columns.items()
                }
            )
        )

    holidays_df = create_string_df(
        holiday_date=[str(day) for day, _ in holidays],
        holiday_kind=[kind for _, kind in holidays],
    )
    calendar = build_holiday_bitmasks(holidays_df.withColumn("region_id", lit(0)))
    times_df = create_string_df(
        local_time=[
            check_time.isoformat(timespec="minutes") for check_time in check_times
        ]
    )
    times_with_holidays = times_df.join(
        calendar, to_date(local_ts) == col("day"), "left"
    )
    place_times = _explode_check_times(
        _join_parsed_rules(places),
        times_with_holidays.select("local_time", "holiday_bits"),
    )
    utc_ts = convert_timezone(lit(time_zone), lit("UTC"), local_ts)
    return _with_status(place_times, local_ts, utc_ts).select(
        *places.columns, "local_time", "status"
    )


def evaluate_opening_hours(
    spark: SparkSession,
    data_dir: str,
    check_times: Sequence[datetime] = DEFAULT_CHECK_TIMES,
    time_zone: str = "Europe/Berlin",
    public_holidays: Sequence[date] | None = None,
    school_holidays: Sequence[date] | None = None,
) -> DataFrame:
    """Evaluate whether each stored node with opening hours is open at each of the given local times.

    Besides simple weekly hours, supports years, seasons, dates, Easter, week numbers, holidays with day offsets,
    "first and third Saturday" rules, sun times with offsets, overnight ranges, comments, fallback rules and
    non-standard spellings such as ``mo-fr 9-18``. ``public_holidays`` defaults to Germany's nationwide holidays.
    """
    tables = Tables(spark, data_dir)
    if public_holidays is None:
        years = {
            check_time.year + offset
            for check_time in check_times
            for offset in (-1, 0, 1)
        }
        public_holidays = [day for year in years for day in national_holidays(year)]
    holidays = [(day, "PH") for day in public_holidays] + [
        (day, "SH") for day in school_holidays or ()
    ]
    return status_at(
        _places(tables, tables["nodes_tags"]), check_times, time_zone, holidays
    )


def evaluate_hours_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether each place is open at each time in ``moments``, using its region's time zone and holidays.

    Opening hours come from ``nodes_tags`` and the newer ``hours_tags``; a node with several values gets rows for
    each. If no region provides a time zone, ``local_time`` is null and the status is unknown unless always open.
    """
    tables = Tables(spark, data_dir)
    places = with_region(
        _places(tables, tables["nodes_tags"].union(tables["hours_tags"])),
        tables["calendar_regions"],
    )
    utc_ts = expr(
        "timestampadd(SECOND, unix_seconds(moment_at), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )
    place_times = _explode_check_times(
        _join_parsed_rules(materialize(places)), tables["moments"]
    )
    place_times = place_times.withColumn(
        "clock", convert_timezone(lit("UTC"), col("time_zone"), utc_ts)
    )
    calendar = broadcast_if_small(
        materialize(build_holiday_bitmasks(tables["holidays"]))
    )
    place_times = place_times.withColumn("day", to_date("clock")).join(
        calendar, ["region_id", "day"], "left"
    )
    local_time = expr("translate(left(string(clock), 16), ' ', 'T') AS local_time")
    evaluated = _with_status(place_times, col("clock"), utc_ts)
    return evaluated.select(
        "id", "name", HOURS_KEY, "region_id", "moment_id", local_time, "status"
    )


def _places(tables: Tables, hours_tags: DataFrame) -> DataFrame:
    names = pivot_tags(tables["nodes_tags"], name=has_key("name"))
    nodes_with_names = (
        tables["nodes"].select("id", "lat", "lon").join(names, "id", "left")
    )
    places = salted_join(
        get_tag_values(hours_tags, HOURS_KEY), nodes_with_names, ["id"]
    )
    return materialize(places.select("id", "name", "lat", "lon", HOURS_KEY))


def _join_parsed_rules(places: DataFrame) -> DataFrame:
    return salted_join(
        places,
        _with_rules(places.select(HOURS_KEY).distinct(), HOURS_KEY),
        [HOURS_KEY],
        "left",
    )


def _explode_check_times(places: DataFrame, check_times: DataFrame) -> DataFrame:
    # Check times are user-supplied, so the collected array does not grow with the map data.
    times_array = check_times.agg(collect_list(struct("*"))).scalar()
    return (
        places.withColumn("moments", times_array)
        .select("*", inline("moments"))
        .drop("moments")
    )


def _with_status(place_times: DataFrame, local_ts: Column, utc_ts: Column) -> DataFrame:
    """Add the ``status`` column for a check time given as both a local and a UTC timestamp."""
    days = (
        hours.build_day_struct(
            date_sub(local_ts, days_ago), shiftright("holiday_bits", days_ago)
        )
        for days_ago in (0, 1)
    )
    offset_hours = timestamp_diff("MINUTE", utc_ts, local_ts) / 60
    check_time = struct(
        array(*days).alias("days"),
        (60 * hour(local_ts) + minute(local_ts)).alias("minute"),
    )
    sun_time = hours.sun_times(col("lat"), when(is_located(), col("lon")), offset_hours)
    status = (
        when(col(HOURS_KEY).isin(ALWAYS_OPEN, *ALL_DAY_SPELLINGS), "open")
        .when(local_ts.isNull(), "unknown")
        .otherwise(
            hours.state_at(
                col("rules"), col("moment.days"), col("moment.minute"), sun_time
            )
        )
    )
    return with_column_computed_once(place_times, "moment", check_time).withColumn(
        "status", status
    )
