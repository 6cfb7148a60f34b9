"""Time zone and holiday lookups by location."""

from __future__ import annotations

from datetime import date, timedelta

from dateutil.easter import easter
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    date_add,
    expr,
    lit,
    sort_array,
    struct,
)

from streetmill.functions.opening_hours import MAX_HOLIDAY_OFFSET_DAYS, holiday_bit
from streetmill.functions.text import matches
from streetmill.operators.sizing import broadcast_if_small
from streetmill.sources.scratch import materialize

# Nationwide public holidays in Germany, as (month, day) pairs and as day offsets from Easter Sunday.
_FIXED_HOLIDAYS = ((1, 1), (5, 1), (10, 3), (12, 25), (12, 26))
_EASTER_HOLIDAY_OFFSETS = (-2, 1, 39, 50)

_BBOX_COLUMNS = ("min_lat", "max_lat", "min_lon", "max_lon")


def national_holidays(year: int) -> list[date]:
    movable_holidays = [
        easter(year) + timedelta(offset) for offset in _EASTER_HOLIDAY_OFFSETS
    ]
    return [date(year, month, day) for month, day in _FIXED_HOLIDAYS] + movable_holidays


def build_holiday_bitmasks(holidays: DataFrame) -> DataFrame:
    """Build a ``holiday_bits`` bitmask for each ``region_id`` and ``day``.

    The mask covers all holidays within ``MAX_HOLIDAY_OFFSET_DAYS`` of that day or the previous day. Rows with an
    invalid date or a kind other than ``PH`` or ``SH`` do not affect any day's mask.
    """
    date_str = col("holiday_date")
    valid_holidays = holidays.filter(
        col("holiday_kind").isin("PH", "SH")
        & matches(date_str, "[0-9]{4}-[0-9]{2}-[0-9]{2}")
    )
    exploded = valid_holidays.withColumn(
        "days_ago",
        expr(
            f"explode(sequence(-{MAX_HOLIDAY_OFFSET_DAYS}, {MAX_HOLIDAY_OFFSET_DAYS + 1}))"
        ),
    )
    by_day = exploded.groupBy(
        "region_id", date_add(date_str.try_cast("date"), "days_ago").alias("day")
    )
    bit = call_function(
        "shiftleft",
        lit(1).cast("bigint"),
        holiday_bit(col("holiday_kind"), col("days_ago")),
    )
    return by_day.agg(bit_or(bit).alias("holiday_bits"))


def with_region(places: DataFrame, regions: DataFrame) -> DataFrame:
    """Add the ``region_id`` and ``time_zone`` of the smallest bounding box that contains each place.

    Ties are broken by the lowest id. Both columns are null if no box contains the place, and the time zone is null
    unless it is an IANA name. Boxes are indexed on a one-degree grid, so each place is compared only with the boxes
    that overlap its cell.
    """

    def grid_index_sql(coordinate: str) -> str:
        return f"floor(greatest(-181, least({coordinate}, 181)))"

    java = places.sparkSession._jvm.java
    zones = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    boxes = regions.withColumn(
        "time_zone", expr(f"if(time_zone IN {tuple(zones)}, time_zone, NULL)")
    )
    for axis in ("lat", "lon"):
        explode_sql = f"explode(sequence({grid_index_sql(f'min_{axis}')}, {grid_index_sql(f'max_{axis}')}))"
        boxes = boxes.withColumn(f"{axis}_degree", expr(explode_sql))
    box = struct(
        expr("(max_lat - min_lat) * (max_lon - min_lon)"),
        "region_id",
        "time_zone",
        *_BBOX_COLUMNS,
    )
    cells = materialize(
        boxes.groupBy("lat_degree", "lon_degree").agg(
            sort_array(collect_list(box)).alias("boxes")
        )
    )

    contains_point = "box.min_lat <= lat AND lat < box.max_lat AND box.min_lon <= lon AND lon < box.max_lon"
    return (
        places.withColumns(
            {f"{axis}_degree": expr(grid_index_sql(axis)) for axis in ("lat", "lon")}
        )
        .join(broadcast_if_small(cells), ["lat_degree", "lon_degree"], "left")
        .withColumn("region", expr(f"get(filter(boxes, box -> {contains_point}), 0)"))
        .select(*places.columns, "region.region_id", "region.time_zone")
    )
