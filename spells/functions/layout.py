"""The fixed-width layout of the ten-minute observation files.

Each data line holds one reading of one station.  Fields are cut at fixed
character positions; the layout is data, so another file format only needs
another list.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """One field: 0-based start, end excluded (None runs to the end of the line)."""

    name: str
    start: int
    end: int | None
    kind: str  # 'timestamp', 'string' or 'double'


# Observation file layout: field name, 0-based start, exclusive end, type.
OBSERVATION_LAYOUT: tuple[Field, ...] = (
    Field("dtg", 0, 21, "timestamp"),
    Field("location", 21, 41, "string"),
    Field("name", 41, 89, "string"),
    Field("latitude", 89, 109, "double"),
    Field("longitude", 109, 129, "double"),
    Field("altitude", 129, 149, "double"),
    Field("u_bool_10", 149, 169, "double"),
    Field("t_dryb_10", 169, 189, "double"),
    Field("tn_10cm_past_6h_10", 189, 209, "double"),
    Field("t_dewp_10", 209, 229, "double"),
    Field("t_dewp_sea_10", 229, 249, "double"),
    Field("t_dryb_sea_10", 249, 269, "double"),
    Field("tn_dryb_10", 269, 289, "double"),
    Field("t_wetb_10", 289, 309, "double"),
    Field("tx_dryb_10", 309, 329, "double"),
    Field("u_10", 329, 349, "double"),
    Field("u_sea_10", 349, None, "double"),
)

# A data line shorter than this lacks part of the 10-minute maximum field.
FULL_LINE_LENGTH = 329

# Readings keep the station, the time and the three air-temperature fields.
READING_FIELDS = {
    "station": "location",
    "ts": "dtg",
    "temperature": "t_dryb_10",
    "min_temperature": "tn_dryb_10",
    "max_temperature": "tx_dryb_10",
}


def field_by_name(name: str, layout: tuple[Field, ...] = OBSERVATION_LAYOUT) -> Field:
    """The layout field with the given name."""
    for f in layout:
        if f.name == name:
            return f
    raise KeyError(name)
