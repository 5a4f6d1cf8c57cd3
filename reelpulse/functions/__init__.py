"""Column expressions shared by the operators (all JVM-side built-ins)."""
from reelpulse.functions.text import clean_artist, pairing_keyword
from reelpulse.functions.time import to_local_time, utc_date, utc_wall_clock

__all__ = [
    "clean_artist",
    "pairing_keyword",
    "to_local_time",
    "utc_date",
    "utc_wall_clock",
]
