"""Feed specifications: the column contract, Spark schema and typed fields of each feed.

A feed is a daily export of dated records. Its contract fixes the column names and their
order exactly (case-sensitive); the typed fields are the ones a raw text line must parse
into (dates and integers). Everything else stays text.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class FeedSpec:
    """Name, ordered columns and types of one feed."""

    name: str
    schema: T.StructType

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def date_fields(self) -> list[str]:
        return [f.name for f in self.schema.fields if isinstance(f.dataType, T.DateType)]

    @property
    def integer_fields(self) -> list[str]:
        return [
            f.name
            for f in self.schema.fields
            if isinstance(f.dataType, (T.IntegerType, T.LongType))
        ]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, D, I, L = T.StringType(), T.DateType(), T.IntegerType(), T.LongType()

# Administered doses, pre-aggregated: one row carries a dose count.
DOSES = FeedSpec(
    "doses",
    _schema(
        ("id", S),
        ("datum", D),
        ("vakcina", S),
        ("vakcina_kod", S),
        ("poradi_davky", I),
        ("kraj_nazev", S),
        ("kraj_nuts_kod", S),
        ("orp_bydliste", S),
        ("orp_bydliste_kod", S),
        ("pocet_davek", L),
    ),
)

# Registrations for vaccination: one row per registration. datum_rezervace stays text.
REGISTRATIONS = FeedSpec(
    "registrations",
    _schema(
        ("datum", D),
        ("ockovaci_misto_id", S),
        ("ockovaci_misto_nazev", S),
        ("kraj_nuts_kod", S),
        ("kraj_nazev", S),
        ("vekova_skupina", S),
        ("povolani", S),
        ("stat", S),
        ("rezervace", S),
        ("datum_rezervace", S),
        ("zavora_status", S),
        ("prioritni_skupina", S),
        ("zablokovano", S),
        ("duvod_blokace", S),
    ),
)

# The same feed as first published, before gate status, priority group and blocking were added.
FIRST_REGISTRATIONS = FeedSpec("registrations", T.StructType(REGISTRATIONS.schema.fields[:10]))

# Site capacity per day and vaccination calendar.
RESERVATIONS = FeedSpec(
    "reservations",
    _schema(
        ("datum", D),
        ("ockovaci_misto_id", S),
        ("ockovaci_misto_nazev", S),
        ("kraj_nuts_kod", S),
        ("kraj_nazev", S),
        ("volna_kapacita", L),
        ("maximalni_kapacita", L),
        ("kalendar_ockovani", S),
    ),
)

FEEDS: dict[str, FeedSpec] = {f.name: f for f in (DOSES, REGISTRATIONS, RESERVATIONS)}

# The national dose series must start on this day (the first day of the campaign).
FIRST_DOSE_DATE = dt.date(2020, 12, 27)

# Dictionary table: raw vaccine name, reporting label, single-dose flag.
DICTIONARY_SCHEMA = _schema(("raw_name", S), ("label", S), ("single_dose", T.BooleanType()))
