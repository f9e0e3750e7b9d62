"""Small hand-built feed tables for worked examples (all names and rows are made up)."""

from __future__ import annotations

import datetime as dt
import os

from feedtally.feeds import DICTIONARY_SCHEMA, DOSES, REGISTRATIONS, RESERVATIONS

D = dt.date

# Made-up dictionary: two raw names share one label, one label is also a raw name
# ("Valo"), and "Gamma&Co" is the single-dose product.
DICTIONARY = [
    ("Vaxa", "Pi/Bio", False),
    ("Kapa", "Kappa", False),
    ("KAPA", "Kappa", False),
    ("Unishot", "Gamma&Co", True),
    ("Sino", "Čenta", False),
    ("Valo", "Valo", False),
]

PRAHA, ZLIN, USTI = "Hlavní kraj", "Zlínský kraj", "Ústecký kraj"


def dose_row(datum, vakcina, dose, region, count, rid=None):
    return (rid or f"{datum}-{vakcina}-{dose}-{region}-{count}", datum, vakcina, None, dose,
            region, None, None, None, count)


# The worked dose example: booster out of order, two raw names for one label, a single-dose
# product with recorded second doses, null region, null vaccine, null dose number, a
# calendar gap, a dose number above 4 and an all-null dose count.
DOSE_ROWS = [
    dose_row(D(2020, 12, 29), "Vaxa", 3, PRAHA, 6),
    dose_row(D(2020, 12, 27), "Vaxa", 1, PRAHA, 10),
    dose_row(D(2020, 12, 27), "Kapa", 1, PRAHA, 4),
    dose_row(D(2020, 12, 27), "KAPA", 1, USTI, 3),
    dose_row(D(2020, 12, 28), "Unishot", 1, ZLIN, 5),
    dose_row(D(2020, 12, 28), "Unishot", 2, ZLIN, 2),
    dose_row(D(2020, 12, 28), "Vaxa", 2, None, 8),
    dose_row(D(2020, 12, 28), None, 1, PRAHA, 100),
    dose_row(D(2020, 12, 29), "Unishot", 2, USTI, 9),
    dose_row(D(2020, 12, 29), "Kapa", None, ZLIN, 7),
    dose_row(D(2020, 12, 31), "Vaxa", 4, PRAHA, 1),
    dose_row(D(2020, 12, 31), "Sino", 5, USTI, 11),
    dose_row(D(2020, 12, 31), "Valo", 1, ZLIN, None),
]


def registration_row(datum, region, blocked="0"):
    return (datum, "site-1", "Site One", "QX", region, "80+", None, "CZ", "1", None, None,
            None, blocked, None)


REGISTRATION_ROWS = [
    registration_row(D(2021, 1, 15), PRAHA),
    registration_row(D(2021, 1, 15), PRAHA),
    registration_row(D(2021, 1, 15), USTI, blocked="1"),
    registration_row(D(2021, 1, 16), ZLIN),
    registration_row(D(2021, 1, 16), None),
    registration_row(None, PRAHA),
    registration_row(D(2021, 1, 18), None),
]


def reservation_row(datum, region):
    return (datum, "site-1", "Site One", "QX", region, 1, 2, "Kalendář 1")


def write_tables(spark, folder, doses=None, dictionary=None, registrations=None,
                 reservations=None, doses_schema=None):
    """Writes the given rows as ``<folder>/<table>.parquet`` single files' folders."""
    os.makedirs(folder, exist_ok=True)
    tables = {
        "doses": (DOSE_ROWS if doses is None else doses, doses_schema or DOSES.schema),
        "vaccine_names": (DICTIONARY if dictionary is None else dictionary, DICTIONARY_SCHEMA),
        "registrations": (REGISTRATION_ROWS if registrations is None else registrations,
                          REGISTRATIONS.schema),
        "reservations": (
            [reservation_row(r[0], r[4]) for r in REGISTRATION_ROWS]
            if reservations is None else reservations,
            RESERVATIONS.schema,
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
