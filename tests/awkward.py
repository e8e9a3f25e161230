"""Generate a small random meter fleet with a high rate of boundary values and edge cases.

All IDs, codes and deliberately malformed lines are synthetic test data.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from meterflow import schemas
from meterflow.operators.readings import MEASURE_SOURCES
from tests.builders import QUARTER_HOUR, at, reading

METER_IDS = (-3, 0, 1, 2, 3, 4, 5, 2**62)

# The periods span a year boundary, the default start, tariff bands, a week boundary, the outage, a
# month boundary, the end of the reload, the cutoff, a leap day and a daylight-saving gap.
PERIOD_STARTS = (
    "2022-12-31 22:30",
    "2023-05-17 22:30",
    "2023-05-26 07:30",
    "2023-05-26 20:30",
    "2023-05-28 22:30",
    "2023-05-30 22:30",
    "2023-05-31 16:30",
    "2023-05-31 22:30",
    "2023-06-01 04:30",
    "2023-06-01 10:00",
    "2024-02-29 22:30",
    "2024-03-10 01:00",
)
INTERVAL_TIMESTAMPS = [
    at(start) + n * QUARTER_HOUR for start in PERIOD_STARTS for n in range(12)
]
CLOCK_SKEWS = [
    timedelta(seconds=s) for s in (0,) * 14 + (0.000001, 30, 59.999999, 60, 420, 899)
]
ARRIVAL_DELAYS = [
    timedelta(minutes=m) for m in (-5, 0, 1, 15, 15, 16, 30, 45, 200, 3000)
]

QUANTITIES = (
    None,
    0,
    0,
    1,
    1,
    5,
    20,
    100,
    "0.5",
    "-0.25",
    "0.0000001",
    "5.000000000000000001",
    "1.000000000000000001",
    "5.000000000000000005",
    "5.000000000000000006",
)
VOLTAGES = (
    None,
    0,
    23,
    207,
    230,
    230,
    231,
    253,
    "206.999999999999999999",
    "253.000000000000000001",
)
EXTREME_QUANTITIES = (
    10**11,
    -(10**11),
    "99999999999.999999999999999999",
    "9" * 20 + "." + "9" * 18,
)
CODES = (
    None,
    None,
    "",
    " ",
    "007",
    "7",
    " 007 ",
    "7\t",
    "A",
    "a",
    'x,"y"',
    "two\nlines",
    "two\r\nlines",
    "back\\slash\\",
    "#1",
    "é",
    "～",
    "😀",
    "null",
    '""',
)
METER_LIST_LINES = (
    "1",
    "001",
    " 2\t\r",
    "2",
    "0",
    "77",
    "",
    " \r",
    "-3",
    "+4",
    "4.0",
    "3,4",
    "3 4",
    "3\r4",
    "meter",
    "４",
    "9" * 18,
    "9" * 19,
    "0" * 18 + "5",
    "5 ",
    "5\N{NO-BREAK SPACE}",
)
START_DATES = (
    None,
    "",
    "2023-06-01 00:00",
    "2023-06-01 00.00",
    " 2023-06-01 11:00  ",
    "2023-06-01 00:01",
    "2024-03-10 02:15",
    "2024-02-29 23:00",
    "2023-02-29 00:00",
    "2023-05-31 24:00",
    "2023-06-01 00:60",
    "2023-06-01 00:00:00",
    "01/06/2023 00:00",
    "2023-6-1 0:00",
    "2023-06-01T00:00",
    "2023-06-01 00:00\n",
    "\t2023-06-01 00:00",
    "0000-01-01 00:00",
)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate the tables of one edge-case fleet as keyword arguments for ``write_tables``."""
    rng = Random(seed)
    choice = rng.choice
    all_meter_ids = (*METER_IDS, 77, 78, 79)
    foreign_keys = (None, *range(14))

    def random_timestamp() -> datetime:
        return choice(INTERVAL_TIMESTAMPS) + choice(CLOCK_SKEWS)

    def generate_roster() -> list[tuple]:
        classes = (None, "Z1", "z1", "Z1 ", "", "unknown")
        column_values = ((None, *all_meter_ids), CODES[:8], classes, classes, CODES)
        return [(row_id, *map(choice, column_values)) for row_id in range(-22, 0)]

    stored_intervals = [
        {
            m: choice(QUANTITIES + EXTREME_QUANTITIES)
            for m in rng.sample(schemas.MEASURES, choice((0, 7)))
        }
        | {"meter_id": choice(all_meter_ids), "ts": random_timestamp()}
        | {name: choice(CODES) for name in schemas.CODE_COLUMNS}
        for _ in range(700)
    ]
    energy_rows, phase_rows = _generate_readings(rng)
    return {
        "energy_readings": energy_rows,
        "phase_readings": phase_rows,
        "meter_points": [
            (choice(all_meter_ids), choice(foreign_keys), choice(foreign_keys))
            for _ in range(16)
        ],
        "accounts": [(n, choice(CODES)) for n in range(12)],
        "devices": [(n, choice(CODES)) for n in range(12)],
        "roster": generate_roster(),
        "account_roster": generate_roster(),
        "checkpoints": [
            (
                choice(all_meter_ids),
                choice((None, random_timestamp(), random_timestamp())),
            )
            for _ in range(8)
        ],
        "stored_intervals": stored_intervals + stored_intervals[:40],
        "meter_list": [(line,) for line in METER_LIST_LINES],
        "lookup_requests": [
            (n, choice((None, *all_meter_ids)), choice(START_DATES))
            for n in range(-200, 0)
        ],
        "reading_corrections": _generate_corrections(rng, energy_rows + phase_rows),
    }


def _generate_corrections(rng: Random, readings: list[dict]) -> list[dict]:
    """Generate corrections for most extreme readings and a sample of the others.

    Some readings are corrected more than once, and some corrected values are null or still extreme.
    """
    extreme_rows = [row for row in readings if row["qty"] in EXTREME_QUANTITIES]
    sampled_rows = rng.choices(extreme_rows, k=2 * len(extreme_rows)) + rng.sample(
        readings, 300
    )
    values = QUANTITIES + EXTREME_QUANTITIES[:1]
    return [
        r | {"correction_id": -n, "qty": rng.choice(values)}
        for n, r in enumerate(sampled_rows)
    ]


def _generate_readings(rng: Random) -> tuple[list[dict], list[dict]]:
    choice, rand = rng.choice, rng.random
    energy_rows, phase_rows = [], []
    for meter in METER_IDS:
        for measure in MEASURE_SOURCES:
            value_pool = VOLTAGES if measure.startswith("v_") else QUANTITIES
            qty, is_steady = choice(value_pool), rand() < 0.4
            for slot in INTERVAL_TIMESTAMPS:
                for _ in range(1 if is_steady else choice((0, 1, 1, 1, 1, 2, 3))):
                    qty = qty if is_steady and rand() < 0.9 else choice(value_pool)
                    received_at = (
                        None if rand() < 0.05 else slot + choice(ARRIVAL_DELAYS)
                    )
                    value = choice(EXTREME_QUANTITIES) if rand() < 0.004 else qty
                    row = reading(
                        meter, slot + choice(CLOCK_SKEWS), measure, value, received_at
                    )
                    (energy_rows if row["phase"] is None else phase_rows).append(row)
    # Add rows with near-miss channel names or phases, and rows in the wrong table.
    invalid_channels = (energy_rows, ("KWH_IMP", "kwh_imp ", "i", "pf")), (
        phase_rows,
        ("I", " v", "kwh_imp"),
    )
    for table, channels in invalid_channels:
        table += [
            row | {"channel": choice(channels), "qty": 999}
            for row in rng.sample(table, 100)
        ]
    phase_rows += [
        row | {"phase": choice((3, 4, -2))} for row in rng.sample(phase_rows, 200)
    ]
    return energy_rows, phase_rows
