"""Shared DuckDB subqueries for the plans' reference SQL.

These implement the rules as directly as possible, using joins where the library uses aggregations,
so that the two implementations can be cross-checked.
"""

from __future__ import annotations

from meterflow import schemas

CLOCK = "TIMESTAMP '2023-06-01 12:22:30'"
CUTOFF = "TIMESTAMP '2023-06-01 12:00:00'"
IS_USABLE = "abs(qty) < 100000000000"
MINUTE = "date_trunc('minute', ts)"
SLOT = "time_bucket(INTERVAL 15 MINUTE, ts)"
SLOT_DAY = "(slot - INTERVAL 1 MINUTE)::DATE"
SLOT_MONTH = "date_trunc('month', slot - INTERVAL 1 MINUTE)::DATE"
PERIOD = """year(ts - INTERVAL 1 MINUTE)::INT AS period_year,
    month(ts - INTERVAL 1 MINUTE)::INT AS period_month"""

ENERGY_CHANNELS = "('kwh_imp', 'kwh_exp', 'kvarh_imp', 'kvarh_exp')"
IN_WIDE_ROW = f"""(channel IN {ENERGY_CHANNELS} AND phase IS NULL
    OR channel IN ('i', 'v', 'ang') AND phase IN (0, 1, 2) OR channel = 'pf' AND phase = 3)"""
READING_COLUMNS = "meter_id, ts, channel, phase, qty"
MEASURES = """i_a, i_b, i_c, v_a, v_b, v_c, pf, ang_a, ang_b, ang_c,
    kvarh_imp, kvarh_exp, kwh_imp, kwh_exp"""

READINGS = f"""(
    SELECT meter_id, ts, channel, NULL::INT AS phase, qty, received_at FROM energy_readings
    UNION ALL SELECT {READING_COLUMNS}, received_at FROM phase_readings)"""

ENROLLED_METERS = "(SELECT DISTINCT meter_id FROM roster WHERE meter_id IS NOT NULL)"
LATEST_CHECKPOINTS = (
    "(SELECT meter_id, max(last_ts) AS last_ts FROM checkpoints GROUP BY ALL)"
)
METER_ATTRIBUTES = "(SELECT meter_id, min(area) AS zone, min(tariff) AS class FROM roster GROUP BY ALL)"
AREA = "coalesce(zone, 'unknown') AS area"

METER_ACCOUNTS = """(
    SELECT meter_id, min(customer_code) AS source_account
    FROM meter_points LEFT JOIN accounts USING (customer_id) GROUP BY ALL)"""
METER_PLANT_NUMBERS = """(
    SELECT meter_id, min(plant_number) AS source_plant
    FROM meter_points LEFT JOIN devices USING (device_id) GROUP BY ALL)"""

LISTED_IDS = r"""(
    SELECT regexp_extract(line, '[0-9]+')::BIGINT AS meter_id FROM meter_list
    WHERE regexp_full_match(line, '[ \t\r]*[0-9]{1,18}[ \t\r]*'))"""

PARSED_START_DATE = """
    CASE WHEN regexp_full_match(start_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}[:.][0-9]{2} *')
              AND start_date NOT LIKE '%0000-%'
         THEN try_strptime(replace(trim(start_date), '.', ':'), '%Y-%m-%d %H:%M') END"""


def text_of(quantity: str) -> str:
    """Return SQL that formats a quantity as a decimal string, or ``#`` on overflow."""
    trimmed = f"regexp_replace({quantity}::VARCHAR, '[.]?0*$', '')"
    return f"CASE WHEN abs({quantity}) >= 100000000000 THEN '#' ELSE {trimmed} END"


def database_column(name: str) -> str:
    """Return SQL that casts a wide-row column to its type in the reporting database."""
    if name in schemas.TEXT_MEASURES:
        return f"{text_of(name)} AS {name}"
    return f"{name}::DOUBLE AS {name}" if name in schemas.MEASURES else name


DATABASE_COLUMNS = ", ".join(map(database_column, schemas.INTERVALS.names))


def ranges(
    checkpoints: str = "checkpoints",
    cutoff: str = CUTOFF,
    enrolled: str = ENROLLED_METERS,
) -> str:
    """Return a subquery for each enrolled meter's extraction window."""
    return f"""(
        SELECT meter_id, max(last_ts) IS NULL AS is_new,
               coalesce(date_trunc('minute', max(last_ts)), TIMESTAMP '2023-05-18')
                   + INTERVAL 15 MINUTE AS lo,
               {cutoff} AS hi
        FROM {enrolled} LEFT JOIN {checkpoints} USING (meter_id) GROUP BY meter_id)"""


def due(readings: str = READINGS, windows: str = ranges()) -> str:
    """Return a subquery for the readings within their meter's extraction window."""
    return f"""(
        SELECT r.* FROM {readings} r JOIN {windows} USING (meter_id) WHERE ts BETWEEN lo AND hi)"""


def cell(readings: str, name: str, channel: str, phase: int | None = None) -> str:
    """Return a subquery for the maximum quantity of one channel and phase per meter and minute."""
    return f"""(
        SELECT meter_id, {MINUTE} AS ts, max(qty) AS {name} FROM {readings}
        WHERE channel = '{channel}' AND coalesce(phase, -1) = {-1 if phase is None else phase}
        GROUP BY ALL)"""


def left_join_all(base: str, *subqueries: str) -> str:
    """Return a subquery that left-joins ``base`` to each of ``subqueries`` on meter and timestamp."""
    joins = "".join(
        f" LEFT JOIN {subquery} USING (meter_id, ts)" for subquery in subqueries
    )
    return f"(SELECT * FROM {base}{joins})"


def join_phases(channel: str, readings: str = READINGS) -> str:
    """Return a subquery that left-joins phase A of a channel to phases B and C."""
    return left_join_all(
        *(
            cell(readings, f"{channel}_{suffix}", channel, phase)
            for phase, suffix in enumerate("abc")
        )
    )


def join_import_export(unit: str, readings: str = READINGS) -> str:
    """Return a subquery that left-joins imported ``kwh`` or ``kvarh`` to the exported channel."""
    return left_join_all(
        *(
            cell(readings, channel, channel)
            for channel in (f"{unit}_imp", f"{unit}_exp")
        )
    )


def wide_rows(readings: str = READINGS) -> str:
    """Return a subquery that pivots and enriches readings into the 18-column target schema."""
    measures = left_join_all(
        join_phases("i", "chosen"),
        join_phases("v", "chosen"),
        left_join_all(
            join_phases("ang", "chosen"), join_import_export("kvarh", "chosen")
        ),
        cell("chosen", "pf", "pf", 3),
        join_import_export("kwh", "chosen"),
    )
    return f"""(
        WITH chosen AS MATERIALIZED {readings}
        SELECT meter_id, source_plant AS plant_number, {MEASURES}, ts,
               source_account AS contract_account
        FROM {measures}
        LEFT JOIN {METER_PLANT_NUMBERS} USING (meter_id)
        LEFT JOIN {METER_ACCOUNTS} USING (meter_id))"""


SYNCED_INTERVALS = wide_rows(due())

HAS_OVERFLOW = """
    greatest(abs(pf), abs(kwh_imp), abs(kwh_exp), abs(kvarh_imp), abs(kvarh_exp)) >= 100000000000"""


def assessed(intervals: str = SYNCED_INTERVALS, is_bad: str = HAS_OVERFLOW) -> str:
    """Return a subquery that adds a ``status`` of accepted, bad or held to each wide row."""
    return f"""(
        SELECT * EXCLUDE (is_bad),
               CASE WHEN is_bad THEN 'bad'
                    WHEN bool_or(is_bad) OVER (PARTITION BY meter_id ORDER BY ts) THEN 'held'
                    ELSE 'accepted' END AS status
        FROM (SELECT *, {is_bad} AS is_bad FROM {intervals}))"""


INTERVALS_WITH_STATUS = assessed()

HIGH_WATER_MARKS = f"""(
    SELECT meter_id, max({MINUTE}) AS last_ts FROM {due()}
    WHERE channel = 'i' AND phase = 0 GROUP BY ALL)"""

SLOT_VALUES = f"""(
    SELECT meter_id, channel, phase, {SLOT} AS slot, max(qty) AS qty
    FROM {READINGS} WHERE {IS_USABLE} GROUP BY ALL)"""
ENERGY_SLOTS = f"(SELECT * FROM {SLOT_VALUES} WHERE phase IS NULL)"
IMPORT_SERIES = (
    f"(SELECT meter_id, slot, qty AS kwh FROM {ENERGY_SLOTS} WHERE channel = 'kwh_imp')"
)
