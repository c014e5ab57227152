"""Small test tables with a high density of edge cases. All data is synthetic."""

import math
import random
from datetime import timedelta

from tests.builders import at, payload

BIG_ID = 2**53 + 1

TYPES = [
    (-4, "Pit"),
    (1, "Loft"),
    (2, "Loft"),
    (3, "Loft "),
    (7, ""),
    (9, "*"),
    (10, "Kühler"),
    (11, "Kühler"),
    (12, 'Clamp 3/4" \\ \t\n🌡'),
    (100, "Never reports"),
    (BIG_ID, "Щуп " * 150),
]

# Deliberately corrupted or unusual messages.
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "17",
    "ping",
    "{}",
    "{'device_type_id': 1}",
    f"[{payload(1, '12:00:00')}]",
    payload(1, "12:00:00")[:-7],
    payload(1, "12:00:00") + " trailing",
    payload(1, "12:00:00") * 2,
    payload(1, "12:00:00", math.nan),
    payload(" +1 ", "12:00:01", "2.15e1", " .5 "),
    payload(1.0, "12:00:02"),
    payload(2**63, "12:00:02"),
    payload(True, "12:00:03", "21,4", [40]),
    payload(3, "12:00:04", "NaN", {"percent": 40}),
    payload(3, "12:00:05").replace(", ", ",\r\n  ") + "\n",
    payload(3, "12:00:06").replace(".000", ".000Z"),
    payload(3, "12:00:07").replace("04-03", "02-30"),
    payload(3, "12:00:08").replace("temperature", "Temperature"),
    '{"board": {"device_type_id": 2, "a": 1, "a": 2}, "n\\u00f6te": "}\\"", "": false, "fw": "3"}',
]

_IDS = [
    -4,
    1,
    1,
    1,
    2,
    3,
    7,
    7,
    7,
    7,
    7,
    9,
    10,
    11,
    12,
    BIG_ID,
    BIG_ID - 1,
    50,
    51,
    None,
]
_INVALID_MEASURES = [None, math.nan, math.inf, 1e12]
_EDGE_CASE_MEASURES = [
    *_INVALID_MEASURES,
    999999999999.25,
    -0.0,
    -0.04,
    0.0499995,
    85.0,
    -127.0,
]


def tables() -> dict[str, list[tuple]]:
    """Generate the rows of each input table, as keyword arguments for `write_tables`."""
    rng = random.Random(11)
    return {
        "messages": _messages(rng),
        "readings": _generate_readings(rng),
        "types": TYPES,
        "loads": _generate_type_loads(rng),
    }


def _generate_measure(rng: random.Random, low: float, high: float) -> float | None:
    if rng.random() < 0.12:
        return rng.choice(_EDGE_CASE_MEASURES)
    return round(rng.uniform(low, high), rng.choice([0, 1, 1, 1, 2, 7]))


def _generate_readings(rng: random.Random) -> list[tuple]:
    burst_starts = [at(f"2025-03-{day} 23:50:00") for day in (27, 28, 29, 30, 31)]
    burst_starts += [at("1969-12-31 23:50:00"), at("2036-02-07 06:20:00")]
    times = [
        rng.choice(burst_starts) + timedelta(minutes=rng.randrange(120) / 4)
        for _ in range(900)
    ]
    times += [
        at("2025-03-28 00:00") + timedelta(days=rng.uniform(0, 6)) for _ in range(2500)
    ]
    times += [None] * 20
    rows = [
        (
            rng.choice(_IDS),
            time,
            _generate_measure(rng, -3, 30),
            _generate_measure(rng, 25, 75),
        )
        for time in times
    ]
    constant_temperature_rows = [
        (type_id, time, 4.1, humidity)
        for type_id, time, _, humidity in rows
        if type_id == 1
    ]
    rows = [row for row in rows if row[0] != 1] + constant_temperature_rows
    return rows + rng.choices(rows, k=100)


def _messages(rng: random.Random) -> list[tuple]:
    burst_starts = [
        at(time)
        for time in ("11:52:00", "23:52:00", "2025-04-04 11:52", "2025-04-04 23:52")
    ]
    messages = []
    for _ in range(900):
        broker_time = rng.choice(burst_starts) + timedelta(
            seconds=2 * rng.randrange(500)
        )
        broker_time += timedelta(microseconds=rng.choice([0, 0, 0, 700]))
        lag = timedelta(
            seconds=rng.choice([0, 0, 0, 0, 0.001, 2, -3, 30, 62, 700, 90_000])
        )
        time = at("1969-12-31 23:58:30") if rng.random() < 0.02 else broker_time - lag
        measures = _generate_measure(rng, 14, 32), _generate_measure(rng, 20, 80)
        messages.append((broker_time, payload(rng.choice(_IDS), time, *measures)))
    messages += [(rng.choice(messages)[0], text) for text in EDGE_CASE_PAYLOADS * 2]
    messages += [
        (time + timedelta(seconds=rng.choice([0, 4])), text)
        for time, text in messages[:60]
    ]

    offsets = {0: 0, 1: 2**18 - 100, 5: 2**40}
    rows = []
    for broker_time, text in messages:
        partition = rng.choice([0, 0, 1, 5])
        offsets[partition] += rng.choice([1] * 20 + [2, 300_000])
        rows.append((partition, offsets[partition], broker_time, text))
    return [*rows, (9, 4, at("05:00:00"), None)]


def _generate_type_loads(rng: random.Random) -> list[tuple]:
    times = [
        at(time)
        for time in ("00:00", "12:00", "23:59:58", "2025-04-04 00:00", "2025-04-09")
    ]
    names = ["Loft", "loft", "Loft ", "", "Attic"]
    rows = []
    for _ in range(60):
        load = rng.randrange(25), rng.choice(times)
        ids = rng.sample([1, 2, 3, 7, 9, 12, 50, 60, 61, BIG_ID], rng.randint(1, 3))
        rows += [(*load, type_id, rng.choice(names)) for type_id in ids]
    invalid_rows = [
        (90, None, None),
        (91, 51, None),
        (91, 51, "A"),
        (92, 51, "B"),
        (92, 51, "B"),
    ]
    return rows + [
        (load_id, times[0], type_id, name) for load_id, type_id, name in invalid_rows
    ]
