"""Row-at-a-time model of the store, purge and board rules, for tests.

Events are applied one by one in time order, as a single consumer, a purge job
and a board refresh would apply them; the Spark jobs must reach the same state.
Instants are microseconds since the epoch.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

LONDON = ZoneInfo("Europe/London")
KEY = ("vehicle_id", "station_name", "expected_arrival")


def london(us: int | None):
    if us is None:
        return None
    t = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)
    return t.astimezone(LONDON).replace(tzinfo=None).isoformat()


def board(table: dict, t: int, lines: set, horizon: int = 5) -> list[tuple]:
    best = {}
    for row in table.values():
        if row["line_name"] not in lines:
            continue
        if row["expires_at"] is None or not row["expires_at"] > t:
            continue
        if row["minutes_to_station"] is None or not row["minutes_to_station"] < horizon:
            continue
        if row["observed_at"] is not None and row["observed_at"] > t:
            continue
        g = (row["line_name"], row["vehicle_id"], row["station_name"])
        rank = (row["observed_at"] is None, row["observed_at"] or 0, row["seq"])
        if g not in best or rank > best[g][0]:
            best[g] = (rank, row)
    out = []
    for (line, vehicle, station), (_, row) in best.items():
        towards = "-" if row["towards"] == "null" else row["towards"]
        out.append((line, vehicle, station, row["minutes_to_station"], london(row["expected_arrival"]), towards,
                    row["destination_name"]))
    return out


def replay(messages: list[dict], ticks: list[tuple], initial: list[dict], lines: set | None = None, log: list | None = None):
    """Apply messages (sorted by arrival) and ticks (tick_id, as_of, kind) in time order.

    Returns (final table rows, {tick_id: board rows}). Each purge adds its tick_id and the
    rows inserted since the one before, deleted and remaining to ``log``.
    """
    table = {tuple(r[k] for k in KEY): dict(r) for r in initial}
    seq = max([r["seq"] for r in initial], default=0)
    boards = {}
    inserted = 0
    # At one instant the tick comes first: only messages published strictly
    # before a tick are handled before it.
    events = [(m["published_at"], 1, i, m) for i, m in enumerate(messages)]
    events += [(as_of, 0, tick_id, kind) for tick_id, as_of, kind in ticks]
    for when, order, ident, payload in sorted(events, key=lambda e: (e[0], e[1], e[2])):
        is_tick = order == 0
        if not is_tick:
            key = tuple(payload[k] for k in KEY)
            if key not in table:
                seq += 1
                row = {k: payload[k] for k in payload if k not in ("published_at", "topic_partition", "topic_offset", "pos", "msg_id")}
                row["seq"] = seq
                table[key] = row
                inserted += 1
        elif payload == "purge":
            expired = [k for k, r in table.items() if r["expires_at"] is not None and r["expires_at"] < when]
            for key in expired:
                del table[key]
            if log is not None:
                log.append((ident, inserted, len(expired), len(table)))
            inserted = 0
        elif payload == "board" and lines is not None:
            boards[ident] = board(table, when, lines)
    return list(table.values()), boards
