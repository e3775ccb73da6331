"""A hand-worked three-team league for one two-date day period.

All people, teams and ids are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from rotolink import schemas

D14, D15, D16 = dt.date(2024, 9, 14), dt.date(2024, 9, 15), dt.date(2024, 9, 16)
TS = dt.datetime(2024, 9, 14, 6, 0)

CALENDAR = [(D14, 171, 21), (D15, 171, 21), (D16, 172, 21)]
TEAMS = [("t1", "L1", "River Otters", 0), ("t2", "L1", "River Hawks", 1), ("t3", "L1", "Idle Owls", 2)]

# team, slot, player, position, status, roster name (None: not in directory), wrapped id, mlb id
SLOTS = [
    ("t1", 0, "b1", "OF", "ACTIVE", "Stone, Alex", "*b1*", 101),
    ("t1", 1, "b2", "SS", "ACTIVE", "PEÑA, José", None, None),
    ("t1", 2, "b5", "C", "RESERVE", "Vale, Kit", "*b5*", 105),
    ("t1", 3, "p1", "P", "ACTIVE", "Ames, Lee", "*p1*", 201),
    ("t1", 4, "p2", "P", "ACTIVE", "Boyd, Max", "*p2*", 202),
    ("t1", 5, "p3", "P", "ACTIVE", "Cole, Rene", "*p3*", 203),
    ("t2", 0, "b3", "OF", "ACTIVE", "De La Rosa, Luis", None, None),
    ("t2", 1, "b9", None, "ACTIVE", None, "*b9*", 109),
    ("t2", 2, "p4", "P", "ACTIVE", "Dunn, Ari", "*p4*", 204),
    ("t2", 3, "p5", "P", "ACTIVE", "Eng, Jo", "*p5*", 205),
    ("t3", 0, "b4", "OF", "ACTIVE", "Frost, Sam", "*zz*", 104),
    ("t3", 1, "p6", "P", "ACTIVE", "Fox, Pat", "*p6*", 206),
]

BATTING = [
    (D14, "Alex Stone", 101, 5, 4, 2, 2, 1, 0, 1, 3, 1, 0, 0, 0),
    (D15, "Alex Stone", 101, 4, 3, 0, 1, 0, 0, 0, 0, 0, 0, 1, 1),
    (D14, "Jos\\xc3\\xa9 Pe\\xc3\\xb1a", 102, 4, 3, 1, 1, 0, 1, 0, 1, 0, 1, 0, 0),
    (D14, "Luis De La Rosa", 103, 4, 4, 1, 4, 0, 0, 0, 2, 0, 0, 0, 0),
    (D14, "Sam Frost", 104, 4, 4, 0, 2, 0, 0, 0, 0, 0, 0, 0, 0),
    (D14, "Kit Vale", 105, 4, 4, 1, 1, 0, 0, 1, 1, 0, 0, 0, 0),
    (D14, "Noa Reed", 109, 1, 0, 1, 0, 0, 0, 0, 0, 1, 0, 0, 1),
    (D15, "Alex Stone", 110, 3, 3, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    (D16, "Alex Stone", 101, 4, 4, 4, 4, 0, 0, 4, 4, 0, 0, 0, 0),
]

# stat_date, name, date_text, mlb_id, GS, W, SV, IP, H, ER, BB, SO, HR
PITCHING = [
    (D14, "Lee Ames", "Sep 14, 2024", 201, 1, 1, None, 6.0, 5, 3, 2, 7, 1),
    (D14, "Max Boyd", "Sep 14, 2024", 202, 0, None, None, 0.1, 0, 0, 0, 1, 0),
    (D15, "Max Boyd", "Sep 15, 2024", 202, 0, None, None, 1.2, 1, 0, 1, 2, 0),
    (D14, "Rene Cole", "Sep 14, 2024", 203, 0, None, 1, 1.0, 1, 0, 0, 1, 0),
    (D14, "Ari Dunn", "Sep 14, 2024", 204, 1, None, None, 5.2, 4, 1, 1, 5, 0),
    (D14, "Jo Eng", "Sep 14, 2024", 205, 0, None, None, 1.0, 1, 1, 0, 1, 1),
    (D15, "Jo Eng", "Sep 15, 2024", 205, 0, None, None, 0.2, 2, 1, 0, 0, 0),
    (D14, "Pat Fox", "Sep 14, 2024", 206, 0, None, None, 0.0, 2, 1, 1, 0, 0),
]

# pitcher, game_date, fld_score, bat_score, post_fld_score, post_bat_score
PITCHES = [
    (202, D14, 5, 2, 5, 2), (202, D15, 6, 2, 6, 2), (203, D14, 5, 2, 5, 2), (205, D14, 4, 2, 4, 3),
    (205, D14, 4, 3, 4, 3), (205, D15, 3, 2, 3, 2), (205, D15, 3, 2, 3, 3), (206, D14, 4, 1, 4, 2),
]


def land(spark, root: str) -> str:
    """Write the golden tables as Parquet below ``root`` with the declared schemas."""
    def write(name, rows):
        spark.createDataFrame(rows, schemas.TABLES[name]).write.mode("overwrite").parquet(f"{root}/{name}.parquet")

    write("calendar", CALENDAR)
    write("teams", TEAMS)
    players = {(s[2], s[5]) for s in SLOTS if s[5] is not None}
    write("players", [(p, n, None, None, None) for p, n in sorted(players)])
    write("roster_slots", [("L1", 171, s[0], s[1], s[2], s[3], s[4], TS) for s in SLOTS])
    xw = [(f"x{s[2]}", s[5] or "", dt.date(1990, 1, 1), s[6], s[7], "Y") for s in SLOTS if s[6]]
    write("crosswalk", xw)
    write("batting_lines", [(b[0], b[1], 30, "AAA", *b[2:], TS) for b in BATTING])
    write("pitching_lines", [(p[0], p[1], p[2], "AAA", p[3], p[4], p[5], None, *p[6:], TS) for p in PITCHING])
    pitch_rows = [
        (1, p[1], p[0], 9, 1, 1, 1, "Top", "FF", None, None, None, None, None, None, None, None, None,
         "ball", None, None, p[2], p[3], p[4], p[5], TS)
        for p in PITCHES
    ]
    write("pitches", pitch_rows)
    return root
